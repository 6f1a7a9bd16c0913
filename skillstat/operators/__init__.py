"""Reusable DataFrame operators: selection, cube, windows, sketches, rules."""
