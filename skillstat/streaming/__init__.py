"""Structured Streaming jobs: EOI landing, pool counts and portal status."""
