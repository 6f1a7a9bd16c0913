"""Preparing text corpora for language-model training: search, filters, duplicates, archives, tokens."""
