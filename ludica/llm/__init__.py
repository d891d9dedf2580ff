"""Preparing text corpora for language-model training: archives, quality, duplicates, mixing, tokens, packing."""
