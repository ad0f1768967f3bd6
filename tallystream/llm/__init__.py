"""Preparing text corpora for training: de-duplication, tokens, search, filters, packing."""
