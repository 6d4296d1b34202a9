"""Preparing text corpora for model training: filters, deduplication, tokens and packing."""
