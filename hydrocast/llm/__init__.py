"""Corpus preparation for language-model training: filtering, deduplication, packing and formatting."""
