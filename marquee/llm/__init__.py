"""Corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing."""
