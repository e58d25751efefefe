"""Preparing text corpora for language-model training: extraction, filtering, deduplication and mixing."""
