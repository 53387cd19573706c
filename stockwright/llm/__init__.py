"""Preparing text corpora for language-model training: extraction, filtering, search and mixing."""
