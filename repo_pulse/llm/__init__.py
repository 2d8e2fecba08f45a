"""Preparation of text corpora for language-model training: archives, token files, quality,
near duplicates, secrets, source mixing, packing and vector search."""
