"""Preparing text corpora for language models: filtering, deduplication, packing and storage."""
