"""Preparation of language-model training data: search, deduplication, filtering, encoding."""
