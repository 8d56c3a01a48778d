"""Operators for preparing text collections: extraction, filtering, deduplication and tokenization."""
