"""Operators for preparing text corpora: identification, deduplication, filters, tokens, archives."""
