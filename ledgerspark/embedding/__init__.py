"""Embedding backends for transaction descriptions: offline trigram hashing or a rate-limited service."""
