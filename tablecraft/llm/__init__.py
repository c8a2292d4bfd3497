"""Preparing text and embeddings for model training: filtering, deduplication, mixing, tokenising and search."""
