"""Preparing text and vectors as training data: scoring, deduplication, mixing, packing and sharding."""
