"""Shared corpus operator utilities: Arrow batches, word splitting, hashing and graph components."""
