"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and sharding.

Unless documented otherwise, operators pass unused columns through, overwrite existing columns that share a
name with an output column, and return an empty DataFrame for empty input.
"""
