"""Operators for preparing language-model training data: cleaning, deduplication, mixing, tokens and search."""
