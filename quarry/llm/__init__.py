"""Operators for preparing language-model training data: cleaning, scoring, deduplication, packing, search."""
