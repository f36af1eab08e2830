"""Operators for preparing large text corpora: cleaning, filtering, deduplication, mixing, encoding."""
