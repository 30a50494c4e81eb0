"""Operators for preparing text corpora: cleaning, de-duplication, scoring, search, mixing and packing."""
