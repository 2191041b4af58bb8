"""Preparation of text corpora for training language models: filters, duplicate
removal, search, scoring and packing. Nothing else in the library imports this package."""
