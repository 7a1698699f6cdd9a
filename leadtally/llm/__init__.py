"""Corpus preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take DataFrames or columns. :mod:`leadtally.llm.jobs` applies each of them to a directory of tables.
Nothing else in the library depends on this package.
"""
