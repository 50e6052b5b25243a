"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to the tables of a data folder. Nothing else in the package depends on this one.
"""
