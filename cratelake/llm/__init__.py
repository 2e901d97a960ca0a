"""Operators that prepare text corpora and embeddings for training language models.

This subpackage is optional: it uses the library's shared helpers, but nothing else depends on it.
"""
