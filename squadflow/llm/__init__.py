"""Preparation of text for language-model training: filters, deduplication, mixing, sharding.

Each module holds one operator over DataFrames; ``queries`` applies the
operators to the ``documents``, ``pages``, ``benchmark`` and ``embeddings``
tables of a folder.
"""
