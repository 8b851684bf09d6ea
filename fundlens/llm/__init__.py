"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator; :mod:`fundlens.llm.jobs` applies them to the
``documents`` and ``embeddings`` tables of a folder. Nothing outside this
subpackage imports it.
"""
