"""Operators that prepare text corpora for language-model training.

Each module is one operator over DataFrames; ``queries`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a folder.
"""
