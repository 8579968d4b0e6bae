"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages; ``jobs``
runs them over a folder of tables.
"""
