"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents; ``jobs`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
