"""Operators for preparing language-model training text.

Each module holds one operator over general DataFrames and, below it, the query
that applies it to the ``documents`` or ``pages`` table of a folder.
"""
