"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames and, beside it, the query that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
