"""Operators that prepare a text corpus for training a language model.

They take and return DataFrames; ``jobs`` applies each to a directory of tables. Nothing else in the
library depends on this subpackage.
"""
