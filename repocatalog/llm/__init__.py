"""Operators that prepare a text corpus for training a language model.

The operators take and return DataFrames. `queries` applies each of them to a data directory.
Nothing else in the library depends on this package.
"""
