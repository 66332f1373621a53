"""Operators that prepare large text collections for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to the stored tables. Nothing else in the library
depends on this subpackage.
"""
