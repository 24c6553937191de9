"""Operators that prepare text corpora for training language models.

``jobs`` applies each operator to the tables in a data directory. Nothing else in the library
imports this package.
"""
