"""Operators that prepare text, vectors and conversations as model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
