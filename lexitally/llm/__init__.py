"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame, and a thin query
that reads its table from a folder and applies the operator with production parameters.
Nothing outside this package imports it.
"""
