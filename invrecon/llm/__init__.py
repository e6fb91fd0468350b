"""Operators for preparing large text collections as language-model training data.

Each module holds one operator on DataFrames and, beside it, the query that
applies the operator to a folder of tables.
"""
