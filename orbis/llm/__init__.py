"""Operators for preparing language-model training data.

Each module holds one operator as functions on DataFrames and, below them,
the job that applies it to the stored tables. Nothing else in ``orbis``
imports this package.
"""
