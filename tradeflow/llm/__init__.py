"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface over DataFrames;
``jobs`` binds them to the tables of a folder. Nothing else in the library
imports this package.
"""
