"""Operators that turn raw text tables into training data.

Each module holds one operator with a general interface and one job function of
``(spark, tables)`` that applies it to a whole stored table. Nothing else in the
library imports this subpackage.
"""
