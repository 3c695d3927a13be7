"""Batch jobs and reports, with one package per domain.

Functions that take `(spark, data_dir, ...)` are end-to-end queries over a directory of landed
tables. Functions that take DataFrames are the underlying transformations, and can be reused on any
source with the same schema.
"""
