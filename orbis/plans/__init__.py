"""Whole jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults its report is usually run with, reads the tables it needs by name
and returns a DataFrame.
"""
