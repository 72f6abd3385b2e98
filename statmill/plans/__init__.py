"""Batch jobs.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
tables accept a ``target`` directory, which defaults to a new directory in the session's shared
scratch space.
"""
