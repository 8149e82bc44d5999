"""Queries and jobs that apply operators to the tables in a data directory.

Each takes a SparkSession and the directory, and returns a DataFrame. Jobs also write tables to
``output``, which defaults to a new location in the cluster's shared directory.
"""
