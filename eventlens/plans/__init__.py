"""Predefined queries. Each takes a SparkSession and the shop data directory and returns a DataFrame.

A query that runs a job gives it a new directory under `spark.checkpoint.dir`, processes all
available data and returns the job's output. To keep a job's tables, run the job directly.
"""
