"""Batch jobs, grouped by domain.

Each job is a function that takes DataFrames or tables and returns its result. Its entry point takes
`(spark, data_dir)` and runs the job on a directory of input tables.
"""
