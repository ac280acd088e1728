"""Batch jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

Jobs that write output accept `output_dir` and store named tables there, defaulting to a new directory
under `spark.checkpoint.dir`. Each `*_sql` module holds DuckDB SQL reference implementations of the jobs
in the matching module, which the tests use to verify the Spark results.
"""
