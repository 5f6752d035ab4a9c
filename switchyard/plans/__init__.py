"""Batch jobs, organized by domain.

A job is a function ``(spark, source, ...)`` that reads a dataset and returns a DataFrame. Jobs that
modify or derive tables also publish them to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a job contains the equivalent DuckDB query.
"""
