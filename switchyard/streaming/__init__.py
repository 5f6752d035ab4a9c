"""Streaming jobs that update tables incrementally as files arrive.

Each job reads new Parquet files from ``feed`` (by default, the corresponding table in ``source``) and
publishes one dataset version to ``output`` per micro-batch. Restarting with the same ``output``
resumes from the checkpoint without losing or duplicating rows. A job returns its result once all
available files are processed; with ``every`` (such as ``"1 minute"``) it keeps polling instead.

Stored tables are up to date after every batch. Large tables are partitioned by day or into hash
``buckets``, whose count is fixed by the first run, and a batch rewrites only the affected partitions.

Late data is always accepted, so there are no watermarks and state is retained indefinitely.
"""
