"""Structured Streaming jobs.

Each takes a streaming DataFrame and an ``output`` folder for its tables and checkpoint, and returns the started query.
By default a run processes all available data and stops; a restart resumes from the checkpoint.

Pages arrive newest first, and backfills and corrections arrive months later, so no job drops late rows by event time.
Each job keeps its state in Spark's state store, and its docstring describes how that state grows. The number of state
partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run.
"""
