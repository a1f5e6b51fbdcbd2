"""Structured Streaming jobs that incrementally update stored tables as files, rows and ledger entries arrive.

Each job first captures the rows added to its input table since the last run with the same ``output_dir`` (see
``journal``), processes them in bounded micro-batches, and returns the stored result. Batches are idempotent, so
Spark can safely replay one after a restart.
"""
