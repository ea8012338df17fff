"""Structured Streaming versions of the incremental jobs.

Every job reads arriving parquet files with a declared schema.  The readings
ingest uses Structured Streaming's deduplication state and parquet sinks; the
other jobs handle each micro-batch in ``foreachBatch``.  Batch outputs are written to a partition
named by the batch id with dynamic partition overwrite, so a batch replayed
after a restart replaces its own earlier output instead of adding to it; the
streaming checkpoint records which files were consumed.  Results are read back
from those tables.
"""
