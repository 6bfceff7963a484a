"""Structured Streaming jobs that keep report tables current as input rows land.

Each job reads its input folder as an append-only file stream, keeps running
state in Spark's checkpointed state store, and appends every micro-batch's changed rows
to a plain Parquet table with the number of the batch.  Readers take the newest batch's
row per key, so a batch replayed after a restart is neither lost nor counted twice.
Together with the checkpoint that gives exactly-once results.
"""
