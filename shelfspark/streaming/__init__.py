"""Structured Streaming versions of the incremental jobs.

Each job reads a table as a file stream, keeps its running state in Spark's
state store (inside the checkpoint) and writes each micro-batch's changed
rows through ``foreachBatch`` into a keyed upsert table
(:mod:`shelfspark.streaming.upsert`). A restart from the same checkpoint
replays at most the last unfinished batch, whose partition is overwritten, so
nothing is counted twice.
"""
