"""Restartable Structured Streaming jobs built from the batch operators.

Each runner reads landed files as a stream, keeps its progress in a
checkpoint folder and writes with idempotent sinks: either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writing into a folder
named by the micro-batch id, which a retried batch simply overwrites.
"""
