"""Structured Streaming jobs over landing folders of ledger lines, archives and API logs.

Every job keeps its progress in a checkpoint folder and writes to a sink
that is exactly-once on restart: the Parquet file sink for appends, and
batch-numbered folders written by ``foreachBatch`` for running aggregates.
"""
