"""Structured Streaming variants of the ingest, rollup, upsert and monitor jobs.

Each runs as ``foreachBatch`` micro-batches with a checkpoint location, so a
restart resumes where it stopped.  Every batch writes its output under its own
batch id and skips a batch already committed, which makes replays after a
failure idempotent (exactly-once results on top of at-least-once delivery).
"""
