"""Structured Streaming ingestion jobs.

Every job writes through ``foreachBatch`` into a folder keyed by the batch id,
overwriting that folder on replay, so a restart after a failure repeats a
batch without duplicating it; progress lives in the stream checkpoint.
"""
