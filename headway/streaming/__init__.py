"""Structured Streaming versions of ingestion and the mart refresh.

Both run the batch functions inside ``foreachBatch``: progress is kept in the
query's checkpoint and every write is idempotent (dynamic partition
overwrite keyed by snapshot or by local date), so a micro-batch replayed
after a failure or a restart changes nothing.
"""
