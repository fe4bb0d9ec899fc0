"""Structured Streaming jobs over rating messages.

Each job decodes the message stream with the same column expressions as the
batch jobs and keeps its result in a keyed table through ``foreachBatch``
upserts, which are idempotent: a micro-batch replayed after a failure
(written but not yet committed to the checkpoint) rewrites the same rows.
Stateful steps (deduplication, windows) are bounded by watermarks.
"""
