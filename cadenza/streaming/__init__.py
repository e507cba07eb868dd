"""Structured Streaming jobs over the landing zone.

Responses are read as a file stream; each micro-batch is applied to the
store with ``foreachBatch`` and the stream's progress is kept in a
checkpoint folder, so a stopped job resumes where it stopped. Every batch
write is idempotent (upserts keyed by the result's key, with the stored
rows as the state where possible), so a micro-batch replayed after a failure
changes nothing twice.
"""
