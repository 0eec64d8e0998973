"""Structured Streaming jobs over the invoice feed and the pickup stream.

Every job reads its source as a file stream, keeps progress (and any state)
in a checkpoint folder, and writes through ``foreachBatch`` sinks that are
idempotent per batch id: a replayed batch overwrites exactly what it wrote
before, so a restart after a stop neither loses nor repeats input.
"""
