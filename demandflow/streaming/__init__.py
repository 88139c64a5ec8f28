"""Structured Streaming jobs that keep tables current as feed files land.

Each stream reads its feed with a declared schema, records progress in a
checkpoint folder and applies every micro-batch with an idempotent keyed
upsert, so a stop and restart at any point neither loses nor double-counts
rows: a batch replayed after a failure rewrites the same rows.
"""
