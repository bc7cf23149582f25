"""Incrementally update merged tables from streaming input.

Late data is always accepted, so there are no watermarks and no state store, which would grow
without bound. The stored table holds the state. Batch writes are idempotent and an interrupted
batch is replayed from the checkpoint, so a restart neither loses nor duplicates rows.
"""
