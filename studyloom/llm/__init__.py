"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames, reads only its declared columns and returns a new DataFrame, so
extra input columns never cause name collisions. Rows are keyed by id: null ids are dropped and
repeated ids are deduplicated (see `documents.deduplicate_by_key`). Empty input produces an empty
result. Intermediate tables are written to the directory set by `spark.checkpoint.dir`.
"""
