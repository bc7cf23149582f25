"""Merge cancer-genomics projects into consolidated studies on Spark."""

from studyloom.session import build_session
from studyloom.sinks.stored_table import StoredTable
from studyloom.sources.tables import Tables

__all__ = [
    "StoredTable",
    "Tables",
    "build_session",
]
