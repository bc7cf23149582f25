"""Merge steps implemented as DataFrame transformations. They write no output."""
