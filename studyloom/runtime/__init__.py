"""Utilities for reliable cluster execution: lineage truncation, skew-aware joins and scans."""
