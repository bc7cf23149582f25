"""Data sinks: directories of sorted text files, and Parquet tables with atomic commits."""
