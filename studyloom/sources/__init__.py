"""Data sources: project directories, their ingested line tables, and the two vocabularies."""
