"""Column expressions for classifying study files and parsing their cells and numbers."""
