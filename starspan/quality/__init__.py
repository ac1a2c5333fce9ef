"""Data-quality queries over the raw extracts. None of them modifies the extracts."""
