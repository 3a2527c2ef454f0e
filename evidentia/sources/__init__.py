"""Table schemas, readers, cleaning rules and writers."""
