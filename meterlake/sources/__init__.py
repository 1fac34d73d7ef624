"""Landing zone schemas and readers for tables, CSV lines, JSON lines and plain files."""
