"""I/O utilities for files, catalog tables, versioned tables and file layout."""
