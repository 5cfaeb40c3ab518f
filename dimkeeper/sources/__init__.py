"""I/O for delimited files, catalog tables and the shared scratch directory."""
