"""Feed schemas and storage I/O for files, catalog tables and results."""
