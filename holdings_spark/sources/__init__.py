"""I/O for input tables, CSV extracts, job outputs and intermediate results."""
