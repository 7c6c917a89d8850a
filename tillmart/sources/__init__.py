"""I/O for feed files, Parquet tables, the catalog and scratch space."""
