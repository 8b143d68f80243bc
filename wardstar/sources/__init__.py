"""I/O for Parquet tables, CSV uploads and relational databases."""
