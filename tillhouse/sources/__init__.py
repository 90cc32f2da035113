"""Readers and writers for CSV extracts, directories of Parquet tables, and the warehouse."""
