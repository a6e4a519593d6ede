"""Data I/O: explicit schemas, CSV and Parquet tables, layers and keyed tables."""
