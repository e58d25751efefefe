"""Reading and writing: topic scans and decoders, Parquet tables, publishers."""
