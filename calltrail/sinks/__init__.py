"""Writers: Parquet tables, JSON Lines and JSON arrays, CSV, collections."""
