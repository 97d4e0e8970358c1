"""I/O for CSV deliveries, Parquet tables and the shared work directory."""
