"""Table readers and writers for Parquet directories, the warehouse and CSV logs."""
