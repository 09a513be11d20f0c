"""Table storage backends: Parquet folders, databases and the warehouse."""
