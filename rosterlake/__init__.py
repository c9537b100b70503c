"""Stream user records into a keyed, partitioned Parquet table, then maintain and query it."""
