"""Collections as Parquet datasets, JSON Lines loads, and export and
restore archives."""
