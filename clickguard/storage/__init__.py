"""Output storage: atomically committed Parquet folders and the block list."""
