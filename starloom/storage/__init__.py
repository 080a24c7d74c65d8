"""Storage layer: temporary directories, Parquet sinks and incrementally updated tables."""
