"""Structured Streaming jobs over sale-line uploads arriving as Parquet files."""
