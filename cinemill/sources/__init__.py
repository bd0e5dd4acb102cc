"""Sources and sinks: Parquet tables, CSV files and drops, and plain text."""
