"""Sources and sinks: Parquet tables, the paged feed, and raw CSV files."""
