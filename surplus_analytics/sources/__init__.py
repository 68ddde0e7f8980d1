"""Sources and sinks: Parquet tables, CSV files, catalog tables and table snapshots."""
