"""Data sources and sinks: Parquet tables, spreadsheet exports and the store."""
