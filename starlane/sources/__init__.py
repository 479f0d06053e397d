"""Sources and sinks: declared feed schemas, CSV feeds and Parquet tables."""
