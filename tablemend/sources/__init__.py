"""Sources and sinks: Parquet snapshot folders, the session catalog and JDBC databases."""
