"""Output sinks: Parquet tables, relational tables, file exports and logs."""
