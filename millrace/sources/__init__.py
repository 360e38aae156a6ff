"""Data sources: datasets with declared schemas, and partitioned message logs."""
