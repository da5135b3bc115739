"""Safe publishing of Parquet tables, catalog registration, and shared scratch space."""
