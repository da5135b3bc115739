"""Supplier feed ingestion: declared schemas, the consumer file codebook, readers and landing."""
