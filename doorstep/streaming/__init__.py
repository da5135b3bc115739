"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Supplier data can be arbitrarily late, so no job uses a watermark, which would drop late rows.
State is kept in date-partitioned tables instead of an unbounded state store.
"""
