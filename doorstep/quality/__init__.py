"""Data quality checks on supplier feeds and on built tables."""
