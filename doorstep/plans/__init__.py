"""Warehouse table definitions and the monthly, nightly and weekly runs that maintain them."""
