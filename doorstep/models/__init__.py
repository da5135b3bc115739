"""Warehouse table models, defined as plain functions that take DataFrames and return a DataFrame."""
