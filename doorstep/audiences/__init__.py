"""Household audience selection, profiling and export."""
