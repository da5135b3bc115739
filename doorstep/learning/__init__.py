"""Household models trained with Spark MLlib: propensity, lookalikes, lifestyle clusters and income."""
