"""Mergeable sketches for approximating metrics that are too expensive to compute exactly on every query."""
