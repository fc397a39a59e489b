"""Aggregate retention and activity reports, intended for analysis rather than model input."""
