"""Incremental maintenance of the incident table and its aggregates from the change feed."""
