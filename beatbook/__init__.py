"""Incident analytics and arrest prediction on Apache Spark."""
