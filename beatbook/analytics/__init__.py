"""Descriptive analytics on the incident table: counts and arrest rates by type, location and time.

Unless documented otherwise, rows are not deduplicated and strings are compared exactly.
Ranking ties are broken by string value in ascending code point order.
"""
