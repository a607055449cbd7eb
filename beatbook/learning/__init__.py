"""Arrest prediction from four features: incident type, hour, domestic flag and district.

The features have low cardinality, so any number of incidents aggregates to at most a few hundred thousand
*cells*: distinct combinations of features and label, each with its row count as ``weight``. The cells are
computed in a single scan. Encoding, every training iteration and evaluation then run on these weighted
rows, so every incident still contributes.
"""
