"""Classifier evaluation based on prediction scores.

``runs`` has one row per trained model (``run_id``, ``sweep_id``, ``model_name``, ``train_order``,
``train_seconds``); a sweep is a group of runs evaluated on the same test set, one per model type.
``scores`` has one row per scored test incident (``run_id``, ``label``, ``score``, ``prediction``). Scores
are always aggregated to one row per run before being joined to ``runs``.
"""
