"""Text corpus preprocessing for language model training.

``quality``, ``toxicity`` and ``language`` classify documents, ``simhash`` and ``embedding_dedup`` detect
near-duplicates, ``pii`` masks personal data, ``extraction`` and ``chat`` convert pages and conversations to text,
and ``bpe`` and ``packing`` convert text to training sequences.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
