"""Helpers for applying Python functions to Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_texts(
    func: Callable[[str], Any], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to every text in a column, treating null as empty. Each task decodes one text at a time."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or "") for text in texts], arrow_type)

    return apply(column)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``column``, or one row. The column must have no nulls."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
