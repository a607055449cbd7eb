"""Column expression helpers for processing text in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 512


def text_or_empty(name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is passed through ``explode`` to stop the optimizer from re-evaluating it for each downstream filter.
    """
    name = unused_column_name(df, "record")
    df = df.withColumn(name, explode(array(struct_col)))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, which is empty if ``count`` isn't positive."""
    return F.slice(sequence(lit(0), count), 1, greatest(count, lit(0)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the stride (Hillis-Steele scan). Appending to an array in a fold would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def run_scan(initial: Column) -> Column:
        steps = indices(ceil(log2(greatest(size(initial), lit(1)))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            initial,
            scan_step,
        )

    return let(values, run_scan)


def split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks for :func:`substring_from_chunks`. The last chunk may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)``. Unlike ``substring``, this doesn't scan the preceding text."""
    first_chunk = (start / _CHUNK_CHARS).cast("int")
    last_chunk = (end / _CHUNK_CHARS).cast("int")
    joined_chunks = concat_ws(
        "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
    )
    return substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)
