"""Quality filtering: compute text metrics, remove per-host boilerplate, and reject documents with too little left.

Boilerplate such as menus, banners and licence notices is detected as lines shared by many documents from the same
host. Only line hashes are counted and shuffled. All logic is implemented as DataFrame expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from beatbook.llm.expressions import (
    WORD_PATTERN,
    document_key,
    indices,
    let,
    record,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from beatbook.llm.staging import stage_for_join, materialize
from beatbook.workspace import broadcast_if_small

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

_KEY_BYTES = 96
_LINE_BYTES = 32


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated n-grams. A line is removed if its document frequency within the host exceeds both
    ``max_line_documents`` (a count) and ``max_line_share`` (a fraction). A cleaned document is too short if it has
    fewer than ``min_words`` words, or less than ``min_remaining_share`` of its original word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_remaining_share: float = 0.2


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. The key must determine their sort order."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting packed (hash, start) integers, then compared by text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def unpack_candidate(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        return record(text=concat_ws(" ", get_ngram(start)), start=start)

    starts = indices(size(words) - (WINDOW_WORDS - 1))
    hashed = transform(
        starts,
        lambda start: shiftleft(F.hash(get_ngram(start)).cast("bigint"), 32).bitwiseOR(
            start
        ),
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_candidate), lambda candidate: candidate["text"]
    )
    covered_positions = transform(
        repeated["start"], lambda start: sequence(start, start + (WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of five quality metrics for non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated 5-grams).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda values: size(values) - size(array_distinct(values))
            ),
            "n_repeat_words": _count_repeat_words(words),
        }
        return record(**{name: count.cast("bigint") for name, count in counts.items()})

    return let(extract_words(text), build_metrics)


def _hash_lines(documents: DataFrame, doc_key: Column) -> DataFrame:
    """Return one row per line containing a word. Its hash includes the host and normalises case, spacing and digits."""

    def build_line_record(words: Column) -> Column:
        normalised = regexp_replace(lower(concat_ws(" ", words)), "[1-9]", "0")
        return record(
            n_words=size(words), line_hash=xxhash64("key.host_hash", normalised)
        )

    lines = documents.select(doc_key.alias("key"), "text")
    lines = lines.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    return (
        with_struct_fields(lines, let(extract_words(col("line")), build_line_record))
        .drop("line")
        .filter(col("n_words") > 0)
    )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the line hashes that exceed both frequency thresholds.

    The distinct counts shuffle by text hash first, which avoids skew from frequent lines and large hosts.
    """
    lines = lines.select("key.host_hash", "key.text_hash", "line_hash")
    host_thresholds = lines.groupBy("host_hash").agg(
        (count_distinct("text_hash") * thresholds.max_line_share).alias("allowed")
    )
    large_hosts = broadcast_if_small(
        host_thresholds.filter(col("allowed") > thresholds.max_line_documents)
    )
    counts = lines.groupBy("host_hash", "line_hash").agg(
        count_distinct("text_hash").alias("n_documents")
    )
    counts = counts.filter(col("n_documents") > thresholds.max_line_documents).join(
        large_hosts, "host_hash", "left"
    )
    return counts.filter(col("n_documents") > coalesce("allowed", lit(0))).select(
        "line_hash"
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return concat_ws(
            "\n",
            transform(
                array_except(indices(size(lines)), positions), lambda i: lines[i]
            ),
        )

    return let(split(text, "\n"), join_remaining_lines)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Apply the quality rules to documents (``doc_id``, ``text`` and ``host_col``), returning each row exactly once.

    Adds the metrics from :func:`compute_text_metrics`, ``base_failed``, ``n_removed_lines``, ``n_removed_words``,
    ``clean_text`` (boilerplate removed) and ``kept`` (passes the base rules and is long enough after cleaning).

    Documents with identical text are counted once, so duplicate rows and exact copies are not mistaken for
    boilerplate; deduplication is a separate step. A value equal to a threshold passes. Null or empty text has no
    words, is left unchanged and is rejected. Documents with a null host are grouped together, and ids may be null
    or duplicated. Text is never truncated, and empty input returns an empty DataFrame.
    """
    doc_key = document_key().withField("host_hash", xxhash64(host_col))
    key_col = unused_column_name(documents, "key")
    removal_col = unused_column_name(documents, "removal")

    lines = materialize(_hash_lines(documents, doc_key))
    boilerplate = lines.join(
        broadcast_if_small(_find_frequent_lines(lines, thresholds)),
        "line_hash",
        "left_semi",
    )
    removals = boilerplate.groupBy("key").agg(
        collect_set(struct("position", "n_words"))
    )
    removals = stage_for_join(
        removals.toDF(key_col, removal_col),
        _KEY_BYTES + _LINE_BYTES * size(removal_col),
    )

    with_metrics = with_struct_fields(
        documents, compute_text_metrics(text_or_empty())
    ).withColumn(key_col, doc_key)
    removed_lines = col(removal_col)
    n_words = col("n_words")
    n_removed = coalesce(
        aggregate(removed_lines["n_words"], lit(0), lambda total, n: total + n), lit(0)
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_short = n_words - n_removed < greatest(
        lit(thresholds.min_words), thresholds.min_remaining_share * n_words
    )
    clean_text = when(
        removed_lines.isNotNull(), _remove_lines(col("text"), removed_lines["position"])
    )
    output_cols = {
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(removed_lines), lit(0)).cast("bigint"),
        "n_removed_words": n_removed.cast("bigint"),
        "clean_text": coalesce(clean_text, "text"),
        "kept": ~base_failed & ~too_short,
    }
    return (
        with_metrics.join(removals, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, removal_col)
    )
