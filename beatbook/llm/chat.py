r"""Format conversations as training text with a loss mask, and parse them back, using only DataFrame expressions.

A message consists of ``<|role|>\n``, its text and ``</s>\n``. Consecutive turns with the same role are merged into
one message, separated by a ``<|/|>`` line. Control strings in the text are escaped with a backslash after their
first character, so ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. This prevents content from being
parsed as a template marker and leaves all other text unchanged.
"""

import operator
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from beatbook.llm.expressions import (
    split_into_chunks,
    substring_from_chunks,
    let,
    record,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from beatbook.llm.staging import materialize
from beatbook.workspace import broadcast_if_small

MESSAGE_END = "</s>\n"
TURN_BREAK = "\n<|/|>\n"
TRAINED_ROLE = "assistant"
PART_TURNS = 2_048

_COPIES_PER_RUN = 4_096
# Maps each control string's first character to a regex for the rest. Covers this chat template and related ones.
_CONTROL_STRINGS = {"<": r"\||/?s>", "[": r"/?INST\]"}


def _control_string_pattern(consumed: str) -> str:
    return "|".join(
        rf"(?<={re.escape(first)}){consumed}(?=\\*+(?:{rest}))"
        for first, rest in _CONTROL_STRINGS.items()
    )


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after their first character."""
    return regexp_replace(text, _control_string_pattern(""), r"\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, _control_string_pattern(r"\\"), "")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding a role and the texts of its consecutive turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = get(messages, size(messages) - 1)
        merged = record(
            role=last["role"], texts=array_append(last["texts"], turn["text"])
        )
        return when(
            last["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged),
        ).otherwise(
            array_append(messages, record(role=turn["role"], texts=array(turn["text"])))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_segments(message: Column) -> Column:
    """Build one segment per turn of a message: prefix marker, escaped text, suffix marker and loss mask flag."""
    header = concat(lit("<|"), url_encode(message["role"]), lit("|>\n"))

    def build_segment(text: Column, i: Column) -> Column:
        return record(
            before=when(i == 0, header).otherwise(TURN_BREAK),
            body=escape(text),
            after=when(i == size(message["texts"]) - 1, MESSAGE_END).otherwise(""),
            trained=message["role"] == TRAINED_ROLE,
        )

    return transform(message["texts"], build_segment)


def _render_segments(segments: Column) -> Column:
    def get_span(segment: Column, segment_end: Column) -> Column:
        end = segment_end - length(segment["after"])
        return when(
            segment["trained"], record(start=end - length(segment["body"]), end=end)
        )

    def render(texts: Column) -> Column:
        ends = prefix_scan(transform(texts, lambda text: length(text)), operator.add)
        return record(
            text=concat_ws("", texts),
            loss_spans=array_compact(zip_with(segments, ends, get_span)),
        )

    return let(
        transform(
            segments, lambda seg: concat(seg["before"], seg["body"], seg["after"])
        ),
        render,
    )


def _with_turn_ranks(turns: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per conversation, using a sort that spreads even ties and duplicates across tasks."""
    count, first = col("count"), col("first_copy")
    runs = turns.groupBy(*turns.columns).count()
    runs = runs.withColumn(
        "first_copy", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_RUN)))
    )
    rows = runs.orderBy("conv_id", asc_nulls_last("turn"), "role", "text", first)
    rows = rows.withColumn(
        "copy", explode(sequence(first, least(first + _COPIES_PER_RUN, count) - 1))
    )
    position_cols = spark_partition_id().alias(
        "task"
    ), monotonically_increasing_id().alias("row")
    rows = materialize(rows.select(*turns.columns, *position_cols))

    partition_stats = rows.groupBy("conv_id", "task").agg(
        F.min("row").alias("first_row"), F.count("*").alias("count")
    )
    offset = (
        F.sum(count).over(Window.partitionBy("conv_id").orderBy("task"))
        - count
        - col("first_row")
    )
    offsets = broadcast_if_small(
        partition_stats.select("conv_id", "task", offset).toDF(
            "of_conv", "of_task", "shift"
        )
    )
    rows = rows.join(
        offsets,
        col("conv_id").eqNullSafe(col("of_conv")) & (col("task") == col("of_task")),
    )
    return rows.select(*turns.columns, (col("row") + col("shift")).alias("rank"))


def _split_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts of at most ``part_turns`` turns. Only longer ones need a distributed sort."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = broadcast_if_small(turn_counts.filter(col("count") > part_turns))
    unsplit_cols = {"part": lit(0).cast("bigint"), "is_whole": lit(True)}
    if long_convs.isEmpty():
        return turns.withColumns(unsplit_cols)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    split_cols = {"part": expr(f"rank div {part_turns}"), "is_whole": lit(False)}
    split_df = (
        _with_turn_ranks(turns.join(long_convs, is_long, "left_semi"))
        .withColumns(split_cols)
        .drop("rank")
    )
    return (
        turns.join(long_convs, is_long, "left_anti")
        .withColumns(unsplit_cols)
        .unionByName(split_df)
    )


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Format rows (``conv_id``, ``turn``, ``role``, ``text``) into ``text`` and ``loss_spans`` per conversation.

    Spans (``start``, ``end``; code point offsets, end exclusive) cover the assistant's text and exclude markers. Each
    conversation produces one row with ``part`` 0 and ``is_whole`` set. Conversations with more than ``part_turns``
    turns are instead split into parts of that many turns, regardless of turn numbering, so that no single task has to
    collect them. Concatenating the parts in order gives a valid conversation with the same turns.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", "role", "text"))
    )
    parts = (
        _split_long_conversations(turns, part_turns)
        .groupBy("conv_id", "part", "is_whole")
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten(transform(_merge_adjacent_turns(col("turns")), _build_segments))
    return with_struct_fields(parts, let(segments, _render_segments)).drop("turns")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into an array of (``role``, ``text``) turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(btrim(header_and_body[0], lit("<|>")))
        bodies = split(header_and_body[1], re.escape(TURN_BREAK))
        return transform(bodies, lambda body: record(role=role, text=unescape(body)))

    messages = array_remove(split(text, re.escape(MESSAGE_END)), "")
    return flatten(
        transform(messages, lambda message: let(split(message, "\n", 2), parse_message))
    )


def masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without separators."""

    def extract_spans(chunks: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substring_from_chunks(chunks, span["start"], span["end"])
            ),
        )

    return concat_ws("", let(split_into_chunks(text), extract_spans))
