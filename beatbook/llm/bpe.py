"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a token lookup table.

Spark splits the text into words, and each distinct word is encoded once. The most frequent words, up to the
broadcast size limit, are resolved with broadcast joins, which covers all the hot keys. Only occurrences of the
remaining words go through a shuffle join, and their token ids then replace placeholders in position order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from beatbook.llm.expressions import unused_column_name, text_or_empty
from beatbook.llm.staging import materialize
from beatbook.llm.tasks import slice_batches
from beatbook.llm.vocabulary import Vocabulary, pack_token_ids
from beatbook.session import create_small_dataframe
from beatbook.workspace import MAX_BROADCAST_BYTES

_LEVELS_PER_DOUBLING = 8
_BROADCAST_ROW_BYTES = 64
# Chaining many more joins makes the generated method too large for the JVM to compile.
_GROUP_SIZE = 12
_GROUPS_PER_BLOCK = 64
_ROWS_PER_FOLD = 2**16


def _split_words(text: Column) -> Column:
    """Split text on spaces and line feeds, using a literal split that is three times as fast as a regex.

    Words may therefore be empty or contain other whitespace. The tokenizer drops it, so token ids are unaffected.
    """
    return split(replace(text, lit("\n"), lit(" ")), " ")


def build_word_table(
    words: DataFrame, vocabulary: Vocabulary, id_type: str
) -> DataFrame:
    """Return each distinct ``word`` with its packed token ``ids`` and its log-scaled frequency ``level``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = vocabulary.word_encoder()
        for batch in batches:
            ids = encode_words(batch["word"].to_numpy(zero_copy_only=False))
            yield batch.append_column(
                "ids",
                pack_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy(), id_type),
            )

    level = (log2(count("*")) * _LEVELS_PER_DOUBLING).cast("int").alias("level")
    word_levels = words.filter(col("word").isNotNull()).groupBy("word").agg(level)
    return word_levels.mapInArrow(encode_batches, "word string, level int, ids binary")


def _find_broadcast_cutoff_level(table: DataFrame, max_bytes: int) -> int:
    """Return the lowest frequency level such that all words above it fit in ``max_bytes``."""
    size = F.sum(octet_length("word") + octet_length("ids") + _BROADCAST_ROW_BYTES)
    levels = (
        table.groupBy("level")
        .agg(size)
        .orderBy(desc("level"))
        .take(64 * _LEVELS_PER_DOUBLING)
    )
    for level, level_bytes in levels:
        max_bytes -= level_bytes
        if max_bytes < 0:
            return level
    return -1


def _merge_consecutive_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def concat_parts(rows: pa.Table) -> pa.RecordBatch:
        positions = rows["position"].to_numpy()
        starts = np.flatnonzero(positions == 0)
        if not np.array_equal(
            starts, np.flatnonzero(np.diff(positions, prepend=-2) != 1)
        ):
            raise RuntimeError(
                "The parts of a document didn't arrive in the order of their positions."
            )
        parts = rows["part"].combine_chunks()
        parts_by_doc = pa.ListArray.from_arrays(
            pa.array(np.r_[starts, len(positions)], pa.int32()), parts
        )
        heads = rows["head"].take(starts).combine_chunks()
        return pa.record_batch(
            {
                "head": heads,
                "whole": pc.binary_join(parts_by_doc, pa.scalar("", parts.type)),
            }
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        if (
            n_buffered >= _ROWS_PER_FOLD
            and (start := batch["position"].index(0).as_py()) >= 0
        ):
            yield concat_parts(pa.Table.from_batches([*buffer, batch.slice(0, start)]))
            buffer = []
            n_buffered = 0
            batch = batch.slice(start)
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield concat_parts(pa.Table.from_batches(buffer))


def _explode_chunk_indices(size: int) -> Column:
    """Emit a zero-based index row per chunk of ``size`` items. Null or empty ``items`` still produce one row."""
    return explode(
        sequence(lit(0), (greatest(F.size("items") - 1, lit(0)) / size).cast("int"))
    )


def _map_items_via_broadcast(
    rows: DataFrame, table: DataFrame, default: str | bytes
) -> DataFrame:
    """Look up ``items`` in a broadcast ``table`` of (item, part) and concatenate the parts in order as ``whole``.

    Broadcast joins keep a document's items contiguous and ordered, which avoids an item-level shuffle. Items are
    processed in small groups, with one join per slot in a group, because merging rows costs far more per row than
    joining. A group is only an index into a block of items. Generated code doesn't copy that block, and the block
    size bounds the copying when code generation is disabled. The ``head`` struct is passed through unchanged.
    """
    block_size = _GROUPS_PER_BLOCK * _GROUP_SIZE
    rows = rows.select(
        "head", "items", _explode_chunk_indices(block_size).alias("block")
    )
    rows = rows.withColumn(
        "items", F.slice("items", col("block") * block_size + 1, block_size)
    )
    rows = rows.withColumn("group", _explode_chunk_indices(_GROUP_SIZE))
    parts = []
    for slot in range(_GROUP_SIZE):
        item = get("items", col("group") * _GROUP_SIZE + slot)
        names = (f"item_{slot}", f"part_{slot}")
        rows = rows.join(broadcast(table.toDF(*names)), item == col(names[0]), "left")
        parts.append(
            when(item.isNull(), lit(default[:0])).otherwise(
                coalesce(names[1], lit(default))
            )
        )

    position = col("block") * _GROUPS_PER_BLOCK + col("group")
    first_row_head = when(position == 0, col("head"))
    rows = rows.select(first_row_head, position, concat(*parts)).toDF(
        "head", "position", "part"
    )
    return rows.mapInArrow(
        _merge_consecutive_rows,
        rows.select("head", col("part").alias("whole")).schema.toNullable(),
    )


def _fill_missing_token_ids(
    id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "draft"):
        partial_docs = batch["draft"].to_pylist()
        rare_ids = batch["fillings"].flatten()
        partial_ids = np.frombuffer(b"".join(partial_docs), id_type)
        is_missing = partial_ids == np.iinfo(id_type).max
        lengths = np.ones(len(partial_ids), np.int32)
        lengths[is_missing] = (
            pc.binary_length(rare_ids).to_numpy() // partial_ids.itemsize
        )
        ids = np.repeat(partial_ids, lengths).astype(np.int32)
        ids[np.repeat(is_missing, lengths)] = np.frombuffer(
            b"".join(rare_ids.to_numpy(zero_copy_only=False)), id_type
        )

        partial_offsets = (
            np.cumsum([0, *map(len, partial_docs)]) // partial_ids.itemsize
        )
        offsets = np.r_[0, np.cumsum(lengths)][partial_offsets]
        id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": id_lists,
                "id_bytes": pack_token_ids(ids, offsets),
            }
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and ``id_bytes`` (ids packed as 32-bit integers).

    Token ids match the tokenizers library without added special tokens, for texts of any length. Null or empty
    text produces no tokens. ``doc_id`` may be null or non-unique, and duplicate rows are preserved. Other columns
    are ignored, and empty input produces empty output. ``max_broadcast_bytes`` affects the plan but not the result.
    """
    id_type = "<u2" if vocabulary.tokenizer().get_vocab_size() < 2**16 else "<u4"
    # The document key is shuffled with every word, so include a text hash only if doc_id is not unique.
    has_unique_ids = (
        documents.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    variant = lit(0) if has_unique_ids else xxhash64("text")
    key = struct("doc_id", "variant")

    split_df = documents.select(
        "doc_id", variant.alias("variant"), _split_words(text_or_empty()).alias("items")
    )
    words = split_df.select(
        "doc_id", "variant", posexplode_outer("items").alias("position", "word")
    )
    word_table = materialize(build_word_table(words, vocabulary, id_type))
    is_rare = col("level") <= _find_broadcast_cutoff_level(
        word_table, max_broadcast_bytes
    )
    frequent_df = word_table.filter(~is_rare).drop("level")

    rare_df = words.join(broadcast(frequent_df), "word", "left_anti").join(
        word_table.filter(is_rare), "word"
    )
    if has_unique_ids:
        # The join spreads a document across partitions. Without duplicates, partial aggregation only adds bytes.
        rare_df = rare_df.repartition("doc_id")
    rare_ids = sort_array(collect_set(struct("position", "ids")))["ids"].alias(
        "fillings"
    )
    rare_df = materialize(rare_df.groupBy("doc_id", "variant").agg(rare_ids)).select(
        key.alias("head"), "fillings"
    )

    placeholder = np.array(np.iinfo(id_type).max, id_type).tobytes()
    docs_df = _map_items_via_broadcast(
        split_df.select(key.alias("head"), "items"), frequent_df, placeholder
    )
    docs_df = docs_df.join(rare_df, "head", "left").select(
        "head.doc_id", col("whole").alias("draft"), "fillings"
    )
    schema = f"{docs_df.select('doc_id').schema.toNullable().toDDL()}, ids array<int>, id_bytes binary"
    return docs_df.mapInArrow(partial(_fill_missing_token_ids, id_type), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with decoded ``text``, joining tokens with spaces as the tokenizers library does.

    Special tokens are kept. Null and unknown ids are skipped, and null or empty ``ids`` produce empty text. Each row
    is returned once with its other columns. The token lookup table has one row per vocabulary entry and is broadcast.
    """
    vocab_rows = [
        (token_id, f" {token}")
        for token, token_id in vocabulary.tokenizer().get_vocab().items()
    ]
    vocab_df = materialize(
        create_small_dataframe(encoded.sparkSession, vocab_rows, "id int, piece string")
    )
    dummy_col = unused_column_name(encoded, "filler")
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in encoded.drop("ids", "text").columns
    ]
    tokens = encoded.select(
        struct(*passthrough_cols or [lit(0).alias(dummy_col)]), "ids"
    ).toDF("head", "items")
    texts = _map_items_via_broadcast(tokens, vocab_df, "")
    return texts.select("head.*", substr("whole", lit(2)).alias("text")).drop(dummy_col)
