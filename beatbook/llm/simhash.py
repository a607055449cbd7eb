"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints within
the Hamming radius are equal under at least one mask, so comparing within buckets finds every matching pair.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    xxhash64,
)

from beatbook.llm.expressions import document_key, unused_column_name
from beatbook.llm.linking import DisjointSets, compare_in_tiles, with_components
from beatbook.llm.staging import stage_for_join, materialize
from beatbook.llm.tasks import map_texts

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 16_384

_DECISION_BYTES = 96
_EDGE_SCHEMA = "key bigint, first_id bigint, root_key bigint, root_id bigint"


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed 64-bit integer, setting each bit that is set in over half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text with no
    words returns 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def build_covering_masks(max_distance: int) -> np.ndarray:
    """Build ``2 ** (max_distance + 1) - 1`` masks such that any ``max_distance`` bits are all cleared in at least one.

    Each bit position is assigned a non-zero vector over GF(2), and mask v keeps the positions whose vector isn't
    orthogonal to v. The space has one more dimension than the differing positions can span, so some v is
    orthogonal to all of them.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative.")
    vectors = np.arange(1, 2 ** (max_distance + 1))
    position_vectors = np.resize(np.random.default_rng(0).permutation(vectors), 64)
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel()


def _find_bucket_edges(
    masks: np.ndarray, max_distance: int, entries: pa.Table, *_tiles: np.ndarray
) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs within each bucket.

    Entries are sorted by bucket and compared at offsets 1, 2, and so on. Duplicate edges are harmless, so both
    tiles are searched together.
    """
    keys = entries["key"].to_numpy()
    table_ids = entries["table"].to_numpy()
    _, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    masked_keys = keys & masks[table_ids]
    order = np.lexsort((masked_keys, table_ids))
    bucket_ids = np.r_[
        0,
        np.cumsum(
            (np.diff(masked_keys[order]) != 0) | (np.diff(table_ids[order]) != 0)
        ),
        -1,
    ]
    sorted_keys = keys[order].view(np.uint64)
    row_indices = first_indices[inverse_indices[order]]

    union_find = DisjointSets(len(keys))
    positions = np.arange(len(keys))
    offset = 1
    while len(
        positions := positions[bucket_ids[positions] == bucket_ids[positions + offset]]
    ):
        matches = positions[
            np.bitwise_count(sorted_keys[positions] ^ sorted_keys[positions + offset])
            <= max_distance
        ]
        union_find.unite(row_indices[matches], row_indices[matches + offset])
        offset += 1
    return union_find.links_to_roots(entries, union_find.followers())


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` and ``is_root`` to rows with a ``doc_id`` and a fingerprint in ``key``.

    Fingerprints are deduplicated before building the hash tables. Buckets are hash-partitioned into cells of about
    half a tile, so a task sorts thousands of buckets at once and only cells with a skewed bucket are split into tiles.
    """
    distinct_keys = materialize(
        df.groupBy("key").agg(F.min("doc_id").cast("bigint").alias("first_id"))
    )
    masks = build_covering_masks(max_distance)
    n_cells = max(1, math.ceil(2 * len(masks) * distinct_keys.count() / tile_rows))

    all_masks = array(*[lit(mask).cast("bigint") for mask in masks.tolist()])
    entries = distinct_keys.select("*", posexplode(all_masks).alias("table", "mask"))
    bucket = xxhash64("table", col("key").bitwiseAND(col("mask")))
    entries = entries.withColumn("cell", pmod(bucket, lit(n_cells))).drop("mask")
    edges = compare_in_tiles(
        entries,
        ["cell"],
        tile_rows,
        partial(_find_bucket_edges, masks, max_distance),
        _EDGE_SCHEMA,
    )
    return df.join(with_components(distinct_keys, edges), "key")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = documents.select(
        "doc_id", document_key().alias("document"), fingerprint_col.alias("key")
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Null and empty texts have fingerprint zero and are matched like any other. Texts are
    never truncated, and a tied bit resolves to 0. Duplicate rows are all returned, and sharing an id doesn't
    connect rows. A row with a null id gets its component's id, or null if the component has none. Other columns
    are ignored, and empty input produces empty output.
    """
    fingerprint_hex = lpad(lower(F.hex("key")), 16, "0").alias("fingerprint")
    return _cluster_documents(documents, shingle_words, max_distance).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Among rows with the same id
    and text, the choice is arbitrary.
    """
    join_key = unused_column_name(documents, "document")
    row_number_col = unused_column_name(documents, "copy")
    is_first = (col("is_root") & col("doc_id").eqNullSafe(col("component_id"))).alias(
        "is_first"
    )
    # Grouping by fingerprint would stop adaptive query execution from splitting a skewed key in the upstream join.
    distinct_docs = _cluster_documents(documents, shingle_words, max_distance).groupBy(
        "document", is_first
    )
    distinct_docs = materialize(
        distinct_docs.agg(F.min("key").alias("key"), count("*").alias("count"))
    )
    canonical_docs = (
        distinct_docs.filter("is_first")
        .groupBy("key")
        .agg(F.min("document").alias("document"))
    )
    decisions = distinct_docs.join(
        canonical_docs.select("document", lit(True).alias("stays")), "document", "left"
    )
    # Most documents occur once and are kept. Only the rest need to be joined back to the texts.
    duplicates = decisions.filter(col("stays").isNull() | (col("count") > 1))
    duplicates = stage_for_join(
        duplicates.select(col("document").alias(join_key), "stays"),
        lit(_DECISION_BYTES),
    )

    keyed_docs = documents.withColumn(join_key, document_key())
    deduplicated = keyed_docs.join(duplicates, join_key, "left_anti")
    if not distinct_docs.filter(col("count") > 1).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(join_key).orderBy("doc_id"))
        copies = keyed_docs.join(
            duplicates.filter("stays"), join_key, "left_semi"
        ).withColumn(row_number_col, row_number)
        deduplicated = deduplicated.union(
            copies.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.drop(join_key)
