"""Pack tokenized documents into as few training sequences as possible.

Chunks longer than a third of the capacity are paired by greedy matching, and the rest are placed using best-fit
decreasing. Chunks of equal length are interchangeable, so planning operates on the length histogram and on ranges
of identical sequences. The plan's size depends only on the capacity, and the result is the same as packing the
whole corpus on a single node. Executors then rank the chunks of each length and look up their slots.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from beatbook.llm.expressions import text_or_empty
from beatbook.llm.staging import materialize
from beatbook.llm.tasks import slice_batches
from beatbook.llm.vocabulary import Vocabulary, pack_token_ids
from beatbook.session import create_small_dataframe
from beatbook.workspace import broadcast_if_small

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
SHARD_TOKENS = 2**22

_TEXT_BYTES_PER_DICTIONARY = 2**25


class SlotRange(NamedTuple):
    """Slots for chunks of a given ``length`` with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` contiguous chunks starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Packer:
    """Bin packer that tracks identically filled sequences as id ranges, indexed by remaining capacity (gap)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.waiting = Counter(histogram)
        self.by_gap: dict[int, list[range]] = defaultdict(list)
        self.slots: list[SlotRange] = []
        self.n_sequences = 0

    def match_large(self, length: int) -> None:
        """Place each chunk of this length in a new sequence, paired with the longest large chunk that fits, if any."""
        for partner_length in range(
            min(length, self.capacity - length), self.capacity // 3, -1
        ):
            n_available = (
                self.waiting[partner_length] // 2
                if partner_length == length
                else self.waiting[partner_length]
            )
            if sequences := self._open(min(self.waiting[length], n_available)):
                gap = self._place(length, sequences, self.capacity, 1)
                self._shelve(sequences, self._place(partner_length, sequences, gap, 1))
        if sequences := self._open(self.waiting[length]):
            self._shelve(sequences, self._place(length, sequences, self.capacity, 1))

    def best_fit(self, length: int) -> None:
        """Place chunks in the smallest gaps that fit. A chosen sequence remains the best fit while it has room."""
        while n_pending := self.waiting[length]:
            gap = min(
                (gap for gap in self.by_gap if gap >= length), default=self.capacity
            )
            per_sequence = min(gap // length, n_pending)
            sequences = self._take(gap, n_pending // per_sequence)
            self._shelve(sequences, self._place(length, sequences, gap, per_sequence))

    def _open(self, count: int) -> range:
        self.n_sequences += count
        return range(self.n_sequences - count, self.n_sequences)

    def _take(self, gap: int, max_count: int) -> range:
        if gap == self.capacity:
            return self._open(max_count)
        sequences = self.by_gap[gap].pop()
        self._shelve(sequences[max_count:], gap)
        if not self.by_gap[gap]:
            del self.by_gap[gap]
        return sequences[:max_count]

    def _shelve(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            self.by_gap[gap].append(sequences)

    def _place(self, length: int, sequences: range, gap: int, per_sequence: int) -> int:
        end_rank = self.waiting[length]
        self.waiting[length] -= per_sequence * len(sequences)
        offset = self.capacity - gap
        self.slots.append(
            SlotRange(
                length,
                self.waiting[length],
                end_rank,
                sequences.start,
                per_sequence,
                offset,
            )
        )
        return gap - per_sequence * length


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute slot assignments from a histogram of chunk lengths."""
    packer = _Packer(histogram, capacity)
    for length in sorted(histogram, reverse=True):
        if 3 * length > capacity:
            packer.match_large(length)
        else:
            packer.best_fit(length)
    return packer.slots


def _chunk_batch(
    doc_ids: pa.Array,
    words: pa.ListArray,
    word_token_ids: pa.ListArray,
    capacity: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    """Split documents into token chunks. Each document in ``words`` is a list of indices into ``word_token_ids``."""
    encoded_words = word_token_ids.take(words.flatten())
    word_offsets = words.offsets.to_numpy()
    doc_offsets = encoded_words.offsets.to_numpy()[word_offsets - word_offsets[0]]
    token_ids = np.insert(
        encoded_words.values.to_numpy(), doc_offsets[1:], eos_token_id
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1

    doc_index = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // capacity))
    chunk_index = np.arange(len(doc_index)) - np.searchsorted(doc_index, doc_index)
    lengths = np.minimum(doc_lengths[doc_index] - chunk_index * capacity, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": chunk_index * capacity,
    }
    return pa.record_batch(
        {
            **columns,
            "length": lengths,
            "id_bytes": pack_token_ids(token_ids, np.r_[0, np.cumsum(lengths)]),
        }
    )


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``id_bytes`` (token ids as little-endian 32-bit integers). Null or empty text yields
    one chunk containing only the EOS token. Document ids may be null, and duplicate rows are chunked independently.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_words = vocabulary.word_encoder()
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_DICTIONARY):
            words = pc.ascii_split_whitespace(batch["text"])
            dict_encoded = words.values.dictionary_encode()
            words = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
            word_token_ids = encode_words(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            for sub_batch in slice_batches(
                [batch.append_column("words", words)], "text"
            ):
                yield _chunk_batch(
                    sub_batch["doc_id"],
                    sub_batch["words"],
                    word_token_ids,
                    capacity,
                    eos_token_id,
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, id_bytes binary",
    )


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    histogram = dict(
        chunks.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    return histogram


def _with_chunk_ranks(
    chunks: DataFrame, histogram: Mapping[int, int], shard_tokens: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length. Frequent lengths are sharded by hash to avoid skew."""
    shard_counts = [
        (length, 1 + length * count // shard_tokens)
        for length, count in histogram.items()
    ]
    shards = create_small_dataframe(
        chunks.sparkSession, shard_counts, "length bigint, n_shards bigint"
    )
    chunks = chunks.join(broadcast(shards), "length").withColumn(
        "shard", pmod(F.hash("address"), "n_shards")
    )

    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        chunks.groupBy("length", "shard")
        .count()
        .select("length", "shard", n_preceding.alias("n_earlier"))
    )
    chunks = chunks.withColumn(
        "place",
        row_number().over(Window.partitionBy("length", "shard").orderBy("address")),
    )
    chunks = chunks.join(broadcast_if_small(shard_offsets), ["length", "shard"])
    return chunks.withColumn("rank", col("n_earlier") + col("place") - 1)


def pack(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. Raise ``ValueError`` unless ``1 <= length <= capacity``.

    Sequence ids start at 0, and chunks are contiguous from offset 0. Duplicate rows each get their own slot.
    Chunks of equal length are assigned by their file and row index in a materialized copy, so task retries are
    deterministic. All other columns may contain nulls, and empty input returns an empty DataFrame.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.select(struct("*").alias("row")))
    row_address = struct(
        xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    materialized = materialized.select(
        "row", "row.length", row_address.alias("address")
    )

    histogram = _compute_length_histogram(materialized, capacity)
    slots = create_small_dataframe(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )
    assigned = _with_chunk_ranks(materialized, histogram, shard_tokens).join(
        broadcast(slots), "length"
    )
    assigned = assigned.filter(
        (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    )

    row = col("row").withField(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    row = row.withField(
        "offset", expr("offset + (rank - first_rank) % per_sequence * length")
    )
    return assigned.select(row.alias("row")).select("row.*")
