"""Distributed training of the convolutional classifier using iterative parameter mixing.

In each epoch, every shard runs SGD from the same parameters, and the results are averaged (McDonald, Hall and Mann,
"Distributed Training Strategies for the Structured Perceptron", 2010). Shards are assigned to two folds with one
network each, so every example trains one network and can be scored out-of-fold by the other.

Tasks decode one example at a time. Only sums and means are collected to the driver, bounded by the model size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.llm.convnet import (
    DIMENSIONS,
    EPOCHS,
    RATE,
    STEM_LENGTHS,
    ConvNet,
    count_document_frequencies,
    hash_word_buckets,
)
from beatbook.llm.staging import materialize

N_FOLDS = 2

Examples = Iterator[tuple[np.ndarray, int]]

_EXAMPLES_PER_SHARD = 2_000
_VALUE_COLUMNS = [f"value_{i}" for i in range(DIMENSIONS)]


def compute_shard_count(n_examples: int) -> int:
    """Return a shard count that scales with the number of examples and divides evenly among the folds."""
    return N_FOLDS * (1 + n_examples // (N_FOLDS * _EXAMPLES_PER_SHARD))


def packed_buckets(text: str) -> bytes:
    """Serialize a text's hash buckets in word order, so it is hashed only once across all passes."""
    return hash_word_buckets(text).T.astype("<i4").tobytes()


def _unpack_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, int]]:
    for batch in batches:
        shards = batch["shard"].to_pylist()
        labels = batch["label"].to_pylist()
        for shard, packed, label in zip(shards, batch["buckets"], labels, strict=True):
            yield shard, np.frombuffer(packed.as_py(), "<i4").reshape(
                -1, 1 + len(STEM_LENGTHS)
            ).T, label


def map_shards(
    examples: DataFrame, func: Callable[[int, Examples], Sequence], output_ddl: str
) -> DataFrame:
    """Call ``func`` with each shard's fold and (buckets, label) pairs, returning ``fold`` and the output columns.

    ``examples`` must have ``shard``, ``label`` and ``buckets`` (from :func:`packed_buckets`) columns, and each
    shard's rows must be contiguous.
    """
    schema = StructType.fromDDL(f"fold int, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_unpack_examples(batches), lambda row: row[0]):
            columns = func(shard % N_FOLDS, (row[1:] for row in rows))
            yield pa.record_batch(
                [np.full(len(columns[0]), shard % N_FOLDS), *columns],
                schema=arrow_schema,
            )

    return examples.select("shard", "label", "buckets").mapInArrow(
        process_partition, schema
    )


def make_network_factory(networks: Sequence[ConvNet]) -> Callable[[int], ConvNet]:
    """Return a function that rebuilds a fold's network.

    The closure captures only the parameter rows that differ from the random initialization.
    """
    untrained = ConvNet().start(count_document_frequencies([]))
    updates = [network.changes_since(untrained) for network in networks]
    return (
        lambda fold: ConvNet()
        .start(count_document_frequencies([]))
        .changed(*updates[fold])
    )


def _collect_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect an aggregate's columns as NumPy arrays.

    Materializing it first keeps shuffle files from accumulating across passes.
    """
    return [column.to_numpy() for column in materialize(df).toArrow().columns]


def _initialize_networks(examples: DataFrame) -> list[ConvNet]:
    def count_buckets(fold: int, shard: Examples) -> list[np.ndarray]:
        counts = count_document_frequencies(shard)
        return [*counts.nonzero(), counts[counts > 0]]

    counts_df = map_shards(
        examples, count_buckets, "label int, bucket int, n_texts bigint"
    )
    folds, labels, buckets, n_texts = _collect_columns(
        counts_df.groupBy("fold", "label", "bucket").sum("n_texts")
    )
    totals = np.stack([count_document_frequencies([])] * N_FOLDS)
    totals[folds, labels, buckets] = n_texts
    return [ConvNet().start(counts) for counts in totals]


def _train_epoch(
    examples: DataFrame, networks: Sequence[ConvNet], rate: float
) -> list[ConvNet]:
    """Run one SGD epoch on each shard and average the parameters per fold.

    Each parameter row is averaged only over the shards that changed it, so more shards don't dilute rare words.
    """
    build_network = make_network_factory(networks)

    def fit_shard(fold: int, shard: Examples) -> list[np.ndarray]:
        baseline = build_network(fold)
        network = deepcopy(baseline)
        for buckets, label in shard:
            network.descend(buckets, label, rate)
        rows, values = network.changes_since(baseline)
        return [rows, *values.T]

    updates = map_shards(
        examples,
        fit_shard,
        ", ".join(["row int", *(f"{name} float" for name in _VALUE_COLUMNS)]),
    )
    means = updates.groupBy("fold", "row").agg(
        *[avg(name).cast("float").alias(name) for name in _VALUE_COLUMNS]
    )
    folds, rows, *columns = _collect_columns(means)
    values = np.column_stack(columns)
    return [
        network.changed(rows[folds == fold], values[folds == fold])
        for fold, network in enumerate(networks)
    ]


def fit_folds(examples: DataFrame) -> list[ConvNet]:
    """Train one network per fold on all its examples, scanning once for document frequencies and once per epoch."""
    networks = _initialize_networks(examples)
    for epoch in range(EPOCHS):
        networks = _train_epoch(examples, networks, RATE / (1 + epoch))
    return networks


def merged(networks: Sequence[ConvNet]) -> ConvNet:
    """Average the fold networks. Their parameters are aligned because they share one random initialization."""
    return networks[0].changed(
        slice(None), sum(network.parameters() for network in networks) / len(networks)
    )
