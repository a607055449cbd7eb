"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms share
parameters. Convolution filters of several widths are followed by max pooling and a linear output layer. The output
weights are constrained to be non-negative, so benign text can't dilute or offset a high-scoring passage.
"""

from collections.abc import Iterable, Sequence

import numpy as np

BUCKET_BITS = 18
STEM_LENGTHS = (4, 5)
DIMENSIONS = 12
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EPOCHS = 3
RATE = 0.02

_REACH = max(FILTER_WIDTHS)
_INITIAL_GAIN = 3.0
_INITIAL_NOISE = 0.02
_WORDS_PER_BLOCK = 2**14
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# A short word equals its stems. Without a salt per row, a single hash collision would count several times.
_SALTS = np.arange(1 + len(STEM_LENGTHS), dtype=np.uint64)[:, None] << 62


def hash_word_buckets(text: str) -> np.ndarray:
    """Hash each lowercased alphanumeric word into a column of bucket indices: the word's, then its stems'."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    boundaries = np.flatnonzero(np.diff(np.strings.isalnum(codes.view("<U1"))))
    before_start = boundaries[::2]
    word_ends = boundaries[1::2]
    ends = np.stack(
        [
            word_ends,
            *(np.minimum(before_start + length, word_ends) for length in STEM_LENGTHS),
        ]
    )
    # A substring's polynomial hash is a difference of prefix sums, rescaled to be independent of its position.
    prefix_sums = np.cumsum(
        codes * np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    )
    inverse_powers = np.cumprod(np.full(len(codes), _HASH_BASE_INVERSE, np.uint64))
    hashes = (prefix_sums[ends] - prefix_sums[before_start]) * inverse_powers[
        before_start
    ] + _SALTS
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32)


def count_document_frequencies(
    examples: Iterable[tuple[np.ndarray, int]],
) -> np.ndarray:
    """Count the documents containing each bucket, with one row per label.

    The last column holds the label's total document count. Counts can be summed across shards.
    """
    counts = np.zeros((2, 2**BUCKET_BITS + 1), np.int64)
    for buckets, label in examples:
        counts[label, buckets.ravel()] += 1
        counts[label, -1] += 1
    return counts


def _compute_association_scores(counts: np.ndarray, z: float = 2.0) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far the Wilson lower bound of its positive rate exceeds the base rate.

    Chance associations score 0. Otherwise, max pooling over a long text would always pick up some of them.
    """
    counts, totals = counts[:, :-1].astype(float), counts[:, -1]
    n_texts = counts.sum(axis=0)
    base_rate = (totals[1] + 1) / (totals.sum() + 2)
    margin = z * np.sqrt(counts.prod(axis=0) / np.maximum(n_texts, 1) + z**2 / 4)
    lower_bound = (counts[1] + z**2 / 2 - margin) / (n_texts + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


class ConvNet:
    """A convolutional text classifier. All filters are stored in one matrix, with narrower ones zero-padded."""

    def __init__(self, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
        self.in_width = np.arange(_REACH * DIMENSIONS) < widths * DIMENSIONS
        self.embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
        filters = self.random.normal(0, 0.1, self.in_width.shape)
        filters[:, ::DIMENSIONS] += 1 / widths
        self.filters = (filters * self.in_width).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 1 / len(widths), np.float32)
        self.intercept = -2.0

    def _pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the word position where that window starts."""
        pooled = np.zeros_like(self.biases)
        positions = np.zeros(len(self.biases), int)
        for start in range(0, buckets.shape[1], _WORDS_PER_BLOCK):
            vectors = self.embeddings.take(
                buckets[:, start : start + _WORDS_PER_BLOCK + _REACH], axis=0
            ).sum(axis=0)
            count = min(len(vectors), _WORDS_PER_BLOCK)
            vectors = np.concatenate(
                [vectors, np.zeros((_REACH, DIMENSIONS), np.float32)]
            )
            responses = (
                self.filters
                @ np.concatenate(
                    [vectors[i : i + count] for i in range(_REACH)], axis=1
                ).T
            )
            block_max = responses.max(axis=1) + self.biases
            positions = np.where(
                block_max > pooled, start + responses.argmax(axis=1), positions
            )
            pooled = np.maximum(pooled, block_max)
        return pooled, positions

    def logit(self, buckets: np.ndarray) -> float:
        """Return the log-odds of the positive class for the output of :func:`hash_word_buckets`."""
        return float(self.weights @ self._pool(buckets)[0] + self.intercept)

    def descend(self, buckets: np.ndarray, label: int, rate: float) -> None:
        """Take one SGD step on an example's log loss. Gradients only reach the windows selected by max pooling."""
        pooled, positions = self._pool(buckets)
        step = float(rate * (sigmoid(self.weights @ pooled + self.intercept) - label))
        filter_steps = step * self.weights * (pooled > 0)
        if filter_steps.any():
            word_indices = positions[:, None] + np.arange(_REACH)
            in_bounds = (word_indices < buckets.shape[1])[..., None]
            rows = buckets.take(word_indices, axis=1, mode="clip")
            windows = self.embeddings[rows].sum(axis=0) * in_bounds
            word_steps = (filter_steps[:, None] * self.filters).reshape(
                windows.shape
            ) * in_bounds
            np.subtract.at(
                self.embeddings,
                rows,
                np.broadcast_to(word_steps, (len(rows), *word_steps.shape)),
            )
            self.filters -= (
                filter_steps[:, None]
                * windows.reshape(self.filters.shape)
                * self.in_width
            )
            self.biases -= filter_steps
        self.weights = np.maximum(self.weights - step * pooled, 0)
        self.intercept -= step

    def start(self, counts: np.ndarray) -> "ConvNet":
        """Initialize random embeddings whose first component reflects association with the positive class.

        ``counts`` comes from :func:`count_document_frequencies`. Max pooling propagates gradients to only a few
        words per text, so learning the predictive words from scratch would be slow.
        """
        self.embeddings = self.random.normal(
            0, _INITIAL_NOISE, self.embeddings.shape
        ).astype(np.float32)
        self.embeddings[:, 0] = _INITIAL_GAIN * _compute_association_scores(counts)
        return self

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = EPOCHS,
        rate: float = RATE,
    ) -> "ConvNet":
        """Train on in-memory texts using stochastic gradient descent."""
        self.start(count_document_frequencies(zip(texts, labels, strict=True)))
        for epoch in range(epochs):
            for i in self.random.permutation(len(texts)):
                self.descend(texts[i], labels[i], rate / (1 + epoch))
        return self

    def parameters(self) -> np.ndarray:
        """Return all parameters as a new matrix: one embedding row per bucket, then the rest in rows of equal width."""
        rest = np.concatenate(
            [self.filters.ravel(), self.biases, self.weights, [self.intercept]],
            dtype=np.float32,
        )
        return np.concatenate(
            [
                self.embeddings,
                np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS),
            ]
        )

    def changes_since(self, baseline: "ConvNet") -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the :meth:`parameters` rows that differ from ``baseline``."""
        parameters = self.parameters()
        rows = np.flatnonzero((parameters != baseline.parameters()).any(axis=1))
        return rows, parameters[rows]

    def changed(self, rows: np.ndarray | slice, values: np.ndarray) -> "ConvNet":
        """Return a copy of the network with the given :meth:`parameters` rows set to ``values``."""
        network, parameters = ConvNet(), self.parameters()
        parameters[rows] = values
        network.embeddings, rest = np.split(parameters, [len(self.embeddings)])
        ends = np.cumsum([self.filters.size, self.biases.size, self.weights.size])
        filters, network.biases, network.weights, tail = np.split(rest.ravel(), ends)
        network.filters, network.intercept = filters.reshape(self.filters.shape), float(
            tail[0]
        )
        return network


def sigmoid(logit: float) -> float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)
