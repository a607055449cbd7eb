"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The network is trained on every labelled document and scores texts without truncation. Both steps run on the
executors. A score depends only on the text, since the language is detected from its function words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from beatbook.llm.convnet import BUCKET_BITS, ConvNet, sigmoid, hash_word_buckets
from beatbook.llm.convnet_training import (
    N_FOLDS,
    Examples,
    fit_folds,
    make_network_factory,
    merged,
    packed_buckets,
    map_shards,
    compute_shard_count,
)
from beatbook.llm.expressions import text_or_empty
from beatbook.llm.staging import stage_for_join, materialize
from beatbook.llm.tasks import map_texts

# High-frequency words for each language that has its own threshold. All other texts share one threshold.
FUNCTION_WORDS = {
    "en": "the of and to is that it for was with are this be from",
    "de": "der die und den von das mit sich auf für ist nicht eine dem",
    "fr": "le les et du une dans est pour qui sur avec par au pas",
    "es": "el los las y por con para del su una lo como pero más",
    "it": "il di che per della sono gli nel alla anche più dei",
    "pt": "não uma com para dos das são mais como foi pelo também",
    "nl": "het een van dat niet zijn voor met ook aan maar wordt",
}

_PRIOR_EXAMPLES = 10
_LOGIT_DECIMALS = 3
_MARK_BYTES = 24


def _detect_language(
    buckets: np.ndarray, languages: tuple[str, ...], is_function_word: np.ndarray
) -> str:
    return languages[is_function_word.take(buckets[0], axis=0).sum(axis=0).argmax()]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with each language's function-word hash buckets and decision threshold."""

    network: ConvNet
    languages: tuple[str, ...]
    is_function_word: np.ndarray
    thresholds: Mapping[str, float]

    def language_of(self, buckets: np.ndarray) -> str:
        """Return the language with the most function-word matches (the first on a tie), or ``und`` if none match."""
        return _detect_language(buckets, self.languages, self.is_function_word)

    def score(self, text: str) -> float:
        """Return a toxicity score from 0 to 1, shifted so that the detected language's threshold maps to 0.5."""
        buckets = hash_word_buckets(text)
        return float(
            sigmoid(
                self.network.logit(buckets) - self.thresholds[self.language_of(buckets)]
            )
        )


def find_best_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the midpoint between logits that minimizes weighted classification error, or 0 if a class is missing."""
    if len(set(labels)) < 2:
        return 0.0
    unique_logits, inverse_indices = np.unique(logits, return_inverse=True)
    errors = np.r_[
        0,
        np.cumsum(
            np.bincount(inverse_indices, np.where(labels == 1, weights, -weights))
        ),
    ]
    candidates = np.convolve(
        np.r_[unique_logits[0] - 1, unique_logits, unique_logits[-1] + 1],
        [0.5, 0.5],
        "valid",
    )
    return float(np.median(candidates[np.isclose(errors, errors.min())]))


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    found: np.ndarray,
    languages: tuple[str, ...],
) -> dict[str, float]:
    """Fit a threshold per language, shrinking it towards the global threshold when either class has few examples.

    ``weights`` holds the number of examples each entry represents, and ``found`` holds its detected language.
    """
    global_threshold = find_best_threshold(logits, labels, weights)
    thresholds = {}
    for language in languages:
        mask = found == language
        support = np.bincount(labels[mask], weights[mask], minlength=2).min()
        shift = (
            find_best_threshold(logits[mask], labels[mask], weights[mask])
            - global_threshold
        )
        thresholds[language] = global_threshold + shift * support / (
            support + _PRIOR_EXAMPLES
        )
    return thresholds


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one example per labelled document, sharded and sorted within each shard by hashing its id."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    doc_labels = stage_for_join(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        lit(_MARK_BYTES),
    )
    n_shards = compute_shard_count(doc_labels.count())

    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        doc_labels, "doc_id"
    )
    texts = texts.withColumn("shard", pmod(xxhash64("doc_id"), n_shards)).repartition(
        n_shards, "shard"
    )
    texts = texts.groupBy("shard", "doc_id", "label").agg(F.min("text").alias("text"))
    examples = texts.select(
        "shard", "doc_id", "label", map_texts(packed_buckets, "binary").alias("buckets")
    )
    return materialize(
        examples.sortWithinPartitions("shard", F.hash("doc_id"), "doc_id")
    )


def _compute_out_of_fold_logits(
    examples: DataFrame,
    networks: Sequence[ConvNet],
    languages: tuple[str, ...],
    is_function_word: np.ndarray,
) -> list[np.ndarray]:
    """Score each example with the other fold's network and return aggregated logits, labels, counts and languages."""
    get_network = make_network_factory(networks)

    def score_shard(fold: int, shard: Examples) -> list[tuple]:
        network = get_network((fold + 1) % N_FOLDS)
        rows = [
            (
                network.logit(text),
                label,
                _detect_language(text, languages, is_function_word),
            )
            for text, label in shard
        ]
        return list(zip(*rows, strict=True))

    scored = map_shards(
        examples, score_shard, "logit double, label int, language string"
    )
    counts = (
        scored.groupBy(
            F.round("logit", _LOGIT_DECIMALS).alias("logit"), "label", "language"
        )
        .count()
        .toArrow()
    )
    return [counts[name].to_numpy() for name in ("logit", "label", "count", "language")]


def train(
    documents: DataFrame,
    labels: DataFrame,
    function_words: Mapping[str, str] = FUNCTION_WORDS,
) -> ToxicityModel:
    """Train on all ``documents`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Each document is used in full for both training and threshold calibration. The final network averages two
    networks, each trained on half of the documents. Thresholds are calibrated on their out-of-fold predictions.

    Null ids and labels are skipped, and null text is treated as empty. A duplicate id counts once, as toxic if any
    of its labels is toxic. With no training examples, the model predicts non-toxic for every text.
    """
    examples = _build_training_examples(documents, labels)
    networks = fit_folds(examples)

    languages = ("und", *function_words)
    is_function_word = np.zeros((2**BUCKET_BITS, len(languages)), bool)
    for language_index, words in enumerate(function_words.values(), start=1):
        is_function_word[hash_word_buckets(words)[0], language_index] = True

    thresholds = calibrate(
        *_compute_out_of_fold_logits(examples, networks, languages, is_function_word),
        languages
    )
    return ToxicityModel(merged(networks), languages, is_function_word, thresholds)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least 0.5.

    Texts are processed in blocks without truncation. Null and empty texts get the network's minimum output.
    Duplicate rows are each scored, only ``text`` is read, and empty input produces empty output.
    """
    scored = documents.withColumn("score", map_texts(model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
