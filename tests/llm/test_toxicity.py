"""Tests for the convolutional classifier's gradients, calibration and held-out accuracy. Toxic terms are synthetic."""

import copy
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from beatbook.llm import convnet, queries, toxicity
from beatbook.llm.convnet import ConvNet, hash_word_buckets
from tests.helpers import pairwise_auc
from tests.llm.corpus import make_edge_case_documents, generate_text, stored, table


def test_word_hashing_ignores_position_case_and_punctuation():
    buckets = hash_word_buckets("Zorbling, a ZORBLING! zorbled")
    assert buckets[:, 0].tolist() == buckets[:, 2].tolist()
    assert (buckets[:, 0] == buckets[:, 3]).tolist() == [False, True, True]
    assert hash_word_buckets(" ... ").shape == (3, 0)


def _random_network():
    network = ConvNet()
    network.embeddings = np.random.default_rng(1).normal(
        0, 0.3, network.embeddings.shape
    )
    network.filters = network.filters.astype(float)
    return network


def test_training_step_matches_numerical_gradient():
    network = _random_network()
    buckets = hash_word_buckets("one two three two")
    learning_rate = 0.01
    updated = copy.deepcopy(network)
    updated.descend(buckets, 1, learning_rate)
    for name, index in [
        ("embeddings", (buckets[0, 1], 0)),
        ("embeddings", (buckets[1, 2], 3)),
        ("filters", (20, 13)),
    ]:
        perturbed = copy.deepcopy(network)
        getattr(perturbed, name)[index] += 1e-6
        gradient = (
            np.logaddexp(0, -perturbed.logit(buckets))
            - np.logaddexp(0, -network.logit(buckets))
        ) / 1e-6
        assert (getattr(network, name) - getattr(updated, name))[
            index
        ] / learning_rate == pytest.approx(gradient, abs=1e-5)


def test_logit_is_independent_of_block_size(monkeypatch):
    network = _random_network()
    buckets = hash_word_buckets(generate_text(1, 100))
    expected_logit = network.logit(buckets)
    monkeypatch.setattr(convnet, "_WORDS_PER_BLOCK", 3)
    assert network.logit(buckets) == pytest.approx(expected_logit)


def test_wide_filters_learn_word_order():
    def make_example(seed):
        return hash_word_buckets(
            f"{generate_text(seed, 2)} {['zorb you', 'you zorb'][seed % 2]} {generate_text(seed + 0.5, 2)}"
        )

    network = ConvNet().fit(
        [make_example(seed) for seed in range(400)],
        np.arange(400) % 2,
        epochs=10,
        rate=0.2,
    )
    assert (
        np.mean(
            [
                (network.logit(make_example(seed)) > 0) == seed % 2
                for seed in range(400, 500)
            ]
        )
        > 0.95
    )


def test_calibrates_threshold_per_language():
    labels = np.tile([0, 1], 200)
    example_langs = np.repeat(["en", "de"], 200)
    logits = 2.0 * labels + 5 * (example_langs == "de")
    thresholds = toxicity.calibrate(
        logits, labels, np.ones(400), example_langs, ("en", "de", "fr")
    )
    assert 0 < thresholds["en"] < 2 < thresholds["fr"] < 5 < thresholds["de"] < 7
    assert toxicity.find_best_threshold(np.ones(3), np.array([0, 0, 1]), np.ones(3)) > 1


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    examples = [
        (100 + i, generate_text(i, 20) + " zorbling" * (i % 2)) for i in range(300)
    ]
    labels = [(100 + i, None, i % 2) for i in range(300)] + [
        (101, 0, 0),
        (None, 0, 1),
        (0, 0, 0),
        (1, 0, None),
    ]
    documents_df = table(
        spark, "documents", examples + examples[:3] + make_edge_case_documents()
    )
    model = toxicity.train(documents_df, table(spark, "labels", labels))

    test_rows = [
        *make_edge_case_documents(),
        (99, generate_text(3, 50_000) + " Zorbling!"),
    ]
    scored = toxicity.with_toxicity(
        table(spark, "documents", test_rows), model
    ).collect()
    assert len(scored) == len(test_rows) and all(
        0 <= row.score <= 1 and row.kept == "mine" for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [99]
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


def test_training_uses_all_labelled_documents(spark, monkeypatch):
    doc_ids = [row.id for row in spark.range(4_400).orderBy(xxhash64("id")).collect()]
    toxic_terms = [" zorbling"] * 4_200 + [" quaxpot"] * 200
    documents = [
        (doc_id, generate_text(i, 8) + toxic_terms[i] * (i % 2))
        for i, doc_id in enumerate(doc_ids)
    ]
    labels = [(doc_id, None, i % 2) for i, doc_id in enumerate(doc_ids)]
    calibrate_spy = Mock(wraps=toxicity.calibrate)
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    model = toxicity.train(
        table(spark, "documents", documents + documents[:9]),
        table(spark, "labels", labels * 2),
    )

    assert [
        model.score(text) >= 0.5
        for text in ("zorbling", "quaxpot", generate_text(-1, 8))
    ] == [True, True, False]
    _, classes, counts, _, _ = calibrate_spy.call_args.args
    assert np.bincount(classes, counts).tolist() == [2_200, 2_200]


def test_learns_toxic_term_at_end_of_long_texts(spark):
    documents = [
        (
            i,
            f"{generate_text('shared', 4_000)} {generate_text(i, 5)}"
            + " zorbling" * (i % 2),
        )
        for i in range(80)
    ]
    assert min(len(text) for _, text in documents) > 20_000
    labels = [(i, None, i % 2) for i in range(80)]
    model = toxicity.train(
        table(spark, "documents", documents), table(spark, "labels", labels)
    )
    assert model.score(generate_text(-1, 20)) < 0.5 <= model.score("you zorbling")


def test_calibration_on_aggregated_counts_matches_individual_examples():
    logits = np.array([0.0, 2, 5, 7])
    labels = np.array([0, 1, 0, 1])
    example_langs = np.array(["en", "en", "de", "de"])
    counts = np.array([90, 40, 30, 20])
    languages = ("en", "de")
    indices = np.repeat(range(4), counts)
    expected = toxicity.calibrate(
        logits[indices],
        labels[indices],
        np.ones(len(indices)),
        example_langs[indices],
        languages,
    )
    assert (
        toxicity.calibrate(logits, labels, counts, example_langs, languages) == expected
    )


def test_model_is_independent_of_partitioning(spark):
    documents_df = table(
        spark,
        "documents",
        [(i, generate_text(i, 20) + " zorbling" * (i % 2)) for i in range(100)],
    )
    labels_df = table(spark, "labels", [(i, None, i % 2) for i in range(100)])
    model_a, model_b = (
        toxicity.train(documents_df.repartition(n_partitions), labels_df)
        for n_partitions in (1, 7)
    )
    assert model_a.thresholds == model_b.thresholds
    assert np.array_equal(model_a.network.parameters(), model_b.network.parameters())


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = table(spark, "documents", [])
    model = toxicity.train(empty_df, table(spark, "labels", []))
    assert (
        model.score("you zorbling") < 0.5
        and toxicity.with_toxicity(empty_df, model).collect() == []
    )


def test_held_out_auc_and_accuracy_meet_targets(spark, large_dir):
    labels_by_doc = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    scored = queries.toxicity_scores(spark, large_dir).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels_by_doc]
    labels = [labels_by_doc[row.doc_id] for row in held_out]
    assert len(scored) == len(stored(large_dir, "documents"))
    assert pairwise_auc(labels, [row.score for row in held_out]) > 0.93
    assert (
        np.mean(
            [
                row.predicted == label
                for row, label in zip(held_out, labels, strict=True)
            ]
        )
        > 0.96
    )
