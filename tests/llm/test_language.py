"""Test n-gram rank-order profiles against a reference implementation and held-out data. Languages are synthetic."""

from collections import Counter

import pytest

from beatbook.llm import language, queries
from tests.llm.corpus import make_edge_case_documents, generate_text, stored, table

PROFILE_SIZE = 40


def _build_ngram_profile(texts):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    counts.pop(" ", None)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def _find_nearest_language(text, profiles):
    if not (doc_profile := _build_ngram_profile([text])):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def test_edge_case_documents_match_reference_out_of_place_distance(spark):
    alphabets = {
        "aa": "abcdefgh",
        "twin of aa": "abcdefgh",
        "bb": "abcéüß",
        "": "漢字かな\U00020000",
    }
    examples = [
        (1, generate_text(seed, 80, alphabet), name)
        for name, alphabet in alphabets.items()
        for seed in (1, 2, 2)
    ]
    invalid_examples = [(2, None, "cc"), (3, "123", "dd"), (4, "zzz zzz", None)]
    profiles = language.fit_language_profiles(
        table(spark, "documents", examples + invalid_examples), PROFILE_SIZE
    )
    reference_profiles = {
        name: _build_ngram_profile(text for _, text, lang in examples if lang == name)
        for name in alphabets
    }

    rows = make_edge_case_documents() + [
        (9, generate_text(9, 30, alphabet)) for alphabet in alphabets.values()
    ]
    actual = language.with_language(table(spark, "documents", rows), profiles).collect()
    assert len(actual) == len(rows) and {row.lang_pred for row in actual} == {
        "und",
        "aa",
        "bb",
        "",
    }
    assert [(row.lang_pred, row.score) for row in actual] == [
        _find_nearest_language(row.text, reference_profiles) for row in actual
    ]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = table(spark, "documents", [])
    profiles = language.fit_language_profiles(empty_df)
    assert (
        profiles.identify("some text") == ("und", 0.0)
        and language.with_language(empty_df, profiles).collect() == []
    )


def test_rejects_too_many_distinct_language_labels(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_language_profiles(
            table(spark, "documents", [(1, "some text", lang) for lang in "abc"]), 5, 2
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(medium_dir, "documents")
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(is_correct) > 0.95 * len(is_correct) > 0
