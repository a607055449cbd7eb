"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from beatbook.llm import queries, simhash, staging
from beatbook.session import create_small_dataframe
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    brute_force_component_ids,
    stored,
    table,
)


def _reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _reference_components(doc_ids, fingerprints):
    return brute_force_component_ids(
        doc_ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )


def _reference_groups(rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [_reference_fingerprint(row[1]) for row in rows]
    return zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        _reference_components(doc_ids, fingerprints),
        strict=True,
    )


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    bit_positions = np.array(list(combinations(range(64), radius)), np.uint64)
    differences = (np.uint64(1) << bit_positions).sum(axis=1)
    masks = simhash.build_covering_masks(radius).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32


def test_transitive_chains_and_skewed_buckets_match_brute_force(spark):
    rng = random.Random(5)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64)]
    for step in range(40):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 5 if step % 14 == 13 else 4)
        )
    fingerprints += [flip_random_bits(2**64 - 1, rng.randint(0, 7)) for _ in range(300)]
    doc_ids = rng.sample(range(1000), len(fingerprints))
    fingerprints_df = create_small_dataframe(
        spark,
        list(zip(doc_ids, np.uint64(fingerprints).view(np.int64).tolist())),
        "doc_id bigint, key bigint",
    )
    components_df = simhash.cluster_fingerprints(fingerprints_df, tile_rows=64).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == dict(
        zip(doc_ids, _reference_components(doc_ids, fingerprints), strict=True)
    )


def test_edge_case_documents_match_brute_force(spark):
    rows = make_edge_case_documents()
    groups_df = simhash.find_near_duplicate_groups(table(spark, "documents", rows))
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        _reference_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    expected_rows = [
        (1, long_text + " more"),
        (1, second_text),
        (None, third_text),
        (7, None),
    ]
    duplicate_rows = [
        (2, long_text),
        (3, long_text.upper()),
        (None, long_text),
        (1, second_text),
        (None, third_text),
        (8, ""),
    ]
    documents_df = table(spark, "documents", duplicate_rows + expected_rows)
    deduped_df = simhash.drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected_rows)


def test_deduplication_shuffles_text_once_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    documents_df = staging.materialize(
        table(spark, "documents", [(1, "a"), (2, "A"), (3, "b")])
    )
    deduped_df = simhash.drop_near_duplicates(documents_df)
    assert (
        len(re.findall(r"\) Exchange\nInput .*text#", get_query_plan(deduped_df))) == 1
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(table(spark, "documents", [])).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_dir, "documents")]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, small_dir).collect()
    ) == to_sorted_tuples(_reference_groups(rows))
