"""Tests for the quality rules against brute-force and SQL reference implementations."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa

from beatbook.llm import queries, sql, staging
from beatbook.llm.quality import QualityThresholds, apply_quality_rules
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    table,
)

COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept clean_text".split()


def _split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _normalise_line(line):
    return re.sub("[0-9]", "0", " ".join(_split_words(line)).lower())


def _reference_quality_results(rows, thresholds):
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, _, host in rows:
        for line in filter(_split_words, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_host_line[host, _normalise_line(line)].add(text)
    for doc_id, text, _, host in rows:
        words, lines = _split_words(text), (text or "").split("\n")
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts, nonblank_lines = Counter(ngrams), list(
            filter(_split_words, lines)
        )
        n_repeat_words = len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(5)
            }
        )
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        max_doc_freq = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * len(texts_by_host[host]),
        )
        clean_text = text and "\n".join(
            line
            for line in lines
            if len(texts_by_host_line[host, _normalise_line(line)]) <= max_doc_freq
        )
        is_kept = not base_failed and len(_split_words(clean_text)) >= max(
            10, thresholds.min_remaining_share * len(words)
        )
        n_symbols, n_dup_lines = sum(char in "#*$%&|<>" for char in text or ""), len(
            nonblank_lines
        ) - len(set(nonblank_lines))
        yield doc_id, len(words), len(
            "".join(words)
        ), n_symbols, n_dup_lines, n_repeat_words, base_failed, is_kept, clean_text


def test_edge_case_and_random_documents_match_brute_force_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.1)
    shared_lines = [generate_text(seed, 1 + 3 * seed) for seed in range(12)] + [
        "Page 12  of 30",
        "page 07 OF 99\r",
        "",
        " ",
        "<#>",
    ]
    rows = [(*row, None, None) for row in make_edge_case_documents()]
    for doc_id in range(100, 260):
        lines = rng.choices(shared_lines, k=rng.randrange(5)) + [
            " ".join(rng.choices("abc", k=rng.randrange(30)))
        ]
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                "en",
                rng.choice(["hot"] * 5 + ["", "small", None]),
            )
        )
    result_df = apply_quality_rules(table(spark, "documents", rows), thresholds)
    assert to_sorted_tuples(result_df.select(COLUMNS).collect()) == to_sorted_tuples(
        _reference_quality_results(rows, thresholds)
    )
    assert (
        tuple(result_df.select("key", "Record", "removal", "`a.b`").first())
        == ("mine",) * 4
    )
    assert not re.search("Python|Arrow|Pandas|Broadcast", get_query_plan(result_df))


def test_boilerplate_threshold_applies_per_host_and_counts_duplicates_once(spark):
    boilerplate = generate_text("banner", 12)
    docs_per_host = {"above": 4, "at the limit": 3}
    rows = [
        (1, f"{boilerplate}\n{generate_text(i, 12)}", None, host)
        for host, n_docs in docs_per_host.items()
        for i in range(n_docs)
    ]
    rows += [
        (2, f"{boilerplate}\nand little else", None, host) for host in docs_per_host
    ]
    rows += [
        (i, f"{boilerplate}\n{generate_text(0, 12)}", None, "copies")
        for i in range(10, 30)
    ]
    results = apply_quality_rules(table(spark, "documents", rows)).collect()
    assert Counter(
        (row.source, row.n_removed_lines, row.n_removed_words, row.kept)
        for row in results
    ) == {
        ("above", 1, 12, True): 4,
        ("above", 1, 12, False): 1,
        ("at the limit", 0, 0, True): 4,
        ("copies", 0, 0, True): 20,
    }


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(table(spark, "documents", [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.quality_verdicts(spark, medium_dir),
            pa.table(connection.sql(sql.QUALITY_VERDICTS)),
        )
