"""Test BPE encoding and decoding against the tokenizers library applied to full texts."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import bpe, queries
from beatbook.llm.vocabulary import Vocabulary
from beatbook.session import create_small_dataframe
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    stored,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def _reference_tokenize(vocabulary, rows):
    tokenizer = vocabulary.tokenizer()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize(
    ("rows", "max_broadcast_bytes"),
    [(make_edge_case_documents(), 50_000), (make_edge_case_documents()[:7], 0)],
    ids=["repeated ids, some words broadcast", "unique ids, no word broadcast"],
)
def test_edge_case_documents_match_reference_tokenizer(
    spark, vocabulary, rows, max_broadcast_bytes
):
    encoded_df = bpe.encode(
        table(spark, "documents", rows), vocabulary, max_broadcast_bytes
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids AS kept_ids", "id_bytes", "ids"),
        vocabulary,
    )
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(
        _reference_tokenize(vocabulary, rows)
    )


def test_handles_separators_and_group_and_block_boundaries(spark, vocabulary):
    block_size = bpe._GROUP_SIZE * bpe._GROUPS_PER_BLOCK
    lengths = [
        boundary + offset
        for boundary in (bpe._GROUP_SIZE, block_size, 2 * block_size)
        for offset in (-1, 0, 1)
    ]
    texts = [" ".join("abcdefg"[i % 7] for i in range(length)) for length in lengths]
    texts += [
        f"{sep}it's{sep}<|endoftext|>{sep}12{sep}"
        for sep in ("  ", "\t", "\r\n", " \n ", "\x0b", "\x0c")
    ]
    rows = list(enumerate(texts))
    encoded_df = bpe.encode(
        table(spark, "documents", rows), vocabulary, max_broadcast_bytes=500
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids AS kept_ids", "id_bytes", "ids"),
        vocabulary,
    )
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(
        _reference_tokenize(vocabulary, rows)
    )


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, vocabulary):
    encoded_df = create_small_dataframe(
        spark, [(None,), ([],), ([0, None, 10**6, -1, 1],)], "ids array<int>"
    )
    assert to_sorted_tuples(
        bpe.decode(encoded_df, vocabulary).collect()
    ) == to_sorted_tuples([("",), ("",), ('! "',)])
    wide_df = (
        with_conflicting_columns(spark.range(1).toDF("text"))
        .drop("ids")
        .selectExpr("*", "array(0) AS ids")
    )
    assert bpe.decode(wide_df, vocabulary).first()[:-1] == ("mine",) * (
        len(wide_df.columns) - 2
    )


def test_merges_rows_across_batches_and_rejects_out_of_order_rows(monkeypatch):
    def merge_batches(*batch_positions):
        batches = [
            pa.record_batch({"head": pos, "position": pos, "part": list(map(str, pos))})
            for pos in batch_positions
        ]
        return [
            text
            for batch in bpe._merge_consecutive_rows(iter(batches))
            for text in batch["whole"].to_pylist()
        ]

    monkeypatch.setattr(bpe, "_ROWS_PER_FOLD", 2)
    assert merge_batches([0, 1], [2, 3], [4, 0, 0], [0, 1]) == ["01234", "0", "0", "01"]
    with pytest.raises(RuntimeError, match="order of their positions"):
        merge_batches([0, 2, 1])


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(table(spark, "documents", []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="must drop white space"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_token_round_trip_query_matches_reference_tokenizer(
    spark, small_dir, vocabulary
):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_dir, "documents")]
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(id_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, id_bytes, text in _reference_tokenize(vocabulary, rows)
    ]
    assert to_sorted_tuples(
        queries.token_round_trip(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
