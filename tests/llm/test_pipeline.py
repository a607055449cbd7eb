"""End-to-end pipeline tests on a corpus with injected test cases. Toxic terms and email addresses are synthetic."""

import numpy as np

import corpus_pipeline
from beatbook.llm.staging import materialize
from beatbook.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def _write_corpus(spark, output_dir, documents, labels):
    for table_name, rows in (("documents", documents), ("labels", labels)):
        table(spark, table_name, rows).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    clean_texts = {i: generate_text(i, 40) for i in range(0, 200, 2)} | {
        500: generate_text(500, 3000)
    }
    documents = [
        (i, f"Welcome to our site\n{text}", "en", "host")
        for i, text in clean_texts.items()
    ]
    documents += [(i, generate_text(i, 40) + " zorbling") for i in range(1, 200, 2)]
    documents += [
        (501, clean_texts[500] + " more"),
        (502, clean_texts[0]),
        documents[1],
        (503, "spam and eggs " * 30),
        (504, None),
    ]
    documents += [(505, f"{generate_text(505, 20)} me@example.org")]
    labels = [(i, 1, i % 2) for i in range(150)]
    pieces = (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, documents, labels))
        .orderBy("piece")
        .collect()
    )

    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.id_bytes, "<u4").tolist()
        )
    tokenizer = Vocabulary.load().tokenizer()
    expected = clean_texts | {505: f"{generate_text(505, 20)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()
    }
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)


def test_each_stage_handles_edge_cases_and_extra_columns(spark, tmp_path):
    data_dir = _write_corpus(spark, tmp_path, [], [])
    rows = make_edge_case_documents() + [(60, "to me@example.org", None, None, 17)]
    documents_df = with_conflicting_columns(
        materialize(table(spark, "documents", rows).select(corpus_pipeline.COLUMNS))
    )
    stage_outputs = {
        name: stage(spark, documents_df, data_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert stage_outputs.pop("best_fit_packing").filter("piece = 0").count() == len(
        rows
    )
    assert all(df.dtypes == documents_df.dtypes[:5] for df in stage_outputs.values())

    stage_rows = {
        name: df.select("doc_id", "text", "n_chars").collect()
        for name, df in stage_outputs.items()
    }
    assert {row.doc_id for row in stage_rows["quality_rules"]} == {
        5,
        7,
        50,
        52,
        None,
        -(2**62),
    }
    assert to_sorted_tuples(
        row[:2] for row in stage_rows["toxicity"]
    ) == to_sorted_tuples(row[:2] for row in rows)
    assert len(stage_rows["simhash_near_dedup"]) == len(rows) - 4
    assert set(stage_rows["pii"]) - set(stage_rows["toxicity"]) == {
        (60, "to [EMAIL]", 10)
    } and len(stage_rows["pii"]) == len(rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
