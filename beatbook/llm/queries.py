"""Queries that run the corpus operators on the stored tables with production settings.

Large outputs, such as token ids, are reported as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from beatbook.llm import (
    bpe,
    embedding_dedup,
    extraction,
    language,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
)
from beatbook.llm.tables import is_held_out, read_corpus_table
from beatbook.llm.vocabulary import Vocabulary


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts, and whether it passes the quality filter."""
    evaluated = quality.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train(
        documents.filter(~is_held_out()), read_corpus_table(spark, data_dir, "labels")
    )
    scored = toxicity.with_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates and the smallest id in its connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic pages."""
    model = extraction.train(extraction.generate_synthetic_pages(spark))
    extracted = extraction.with_main_text(
        read_corpus_table(spark, data_dir, "pages"), model
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_path)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    summary_cols = size("ids").cast("bigint").alias("n_tokens"), sha2(
        "id_bytes", 256
    ).alias("ids_sha256")
    decoded = bpe.decode(encoded.select("doc_id", *summary_cols, "ids"), vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return every document chunk with a checksum of its token ids and its position in a training sequence."""
    chunks = packing.tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer_path)
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("id_bytes")).drop("id_bytes")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest, and all PII spans as ``kind:start:end``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.with_masked_pii(documents, pii.fit(documents)).select(
        "doc_id",
        *[
            _count_spans(base_spans, kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = language.with_language(
        documents, language.fit_language_profiles(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
