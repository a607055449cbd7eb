"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last return the ``documents`` columns, updating ``n_chars`` when the text changes.
Extra columns are dropped, empty input produces empty output, text is never truncated, and all columns are nullable.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from beatbook.llm import packing, pii, quality, simhash, toxicity
from beatbook.llm.staging import materialize
from beatbook.llm.tables import is_held_out, read_corpus_table
from beatbook.llm.vocabulary import Vocabulary
from beatbook.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, new_text_column: str) -> DataFrame:
    n_chars = when(
        col(new_text_column) != col("text"), length(new_text_column)
    ).otherwise(col("n_chars"))
    return (
        docs.withColumn("n_chars", n_chars)
        .withColumn("text", col(new_text_column))
        .select(COLUMNS)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's frequent (boilerplate) lines and filter out low-quality documents.

    Null, empty, short, repetitive and boilerplate-heavy documents are dropped. Duplicates are retained.
    """
    return _replace_text(
        quality.apply_quality_rules(docs.select(COLUMNS)).filter("kept"), "clean_text"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on rows with ``labels`` and drop rows scoring 0.5 or more. Without labels, keep all."""
    docs = docs.select(COLUMNS)
    model = toxicity.train(
        docs.filter(~is_held_out()), read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        toxicity.with_toxicity(docs, model)
        .filter(col("predicted") == 0)
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    docs = docs.select(COLUMNS)
    return _replace_text(pii.with_masked_pii(docs, pii.fit(docs)), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with token IDs, sequences and offsets. Null or empty text yields only EOS."""
    return packing.pack(packing.tokenize_and_chunk(docs, Vocabulary.load()))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the packed chunks as Parquet."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the pieces")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
