"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from beatbook.llm.tables import SCHEMAS
from beatbook.session import create_small_dataframe

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = "key Record removal position word ids score kept spans part head row copy document n_words a.b".split()


def generate_text(seed, n_words, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return ``(doc_id, text)`` pairs with nulls, blanks, unusual characters, very long text and duplicates."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "12 345 ... !!!",
        "ÉCOLE İstanbul ΟΔΟΣ é a b c\x1cd\x85e 漢字 \U0001f6b2 \x00 it's <|endoftext|> <|ENDOFTEXT|>",
        "x" * 30_000,
        generate_text("long", 40_000),
    ]
    duplicates = [(50, generate_text(50, 30))] * 2 + [
        (50, generate_text(51, 30)),
        (52, generate_text(50, 30)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_text(53, 30)),
        (None, generate_text(54, 30)),
        (-(2**62), generate_text(55, 30)),
    ]


def with_conflicting_columns(df):
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def table(spark, table_name, rows):
    """Build a corpus DataFrame with extra columns whose names conflict. Short rows are padded with nulls."""
    n_columns = SCHEMAS[table_name].count(",") + 1
    padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded_rows, SCHEMAS[table_name]).repartition(2)
    )


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def brute_force_component_ids(ids, is_linked):
    """Return the smallest ID in each item's connected component, checking all pairs for edges."""
    components = [{i} for i in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
