"""Helpers for building small test tables and comparing results against DuckDB or brute-force references."""

import importlib
import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from beatbook.catalog import QUERIES
from beatbook.session import create_small_dataframe
from beatbook.sources.schemas import TABLE_TYPES, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_incident(incident_id=1, **overrides):
    """Build an incident record from default values and ``overrides``."""
    return {
        "incident_id": incident_id,
        "date_text": "03/04/2024 05:06:07 PM",
        "block": "1 MAIN",
        "primary_type": "THEFT",
        "arrest": False,
        "domestic": False,
        "district": 1,
        "incident_year": 2024,
        "updated_at": datetime(2024, 3, 5),
        **overrides,
    }


def make_message(message_id, change_kind="new", incident_id=None, **overrides):
    return {
        "message_id": message_id,
        "change_kind": change_kind,
        **make_incident(incident_id or message_id, **overrides),
    }


def date_text(timestamp):
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in TABLE_TYPES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name, rows):
    types = TABLE_TYPES[table_name]
    return create_small_dataframe(
        spark, [[row.get(column) for column in types] for row in rows], to_ddl(types)
    )


def write_tables(data_dir, **tables):
    """Write all tables as Parquet and return the directory. Omitted tables are empty and missing values are null."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_duckdb(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def get_reference_sql(query_name):
    """Return a query's reference SQL from its package's ``sql`` module, or None if it has none."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), query_name.upper(), None)


def _sorted_rows(table):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table, ignoring row order."""
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_sorted(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return u_statistic / (len(positives) * len(negatives))


def type_rate_auc(train, test):
    """Compute a baseline ROC AUC by scoring each test row with the training arrest rate of its primary type."""
    return pairwise_auc(
        test["label"],
        test["primary_type"].map(train.groupby("primary_type")["label"].mean()),
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
