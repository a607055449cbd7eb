"""Check that docs/queries.md matches the query catalog and each query's output columns."""

import re
from pathlib import Path

import pytest

from beatbook.catalog import QUERIES
from tests.helpers import run_duckdb, get_reference_sql

ROOT = Path(__file__).parents[1]
DOCUMENTED_QUERIES = re.findall(
    r"^### (\w+)$.*?^- Columns: (.*?)\.$",
    (ROOT / "docs/queries.md").read_text(),
    re.M | re.S,
)


def test_every_query_is_documented_once():
    assert sorted(name for name, _ in DOCUMENTED_QUERIES) == sorted(QUERIES)


@pytest.mark.parametrize(
    ("name", "described"),
    DOCUMENTED_QUERIES,
    ids=[name for name, _ in DOCUMENTED_QUERIES],
)
def test_documented_columns_match_output_schema(spark, empty_dir, name, described):
    reference_sql = get_reference_sql(name)
    columns = (
        run_duckdb(empty_dir, reference_sql).column_names
        if reference_sql
        else QUERIES[name](spark, empty_dir).columns
    )
    assert re.findall(r"`(\w+)`", described) == columns
