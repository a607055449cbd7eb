"""Check every exact query against its reference SQL, run independently in DuckDB."""

import pytest

from beatbook.catalog import QUERIES
from tests.helpers import assert_same_rows, run_duckdb, get_reference_sql


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_duckdb(data_dir, get_reference_sql(name))
    )
