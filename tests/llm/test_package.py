"""Test corpus table reads, materialization and isolation of the ``llm`` subpackage."""

import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from beatbook import llm
from beatbook.llm import simhash
from beatbook.llm.staging import materialize
from beatbook.llm.tables import is_held_out, read_corpus_table


def test_read_corpus_table_applies_declared_schema(spark, tmp_path):
    documents = {
        "doc_id": pa.array([3, 4, None], pa.int32()),
        "lang": [None] * 3,
        "extra": [1, 2, 3],
    }
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"vec_id": [1], "embedding": [[0.1]], "label": [2**40]}),
        tmp_path / "embeddings.parquet",
    )
    df = read_corpus_table(spark, str(tmp_path), "documents")
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "string",
        "string",
        "string",
        "bigint",
    ]
    assert df.filter(is_held_out().isNull()).isEmpty()
    assert read_corpus_table(spark, str(tmp_path), "embeddings").collect() == [
        (1, [0.1], 2**40)
    ]


def test_materialize_writes_to_shared_storage_without_changing_settings(spark):
    original_settings = spark.conf.getAll
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert spark.conf.getAll == original_settings


def test_pickled_functions_run_without_package_installed():
    script = "import pickle, sys; sys.modules['beatbook'] = None; print(pickle.load(sys.stdin.buffer)('a b'))"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(simhash.fingerprint)
    )
    assert int(stdout) == simhash.fingerprint("a b")


def test_other_modules_do_not_import_llm_subpackage():
    llm_dir = Path(llm.__file__).parent
    other_modules = [
        path for path in llm_dir.parent.rglob("*.py") if llm_dir not in path.parents
    ]
    assert other_modules and not [
        path for path in other_modules if re.search(r"\bllm\b", path.read_text())
    ]
