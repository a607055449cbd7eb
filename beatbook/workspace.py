"""Persist intermediate results to shared storage so that they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from beatbook.session import is_local
from beatbook.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 2**20


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = filesystem.create_temp_folder(
            spark, Path(tempfile.gettempdir()).as_uri(), "beatbook"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage that lasts until the application exits."""
    return filesystem.create_temp_folder(
        spark, get_shared_root(spark), f"beatbook-{label}"
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage. Intended for aggregates or small subsets that are reused."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize row-level data as Parquet, which is much smaller than a checkpoint and supports pruning."""
    path = f"{scratch_dir(df.sparkSession, 'staged')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame with a flat schema for use as the small side of a join.

    Add a broadcast hint if its measured size is at most ``max_bytes``. Otherwise the join shuffles,
    and adaptive query execution handles skewed keys.
    """
    df = checkpoint_dataframe(df)
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    row_bytes = octet_length(concat_ws("", *string_columns)) + 8 * (len(df.columns) + 1)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= max_bytes else df
