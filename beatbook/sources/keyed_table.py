"""A merge-on-read Parquet table with one row per key and support for upserts.

Each write has a version number and its own folder. ``snapshot-N`` holds all rows, ``changes-N`` a single
upsert, and ``merged-N`` all upserts since the snapshot. The cost of an upsert therefore scales with the
size of the change, not of the table. A folder becomes visible only once committed, so an interrupted write
is never read and can be retried. Only one writer at a time is supported.

Before each commit, a manifest records the live folders and the new one, which avoids listing the full history.
This module never deletes data, because a reader may still be using an older version.
``obsolete_folders`` lists what a retention job may remove.
"""

import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beatbook.operators.ranking import get_latest_records
from beatbook.session import overridden, create_small_dataframe
from beatbook.sources import bucketed, filesystem

_FOLDER_NAME = re.compile(r"(changes|merged|snapshot)-(\d+)")
_MANIFEST = "_MANIFEST"


class _TableCommit(NamedTuple):
    """Identifier of one commit folder. Within a version, the sort order of ``kind`` matches write order."""

    version: int
    kind: str


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``path``. Key matching is null-safe, except on the ``bucketed_by`` column.

    For tables that grow with the data, set ``bucketed_by`` to one of the key columns. Reads then never shuffle
    the snapshot, and :meth:`lookup` scans only part of it.

    Once ``compact_after`` change folders have accumulated, they are merged into one. The snapshot itself
    is only rewritten when their total size reaches ``rewrite_share`` of the snapshot size.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    bucketed_by: str | None = None
    compact_after: int = 16
    rewrite_share: float = 0.25

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        return next((commit.version for commit in self._committed()), -1)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the returned DataFrame."""
        return self._overlaid(*self.layers())

    def layers(self, condition: Column | None = None) -> list[DataFrame]:
        """Return the snapshot and its latest changes, if any, both filtered by an optional key ``condition``."""
        snapshot, *changes = self._live_writes() or [None]
        layer_dfs = [
            (
                self._scan(snapshot)
                if snapshot
                else create_small_dataframe(self.spark, [], self.schema)
            )
        ]
        layer_dfs += [self._latest_rows(changes)] if changes else []
        return (
            layer_dfs
            if condition is None
            else [layer_df.filter(condition) for layer_df in layer_dfs]
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the table rows whose ``bucketed_by`` value appears in ``df``."""
        keys_df = self._aligned(df.select(self.bucketed_by).distinct())
        layer_dfs = self.layers(bucketed.build_pushdown_filter(df, self.bucketed_by))
        matched_df = self._overlaid(
            *[
                layer_df.join(keys_df, self.bucketed_by, "left_semi")
                for layer_df in layer_dfs
            ]
        )
        return matched_df.select(layer_dfs[0].columns)

    def written(self, version: int) -> DataFrame:
        """Return the input rows of the write with the given ``version``."""
        upsert_commit = _TableCommit(version, "changes")
        return self._scan(
            upsert_commit
            if self._is_committed(upsert_commit)
            else _TableCommit(version, "snapshot")
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents with ``df``."""
        self._check_is_next(version)
        self._save(df, _TableCommit(version, "snapshot"))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self._check_is_next(version)
        self._save(
            df, _TableCommit(version, "changes" if self.version >= 0 else "snapshot")
        )
        snapshot, *changes = self._live_writes()
        if len(changes) < self.compact_after:
            return
        if sum(map(self._bytes, changes)) >= self.rewrite_share * self._bytes(snapshot):
            self.compact()
        else:
            self._save(self._latest_rows(changes), _TableCommit(version, "merged"))

    def compact(self) -> None:
        """Merge the changes into a new snapshot, a plain Parquet folder that any tool can read."""
        if len(self._live_writes()) > 1:
            self._save(self.read(), _TableCommit(self.version, "snapshot"))

    def obsolete_folders(self) -> list[str]:
        """List the folders of earlier versions that have been superseded."""
        version = self.version
        live_commits = self._live_writes()
        return [
            self._folder(commit)
            for commit in self._history()
            if commit.version < version and commit not in live_commits
        ]

    def _bucket_count(self) -> int | None:
        live_commits = self._live_writes() if self.bucketed_by else []
        return (
            bucketed.get_bucket_count(self.spark, self._folder(live_commits[0]))
            if live_commits
            else None
        )

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the snapshot. With more partitions, a join would shuffle the snapshot to match."""
        n_buckets = self._bucket_count()
        return df.repartition(n_buckets, self.bucketed_by) if n_buckets else df

    def _overlaid(
        self, snapshot_df: DataFrame, changes_df: DataFrame | None = None
    ) -> DataFrame:
        if changes_df is None:
            return snapshot_df
        changes_df = self._aligned(changes_df)
        # A bucketed join requires plain equality on the bucket column, not null-safe equality.
        key_pairs = {key: (col(f"old.{key}"), col(f"new.{key}")) for key in self.keys}
        join_conditions = [
            old == new if key == self.bucketed_by else old.eqNullSafe(new)
            for key, (old, new) in key_pairs.items()
        ]
        unchanged_df = snapshot_df.alias("old").join(
            changes_df.alias("new"), reduce(operator.and_, join_conditions), "left_anti"
        )
        return unchanged_df.unionByName(changes_df)

    def _check_is_next(self, version: int) -> None:
        if version <= self.version:
            raise ValueError(
                f"{self.path} is already at version {self.version}; can't write {version}."
            )

    def _history(self) -> list[_TableCommit]:
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.child_names(self.spark, self.path)
        )
        return [_TableCommit(int(match[2]), match[1]) for match in matches if match]

    def _committed(self) -> Iterator[_TableCommit]:
        """Return the manifest's completed commits, newest first. Fall back to a full listing if it is unreadable."""
        manifest = filesystem.read_json(self.spark, f"{self.path}/{_MANIFEST}")
        if manifest is None:
            return filter(self._is_committed, sorted(self._history(), reverse=True))
        *earlier, latest = map(_TableCommit._make, manifest)
        return reversed([*earlier, latest] if self._is_committed(latest) else earlier)

    def _live_writes(self) -> list[_TableCommit]:
        """Return the latest committed snapshot, followed by the change commits to apply on top of it."""
        live_commits: list[_TableCommit] = []
        for commit in self._committed():
            is_superseded = commit.kind != "snapshot" and any(
                newer.kind == "merged" for newer in live_commits
            )
            if not is_superseded:
                live_commits.insert(0, commit)
                if commit.kind == "snapshot":
                    break
        return live_commits

    def _latest_rows(self, commits: Sequence[_TableCommit]) -> DataFrame:
        if len(commits) == 1:
            return self._scan(commits[0])
        versioned_dfs = [
            self._scan(commit).withColumn("_version", lit(commit.version))
            for commit in commits
        ]
        return get_latest_records(
            reduce(DataFrame.union, versioned_dfs), self.keys, ["_version"]
        ).drop("_version")

    def _folder(self, commit: _TableCommit) -> str:
        return f"{self.path}/{commit.kind}-{commit.version:08d}"

    def _is_committed(self, commit: _TableCommit) -> bool:
        return filesystem.is_committed(self.spark, self._folder(commit))

    def _bytes(self, commit: _TableCommit) -> int:
        return filesystem.size_in_bytes(self.spark, self._folder(commit))

    def _is_bucketed(self, commit: _TableCommit) -> bool:
        return self.bucketed_by is not None and commit.kind == "snapshot"

    def _scan(self, commit: _TableCommit) -> DataFrame:
        if self._is_bucketed(commit):
            return bucketed.read(
                self.spark, self._folder(commit), self.schema, self.bucketed_by
            )
        return self.spark.read.schema(self.schema).parquet(self._folder(commit))

    def _save(self, df: DataFrame, commit: _TableCommit) -> None:
        live_commits = self._live_writes()
        if self._is_bucketed(commit):
            bucketed.write(
                df,
                self._folder(commit),
                self.bucketed_by,
                sum(map(self._bytes, live_commits)),
            )
        elif n_buckets := self._bucket_count():
            # The input may come from a join with the snapshot; match its bucket count to avoid shuffling it.
            with overridden(
                df.sparkSession, {"spark.sql.shuffle.partitions": str(n_buckets)}
            ):
                df.sortWithinPartitions(self.bucketed_by).write.mode(
                    "overwrite"
                ).parquet(self._folder(commit))
        else:
            df.write.mode("overwrite").parquet(self._folder(commit))
        filesystem.write_json(
            self.spark, f"{self.path}/{_MANIFEST}", [*live_commits, commit]
        )
        filesystem.commit(self.spark, self._folder(commit))
