"""Versioned Parquet tables for clusters without a transactional table format.

Each batch is written to a new directory and becomes visible once the latest manifest lists it.
Files are immutable, so readers always see a consistent snapshot and an interrupted write leaves the
previous version intact. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from creditloom.errors import InputError
from creditloom.operators.joins import MAX_BROADCAST_ROWS
from creditloom.operators.ranking import first_per_key
from creditloom.sources.files import (
    join_path,
    exists,
    list_names,
    write_text_atomic,
    read_text,
)
from creditloom.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_literal_df,
)
from creditloom.sources.scratch import materialize

# Spark config key and default for the number of buckets in a new table.
BUCKETS_OPTION = "creditloom.store.buckets"
BUCKETS = 8

_BUCKET_COLUMN = "bucket"


class _Commit(NamedTuple):
    """A commit directory with rows up to ``version``; ``buckets`` lists those still active."""

    name: str
    version: int
    buckets: Sequence[int]


class _Manifest(NamedTuple):
    """A table snapshot as of commit ``number``, listing the active commits oldest first."""

    number: int = 0
    version: int = 0
    buckets: int = 0
    commits: Sequence[_Commit] = ()


@dataclass
class VersionedTable:
    """A Parquet table that upserts batches on ``key``, or appends them if no key is set.

    Files are partitioned by ``partition_by`` or by a hash of ``bucket_by`` to allow pruning.
    Upserts are copy-on-write: they rewrite the affected buckets, or the whole table if unbucketed,
    so reads are plain scans. Appends are compacted once there are ``max_changes`` active commits.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    max_changes: int = 32
    _known: _Manifest = field(default=_Manifest(), init=False, repr=False)

    def __post_init__(self) -> None:
        file_names = list_names(self.spark, join_path(self.path, "_manifests"))
        if manifest_files := [name for name in file_names if name.endswith(".json")]:
            self._known = self._manifest(int(manifest_files[-1].removesuffix(".json")))

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return self._latest().version

    def read(self) -> DataFrame:
        return self._scan().select(*self.schema)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which must contain distinct key values.

        Partitions, buckets and row groups that cannot match are pruned. Small key sets are
        broadcast to avoid shuffling the table. ``keys_df`` is evaluated twice.
        """
        if not self.version():
            return self.read()
        range_column = keys_df.columns[0]
        can_prune = (self.bucket_by or self.partition_by) in keys_df.columns
        partitions_expr = collect_set(self._part()) if can_prune else lit(None)
        key_stats = keys_df.agg(
            count("*"), F.min(range_column), F.max(range_column), partitions_expr
        )
        n_keys, min_key, max_key, partitions = key_stats.first()
        scan_filter = col(range_column).between(min_key, max_key)
        if can_prune:
            scan_filter &= col(self._part_name()).isin(partitions)
        lookup_df = broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df
        matched_df = (
            self._scan()
            .filter(scan_filter)
            .join(lookup_df, keys_df.columns, "left_semi")
        )
        return matched_df.select(*self.schema)

    def changes(self, after: int) -> DataFrame:
        """Return the current rows that were inserted or updated after version ``after``."""
        return self._scan(after).filter(col("_version") > after).select(*self.schema)

    def write(
        self, rows: DataFrame, removed: Column | None = None, version: int | None = None
    ) -> None:
        """Commit a batch as the next version, or as an explicit later ``version``.

        In a keyed table, rows matching the ``removed`` predicate delete their keys.
        """
        version = version or self.version() + 1
        batch = self._batch(rows, version, removed)
        if self.key:
            self._upsert(batch, version)
            return
        if len(self._latest().commits) >= self.max_changes:
            self._commit(self._scan(), self.version())
        self._commit(batch.filter(~col("_removed")), version, adds=True)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows`` as the next version."""
        version = self.version() + 1
        self._commit(self._batch(rows, version), version)

    def superseded_paths(self) -> list[str]:
        """List old commit directories unreferenced by the latest version, for a retention job."""
        latest = self._latest()
        active_paths = [self._folder(commit.name) for commit in latest.commits]
        lower_bound = self._folder("")
        upper_bound = self._folder(f"{latest.number + 1:010d}")
        paths = [
            join_path(self.path, name) for name in list_names(self.spark, self.path)
        ]
        return [
            path
            for path in paths
            if lower_bound < path < upper_bound and path not in active_paths
        ]

    def _batch(
        self, rows: DataFrame, version: int, removed: Column | None = None
    ) -> DataFrame:
        flagged_df = rows.withColumn(
            "_removed", lit(False) if removed is None else removed
        )
        batch = conform_to_schema(
            flagged_df, {**self.schema, "_removed": "boolean"}, self.path
        )
        return batch.withColumn("_version", lit(version).cast("bigint"))

    def _upsert(self, batch: DataFrame, version: int) -> None:
        existing_df, affected_buckets = self._scan(), None
        if self.bucket_by in self.key and self.version():
            batch = materialize(batch)
            (affected_buckets,) = batch.agg(collect_set(self._part())).first()
            existing_df = existing_df.filter(col(_BUCKET_COLUMN).isin(affected_buckets))
        combined_df = batch.union(
            existing_df.withColumn("_removed", lit(False)).select(*batch.columns)
        )
        latest_df = first_per_key(combined_df, self.key, [desc("_version")])
        self._commit(latest_df.filter(~col("_removed")), version, affected_buckets)

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        buckets: Sequence[int] | None = None,
        adds: bool = False,
    ) -> None:
        """Commit ``rows``, replacing ``buckets`` (default: all), or appending if ``adds`` is set."""
        latest = self._latest()
        commit_number = latest.number + 1
        commit_name = f"{commit_number:010d}-{uuid.uuid4().hex}"
        output_df = rows.select(*self.schema, "_version")
        if partition_column := self._part_name():
            output_df = output_df.withColumn(partition_column, self._part()).hint(
                "rebalance", partition_column
            )
        output_df.write.parquet(self._folder(commit_name), partitionBy=partition_column)

        written_buckets = set(range(self._buckets()) if buckets is None else buckets)
        stale_buckets = set() if adds else written_buckets
        commits = [
            old._replace(buckets=sorted({*old.buckets} - stale_buckets))
            for old in latest.commits
        ]
        commits.append(_Commit(commit_name, version, sorted(written_buckets)))
        active_commits = [commit for commit in commits if commit.buckets]
        manifest = _Manifest(commit_number, version, self._buckets(), active_commits)
        write_text_atomic(
            self.spark,
            self._manifest_path(commit_number),
            json.dumps(manifest._asdict()),
        )
        self._known = manifest

    def _part_name(self) -> str | None:
        return _BUCKET_COLUMN if self.bucket_by else self.partition_by

    def _part(self) -> Column:
        if self.bucket_by:
            bucket_key = col(self.bucket_by).cast(self.schema[self.bucket_by])
            return pmod(xxhash64(bucket_key), lit(self._buckets())).cast("int")
        return col(self.partition_by)

    def _buckets(self) -> int:
        if not self.bucket_by:
            return 1
        return self._known.buckets or int(
            self.spark.conf.get(BUCKETS_OPTION, str(BUCKETS))
        )

    def _folder(self, commit_name: str) -> str:
        return join_path(self.path, f"commit={commit_name}")

    def _manifest_path(self, commit_number: int) -> str:
        return join_path(self.path, "_manifests", f"{commit_number:010d}.json")

    def _manifest(self, commit_number: int) -> _Manifest:
        payload = json.loads(read_text(self.spark, self._manifest_path(commit_number)))
        if "version" not in payload:
            raise InputError(f"{self.path} has an older layout; build the store anew")
        return _Manifest(**payload)._replace(
            commits=[_Commit(*entry) for entry in payload["commits"]]
        )

    def _latest(self) -> _Manifest:
        commit_number = self._known.number
        while exists(self.spark, self._manifest_path(commit_number + 1)):
            commit_number += 1
        if commit_number != self._known.number:
            self._known = self._manifest(commit_number)
        return self._known

    def _scan(self, after: int = 0) -> DataFrame:
        """Read the active rows from commits newer than version ``after``."""
        commits = [
            commit for commit in self._latest().commits if commit.version > after
        ]
        bucket_schema = {_BUCKET_COLUMN: "int"} if self.bucket_by else {}
        schema = {
            **self.schema,
            "_version": "bigint",
            "commit": "string",
            **bucket_schema,
        }
        if not commits:
            return create_literal_df(self.spark, [], schema).limit(0)
        paths = [self._folder(commit.name) for commit in commits]
        df = (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if not self.bucket_by:
            return df
        active_buckets = [
            f"{commit.name}/{bucket}" for commit in commits for bucket in commit.buckets
        ]
        return df.filter(
            concat_ws("/", "commit", col(_BUCKET_COLUMN).cast("string")).isin(
                active_buckets
            )
        )
