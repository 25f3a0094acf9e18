"""Parquet tables with idempotent batch writes, so retries after a failure do not duplicate rows.

Every write goes to a new directory, `<table>/batch=<n>/attempt=<k>`, and is committed by a marker
file. Readers use the latest committed attempt of a batch, so they never see a partial write, and
rewriting a batch replaces it. Files are never overwritten in place.
"""

import json
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import DateType, StructType

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import ROWS_PER_TASK, get_partition_count
from shelfrank.session import cached, get_shuffle_partitions
from shelfrank.sources.folders import ManagedFileSystem
from shelfrank.sources.partitioning import Partitioning

BATCH_COLUMN = "batch"

# Number of table versions to retain. Retrying a batch requires the previous version.
KEEP_VERSIONS_KEY = "spark.shelfrank.keepVersions"
_DEFAULT_KEEP, _LEAST_KEEP = 10, 2

# One in this many rows is sampled to decide how to repartition a batch. The output is not sampled.
_PROBE_STEP = 1000

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _BatchStore:
    """Base class for tables of numbered batches, each committed once its `_marker` file exists."""

    _marker = "_SUCCESS"

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keep = max(
            _LEAST_KEEP, int(spark.conf.get(KEEP_VERSIONS_KEY, str(_DEFAULT_KEEP)))
        )
        self._folders = ManagedFileSystem(spark, path)

    def batches(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed batch IDs, newest first, optionally only those below `before`."""
        batch_ids = self._folders.numbers(self.path, BATCH_COLUMN)
        return (
            n for n in batch_ids if (before is None or n < before) and self.location(n)
        )

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID (below `before`, if given), or None."""
        return next(self.batches(before), None)

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        last_id = self.last_batch()
        return 0 if last_id is None else last_id + 1

    def location(self, batch: int) -> str | None:
        """Return the directory of the batch's latest committed attempt, or None."""
        paths = (
            p
            for p in self._attempts(batch)
            if self._folders.exists(f"{p}/{self._marker}")
        )
        return next(paths, None)

    def _attempts(self, batch: int) -> list[str]:
        batch_dir = f"{self.path}/{BATCH_COLUMN}={batch}"
        return [
            f"{batch_dir}/attempt={n}"
            for n in self._folders.numbers(batch_dir, "attempt")
        ]

    def _new_attempt(self, batch: int) -> str:
        parent = f"{self.path}/{BATCH_COLUMN}={batch}"
        path = f"{parent}/attempt={max(self._folders.numbers(parent, 'attempt'), default=-1) + 1}"
        self._folders.make(path)
        return path

    def _newest(self, count: int) -> set[str]:
        return set(map(self.location, islice(self.batches(), count)))

    def _nothing(self, schema: StructType) -> DataFrame:
        nulls = [
            f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        ]
        return self.spark.range(0).selectExpr(*nulls).limit(0)


class BatchLog(_BatchStore):
    """A table of numbered batches. Read all of them as a log, or the latest as a snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write `df` as the full contents of `batch` and return the written rows."""
        attempt_dir = self._new_attempt(batch)
        df = df.select(*self.schema.names)
        if any(self.schema[name].dataType == DateType() for name in self.partition_by):
            # Rebalance to avoid one small file per task and date. Large dates are still split.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.partitionBy(*self.partition_by).options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(attempt_dir, "append")
        return self._scan([attempt_dir]).drop(BATCH_COLUMN)

    def append(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next batch and return the written rows."""
        return self.write(df, self.next_batch())

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with IDs below `before`."""
        return self.read_numbered(before=before).drop(BATCH_COLUMN)

    def read_batch(self, batch: int | None) -> DataFrame:
        """Read one batch. Return an empty DataFrame if it does not exist."""
        return self._read([] if batch is None else [batch]).drop(BATCH_COLUMN)

    def read_numbered(
        self, after: int | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the batches strictly between `after` and `before`, including the `batch` column."""
        batch_ids = self._folders.numbers(self.path, BATCH_COLUMN)
        return self._read(
            n
            for n in batch_ids
            if (after is None or n > after) and (before is None or n < before)
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch (with an ID below `before`, if given)."""
        return self.read_batch(self.last_batch(before))

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._scan([path for path in map(self.location, batch_ids) if path])

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(BATCH_COLUMN, "long")
        if not paths:
            return self._nothing(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


class SnapshotTable(BatchLog):
    """A small table that each batch rewrites in full.

    Retains the latest `keep` versions. Older ones are deleted only if this instance wrote them.
    """

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        written_df = super().write(df, batch)
        if len(self._folders.made) > self.keep:
            for attempt_dir in self._folders.made - self._newest(self.keep):
                self._folders.remove(attempt_dir)
        return written_df


class PartitionedTable(_BatchStore):
    """A versioned table in which each batch reads and writes only the affected partitions.

    Each batch is a table version. Alongside its Parquet data it stores a manifest listing the
    directories of every partition, so unchanged partitions are not rewritten.

    Attributes:
        key: Columns that identify a row, or a group of rows that is replaced as a unit. Rows with
            the same key must belong to the same partition.
    """

    _marker = "_partitions.json"

    # Compaction threshold: a partition with this many directories is compacted on its next append.
    most_pieces = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partitioning = partitioning
        self.key = list(key)
        self._own_pieces: dict[str, set[str]] = {}

    def partitions(self, before: int | None = None) -> set[int]:
        """Return the IDs of non-empty partitions, currently or prior to batch `before`."""
        return set(self._pieces(before))

    def changed(self, since: int, before: int | None = None) -> set[int]:
        """Return the IDs of partitions appended to or rewritten from batch `since` onwards."""
        previous = self._pieces(since)
        return {
            n for n, paths in self._pieces(before).items() if paths != previous.get(n)
        }

    def read(
        self, before: int | None = None, only: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest version, or the one prior to batch `before`. `only` prunes partitions."""
        selected = (
            paths
            for n, paths in self._pieces(before).items()
            if only is None or n in only
        )
        return self._scan(path for paths in selected for path in paths)

    def near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table, pruned to the partitions and partitioning-column range of `df`."""
        if not self.partitions(before):
            return self._scan([])
        partitions, low, high = self.partitioning.extent(df)
        pruned_df = self.read(before, partitions)
        return pruned_df.filter(col(self.partitioning.column).between(low, high))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join on all columns of `keys`, which must include the partitioning column."""
        return lookup_join(
            self.near(keys, before), keys.distinct(), keys.columns, "left_semi"
        )

    def append(self, df: DataFrame, batch: int, in_ranges: bool = False) -> DataFrame:
        """Append `df` and return the written rows.

        Set `in_ranges` to skip the rebalance if `df` is already range-partitioned by the
        partitioning column.
        """
        attempt, manifest = self._new_attempt(batch), self._pieces(batch)
        added = self._write(df, attempt, "rows", in_ranges)
        if to_compact := {
            n for n in added if len(manifest.get(n, ())) >= self.most_pieces
        }:
            manifest |= self._write(self.read(batch, to_compact), attempt, "gathered")
        self._commit(
            attempt,
            manifest | {n: manifest.get(n, []) + new for n, new in added.items()},
        )
        return self._scan(path for (path,) in added.values())

    def append_new(self, df: DataFrame, batch: int) -> DataFrame:
        """Append the distinct rows whose key is not yet in the table, and return only those."""
        df = df.select(*self.schema.names)
        existing_keys_df = self.near(df, batch).select(*self.key)
        counts_df = df.sample(1 / _PROBE_STEP, seed=0).groupBy(*self.key).count()
        estimated_rows, max_rows_per_key = (
            (n or 0) * _PROBE_STEP
            for n in counts_df.agg(F.sum("count"), F.max("count")).first()
        )
        if max_rows_per_key > ROWS_PER_TASK:
            df = df.distinct()
        new_df = df.join(existing_keys_df, self.key, "left_anti")
        # A single shuffle both co-locates duplicates and sets the file layout. Unless the batch
        # is very large, leave the partition count unset so that Spark can coalesce partitions.
        range_cols = dict.fromkeys([self.partitioning.column, *self.key])
        num_tasks = get_partition_count(df, estimated_rows)
        count_args = (
            [num_tasks] if num_tasks > get_shuffle_partitions(df.sparkSession) else []
        )
        repartitioned_df = new_df.repartitionByRange(*count_args, *range_cols)
        return self.append(repartitioned_df.distinct(), batch, in_ranges=True)

    def replace(
        self, df: DataFrame, batch: int, partitions: Container[int] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in `df` and return the written rows.

        Any other partitions listed in `partitions` are dropped.
        """
        attempt_dir = self._new_attempt(batch)
        retained = {
            n: paths for n, paths in self._pieces(batch).items() if n not in partitions
        }
        written = self._write(df, attempt_dir, "rows")
        self._commit(attempt_dir, retained | written)
        return self._scan(path for (path,) in written.values())

    def update(
        self, df: DataFrame, batch: int, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the affected partitions by applying `combine` to their rows unioned with `df`."""
        df = df.select(*self.schema.names)
        affected = (
            self.partitioning.extent(df).partitions if self.partitions(batch) else ()
        )
        return self.replace(
            combine(self.read(batch, affected).union(df)), batch, affected
        )

    def merge(
        self, df: DataFrame, batch: int, clear: Column | DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows for its keys.

        `clear` specifies keys to delete unless the batch also upserts rows for them. It is either
        a predicate marking deletes in `df`, or a DataFrame of keys and their partitioning column.
        """
        is_delete = clear if isinstance(clear, Column) else lit(False)
        changes_df = df.select(*self.schema.names, is_delete.alias("_cleared"))
        if isinstance(clear, DataFrame):
            key_cols = dict.fromkeys([*self.key, self.partitioning.column])
            deletes_df = clear.select(*key_cols, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        if not self.partitions(batch):
            self.replace(changes_df.filter("NOT _cleared"), batch)
            return
        with cached(changes_df):
            affected = self.partitioning.extent(changes_df).partitions
            unchanged_df = self.read(batch, affected).join(
                changes_df, self.key, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.filter("NOT _cleared").drop("_cleared")
            )
            self.replace(merged_df, batch, affected)

    def clean(self, keep: int) -> None:
        """Delete files this instance wrote that the latest `keep` versions do not reference."""
        retained_dirs = self._newest(keep)
        referenced = self._needed_by(retained_dirs)
        for attempt_dir in self._folders.made - retained_dirs:
            owned_paths = self._own_pieces.pop(attempt_dir, set())
            if owned_paths.isdisjoint(referenced):
                self._folders.remove(attempt_dir)
                continue
            for path in owned_paths - referenced:
                self._folders.remove(attempt_dir, path.removeprefix(f"{attempt_dir}/"))
            self._own_pieces[attempt_dir] = owned_paths & referenced

    def superseded(self) -> list[str]:
        """List data directories, from any writer, that the latest version does not reference."""
        partition_col = self.partitioning.name
        referenced = self._needed_by(self._newest(1))
        all_paths = (
            f"{attempt_dir}/{subdir}/{partition_col}={label}"
            for batch in self._folders.numbers(self.path, BATCH_COLUMN)
            for attempt_dir in self._attempts(batch)
            for subdir in ("rows", "gathered")
            for label in self._folders.values(f"{attempt_dir}/{subdir}", partition_col)
        )
        return [path for path in all_paths if path not in referenced]

    def _listed_in(self, attempt_dir: str) -> dict[int, list[str]]:
        manifest = json.loads(self._folders.read_text(f"{attempt_dir}/{self._marker}"))
        return {
            int(n): [f"{self.path}/{p}" for p in paths] for n, paths in manifest.items()
        }

    def _needed_by(self, attempt_dirs: Iterable[str]) -> set[str]:
        return {
            p
            for d in attempt_dirs
            for paths in self._listed_in(d).values()
            for p in paths
        }

    def _pieces(self, before: int | None) -> dict[int, list[str]]:
        last_id = self.last_batch(before)
        return {} if last_id is None else self._listed_in(self.location(last_id))

    def _write(
        self, df: DataFrame, attempt_dir: str, subdir: str, in_ranges: bool = False
    ) -> dict[int, list[str]]:
        spec = self.partitioning
        output_dir = f"{attempt_dir}/{subdir}"
        labelled_df = df.select(*self.schema.names, spec.label().alias(spec.name))
        # Write one file per partition unless it is large. Sort so range filters skip row groups.
        output_df = (
            labelled_df if in_ranges else labelled_df.hint("rebalance", spec.name)
        )
        output_df = output_df.sortWithinPartitions(spec.name, spec.column)
        output_df.write.partitionBy(spec.name).parquet(output_dir, compression="zstd")
        labels = self._folders.values(output_dir, spec.name)
        written = {
            spec.parse(label): [f"{output_dir}/{spec.name}={label}"] for label in labels
        }
        self._own_pieces.setdefault(attempt_dir, set()).update(*written.values())
        return written

    def _commit(self, attempt_dir: str, manifest: dict[int, list[str]]) -> None:
        relative = {
            n: [p.removeprefix(f"{self.path}/") for p in ps]
            for n, ps in manifest.items()
        }
        self._folders.write_text(f"{attempt_dir}/{self._marker}", json.dumps(relative))
        if len(self._folders.made) > self.keep:
            self.clean(self.keep)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if path_list := list(paths):
            return self.spark.read.schema(self.schema).parquet(*path_list)
        return self._nothing(self.schema)


class HighWaterMark:
    """Tracks the running maximum of timestamp columns, persisted after every batch."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self.names = list(columns)
        self.log = SnapshotTable(
            spark, path, ", ".join(f"{name} timestamp" for name in columns)
        )

    def advance(self, df: DataFrame, batch: int) -> None:
        """Update the high-water marks with the values in `df`."""
        combined_df = self.log.latest(before=batch).union(df.select(*self.names))
        self.log.write(
            combined_df.agg(*[F.max(name).alias(name) for name in self.names]), batch
        )

    def micros(self, before: int | None = None) -> Sequence[int | None]:
        """Return the high-water marks in epoch microseconds, currently or prior to batch `before`.

        A mark is None until its column has had a non-null value.
        """
        row = self.log.latest(before).select(*map(unix_micros, self.names)).first()
        return row or [None] * len(self.names)

    def marks(self, before: int | None = None) -> list[Column]:
        """Return the high-water marks as timestamp literals."""
        return [
            timestamp_micros(lit(value).cast("bigint")) for value in self.micros(before)
        ]


def write_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the next version of the table at `path` and return the written rows."""
    return BatchLog(df.sparkSession, path, df.schema, partition_by).append(df)
