"""Build snapshots, histories and diffs from a changelog of upserts and deletes.

A key's state at a given time is its latest change by `(ts, version)` at or before that time. The
key is active only if that change is an upsert.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, struct, when

from shelfrank.functions.time import Instant, to_timestamp_column
from shelfrank.operators.joins import asof_join, lookup_join
from shelfrank.operators.ordering import (
    TIME_SLICE,
    first_per_group,
    prune_to_range,
    with_next,
)
from shelfrank.sources.feeds import RECORD_ORDER, UPSERT, Feed

CHANGE_ORDER = ("ts", "version")


def is_upsert() -> Column:
    """Return whether the change is an upsert."""
    return col("op") == UPSERT


def is_valid_at(at: Instant) -> Column:
    """Return whether `at` is in `[valid_from, valid_to)`. A null `valid_to` is open-ended."""
    timestamp = to_timestamp_column(at)
    end = col("valid_to")
    return (col("valid_from") <= timestamp) & (end.isNull() | (timestamp < end))


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return first_per_group(changes, keys, [desc(name) for name in CHANGE_ORDER])


def latest_by_key(changes: DataFrame, key: str, as_of: Instant) -> DataFrame:
    """Return the latest record for each key that is active at `as_of`.

    Deletes are filtered out last, so older versions cannot reappear.
    """
    return get_latest_changes(
        changes.filter(col("ts") <= to_timestamp_column(as_of)), key
    ).filter(is_upsert())


def changes_of(changes: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter the changelog to the keys present in `keys`."""
    return lookup_join(changes, keys.distinct(), keys.columns, "left_semi")


def trim_changelog(
    changes: DataFrame, key: str, start: Instant, end: Instant
) -> DataFrame:
    """Compact the changelog while preserving every key's state throughout `[start, end]`."""
    in_range = changes.filter(
        (col("ts") > to_timestamp_column(start))
        & (col("ts") <= to_timestamp_column(end))
    )
    return latest_by_key(changes, key, start).unionByName(in_range)


def with_valid_to(changes: DataFrame, key: str) -> DataFrame:
    """Deduplicate changes and add `valid_to`: the `ts` of the key's next change, or null."""
    return with_next(changes.distinct(), [key], CHANGE_ORDER, "ts", ["valid_to"])


def to_validity_periods(changes: DataFrame) -> DataFrame:
    """Keep upserts with a non-empty `[ts, valid_to)` period and rename `ts` to `valid_from`."""
    has_duration = ~col("valid_to").eqNullSafe(col("ts"))
    return changes.filter(is_upsert() & has_duration).withColumnRenamed(
        "ts", "valid_from"
    )


def build_scd2_history(changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history with non-overlapping `[valid_from, valid_to)` periods per key."""
    return to_validity_periods(with_valid_to(changes.drop("arrived_at"), key)).drop(
        "op"
    )


def enrich_asof(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    at: Instant = "ts",
    time_slice: timedelta = TIME_SLICE,
) -> DataFrame:
    """Add `columns` from the state of each row's key as of `at`, or nulls if the key is inactive.

    A key's state is replicated to every `time_slice` in which it has rows, so use a longer slice
    when rows are sparse in time.

    Streaming DataFrames cannot be sorted, so they are joined against all versions of each key
    instead. If some keys have a very large number of versions, call this inside `foreachBatch`.
    """
    if df.isStreaming:
        versions = build_scd2_history(changes, key).select(
            col(key).alias("_key"), "valid_from", "valid_to", *columns
        )
        matched = df.join(versions, (col(key) == col("_key")) & is_valid_at(at), "left")
        return matched.select(*df.columns, *columns)
    state = struct(*CHANGE_ORDER, when(is_upsert(), struct(*columns)).alias("live"))
    joined = asof_join(
        df,
        changes,
        [key],
        at=at,
        mark_at="ts",
        value=state,
        name="_state",
        time_slice=time_slice,
    )
    return joined.select(*df.columns, "_state.live.*")


def join_periods(df: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Inner join each row to its key's period containing `ts`. A key's periods must not overlap."""
    value_columns = [
        name for name in periods.columns if name not in (key, "valid_from")
    ]
    period = struct("valid_from", *value_columns)
    joined = asof_join(
        df, periods, [key], at="ts", mark_at="valid_from", value=period, name="_period"
    )
    return joined.select(*df.columns, "_period.*").filter(is_valid_at("ts"))


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys in `facts` missing from `dimension`, with their counts in `rows`."""
    counts = facts.dropna(subset=[key]).groupBy(key).agg(count("*").alias("rows"))
    return counts.join(dimension, key, "left_anti")


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed keys with their new values and a `change_type` of insert, update or delete.

    All non-key columns of `new` are compared using null-safe equality.
    """
    values = struct(*[name for name in new.columns if name not in keys])
    before, after = col("_old"), col("_new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select(*keys, values.alias("_old"))
        .join(new.select(*keys, values.alias("_new")), list(keys), "full_outer")
        .filter(~before.eqNullSafe(after))
        .select(*keys, change_type.alias("change_type"), "_new.*")
    )


def deduplicate_records(df: DataFrame, feed: Feed, *tie_breakers: Column) -> DataFrame:
    """Keep one row per `feed.identity`: the archived row (null offset), else the first received."""
    order = [col("log_offset").isNotNull(), *RECORD_ORDER, *tie_breakers]
    return first_per_group(df, feed.identity, order)


def get_unarchived_records(
    records: DataFrame, archive: DataFrame, feed: Feed
) -> DataFrame:
    """Return the first copy of each decoded record not yet archived, in the archive's schema."""
    archived_keys = (
        prune_to_range(archive, records, feed.identity[0])
        .select(*feed.identity)
        .distinct()
    )
    unarchived = deduplicate_records(records, feed).join(
        archived_keys, archived_keys.columns, "left_anti"
    )
    return unarchived.select(*feed.columns)
