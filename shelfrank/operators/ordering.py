"""Order-dependent operators that keep partitions balanced under key skew.

A plain window sends all rows of a key to one task. These operators either filter rows before the
shuffle, or split each key into slices, process each slice and then reconcile the boundary rows.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    xxhash64,
)

from shelfrank.functions.time import floor_time
from shelfrank.session import get_shuffle_partitions

# Maximum time span that one task handles per key. Reconciling boundaries costs a few rows per key
# and slice, so the overhead is bounded by the time range rather than by event volume.
TIME_SLICE = timedelta(minutes=15)

# A slice of one key with more rows than this is split across tasks.
ROWS_PER_TASK = 1_000_000
# At most this many slices can each hold over 0.1% of all rows.
_MAX_SKEWED_SLICES = 1000


def get_partition_count(rows: DataFrame, load: int) -> int:
    """Return the number of partitions that `spread` uses for `load` expected output rows."""
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(load / ROWS_PER_TASK)
    )


def spread(rows: DataFrame, keys: Sequence[Column | str], load: int = 0) -> DataFrame:
    """Repartition `rows` by `keys` into enough partitions for `load` expected output rows.

    The count is explicit because Spark would otherwise coalesce the small input partitions.
    """
    return rows.repartition(get_partition_count(rows, load), *keys)


def find_skewed_keys(rows: DataFrame, key: str, fanout: int) -> list:
    """Return the most frequent `key` values whose count times `fanout` exceeds `ROWS_PER_TASK`."""
    skewed = rows.groupBy(key).count().filter(col("count") * fanout > ROWS_PER_TASK)
    return [
        row[key] for row in skewed.orderBy(desc("count"), key).take(_MAX_SKEWED_SLICES)
    ]


def lookup_skewed_slice(slices: DataFrame, place: Column) -> Column:
    """Look up `value` for the slice key `place` among the largest `slices`, or null if absent."""
    largest = slices.orderBy(desc("rows"), "place").limit(_MAX_SKEWED_SLICES)
    values = largest.agg(
        map_from_entries(collect_list(struct("place", "value")))
    ).scalar()
    return try_element_at(values, place)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, ranked from 1.

    Spark also applies the limit on the map side, so each task shuffles at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def top_n_overall(rows: DataFrame, key: str, score: str, n: int) -> DataFrame:
    """Return `rank`, `key` and `score` for the top `n` scores, breaking ties by lowest key."""
    top_rows = rows.orderBy(desc(score), key).limit(n)
    entry = struct((-col(score)).alias("_lack"), key, score)
    return (
        top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select((col("index") + 1).alias("rank"), f"entry.{key}", f"entry.{score}")
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`."""
    return top_n_per_group(rows, keys, order, 1, "_first").drop("_first")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    names: Sequence[str],
    slices: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add columns `names` with `value` lagged by 1, 2, ... rows per key, sorted by `order`.

    `order` must be unique within a key. `slices` splits a key into contiguous ranges of that order;
    by default the first order column is treated as a timestamp and bucketed by `TIME_SLICE`.
    """
    return _with_adjacent(
        rows, keys, order, value, names, slices, rows_per_task, descending=False
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    names: Sequence[str],
    slices: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add lead values at offsets 1, 2, ... as `names`. See `with_previous` for the arguments."""
    return _with_adjacent(
        rows, keys, order, value, names, slices, rows_per_task, descending=True
    )


def _split_skewed_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Add `_part` to subdivide slices at split points hash-sampled at 1 in `rows_per_task` rows."""
    slice_hash = xxhash64(*keys, "_slice")
    sort_key = struct(*order)
    sampled = sliced.filter(xxhash64(*keys, *order) % rows_per_task == 0)
    split_points = sampled.groupBy(slice_hash.alias("place")).agg(
        count("*").alias("rows"), collect_set(sort_key).alias("value")
    )
    with_splits = sliced.withColumn(
        "_part", lookup_skewed_slice(split_points, slice_hash)
    )
    return with_splits.withColumn(
        "_part", size(F.filter("_part", lambda split: split <= sort_key))
    )


def _with_adjacent(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    names: Sequence[str],
    slices: Column | None,
    rows_per_task: int,
    descending: bool,
) -> DataFrame:
    max_offset = len(names)
    ordering = [desc(name) if descending else asc(name) for name in order]
    slice_window = Window.partitionBy(*keys, "_slice", "_part").orderBy(*ordering)
    key_window = Window.partitionBy(*keys).orderBy(*ordering)

    def build_lag_columns(window: Window) -> dict[str, Column]:
        return {
            name: lag(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }

    rows = rows.withColumn(
        "_slice", floor_time(order[0], TIME_SLICE) if slices is None else slices
    )
    # Repartition explicitly, or Spark would shuffle separately for interior and boundary rows.
    partitioned = _split_skewed_slices(rows, keys, order, rows_per_task).repartition(
        *keys, "_slice", "_part"
    )
    sliced = partitioned.withColumns(
        {
            "_opens": F.row_number().over(slice_window) <= max_offset,
            "_closes": lead(lit(True), max_offset).over(slice_window).isNull(),
            **build_lag_columns(slice_window),
        }
    )
    is_head = col("_opens")
    head_rows = (
        sliced.filter(is_head | col("_closes"))
        .withColumns(build_lag_columns(key_window))
        .filter(is_head)
    )
    return (
        sliced.filter(~is_head)
        .unionByName(head_rows)
        .drop("_slice", "_part", "_opens", "_closes")
    )


def collapse_to_periods(
    points: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive rows with equal `values` into `[valid_from, valid_to)` periods.

    `points` has one row per key and `ts`, valid until the key's next row. Comparison is null-safe,
    and `valid_to` is null for the last period.
    """
    state = struct(*values)
    lagged = with_previous(
        points.select(key, "ts", *values), [key], ["ts"], state, ["_before"]
    )
    changes = lagged.filter(~state.eqNullSafe(col("_before"))).drop("_before")
    periods = with_next(changes, [key], ["ts"], "ts", ["valid_to"])
    return periods.select(key, col("ts").alias("valid_from"), "valid_to", *values)


def prune_to_range(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Filter `table` to the min/max range of column `name` in `rows`, enabling data skipping."""
    return table.filter(col(name).between(*bounds(rows, name)))


def bounds(rows: DataFrame, name: str) -> tuple[Column, Column]:
    """Compute the minimum and maximum of an integer or timestamp column, as literals.

    Filters built from them are pushed down to the Parquet scan. Both are null for empty input.
    """
    is_timestamp = dict(rows.dtypes)[name] == "timestamp"
    numeric = unix_micros(name) if is_timestamp else col(name)
    low, high = (
        lit(n).cast("bigint") for n in rows.agg(F.min(numeric), F.max(numeric)).first()
    )
    return (
        (timestamp_micros(low), timestamp_micros(high)) if is_timestamp else (low, high)
    )
