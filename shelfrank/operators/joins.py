"""Temporal joins whose cost stays linear when a join key is skewed on both sides."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.time import (
    Instant,
    epoch_micros,
    floor_time,
    to_timestamp_column,
    micros,
    shift_time,
)
from shelfrank.operators.ordering import ROWS_PER_TASK, TIME_SLICE, lookup_skewed_slice


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small; otherwise adaptive query execution (AQE)
    splits hot keys across tasks. However, AQE skips the split when the join shares its partitioning
    with an upstream or downstream aggregate, and later stages inherit the skew. Adding a hash of
    the keys as an extra join key gives the join a partitioning that no other operator can share.
    """
    key_hash = F.hash(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    left, right = (side.withColumn("_route", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def _shard_skewed_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Union both sides with a `_shard`, salting `left` and replicating `right` in skewed groups."""
    group_hash = xxhash64(
        *[col(name).try_cast(left.schema[name].dataType) for name in group_cols]
    )
    group_counts = left.groupBy(*group_cols).agg(count("*").alias("rows"))
    skewed_groups = group_counts.filter(col("rows") > rows_per_task).withColumns(
        {"place": group_hash, "value": ceil(col("rows") / rows_per_task)}
    )
    num_shards = coalesce(lookup_skewed_slice(skewed_groups, group_hash), lit(1))
    salted = left.withColumn("_shard", pmod(xxhash64(*left.columns), num_shards))
    shard_ids = explode_outer(sequence(lit(0), col("_shard") - 1))
    replicated = right.withColumn("_shard", num_shards).withColumn("_shard", shard_ids)
    return salted.unionByName(replicated, allowMissingColumns=True)


def cumulative_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    position: Column,
    mark_position: Column,
    slice_width: int,
    value: Column,
    combine: Callable[[Column | str], Column],
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add to each left row the cumulative aggregate of `value` over matching right rows.

    Right rows match on `keys` and `mark_position <= position`; both positions are integers.
    `combine` must be associative, like `max`, `min` or `sum`. Unmatched left rows get null.

    Both sides are unioned and sorted rather than paired, within slices of `slice_width` positions.
    Each slice is seeded with the aggregate of all earlier slices. In a skewed slice, left rows are
    sharded across tasks and right rows are replicated to every shard.
    """

    def with_slice(df: DataFrame, at: Column) -> DataFrame:
        slice_id = call_function("div", at, lit(slice_width))
        return df.withColumns({"_position": at, "_slice": slice_id})

    def accumulate(
        df: DataFrame, partition_cols: Sequence[str], *order: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            df.withColumn(name, combine(name).over(running_frame))
            .filter("_asks")
            .drop("_asks")
        )

    queries = with_slice(left, position).withColumn("_asks", lit(True))
    position_totals = (
        with_slice(right.dropna(subset=list(keys)), mark_position)
        .groupBy(*keys, "_slice", "_position")
        .agg(combine(value).alias(name))
    )
    query_slices = queries.groupBy(*keys, "_slice").agg(count("*").alias("_rows"))
    slice_totals = position_totals.groupBy(*keys, "_slice").agg(
        combine(name).alias(name)
    )
    prefix_totals = accumulate(
        query_slices.select(
            *keys, "_slice", (col("_rows") > 0).alias("_asks")
        ).unionByName(slice_totals, allowMissingColumns=True),
        keys,
        "_slice",
        asc_nulls_last("_asks"),
    ).filter(col(name).isNotNull())

    partial_totals = position_totals.unionByName(
        prefix_totals, allowMissingColumns=True
    )
    sharded = _shard_skewed_groups(
        queries, partial_totals, [*keys, "_slice"], rows_per_task
    )
    order = asc_nulls_first("_position"), asc_nulls_first("_asks")
    result = accumulate(sharded, [*keys, "_slice", "_shard"], *order)
    return result.drop("_slice", "_shard", "_position")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    at: Instant,
    mark_at: Instant,
    value: Column,
    name: str,
    combine: Callable[[Column | str], Column] = F.max,
    forward: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    time_slice: timedelta = TIME_SLICE,
) -> DataFrame:
    """Add to each left row the maximum `value` among its key's right rows with `mark_at <= at`.

    If `value` is a struct starting with the right row's timestamp, this selects the latest match.
    `combine=F.sum` gives a running total instead, and `forward` matches on `mark_at >= at`.
    """
    direction = -1 if forward else 1
    return cumulative_join(
        left,
        right,
        keys,
        position=epoch_micros(at) * direction,
        mark_position=epoch_micros(mark_at) * direction,
        slice_width=micros(time_slice),
        value=value,
        combine=combine,
        name=name,
        rows_per_task=rows_per_task,
    )


def count_in_forward_window(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Instant,
    span: timedelta,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `hits` and `first_hit`: the count and earliest `ts` of right rows in `[at, at + span)`.

    The window covers the end of one period of length `span` and the start of the next. Each right
    row is therefore also copied one period earlier, where it counts for the left rows it precedes.
    One sorted pass per key and period then computes all results without a pairwise join.
    """
    original = struct(
        col("ts").alias("_at"), col("ts").alias("_own"), lit(None).alias("_next")
    )
    shifted = struct(
        shift_time("ts", -span).alias("_at"),
        lit(None).alias("_own"),
        col("ts").alias("_next"),
    )
    entries = right.select(*keys, inline(array(original, shifted)))
    queries = left.withColumns({"_at": to_timestamp_column(at), "_asks": lit(True)})
    bucketed = (
        side.withColumn("_period", floor_time("_at", span))
        for side in (queries, entries)
    )

    latest_first = desc("_at"), asc_nulls_first("_asks")
    period_window = Window.partitionBy(*keys, "_period", "_shard").orderBy(
        *latest_first
    )
    running_frame = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_hits = count("_next").over(full_frame) - count("_next").over(running_frame)
    first_next_hit = when(next_hits > 0, F.min("_next").over(full_frame))
    return (
        _shard_skewed_groups(*bucketed, [*keys, "_period"], rows_per_task)
        .withColumns(
            {
                "hits": count("_own").over(running_frame) + next_hits,
                "first_hit": coalesce(
                    F.min("_own").over(running_frame), first_next_hit
                ),
            }
        )
        .filter("_asks")
        .select(*left.columns, "hits", "first_hit")
    )


# Bin widths in microseconds, as powers of two: from about a minute to the full timestamp range.
_CELL_BITS = (26, 29, 32, 35, 38, 41, 63)


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    at: str,
) -> DataFrame:
    """Join ranges to points on `keys` and `start < at <= end`.

    Each range uses the smallest bin width at which it spans at most two bins, and joins only to
    points in those bins. This keeps a short range from scanning a hot key's entire history.
    """
    start_micros = epoch_micros(start)
    end_micros = epoch_micros(end)

    def to_bin(position: Column, bits: int) -> Column:
        return struct(
            lit(bits).alias("bits"), shiftright(position, bits).alias("number")
        )

    candidate_bins = [
        when(
            shiftright(end_micros, bits) - shiftright(start_micros, bits) <= 1,
            array_distinct(array(to_bin(start_micros, bits), to_bin(end_micros, bits))),
        )
        for bits in _CELL_BITS
    ]
    point_bins = array(*[to_bin(epoch_micros(at), bits) for bits in _CELL_BITS])
    return (
        ranges.withColumn("_cell", explode(coalesce(*candidate_bins)))
        .join(points.withColumn("_cell", explode(point_bins)), [*keys, "_cell"])
        .filter((col(at) > col(start)) & (col(at) <= col(end)))
        .drop("_cell")
    )
