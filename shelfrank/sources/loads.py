"""Split archived rows into incremental loads by arrival order."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, unix_micros, xxhash64

from shelfrank.functions.time import to_timestamp_column

_SAMPLES_PER_LOAD = 100


def arrival_order(timestamp_col: str, tiebreak_col: str) -> Column:
    """Build an arrival-order sort key from a timestamp column and an integer tiebreaker."""
    return array(unix_micros(timestamp_col), col(tiebreak_col).cast("bigint"))


def compute_load_boundaries(
    key_dfs: Sequence[DataFrame], num_loads: int
) -> list[tuple[int, int]]:
    """Return the starting sort key of each load after the first.

    `key_dfs` are single-column DataFrames of `arrival_order` keys. The resulting loads are
    non-empty and roughly equal in size.
    """
    if num_loads < 1:
        raise ValueError("loads must be at least 1")
    if num_loads == 1:
        return []
    all_keys_df = reduce(DataFrame.union, key_dfs).toDF("place")
    sample = all_keys_df.orderBy(xxhash64("place")).take(_SAMPLES_PER_LOAD * num_loads)
    sorted_keys = sorted({tuple(sort_key) for (sort_key,) in sample})
    start_indices = {
        len(sorted_keys) * load // num_loads for load in range(num_loads)
    } - {0}
    return [sorted_keys[index] for index in sorted(start_indices)]


def assign_load_number(
    sort_key: Column, boundaries: Sequence[tuple[int, int]]
) -> Column:
    """Return a row's zero-based load number: the count of boundaries at or before `sort_key`."""
    flags = (
        (sort_key >= lit(list(b)).cast("array<bigint>")).cast("int") for b in boundaries
    )
    return sum(flags, lit(0))


def split_into_loads(
    df: DataFrame, tiebreak_col: str, initial_cutoff: datetime, num_increments: int
) -> list[DataFrame]:
    """Return one load of arrivals before `initial_cutoff`, then increments in arrival order."""
    is_initial = col("arrived_at") < to_timestamp_column(initial_cutoff)
    rest_df = df.filter(~is_initial)
    key = arrival_order("arrived_at", tiebreak_col)
    load = assign_load_number(
        key, compute_load_boundaries([rest_df.select(key)], num_increments)
    )
    return [
        df.filter(is_initial),
        *(rest_df.filter(load == n) for n in range(num_increments)),
    ]
