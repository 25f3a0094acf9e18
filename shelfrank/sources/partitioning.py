"""Table partitioning schemes: by time or by key bucket."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from shelfrank.functions.time import DAY, HOUR, epoch_period, utc_date


class PartitionBounds(NamedTuple):
    """A DataFrame's partition IDs, and the min and max of its partitioning column as literals."""

    partitions: set[int]
    low: Column
    high: Column


@dataclass(frozen=True)
class Partitioning(ABC):
    """Derives each row's partition ID from `column`. Directories are named `<name>=<label>`."""

    column: str
    name: str

    @abstractmethod
    def number(self) -> Column:
        """Return the row's partition ID."""

    def label(self) -> Column:
        """Return the partition value used in the directory name."""
        return self.number()

    def parse(self, label: str) -> int:
        """Convert a directory's partition value to a partition ID."""
        return int(label)

    def extent(self, df: DataFrame) -> PartitionBounds:
        """Compute the bounds of `df` in one pass. Filters built from them can be pushed down."""
        is_ts = df.schema[self.column].dataType.typeName() == "timestamp"
        value = unix_micros(self.column) if is_ts else col(self.column)
        ids, *bounds = df.agg(
            collect_set(self.number()), F.min(value), F.max(value)
        ).first()
        bounds = [lit(bound).cast("bigint") for bound in bounds]
        return PartitionBounds(
            set(ids), *(map(timestamp_micros, bounds) if is_ts else bounds)
        )


@dataclass(frozen=True)
class DatePartitioning(Partitioning):
    """Partitions by the UTC date of a timestamp. IDs are days since the epoch."""

    name: str = "date"

    def number(self) -> Column:
        return epoch_period(self.column, DAY)

    def label(self) -> Column:
        return utc_date(self.column)

    def parse(self, label: str) -> int:
        return int(np.datetime64(label, "D").astype(int))


@dataclass(frozen=True)
class HourPartitioning(Partitioning):
    """Partitions by the hour of a timestamp. IDs are hours since the epoch."""

    name: str = "epoch_hour"

    def number(self) -> Column:
        return epoch_period(self.column, HOUR)


@dataclass(frozen=True)
class BucketPartitioning(Partitioning):
    """Assigns blocks of `2 ** bits` consecutive IDs round-robin to at most `buckets` partitions.

    The partition count therefore grows with the table, and recent IDs span only a few partitions.
    """

    name: str = "bucket"
    bits: int = 14
    buckets: int = 4096

    def number(self) -> Column:
        block_id = shiftright(coalesce(self.column, lit(0)), self.bits)
        return pmod(block_id, lit(self.buckets))


BY_EVENT_DATE = DatePartitioning("ts", "event_date")
BY_EVENT_ID = BucketPartitioning("event_id", bits=22, buckets=65_536)
BY_USER = BucketPartitioning("user_id")
BY_PRODUCT = BucketPartitioning("product_id")


def expand_day_partitions(
    days: Iterable[int], back: timedelta = timedelta(0), ahead: timedelta = timedelta(0)
) -> set[int]:
    """Expand `days` by a lookback of `back` and a lookahead of `ahead`, rounded up to full days."""
    offsets = range(-math.ceil(back / DAY), math.ceil(ahead / DAY) + 1)
    return {day + offset for day in days for offset in offsets}


def day_range_from_earliest(days: Iterable[int]) -> range:
    """Return an open-ended range from the earliest of `days`, or an empty range if it is empty."""
    max_day = 1 << 62
    return range(min(days, default=max_day), max_day)
