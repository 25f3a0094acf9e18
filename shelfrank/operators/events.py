"""Clickstream cleaning: interaction filtering, late events, deduplication and time windows."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, explode, lit

from shelfrank.functions.time import (
    Instant,
    floor_time,
    to_timestamp_column,
    shift_time,
)
from shelfrank.settings import ALLOWED_LATENESS, EVENT_WEIGHTS

INTERACTION_COLUMNS = ("event_id", "ts", "user_id", "product_id", "event_type")
INTERACTION_SCHEMA = (
    "event_id bigint, ts timestamp, user_id bigint, product_id bigint, event_type string,"
    " weight int"
)
EVENT_ORDER = ("ts", "event_id")
USER_PRODUCT = ["user_id", "product_id"]


def is_event_type(*event_types: str) -> Column:
    """Return whether the event type exactly matches one of `event_types`."""
    return col("event_type").isin(*event_types)


def filter_product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null `product_id`."""
    return events.filter(col("product_id").isNotNull() & is_event_type(*event_types))


def filter_events_before(events: DataFrame, as_of: Instant) -> DataFrame:
    """Return events strictly before `as_of`."""
    return events.filter(col("ts") < to_timestamp_column(as_of))


def _event_weight(weights: Mapping[str, int]) -> Column:
    entries = [lit(item) for entry in weights.items() for item in entry]
    return create_map(*entries)[col("event_type")]


def interactions(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return product interaction events with their `weight`. Supports streaming.

    Duplicates are kept, which avoids a shuffle when they cannot affect the result.
    """
    return filter_product_events(events, *weights).withColumn(
        "weight", _event_weight(weights)
    )


def get_distinct_interactions(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return deduplicated interactions with their `weight`."""
    projected = filter_product_events(events, *weights).select(*INTERACTION_COLUMNS)
    return dedup_events(projected).withColumn("weight", _event_weight(weights))


def get_first_purchases(events: DataFrame) -> DataFrame:
    """Return the first purchase time per user and product as `bought_at`."""
    purchases = filter_product_events(events, "purchase")
    return purchases.groupBy(*USER_PRODUCT).agg(F.min("ts").alias("bought_at"))


def is_late(delay: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether the event arrived more than `delay` after its event time."""
    return col("arrived_at") > shift_time("ts", delay)


def split_late(
    events: DataFrame, delay: timedelta = ALLOWED_LATENESS
) -> tuple[DataFrame, DataFrame]:
    """Split events into `(on_time, late)`. Supports streaming.

    Unlike a watermark, this depends only on the row, so it is deterministic and drops no data.
    """
    return events.filter(~is_late(delay)), events.filter(is_late(delay))


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events.

    Streaming input requires a watermark, and Spark drops events older than it. The streaming jobs
    use `PartitionedTable.append_new` instead to avoid losing late data.
    """
    if events.isStreaming:
        return events.dropDuplicatesWithinWatermark(["event_id"])
    return events.distinct()


def assign_windows(
    interactions: DataFrame, size: timedelta, slide: timedelta | None
) -> DataFrame:
    """Explode each interaction into the epoch-aligned windows containing it, with `events` = 1."""
    step = slide or size
    last_start = floor_time("ts", step)
    starts = array(
        *(shift_time(last_start, -n * step) for n in range(math.ceil(size / step)))
    )
    return (
        interactions.withColumn("window_start", explode(starts))
        .withColumns({"window_end": shift_time("window_start", size), "events": lit(1)})
        .filter(col("ts") < col("window_end"))
    )


def add_up_windows(totals: DataFrame) -> DataFrame:
    """Sum `events` and `weight` per window and product."""
    return totals.groupBy("window_start", "window_end", "product_id").agg(
        F.sum("events").alias("events"), F.sum("weight").alias("weight")
    )


def aggregate_windowed_activity(
    interactions: DataFrame, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Count `events` and sum `weight` per product and epoch-aligned window."""
    return add_up_windows(assign_windows(interactions, size, slide))
