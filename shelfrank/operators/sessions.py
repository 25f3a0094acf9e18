"""Sessionization: split a user's interactions wherever inactivity exceeds the session gap.

A shared account can form one unbounded session, so no operator here sorts a user's raw events in
one task. Events are pre-aggregated to one span per time bucket, and only the spans are merged.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    session_window,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.time import format_duration, floor_time, shift_time
from shelfrank.operators.events import EVENT_ORDER
from shelfrank.operators.ordering import (
    TIME_SLICE,
    first_per_group,
    spread,
    top_n_per_group,
    with_previous,
)
from shelfrank.settings import SESSION_GAP

SESSION_KEY = ["user_id", "session_start"]
FIRST_SEEN_ORDER = ("first_ts", "place")


def _time_bucket(gap: timedelta) -> Column:
    """Floor `ts` to a time bucket too short to contain a session-ending gap."""
    return floor_time("ts", min(gap, TIME_SLICE)).alias("_slice")


def build_activity_spans(
    interactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate to one span (`first_ts`, `last_ts`, `events`) per user and time bucket."""
    return interactions.groupBy("user_id", _time_bucket(gap)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("events"),
    )


def assign_session_start(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add `session_start` to spans `[first_ts, last_ts]`, which may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_ts") > shift_time(max_previous_end, gap), lit(True)
    )
    return spans.withColumn(
        "session_start", when(is_new_session, col("first_ts"))
    ).withColumn("session_start", F.max("session_start").over(user_window))


def sessions_from_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans into one row per session, which ends `gap` after its last event."""
    return (
        assign_session_start(spans, gap)
        .groupBy(*SESSION_KEY)
        .agg(
            shift_time(F.max("last_ts"), gap).alias("session_end"),
            F.sum("events").alias("events"),
        )
    )


def sessionize(interactions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute `session_start`, `session_end` and `events` per session.

    Events exactly `gap` apart belong to the same session. On a watermarked stream, a session is
    emitted once it has closed.
    """
    if not interactions.isStreaming:
        return sessions_from_spans(build_activity_spans(interactions, gap), gap)
    window = session_window("ts", format_duration(gap))
    return (
        interactions.groupBy("user_id", window)
        .agg(count("*").alias("events"))
        .select(
            "user_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "events",
        )
    )


def _join_session_starts(
    bucketed: DataFrame, interactions: DataFrame, gap: timedelta
) -> DataFrame:
    session_starts = assign_session_start(
        build_activity_spans(interactions, gap), gap
    ).select(*SESSION_KEY, "_slice")
    return bucketed.join(session_starts, ["user_id", "_slice"]).drop("_slice")


def with_session(interactions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add `session_start` to deduplicated interactions; with `user_id` it forms the session key."""
    return _join_session_starts(
        interactions.select("*", _time_bucket(gap)), interactions, gap
    )


def aggregate_product_visits(
    interactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the first `ts` and `event_id`, and `last_ts`, per session, product and time bucket.

    The input may contain duplicates. Aggregation and session assignment share one shuffle.
    """
    bucketed = interactions.select("*", _time_bucket(gap)).repartition(
        "user_id", "_slice"
    )
    visits = bucketed.groupBy("user_id", "_slice", "product_id").agg(
        F.min(struct(*EVENT_ORDER)).alias("first"), F.max("ts").alias("last_ts")
    )
    return _join_session_starts(
        visits.select("*", "first.*").drop("first"), interactions, gap
    )


def get_first_products_per_bucket(
    interactions: DataFrame, gap: timedelta, n: int, estimated_rows: int = 0
) -> DataFrame:
    """Return the first `n` products per time bucket, with their session and `FIRST_SEEN_ORDER`.

    These include each session's first products, and are few enough per user to sessionize directly.
    The interactions (about `estimated_rows`) are therefore scanned once and no join is needed.
    """
    events = interactions.select("user_id", "product_id", *EVENT_ORDER)
    events = spread(events, ["user_id", _time_bucket(gap)], estimated_rows).select(
        "*", _time_bucket(gap)
    )
    bucket_window = Window.partitionBy("user_id", "_slice")
    with_last_ts = events.withColumn("last_ts", F.max("ts").over(bucket_window))
    first_seen = first_per_group(
        with_last_ts, ["user_id", "_slice", "product_id"], EVENT_ORDER
    )
    first_products = top_n_per_group(first_seen, ["user_id", "_slice"], EVENT_ORDER, n)
    spans = first_products.groupBy("user_id", "_slice").agg(
        F.min("ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        sort_array(collect_list(struct("rank", "product_id")))["product_id"].alias(
            "firsts"
        ),
    )
    sessionized = assign_session_start(spread(spans, ["user_id"], estimated_rows), gap)
    return sessionized.select(
        *SESSION_KEY, "first_ts", posexplode("firsts").alias("place", "product_id")
    )


def get_first_products_per_session(
    interactions: DataFrame, n: int, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return each session's first `n` distinct products, with their earliest `order_by` values."""
    first_seen = interactions.groupBy(*SESSION_KEY, "product_id").agg(
        F.min(struct(*order_by)).alias("first")
    )
    return top_n_per_group(first_seen, SESSION_KEY, ["first"], n).select(
        *SESSION_KEY, "product_id", "first.*"
    )


def with_previous_product(
    interactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add `previous_product` to deduplicated interactions; it is null at the start of a session."""
    lagged = with_previous(
        interactions,
        ["user_id"],
        EVENT_ORDER,
        struct("ts", "product_id"),
        ["_previous"],
    )
    is_same_session = col("ts") <= shift_time("_previous.ts", gap)
    previous_product = when(is_same_session, col("_previous.product_id"))
    return lagged.withColumn("previous_product", previous_product).drop("_previous")


def count_transitions(
    interactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count direct `transitions` from one product to another within a session."""
    return (
        with_previous_product(interactions, gap)
        .filter(col("previous_product") != col("product_id"))
        .groupBy(
            col("previous_product").alias("from_product"),
            col("product_id").alias("to_product"),
        )
        .agg(count("*").alias("transitions"))
    )
