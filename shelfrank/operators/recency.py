"""The products each user most recently interacted with.

These aggregations can be reapplied to their own output combined with new rows, including
duplicates. A stream can therefore update its lists from each micro-batch and the stored rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfrank.functions.time import floor_time, shift_time
from shelfrank.operators.events import EVENT_ORDER, USER_PRODUCT
from shelfrank.operators.ordering import TIME_SLICE, first_per_group, top_n_per_group
from shelfrank.operators.sessions import assign_session_start

RECENT_INTERACTION_SCHEMA = (
    "user_id bigint, product_id bigint, ts timestamp, event_id bigint, position int"
)


def _newest_first() -> list[Column]:
    return [desc(name) for name in EVENT_ORDER]


def get_latest_interactions(interactions: DataFrame, n: int) -> DataFrame:
    """Return the latest interaction with each of a user's last `n` products.

    `position` ranks them newest first.
    """
    per_product = first_per_group(interactions, USER_PRODUCT, _newest_first())
    return top_n_per_group(per_product, ["user_id"], _newest_first(), n, "position")


def get_latest_interactions_per_visit(
    interactions: DataFrame, n: int, ttl: timedelta
) -> DataFrame:
    """Like `get_latest_interactions`, but per visit (activity with no gap longer than `ttl`).

    Each input row represents continuous activity from `first_ts` to `last_ts`; output rows carry
    the bounds of the whole visit. Pre-aggregating by time bucket limits skew from heavy users.
    """

    def get_latest_per_period(df: DataFrame, period: Column) -> DataFrame:
        group_cols = ["user_id", "_stretch"]
        window = Window.partitionBy(*group_cols)
        with_bounds = df.withColumn("_stretch", period).withColumns(
            {
                "first_ts": F.min("first_ts").over(window),
                "last_ts": F.max("last_ts").over(window),
            }
        )
        per_product = first_per_group(
            with_bounds, [*group_cols, "product_id"], _newest_first()
        )
        return top_n_per_group(
            per_product, group_cols, _newest_first(), n, "position"
        ).drop("_stretch")

    deduplicated = interactions.select(
        *USER_PRODUCT, *EVENT_ORDER, "first_ts", "last_ts"
    ).distinct()
    per_bucket = get_latest_per_period(
        deduplicated, floor_time("ts", min(ttl, TIME_SLICE))
    )
    return get_latest_per_period(
        assign_session_start(per_bucket, ttl), col("session_start")
    ).drop("session_start")


def to_single_event_visits(interactions: DataFrame) -> DataFrame:
    """Convert each interaction to a visit that starts and ends at its `ts`."""
    return interactions.withColumns({"first_ts": col("ts"), "last_ts": col("ts")})


def is_active_visit(visits: DataFrame, ttl: timedelta) -> Column:
    """Check whether the row's visit ended within `ttl` of the latest `last_ts` in `visits`."""
    return col("last_ts") >= shift_time(visits.agg(F.max("last_ts")).scalar(), -ttl)


def to_serving_format(ranked_interactions: DataFrame) -> DataFrame:
    """Project ranked interactions to the serving schema."""
    return ranked_interactions.select(
        "user_id", "position", "product_id", col("ts").alias("last_ts")
    )


def get_recent_products(
    interactions: DataFrame, n: int, ttl: timedelta | None = None
) -> DataFrame:
    """Return each user's last `n` distinct products, with `position` (newest first) and `last_ts`.

    If `ttl` is set, a longer inactivity gap expires the user's list. This includes the gap between
    their last interaction and the latest interaction across all users.
    """
    if ttl is None:
        return to_serving_format(get_latest_interactions(interactions, n))
    visits = to_single_event_visits(interactions)
    return to_serving_format(
        get_latest_interactions_per_visit(visits, n, ttl).filter(
            is_active_visit(visits, ttl)
        )
    )
