"""User profiling: category preferences and bot detection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, try_divide

from shelfrank.functions.time import MINUTE, WEEK, elapsed, floor_time
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import (
    filter_events_before,
    dedup_events,
    get_distinct_interactions,
)
from shelfrank.operators.joins import count_in_forward_window, lookup_join
from shelfrank.session import materialize
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import read_clickstream, read_product_changes


def user_category_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    half_life: timedelta = WEEK
) -> DataFrame:
    """Compute each user's share of interest per category, with exponential time decay."""
    interactions = get_distinct_interactions(
        filter_events_before(read_clickstream(spark, data_dir), as_of)
    )
    decayed_weight = col("weight") * F.pow(lit(0.5), elapsed("ts", as_of, half_life))
    interests = (
        enrich_asof(
            interactions,
            read_product_changes(spark, data_dir),
            "product_id",
            ["category"],
        )
        .dropna(subset=["category"])
        .groupBy("user_id", "category")
        .agg(count("*").alias("interactions"), F.sum(decayed_weight).alias("interest"))
    )
    total = F.sum("interest").over(Window.partitionBy("user_id"))
    return interests.withColumn("share", try_divide("interest", total))


def automated_users(
    spark: SparkSession, data_dir: str, *, burst: int = 30, span: timedelta = MINUTE
) -> DataFrame:
    """Flag likely bots: users with at least `burst` events in any window of length `span`."""
    events = read_clickstream(spark, data_dir).select(
        "event_id", "ts", "user_id", "product_id"
    )
    # A burst overlaps at most two tumbling windows, so one holds at least half of its events. This
    # cheap prefilter rules out most users before any events are sorted.
    window_counts = events.groupBy("user_id", floor_time("ts", span)).count()
    candidate_users = (
        window_counts.filter(col("count") * 2 >= burst).select("user_id").distinct()
    )
    candidate_users = materialize(candidate_users, "suspects")
    candidate_events = lookup_join(
        dedup_events(events), candidate_users, ["user_id"], "left_semi"
    )
    peak = F.min(struct((-col("hits")).alias("lack"), "ts"))
    return (
        count_in_forward_window(
            candidate_events, candidate_events, ["user_id"], "ts", span
        )
        .groupBy("user_id")
        .agg(
            F.max("hits").alias("peak_events"),
            peak["ts"].alias("peak_start"),
            count("*").alias("events"),
            count_distinct("product_id").alias("products"),
        )
        .filter(col("peak_events") >= burst)
    )
