"""Click and purchase attribution for recommendation impressions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, count_if, struct, when

from shelfrank.functions.time import DAY, shift_time, utc_date
from shelfrank.operators.events import (
    USER_PRODUCT,
    dedup_events,
    is_event_type,
    filter_product_events,
)
from shelfrank.operators.joins import asof_join, count_in_forward_window
from shelfrank.settings import CLICK_WINDOW
from shelfrank.sources.readers import read_clickstream, read_recommendations

IMPRESSION_KEY = ["user_id", "batch_id", "rank"]
CLICK_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, product_id bigint"


def filter_click_events(events: DataFrame) -> DataFrame:
    """Return product click events without deduplicating. Supports streaming DataFrames."""
    return filter_product_events(events, "click").select(
        "event_id", "ts", *USER_PRODUCT
    )


def attribute_clicks(
    impressions: DataFrame, clicks: DataFrame, window: timedelta = CLICK_WINDOW
) -> DataFrame:
    """Add `click_count` and `first_click_ts` from the user's clicks on the product in `window`."""
    counted = count_in_forward_window(
        impressions, dedup_events(clicks), USER_PRODUCT, "as_of", window
    )
    return counted.withColumnsRenamed(
        {"hits": "click_count", "first_hit": "first_click_ts"}
    )


def recommendation_click_rates(
    spark: SparkSession, data_dir: str, *, window: timedelta = CLICK_WINDOW
) -> DataFrame:
    """Report the click-through rate of published recommendations by day, reason and rank."""
    recommendations = read_recommendations(spark, data_dir)
    impressions = recommendations.select(
        *IMPRESSION_KEY, "as_of", "product_id", "reason"
    ).distinct()
    return (
        attribute_clicks(
            impressions, filter_click_events(read_clickstream(spark, data_dir)), window
        )
        .groupBy(utc_date("as_of").alias("shown_date"), "reason", "rank")
        .agg(
            count("*").alias("showings"),
            count_if(col("click_count") > 0).alias("clicked"),
        )
        .withColumn("click_rate", col("clicked") / col("showings"))
    )


def purchase_attribution(
    spark: SparkSession, data_dir: str, *, window: timedelta = DAY
) -> DataFrame:
    """Attribute each purchase to the user's latest impression of that product within `window`."""
    columns = "event_id", *USER_PRODUCT, "value_cents"
    events = read_clickstream(spark, data_dir)
    purchases = dedup_events(
        events.filter(is_event_type("purchase")).select(*columns, "ts")
    )
    impression = struct(
        col("as_of").alias("shown_at"),
        "batch_id",
        bitwise_not("rank").alias("prominence"),
        "rank",
        "reason",
    )
    attributed = asof_join(
        purchases,
        read_recommendations(spark, data_dir),
        USER_PRODUCT,
        at="ts",
        mark_at="as_of",
        value=impression,
        name="showing",
    )
    recent_impression = when(
        col("ts") < shift_time("showing.shown_at", window), col("showing")
    )
    return (
        attributed.withColumn("showing", recent_impression)
        .select(*columns, "showing.*")
        .drop("prominence")
    )
