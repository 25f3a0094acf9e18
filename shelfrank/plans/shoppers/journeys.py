"""Sessionization, first-touch interactions, conversion funnels and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from shelfrank.functions.time import shift_time, utc_date
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import (
    EVENT_ORDER,
    USER_PRODUCT,
    get_distinct_interactions,
    interactions,
    is_event_type,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import first_per_group
from shelfrank.operators.sessions import SESSION_KEY, with_session
from shelfrank.session import materialize
from shelfrank.settings import SESSION_GAP
from shelfrank.sources.readers import read_clickstream, read_product_changes


def first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's first interaction with each product."""
    events = interactions(read_clickstream(spark, data_dir))
    first_events = first_per_group(events, USER_PRODUCT, EVENT_ORDER)
    return first_events.select(*USER_PRODUCT, "event_id", "ts", "event_type")


def user_sessions(
    spark: SparkSession, data_dir: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the full history and count events, distinct products and purchases per session."""
    session_events = with_session(
        get_distinct_interactions(read_clickstream(spark, data_dir)), gap
    )
    return session_events.groupBy(*SESSION_KEY).agg(
        shift_time(F.max("ts"), gap).alias("session_end"),
        count("*").alias("events"),
        count_distinct("product_id").alias("products"),
        count_if(is_event_type("purchase")).alias("purchases"),
    )


def build_product_journeys(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return `viewed_at` and funnel flags (`clicked`, `purchased`) per session and viewed product."""
    journey_keys = [*SESSION_KEY, "product_id"]
    session_events = with_session(get_distinct_interactions(events), gap).select(
        *journey_keys, "ts", "event_type"
    )
    session_events = materialize(session_events, "session-events")
    viewed = (
        session_events.groupBy(*journey_keys)
        .agg(
            F.min(when(is_event_type("view"), col("ts"))).alias("viewed_at"),
            F.max(when(is_event_type("purchase"), col("ts"))).alias("last_bought_at"),
        )
        .dropna(subset=["viewed_at"])
    )
    clicked_at = F.min(when(col("ts") >= col("viewed_at"), col("ts")))
    clicked = (
        lookup_join(session_events.filter(is_event_type("click")), viewed, journey_keys)
        .groupBy(*journey_keys)
        .agg(clicked_at.alias("clicked_at"))
    )
    return viewed.join(clicked, journey_keys, "left").select(
        *journey_keys,
        "viewed_at",
        col("clicked_at").isNotNull().alias("clicked"),
        (col("clicked_at") <= col("last_bought_at"))
        .eqNullSafe(True)
        .alias("purchased"),
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the in-session view, click and purchase funnel for each category."""
    journeys = build_product_journeys(read_clickstream(spark, data_dir), gap)
    changes = read_product_changes(spark, data_dir)
    return (
        enrich_asof(journeys, changes, "product_id", ["category"], at="viewed_at")
        .groupBy("category")
        .agg(
            count("*").alias("viewed"),
            count_if("clicked").alias("clicked"),
            count_if("purchased").alias("purchased"),
        )
        .withColumn("conversion_rate", col("purchased") / col("viewed"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    events = interactions(read_clickstream(spark, data_dir))
    active_days = events.select("user_id", utc_date("ts").alias("day")).distinct()
    return (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
