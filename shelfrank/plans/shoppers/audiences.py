"""Audience size estimates from sketches, which can be merged without rescanning events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    weekday,
)

from shelfrank.functions.time import utc_date
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import get_distinct_interactions
from shelfrank.session import materialize, get_shuffle_partitions, resolve_work_dir
from shelfrank.sources.readers import read_clickstream, read_product_changes
from shelfrank.sources.tables import write_version

# 2**14 buckets give a standard error of 0.8%. Low-cardinality sketches use far less space.
HLL_LG_CONFIG_K = 14

_BRANDS_PER_BLOCK = 32


def _estimate_distinct_users(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col)).alias("approx_users")


def build_weekly_reach_sketches(events: DataFrame) -> DataFrame:
    """Aggregate exact `interactions` and an `audience` sketch per product and Monday-start week."""
    day = utc_date("ts")
    return (
        get_distinct_interactions(events)
        .groupBy("product_id", date_sub(day, weekday(day)).alias("week_start"))
        .agg(
            count("*").alias("interactions"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"),
        )
    )


def approx_product_reach(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Estimate weekly and overall distinct users per product from persisted sketches."""
    path = f"{resolve_work_dir(spark, 'reach', folder)}/weekly_reach"
    weekly_sketches = write_version(
        build_weekly_reach_sketches(read_clickstream(spark, data_dir)), path
    )
    grouping_sets = [["product_id", "week_start"], ["product_id"]]
    return weekly_sketches.groupingSets(grouping_sets, "product_id", "week_start").agg(
        F.sum("interactions").alias("interactions"),
        _estimate_distinct_users("audience"),
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, *, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate rolling active users (1, 7 and 28 days by default) for every day with an event."""
    daily_sketches = (
        read_clickstream(spark, data_dir)
        .groupBy(utc_date("ts").alias("day"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"))
    )
    return (
        daily_sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("day", "age").alias("event_date"), "window_days")
        .agg(_estimate_distinct_users("audience"), F.min("age").alias("youngest"))
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of brands.

    Events are first aggregated to one theta sketch per brand. Brands are then hashed into blocks,
    and each block pair is a separate join key, so no task holds more than two blocks of sketches.
    """
    interactions = get_distinct_interactions(read_clickstream(spark, data_dir))
    brand_sketches = materialize(
        enrich_asof(
            interactions, read_product_changes(spark, data_dir), "product_id", ["brand"]
        )
        .dropna(subset=["brand"])
        .groupBy("brand")
        .agg(theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience")),
        "brand-audiences",
    )
    num_blocks = brand_sketches.count() // _BRANDS_PER_BLOCK + 1
    join_keys = ["block_a", "block_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return brand_sketches.select(
            col("brand").alias(f"brand_{suffix}"),
            col("audience").alias(f"audience_{suffix}"),
            pmod(F.hash("brand"), lit(num_blocks)).alias(f"block_{suffix}"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias(
                f"block_{other_suffix}"
            ),
        ).repartition(get_shuffle_partitions(spark), *join_keys)

    union_sketch = theta_union("audience_a", "audience_b", HLL_LG_CONFIG_K)
    intersection_sketch = theta_intersection("audience_a", "audience_b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter(col("brand_a") < col("brand_b"))
        .select(
            "brand_a",
            "brand_b",
            theta_sketch_estimate(union_sketch).alias("approx_union"),
            theta_sketch_estimate(intersection_sketch).alias("approx_shared"),
        )
    )
