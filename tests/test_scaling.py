"""Tests for the skew handling and query plan properties needed to scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    size,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from shelfrank import jobs
from shelfrank.functions.time import HOUR
from shelfrank.operators.joins import asof_join, count_in_forward_window, lookup_join
from shelfrank.operators.ordering import with_next
from shelfrank.operators.promotions import build_offers_by_scope, with_offers
from shelfrank.operators.recency import get_recent_products
from shelfrank.operators.sessions import with_previous_product, with_session
from shelfrank.plans.recommend.lists import recommend
from shelfrank.session import materialize, session_settings
from shelfrank.settings import AS_OF
from shelfrank.sources.feeds import INPUT_FEEDS
from shelfrank.sources.readers import read_feed, read_promo_rules
from tests.shops import rule
from tests.support import at, get_sample_data_dir, collect_rows

# Simulate cluster-scale data: nothing is broadcast and hot keys exceed the AQE skew threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def skewed_events(spark):
    """Yield one week of events, half of which share a single user and product."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 4001)
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, 40_000, numPartitions=16).select(
            col("id").alias("event_id"),
            timestamp_seconds(col("id") * 15).alias("ts"),
            key.alias("user_id"),
            key.alias("product_id"),
        )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed_events, capsys):
    totals = skewed_events.groupBy("user_id").count()
    joined = lookup_join(skewed_events, totals, ["user_id"])
    assert max_partition_fraction(joined) < 0.1
    regrouped = joined.groupBy("user_id", "event_id").sum("count")
    assert max_partition_fraction(regrouped) < 0.1
    regrouped.collect()
    assert "skew=true" in get_query_plan(regrouped, capsys)


@pytest.mark.parametrize(
    "operator",
    [
        with_session,
        with_previous_product,
        lambda df: count_in_forward_window(df, df, ["user_id"], "ts", HOUR),
        lambda df: asof_join(
            df,
            df,
            ["product_id"],
            at="ts",
            mark_at="ts",
            value=col("event_id"),
            name="last",
        ),
    ],
    ids=["sessions", "previous row", "count ahead", "as-of join"],
)
def test_ordered_operators_spread_hot_key_across_partitions(skewed_events, operator):
    assert max_partition_fraction(operator(skewed_events)) < 0.1


LAST_MARK_KWARGS = {"at": "ts", "mark_at": "ts", "value": "event_id", "name": "last"}


@pytest.mark.parametrize(
    "operator",
    [
        lambda left, right, **kwargs: asof_join(
            left, right, ["user_id"], **LAST_MARK_KWARGS, **kwargs
        ),
        lambda left, right, **kwargs: count_in_forward_window(
            left, right, ["user_id"], "ts", HOUR, **kwargs
        ),
        lambda left, right, **kwargs: with_next(
            left,
            ["user_id"],
            ["ts", "event_id"],
            "event_id",
            ["next", "after_next"],
            **kwargs,
        ),
    ],
    ids=["as-of join", "count ahead", "next rows"],
)
def test_burst_within_one_time_bucket_is_spread_across_partitions(spark, operator):
    ids = spark.range(0, 8000, numPartitions=4).toDF("event_id")
    events = ids.withColumn("user_id", expr("if(event_id % 2 = 0, 0, event_id % 401)"))
    burst_df = events.withColumn("ts", expr("timestamp_seconds(1000 + event_id % 7)"))
    right_df = events.where("event_id < 9").withColumn(
        "ts", expr("timestamp_seconds(if(event_id > 2, 1000 + event_id, 0))")
    )
    expected = collect_rows(operator(burst_df, right_df))
    with session_settings(spark, LARGE_DATA_CONF):
        result = operator(burst_df, right_df, rows_per_task=40)
        assert max_partition_fraction(result) < 0.1
        assert collect_rows(result) == expected


def test_skewed_offer_scopes_are_split_without_broadcast(spark, shop, skewed_events):
    rules = [rule(1, 1, at()), rule(2, 1, at(), category="toys")]
    offers = build_offers_by_scope(read_promo_rules(spark, shop(promo_rule=rules)))
    attributes = {
        "category": lit("toys"),
        "brand": lit("Acme"),
        "price_cents": lit(1000),
    }
    result = with_offers(materialize(skewed_events.withColumns(attributes)), offers)
    assert max_partition_fraction(result) < 0.2
    assert result.where(size("offers") != 2).isEmpty()


def test_recommender_scans_full_history_once_after_listing_users(spark, capsys):
    feeds = [
        read_feed(spark, get_sample_data_dir("sf0.001"), feed) for feed in INPUT_FEEDS
    ]
    plan = get_query_plan(recommend(*feeds, AS_OF), capsys, "formatted")
    scans = re.findall(r"clickstream.parquet\]\nPushedFilters: .*", plan)
    assert sum("GreaterThanOrEqual(ts," not in scan for scan in scans) == 1 < len(scans)


def test_recent_products_plan_has_no_python_udfs(skewed_events, capsys):
    for ttl in (None, HOUR):
        plan = get_query_plan(get_recent_products(skewed_events, 10, ttl), capsys)
        assert not re.search("Python|Pandas", plan)


def test_recommender_uses_equi_joins_and_map_side_limits(spark, capsys):
    feeds = [
        read_feed(spark, get_sample_data_dir("sf0.001"), feed) for feed in INPUT_FEEDS
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(recommend(*feeds, AS_OF), capsys)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
    assert re.search(r"WindowGroupLimit \[user_id#\d+L\].*, 5, Partial", plan)


def test_time_filters_are_pushed_down_and_columns_are_pruned(spark, capsys):
    plan = get_query_plan(
        jobs.user_affinity(spark, get_sample_data_dir("sf0.001")), capsys, "formatted"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(ts," in pushed_filters and "LessThan(ts," in pushed_filters
    )
    assert "value_cents" not in plan and "arrived_at" not in plan
