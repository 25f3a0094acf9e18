"""Product associations based on co-occurrence in baskets, sessions and user histories."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, size, sqrt, struct, when

from shelfrank.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    find_sequential_pairs,
)
from shelfrank.operators.events import (
    get_distinct_interactions,
    interactions,
    is_event_type,
)
from shelfrank.operators.graph import symmetrize_pairs
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.operators.sessions import SESSION_KEY, with_session
from shelfrank.session import materialize
from shelfrank.settings import SESSION_GAP
from shelfrank.sources.readers import read_clickstream


def _build_session_items(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return interactions with the session as `basket` and the product as `item`."""
    return with_session(get_distinct_interactions(events), gap).select(
        struct(*SESSION_KEY).alias("basket"),
        col("product_id").alias("item"),
        "ts",
        "event_type",
    )


def _find_frequent_pairs_with_marginals(
    basket_items: DataFrame,
    min_support: int,
    filter_pairs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return frequent pairs in both directions, with each item's marginal basket count.

    The optional `filter_pairs` is applied as soon as `second_baskets` has been joined.
    """
    pairs = symmetrize_pairs(
        find_frequent_pairs(basket_items, min_support), "first", "second"
    )
    marginals = materialize(basket_items.groupBy("item").count(), "margins")
    pairs = lookup_join(pairs, marginals.toDF("second", "second_baskets"), ["second"])
    pairs = filter_pairs(pairs) if filter_pairs else pairs
    return lookup_join(pairs, marginals.toDF("first", "first_baskets"), ["first"])


def bought_together_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 2,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Find products bought in the same session, with confidence and lift, for cross-selling."""
    purchases = _build_session_items(read_clickstream(spark, data_dir), gap).filter(
        is_event_type("purchase")
    )
    basket_items = materialize(
        purchases.select("basket", "item").distinct(), "purchase-baskets"
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    confidence = col("support") / col("first_baskets")
    return _find_frequent_pairs_with_marginals(basket_items, min_baskets).select(
        col("first").alias("product_id"),
        col("second").alias("other_id"),
        col("support").alias("baskets"),
        confidence.alias("confidence"),
        (confidence * total_baskets / col("second_baskets")).alias("lift"),
    )


def similar_products_cosine(
    spark: SparkSession, data_dir: str, *, min_shared_users: int = 3, top_n: int = 10
) -> DataFrame:
    """Find each product's `top_n` nearest neighbors by cosine similarity of their user sets."""
    user_products = interactions(read_clickstream(spark, data_dir)).select(
        "user_id", "product_id"
    )
    basket_items = materialize(
        user_products.distinct().toDF("basket", "item"), "audiences"
    )
    shared_users = col("support").cast("double")
    # Rank by a single division of integer values; rounding in a square root could break ties.
    ranking_score = shared_users * shared_users / col("second_baskets")
    top_pairs = _find_frequent_pairs_with_marginals(
        basket_items,
        min_shared_users,
        lambda pairs: top_n_per_group(
            pairs, ["first"], [ranking_score.desc(), "second"], top_n
        ),
    )
    squared_norm_product = col("first_baskets").cast("double") * col("second_baskets")
    return top_pairs.select(
        col("first").alias("product_id"),
        col("second").alias("similar_id"),
        "rank",
        col("support").alias("shared_users"),
        (shared_users / sqrt(squared_norm_product)).alias("cosine"),
    )


def viewed_then_bought(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 2,
    top_n: int = 5,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Find the other products that a product's viewers most often buy later in the session."""
    item_times = materialize(
        _build_session_items(read_clickstream(spark, data_dir), gap)
        .filter(is_event_type("view", "purchase"))
        .groupBy("basket", "item", "event_type")
        .agg(
            when(is_event_type("view"), F.min("ts")).otherwise(F.max("ts")).alias("ts")
        ),
        "first-views-last-purchases",
    )
    views = item_times.filter(is_event_type("view"))
    purchases = item_times.filter(is_event_type("purchase"))
    pairs = find_sequential_pairs(views, purchases, min_sessions)
    return top_n_per_group(pairs, ["first"], [desc("support"), "second"], top_n).select(
        col("first").alias("viewed_id"),
        col("second").alias("bought_id"),
        "rank",
        col("support").alias("sessions"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 10,
    max_size: int = 4,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Find sets of products that are often browsed in one session, as candidates for bundles."""
    session_items = _build_session_items(read_clickstream(spark, data_dir), gap)
    basket_items = materialize(
        session_items.select("basket", "item").distinct(), "session-baskets"
    )
    return find_frequent_itemsets(basket_items, min_sessions, max_size).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("sessions"),
    )
