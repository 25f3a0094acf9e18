"""Item-to-item recommendation from session co-occurrence counts, with a popularity fallback.

The scoring is a count-based form of Sarwar et al., "Item-based collaborative filtering
recommendation algorithms" (WWW 2001). Scores are integers and every ordering has a unique
tie-breaker, so results do not depend on partitioning.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.time import (
    Instant,
    to_timestamp_column,
    shift_time,
    in_time_range,
)
from shelfrank.operators.changelog import is_upsert
from shelfrank.operators.events import USER_PRODUCT, get_first_purchases, is_event_type
from shelfrank.operators.graph import symmetrize_pairs
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import (
    spread,
    get_partition_count,
    top_n_overall,
    top_n_per_group,
)
from shelfrank.operators.sessions import (
    FIRST_SEEN_ORDER,
    SESSION_KEY,
    get_first_products_per_session,
    get_first_products_per_bucket,
)

COOCCURRENCE = "cooccurrence"
TRENDING = "trending"

NEIGHBOUR_SCHEMA = (
    "product_id bigint, neighbour_id bigint, shared_sessions bigint, rank int"
)
TRENDING_SCHEMA = "rank int, product_id bigint, score bigint"
USER_HISTORY_SCHEMA = "user_id bigint, bought bigint, ts timestamp"

# Estimated pair rows per interaction in the counting and ranking stages, respectively.
# These only affect the number of partitions.
_COUNTED_PAIRS, _RANKED_PAIRS = 6, 2
_BUCKETS_PER_TASK = 16


def _filter_lookback_window(
    interactions: DataFrame, as_of: Instant, lookback: timedelta
) -> DataFrame:
    return interactions.filter(in_time_range("ts", shift_time(as_of, -lookback), as_of))


def user_affinity(
    interactions: DataFrame, as_of: Instant, lookback: timedelta
) -> DataFrame:
    """Sum weights per user and product in `[as_of - lookback, as_of)` as `affinity`."""
    recent = _filter_lookback_window(interactions, as_of, lookback)
    return recent.groupBy(*USER_PRODUCT).agg(F.sum("weight").alias("affinity"))


def trending_products(
    interactions: DataFrame, as_of: Instant, lookback: timedelta, n: int
) -> DataFrame:
    """Return the top `n` products by total weight (`score`) in `[as_of - lookback, as_of)`."""
    recent = _filter_lookback_window(interactions, as_of, lookback)
    scores = recent.groupBy("product_id").agg(F.sum("weight").alias("score"))
    return top_n_overall(scores, "product_id", "score", n)


def explode_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each `basket`, a small product array, into pairs with `product_a < product_b`."""
    sorted_baskets = baskets.select(sort_array("basket").alias("basket"))
    remaining_products = F.slice("basket", col("index") + 2, size("basket"))
    return sorted_baskets.select(
        "basket", posexplode("basket").alias("index", "product_a")
    ).select("product_a", explode(remaining_products).alias("product_b"))


def _pair_bucket(num_partitions: int) -> Column:
    """Hash a pair into a symmetric grid of buckets, where one product's pairs span a single row."""
    grid_size = lit(math.ceil(math.sqrt(2 * _BUCKETS_PER_TASK * num_partitions)))
    coords = [pmod(xxhash64(name), grid_size) for name in ("product_a", "product_b")]
    return (least(*coords) * grid_size + greatest(*coords)).alias("_tile")


def count_product_pairs(
    interactions: DataFrame, gap: timedelta, basket_size: int, estimated_rows: int = 0
) -> DataFrame:
    """Count `shared_sessions` per product pair, using each session's first `basket_size` products.

    `estimated_rows` is the approximate interaction count, used to choose the partition count.
    """
    first_products = get_first_products_per_bucket(
        interactions, gap, basket_size, estimated_rows
    )
    products = get_first_products_per_session(
        first_products, basket_size, FIRST_SEEN_ORDER
    )
    baskets = products.groupBy(*SESSION_KEY).agg(
        collect_list("product_id").alias("basket")
    )
    num_partitions = get_partition_count(baskets, estimated_rows * _COUNTED_PAIRS)
    repartitioned = explode_basket_pairs(baskets).repartition(
        num_partitions, _pair_bucket(num_partitions)
    )
    pairs = repartitioned.select("*", _pair_bucket(num_partitions)).groupBy(
        "_tile", "product_a", "product_b"
    )
    return pairs.agg(count("*").alias("shared_sessions")).drop("_tile")


def product_neighbours(
    interactions: DataFrame,
    gap: timedelta,
    basket_size: int,
    n: int,
    estimated_rows: int = 0,
) -> DataFrame:
    """Return each product's top `n` co-occurring products, with `shared_sessions` and `rank`."""
    counts = count_product_pairs(interactions, gap, basket_size, estimated_rows)
    bucketed = counts.select(
        "*", _pair_bucket(get_partition_count(counts, estimated_rows * _COUNTED_PAIRS))
    )
    directed = symmetrize_pairs(bucketed, "product_a", "product_b").toDF(
        "product_id", "neighbour_id", "shared_sessions", "_tile"
    )
    order_by = [desc("shared_sessions"), "neighbour_id"]
    # Each bucket is in one partition, so this prunes a popular product's pairs before the shuffle.
    local_top_n = top_n_per_group(directed, ["product_id", "_tile"], order_by, n).drop(
        "_tile", "rank"
    )
    repartitioned = spread(local_top_n, ["product_id"], estimated_rows * _RANKED_PAIRS)
    return top_n_per_group(repartitioned, ["product_id"], order_by, n)


def _skew_salt(crowded: Sequence[int]) -> Column:
    """Return the salt: `product_id` for the skewed users in `crowded`, otherwise `user_id`."""
    is_skewed = col("user_id").isin(list(crowded))
    return when(is_skewed, col("product_id")).otherwise(col("user_id")).alias("_share")


def repartition_by_user(
    candidates: DataFrame, estimated_rows: int, crowded: Sequence[int] = ()
) -> DataFrame:
    """Repartition about `estimated_rows` candidates by user, salting the skewed users in `crowded`.

    A per-user limit then applies before the next shuffle, regardless of the partition count.
    """
    # Hash the salt so that the query plan is the same with or without skewed users.
    return spread(candidates, [xxhash64(_skew_salt(crowded))], estimated_rows)


def compute_score_contributions(
    affinity: DataFrame, neighbours: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Multiply a user's affinity for `because_of` by its shared sessions with each neighbour."""
    return lookup_join(affinity, neighbours, ["product_id"]).select(
        "user_id",
        col("neighbour_id").alias("product_id"),
        col("product_id").alias("because_of"),
        (col("affinity") * col("shared_sessions")).alias("contribution"),
        *attributes,
    )


def score_candidates(
    affinity: DataFrame,
    neighbours: DataFrame,
    estimated_rows: int = 0,
    attributes: Sequence[str] = (),
    crowded: Sequence[int] | None = None,
) -> DataFrame:
    """Sum about `estimated_rows` contributions into a `score` per user and neighbouring product.

    If the skewed users are given in `crowded`, scores are partitioned as in `repartition_by_user`.
    """
    partition_key = (
        xxhash64(*USER_PRODUCT).alias("_share")
        if crowded is None
        else _skew_salt(crowded)
    )
    # Map-side aggregation saves little, and would hold each task's entire join output in memory.
    repartitioned = spread(
        compute_score_contributions(affinity, neighbours, attributes),
        [partition_key],
        estimated_rows,
    )
    candidates = repartitioned.select("*", partition_key).groupBy(
        "_share", *USER_PRODUCT, *attributes
    )
    return candidates.agg(F.sum("contribution").alias("score")).drop("_share")


def build_trending_candidates(
    trending: DataFrame,
    users: DataFrame,
    estimated_rows: int = 0,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Replicate the small `trending` list per user, as about `estimated_rows` tier 1 candidates."""
    trending_array = trending.agg(
        collect_list(struct("product_id", "score", *attributes))
    ).scalar()
    # With an inner generator Spark would copy the whole subquery into a filter on the scan.
    return (
        spread(users.select("user_id"), ["user_id"], estimated_rows)
        .select("user_id", trending_array.alias("_offers"))
        .select("user_id", inline_outer("_offers"))
        .dropna(subset=["product_id"])
        .withColumns({"tier": lit(1), "reason": lit(TRENDING)})
    )


def merge_candidates(
    scored: DataFrame,
    trending: DataFrame,
    users: DataFrame,
    estimated_rows: int = 0,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Merge each user's scored candidates (tier 0) with the remaining trending products (tier 1).

    `attributes` are product columns of both `scored` and `trending` to include in the output.
    """
    candidate_cols = [*USER_PRODUCT, *attributes]
    personalized = scored.select(*candidate_cols, col("score").alias("personal"))
    trending_candidates = build_trending_candidates(
        trending, users, estimated_rows, attributes
    )
    popular = trending_candidates.select(*candidate_cols, col("score").alias("popular"))
    is_personalized = col("personal").isNotNull()
    return (
        spread(
            personalized.unionByName(popular, allowMissingColumns=True),
            USER_PRODUCT,
            estimated_rows,
        )
        .groupBy(*candidate_cols)
        .agg(F.max("personal").alias("personal"), F.max("popular").alias("popular"))
        .select(
            *candidate_cols,
            when(is_personalized, 0).otherwise(1).alias("tier"),
            when(is_personalized, COOCCURRENCE).otherwise(TRENDING).alias("reason"),
            coalesce("personal", "popular").alias("score"),
        )
    )


def drop_purchased(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Drop candidates that the user has already purchased according to `events`."""
    return candidates.join(get_first_purchases(events), USER_PRODUCT, "left_anti")


def to_user_history(interactions: DataFrame) -> DataFrame:
    """Select the permanently retained fields: user, purchased product (`bought`) and timestamp."""
    purchased_product = when(is_event_type("purchase"), col("product_id"))
    return interactions.select("user_id", purchased_product.alias("bought"), "ts")


def last_traces(traces: DataFrame) -> DataFrame:
    """Return each user's latest purchase of each product and latest non-purchase interaction."""
    return traces.groupBy("user_id", "bought").agg(F.max("ts").alias("ts"))


def drop_purchased_from_history(candidates: DataFrame, traces: DataFrame) -> DataFrame:
    """Drop candidates already purchased according to the user history in `traces`."""
    purchases = traces.select("user_id", col("bought").alias("product_id"))
    return candidates.join(purchases, USER_PRODUCT, "left_anti")


def filter_in_stock(
    df: DataFrame,
    catalog: DataFrame,
    product_col: str = "product_id",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose `product_col` is in stock in a catalog snapshot, adding its `attributes`."""
    available = catalog.filter("in_stock").select(
        col("product_id").alias(product_col), *attributes
    )
    return lookup_join(
        df, available, [product_col], "inner" if attributes else "left_semi"
    )


def filter_eligible_candidates(
    candidates: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Keep candidates that the user has not purchased and that are in stock in `catalog`.

    If the candidates have not been generated yet, it is cheaper to apply `filter_in_stock` to the
    neighbour and trending tables, and only `drop_purchased` to the candidates.
    """
    return filter_in_stock(drop_purchased(candidates, events), catalog)


def prune_candidates(
    candidates: DataFrame, changes: DataFrame, start: Instant, k: int
) -> DataFrame:
    """Keep candidates that could be in a user's in-stock top `k` at any time in a period.

    `changes` is the `trim_changelog` output for that period, which begins at `start`. Keeps the top
    `k` products that are always in stock, plus any that are in stock for only part of the period.
    This leaves few rows for the more expensive point-in-time lookup per user.
    """
    is_in_stock = is_upsert() & col("in_stock").eqNullSafe(True)
    availability = (
        changes.groupBy("product_id")
        .agg(
            bool_or(is_in_stock).alias("ever"),
            (bool_and(is_in_stock) & (F.min("ts") <= to_timestamp_column(start))).alias(
                "always"
            ),
        )
        .filter("ever")
        .select(
            "product_id", when(~col("always"), col("product_id")).alias("_in_doubt")
        )
    )
    available_candidates = lookup_join(candidates, availability, ["product_id"])
    return limit_per_group(available_candidates, "_in_doubt", k).select(
        *candidates.columns
    )


def _ranking_order() -> list[Column]:
    return [asc("tier"), desc("score"), asc("product_id")]


def top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` candidates by tier, then score, then product id, with `rank`."""
    return top_n_per_group(candidates, ["user_id"], _ranking_order(), k)


def limit_per_group(candidates: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Keep the top `limit` candidates per user and `group_col`, treating null as its own group."""
    return top_n_per_group(
        candidates, ["user_id", group_col], _ranking_order(), limit
    ).drop("rank")
