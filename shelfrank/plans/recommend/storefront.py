"""Prepare recommendations for serving: diversification, explanations and revalidation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, row_number, struct

from shelfrank.functions.time import to_timestamp_column
from shelfrank.operators import ranking
from shelfrank.operators.changelog import latest_by_key
from shelfrank.operators.events import (
    USER_PRODUCT,
    filter_events_before,
    get_distinct_interactions,
)
from shelfrank.operators.promotions import PRICE_COLUMNS
from shelfrank.operators.publications import newest_lists, filter_active_lists
from shelfrank.plans.recommend.lists import (
    compute_neighbours_asof,
    personal_candidates,
    with_prices,
)
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
    read_recommendations,
)


def recommend_varied(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    per_category: int = 2,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Build a priced list for each user with at most `per_category` products per category."""
    events = read_clickstream(spark, data_dir)
    changes = read_product_changes(spark, data_dir)
    candidates = personal_candidates(
        events, changes, as_of, params, attributes=["category"]
    )
    diversified = ranking.limit_per_group(candidates, "category", per_category)
    ranked = ranking.top_k_per_user(diversified, params.list_size)
    return with_prices(ranked, changes, read_promo_rules(spark, data_dir), as_of)


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Find each personal recommendation's top contributor, for "because you looked at" labels."""
    events = read_clickstream(spark, data_dir)
    catalog = latest_by_key(read_product_changes(spark, data_dir), "product_id", as_of)
    weighted = get_distinct_interactions(events, params.weights)
    affinity = ranking.user_affinity(weighted, as_of, params.affinity_lookback)
    top_contributor = F.max(
        struct("contribution", bitwise_not("because_of"), "because_of")
    )
    scored = (
        ranking.compute_score_contributions(
            affinity, compute_neighbours_asof(events, as_of, params)
        )
        .groupBy(*USER_PRODUCT)
        .agg(F.sum("contribution").alias("score"), top_contributor.alias("strongest"))
        .withColumn("tier", lit(0))
    )
    # Trending candidates rank below scored ones, so omitting them does not affect these ranks.
    eligible = ranking.filter_eligible_candidates(
        scored, filter_events_before(events, as_of), catalog
    )
    return ranking.top_k_per_user(eligible, params.list_size).select(
        "user_id",
        "rank",
        "product_id",
        "score",
        "strongest.because_of",
        "strongest.contribution",
    )


def revalidate_lists(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Reprice each user's latest published list, dropping purchased and out-of-stock products.

    The streaming recommender refreshes only active users. This keeps inactive users' lists valid
    without rescoring them.
    """
    changes = read_product_changes(spark, data_dir)
    published = read_recommendations(spark, data_dir).filter(
        col("as_of") <= to_timestamp_column(as_of)
    )
    eligible = ranking.filter_eligible_candidates(
        filter_active_lists(newest_lists(published)).drop(*PRICE_COLUMNS),
        filter_events_before(read_clickstream(spark, data_dir), as_of),
        latest_by_key(changes, "product_id", as_of),
    )
    contiguous_rank = row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    rules = read_promo_rules(spark, data_dir)
    return with_prices(
        eligible.withColumn("rank", contiguous_rank), changes, rules, as_of
    )
