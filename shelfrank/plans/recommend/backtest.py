"""Offline evaluation of recommendations against subsequent user interactions."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    element_at,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from shelfrank.functions.time import to_timestamp_column
from shelfrank.operators.events import USER_PRODUCT, filter_events_before, interactions
from shelfrank.operators.ranking import top_k_per_user
from shelfrank.plans.recommend.lists import personal_candidates, popular_candidates
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.readers import read_clickstream, read_product_changes


def compute_ranking_metrics(
    recommendations: dict[str, DataFrame],
    ground_truth: DataFrame,
    users: DataFrame,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute mean hit rate, precision, recall and NDCG for each method at each cutoff `k`.

    Metrics are averaged over `users` present in `ground_truth`, even those with no recommendations.
    """
    for method, ranked in recommendations.items():
        ranks = ranked.select(*USER_PRODUCT, col("rank").alias(method))
        ground_truth = ground_truth.join(ranks, USER_PRODUCT, "left")

    idcg_values = lit(
        list(accumulate(1 / math.log2(rank + 2) for rank in range(max(cutoffs))))
    )
    user_aggs = [count("*").alias("wanted")]
    metric_aggs = []
    for method in recommendations:
        for k in cutoffs:
            hits_col = f"{method}_hits_{k}"
            dcg_col = f"{method}_gain_{k}"
            in_top_k = col(method) <= k
            user_aggs += [
                count_if(in_top_k).alias(hits_col),
                F.sum(when(in_top_k, 1 / log2(col(method) + 1)).otherwise(0.0)).alias(
                    dcg_col
                ),
            ]
            idcg = element_at(idcg_values, least("wanted", lit(k)).cast("int"))
            metric_aggs.append(
                struct(
                    lit(method).alias("method"),
                    lit(k).alias("k"),
                    count("*").alias("users"),
                    avg((col(hits_col) > 0).cast("int")).alias("hit_rate"),
                    avg(col(hits_col) / k).alias("precision_at_k"),
                    avg(col(hits_col) / col("wanted")).alias("recall_at_k"),
                    avg(col(dcg_col) / idcg).alias("ndcg"),
                )
            )
    user_metrics = (
        ground_truth.groupBy("user_id")
        .agg(*user_aggs)
        .join(users, "user_id", "left_semi")
    )
    return user_metrics.agg(array(*metric_aggs).alias("report")).select(
        inline("report")
    )


def recommender_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    cutoffs: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Evaluate personalized and popular recommendations at `as_of` on subsequent interactions."""
    events = read_clickstream(spark, data_dir)
    changes = read_product_changes(spark, data_dir)
    methods = {"personal": personal_candidates, "popular": popular_candidates}
    recommendations = {
        method: top_k_per_user(
            get_candidates(events, changes, as_of, params), params.list_size
        )
        for method, get_candidates in methods.items()
    }
    interaction_events = interactions(events, params.weights)
    ground_truth = (
        interaction_events.filter(col("ts") >= to_timestamp_column(as_of))
        .select(*USER_PRODUCT)
        .distinct()
    )
    known_users = (
        filter_events_before(interaction_events, as_of).select("user_id").distinct()
    )
    return compute_ranking_metrics(recommendations, ground_truth, known_users, cutoffs)
