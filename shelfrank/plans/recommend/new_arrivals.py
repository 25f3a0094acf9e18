"""Cold-start recommendations for new products, based on category and brand affinity."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from shelfrank.functions.time import WEEK, shift_time
from shelfrank.operators.changelog import is_upsert, latest_by_key
from shelfrank.operators.events import (
    USER_PRODUCT,
    filter_events_before,
    get_distinct_interactions,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import spread, top_n_per_group
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import read_clickstream, read_product_changes
from shelfrank.sources.tables import write_version

# Estimated number of (category, brand) pairs per product a user has interacted with. It only
# affects the partition count.
_SEGMENTS_PER_INTERACTION = 10


def _select_segment_candidates(
    affinity: DataFrame, arrivals: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Return the products that can reach a user's top `depth`, with their segment's `score`.

    A segment ranks after all products of higher-scoring segments, and after the newest product of
    each tied segment that has a newer one. It only supplies candidates for the remaining slots.
    """
    recency_window = Window.partitionBy(*segment_cols).orderBy(
        desc("launched_at"), "product_id"
    )
    ranked_arrivals = arrivals.withColumns(
        {
            "place": row_number().over(recency_window).cast("bigint"),
            "head": first("product_id").over(recency_window),
        }
    )
    ranked_arrivals = materialize(ranked_arrivals, "placed")
    segment_stats = ranked_arrivals.groupBy(*segment_cols, "head").agg(
        count("*").alias("count"), F.max("launched_at").alias("newest")
    )
    score_window = Window.partitionBy("user_id").orderBy(
        desc("score"), desc("newest"), "head"
    )
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_count = col("count") - 1
    is_new_score = ~col("score").eqNullSafe(lag("score").over(score_window))
    candidate_slots = (
        lookup_join(affinity, materialize(segment_stats, "shelves"), segment_cols)
        .withColumns(
            {
                "heads": row_number().over(score_window) - 1,
                "others": when(
                    is_new_score, F.sum(tail_count).over(running_window) - tail_count
                ),
            }
        )
        .filter(col("heads") < col("depth"))
        .withColumn(
            "room", col("depth") - col("heads") - F.max("others").over(running_window)
        )
        .filter(col("room") > 0)
        .withColumn("place", explode(sequence(lit(1), least("room", "count"))))
    )
    candidates = lookup_join(candidate_slots, ranked_arrivals, ["head", "place"])
    return candidates.select(*USER_PRODUCT, "score", "launched_at")


def rank_new_arrivals(
    interactions: DataFrame, arrivals: DataFrame, size: int
) -> DataFrame:
    """Return each user's top `size` unseen `arrivals`, ranked by category and brand affinity.

    Avoids joining users to entire categories. Only the newest N products of a category, brand or
    (category, brand) pair can qualify, where N is `size` plus the user's count of seen arrivals.
    """
    new_products = materialize(arrivals.select("product_id"), "arrivals")
    seen = interactions.join(new_products, "product_id", "left_semi").select(
        *USER_PRODUCT
    )
    seen = materialize(seen, "seen")
    depths = seen.groupBy("user_id").agg((count("*") + size).alias("depth"))
    estimated_rows = interactions.count() * _SEGMENTS_PER_INTERACTION

    def compute_affinity(attribute: str) -> DataFrame:
        scores = interactions.dropna(subset=[attribute]).groupBy("user_id", attribute)
        scores = scores.agg(F.sum("weight").alias("score")).join(
            depths, "user_id", "left"
        )
        return spread(
            materialize(scores.fillna({"depth": size}), "wishes"),
            ["user_id"],
            estimated_rows,
        )

    category_affinity = compute_affinity("category")
    brand_affinity = compute_affinity("brand")
    brand_bonuses = brand_affinity.selectExpr("user_id", "brand", "score AS bonus")
    combined_affinity = category_affinity.join(
        brand_bonuses.hint("merge"), "user_id"
    ).withColumn("score", col("score") + col("bonus"))
    candidates = (
        _select_segment_candidates(category_affinity, arrivals, ["category"])
        .union(_select_segment_candidates(brand_affinity, arrivals, ["brand"]))
        .union(
            _select_segment_candidates(
                combined_affinity, arrivals, ["category", "brand"]
            )
        )
        .groupBy(*USER_PRODUCT, "launched_at")
        .agg(F.max("score").alias("score"))
        .join(seen, USER_PRODUCT, "left_anti")
    )
    order = [desc("score"), desc("launched_at"), "product_id"]
    ranked = top_n_per_group(candidates, ["user_id"], order, size)
    return ranked.select("user_id", "rank", "product_id", "score", "launched_at")


def recommend_new_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    novelty: timedelta = WEEK,
    size: int = 5,
    folder: str | None = None,
) -> DataFrame:
    """Recommend recently launched products to users based on category and brand affinity."""
    changes = read_product_changes(spark, data_dir)
    upserts = changes.filter(is_upsert())
    launches = upserts.groupBy("product_id").agg(F.min("ts").alias("launched_at"))
    catalog = latest_by_key(changes, "product_id", as_of).join(launches, "product_id")
    catalog = materialize(catalog, "catalog")
    arrivals = catalog.filter(
        col("in_stock") & (col("launched_at") >= shift_time(as_of, -novelty))
    )

    history = get_distinct_interactions(
        filter_events_before(read_clickstream(spark, data_dir), as_of)
    )
    weights = history.groupBy(*USER_PRODUCT).agg(F.sum("weight").alias("weight"))
    attributes = catalog.select("product_id", "category", "brand")
    interactions = materialize(
        lookup_join(weights, attributes, ["product_id"]), "touches"
    )
    recommendations = rank_new_arrivals(
        interactions, arrivals.select(*attributes.columns, "launched_at"), size
    )
    return write_version(
        recommendations,
        f"{resolve_work_dir(spark, 'new-arrivals', folder)}/arrival_lists",
    )
