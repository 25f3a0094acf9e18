"""User segmentation by k-means clustering of category preferences.

Vectors are stored as `(user_id, category, share)` rows and centroids as a DataFrame, so any number
of categories is supported. No randomness is used, and results do not depend on partitioning.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sqrt,
    struct,
    when,
)

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import first_per_group, top_n_overall
from shelfrank.plans.shoppers.profiles import user_category_profile
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF
from shelfrank.sources.tables import write_version

# Clustering has converged once at most this fraction of users would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.005
# Squared distances that differ by less than this are treated as equal.
_EPSILON = 1e-13


def _initialize_segments(shares: DataFrame, k: int) -> DataFrame:
    """Seed one segment for each of the `k - 1` most common top categories, and one for the rest."""
    top_categories = first_per_group(
        shares, ["user_id"], [F.round("share", 9).desc(), "category"]
    )
    most_common = top_n_overall(
        top_categories.groupBy("category").count(), "category", "count", k - 1
    )
    return top_categories.join(most_common, "category", "left").select(
        "user_id", coalesce("rank", lit(0)).alias("segment")
    )


def _compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    sums = (
        shares.join(assignments, "user_id").groupBy("segment", "category").sum("share")
    )
    return sums.join(sizes, "segment").select(
        "segment", "category", (col("sum(share)") / col("members")).alias("share")
    )


def _compute_distances(
    shares: DataFrame, assignments: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Return each user's `squared` distance to their assigned centroid and `nearest` segment."""
    squared_norm = F.sum(col("share") ** 2)
    centroid_sq_norms = dict(centroids.groupBy("segment").agg(squared_norm).collect())
    segments = list(range(k))
    pivoted = (
        centroids.groupBy("category").pivot("segment", segments).sum("share").fillna(0)
    )
    squared_distances = [
        squared_norm
        - 2 * F.sum(col("share") * col(str(s)))
        + centroid_sq_norms.get(s, math.inf)
        for s in segments
    ]
    assigned_dist = get("to_centres", "segment")
    min_dist = array_min("to_centres")
    nearest = when(
        assigned_dist > min_dist + _EPSILON,
        array_position("to_centres", min_dist).cast("int") - 1,
    )
    return (
        lookup_join(shares, pivoted, ["category"])
        .groupBy("user_id")
        .agg(array(*squared_distances).alias("to_centres"))
        .join(assignments, "user_id")
        .select(
            "user_id",
            "segment",
            when(assigned_dist > _EPSILON, assigned_dist)
            .otherwise(0.0)
            .alias("squared"),
            nearest.otherwise(col("segment")).alias("nearest"),
        )
    )


def k_means(shares: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the user assignments (`segment` and `distance` to its centroid) and the centroids.

    Produces `k` segments unless there are fewer distinct vectors. Segments are numbered from 0
    in order of their minimum `user_id`.
    """
    assignments = materialize(_initialize_segments(shares, k), "segments")
    while True:
        centroids = materialize(_compute_centroids(shares, assignments), "centres")
        distances = materialize(
            _compute_distances(shares, assignments, centroids, k), "segments"
        )
        reassignment_rate, used_segments, outlier = distances.agg(
            avg((col("nearest") != col("segment")).cast("int")),
            collect_set("segment"),
            F.max(struct(F.round("squared", 12).alias("squared"), "user_id")),
        ).first()
        if reassignment_rate and (
            reassignment_rate > _REASSIGNMENT_TOLERANCE or len(used_segments) < k
        ):
            segment = col("nearest")
        elif used_segments and len(used_segments) < k and outlier.squared > 0:
            empty_segment = min(set(range(k)) - set(used_segments))
            is_outlier = col("user_id") == outlier.user_id
            segment = when(is_outlier, empty_segment).otherwise(col("segment"))
        else:
            break
        assignments = distances.select("user_id", segment.alias("segment"))

    min_user_ids = (
        distances.groupBy("segment")
        .agg(F.min("user_id").alias("founder"))
        .orderBy("founder")
    )
    segment_order = lit([row.segment for row in min_user_ids.take(k)]).cast(
        "array<int>"
    )
    segment_id = (
        (array_position(segment_order, col("segment")) - 1).cast("int").alias("segment")
    )
    return (
        distances.select(
            "user_id", segment_id, F.round(sqrt("squared"), 10).alias("distance")
        ),
        centroids.select(segment_id, "category", "share"),
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    count: int = 8,
    folder: str | None = None,
) -> DataFrame:
    """Cluster users by category preference and write the segment centroids."""
    profiles = user_category_profile(spark, data_dir, as_of=as_of)
    shares = materialize(
        profiles.select("user_id", "category", "share").fillna(0.0), "shares"
    )
    segments, centroids = k_means(shares, count)
    write_version(centroids, f"{resolve_work_dir(spark, 'segments', folder)}/centres")
    return segments
