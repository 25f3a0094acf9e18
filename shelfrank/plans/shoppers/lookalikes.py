"""Find lookalike users by the Jaccard similarity of their product sets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, greatest, least

from shelfrank.operators.cooccurrence import salted_join
from shelfrank.operators.events import USER_PRODUCT, interactions
from shelfrank.operators.joins import lookup_join
from shelfrank.session import materialize
from shelfrank.sources.readers import read_clickstream

# Keeps floating-point error from discarding a candidate that lies exactly on a threshold.
_EPSILON = 1e-9


def _add_suffix_sizes(user_products: DataFrame, min_size: int) -> DataFrame:
    """Add the user's set `size` and suffix size `room` (products at least as popular as this one).

    Sorts only a popularity histogram per user, never the full product set.
    """
    popularity = user_products.groupBy("product_id").agg(count("*").alias("popularity"))
    with_popularity = materialize(
        lookup_join(user_products, popularity, ["product_id"]), "rated-products"
    )
    user_window = Window.partitionBy("user_id")
    histogram = (
        with_popularity.groupBy("user_id", "popularity")
        .count()
        .withColumn(
            "room", F.sum("count").over(user_window.orderBy(desc("popularity")))
        )
        .withColumn("size", F.sum("count").over(user_window))
        .filter(col("size") >= min_size)
    )
    return with_popularity.join(histogram, ["user_id", "popularity"]).select(
        *USER_PRODUCT, "size", "room"
    )


def jaccard_similarity_join(
    user_products: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return user pairs with similarity of at least `min_jaccard`, given distinct `user_products`.

    The overlap of two sets is bounded by the shorter suffix starting at their rarest common
    product. Joining only each set's rare products avoids a pair explosion on best sellers (the
    prefix and position filters of Xiao et al., WWW 2008). No qualifying pair is missed.
    """
    threshold = min_jaccard - _EPSILON
    probe_prefixes = materialize(
        _add_suffix_sizes(user_products, min_size).filter(
            col("room") >= col("size") * threshold
        ),
        "rare-products",
    )
    index_prefixes = probe_prefixes.filter(
        col("room") >= col("size") * (2 * threshold / (1 + threshold))
    )
    pair_cols = ["small_user", "small_size", "large_user", "large_size"]
    total_size = col("small_size") + col("large_size")
    candidates = (
        salted_join(
            index_prefixes.toDF("small_user", "product_id", "small_size", "small_room"),
            probe_prefixes.toDF("large_user", "product_id", "large_size", "large_room"),
            ["product_id"],
        )
        .filter(array("small_size", "small_user") < array("large_size", "large_user"))
        .filter(
            least("small_room", "large_room")
            >= total_size * (threshold / (1 + threshold))
        )
        .select(*pair_cols)
        .distinct()
    )
    intersection_size = col("count")
    return (
        candidates.join(user_products.toDF("small_user", "product_id"), "small_user")
        .join(
            user_products.toDF("large_user", "product_id"), ["large_user", "product_id"]
        )
        .groupBy(*pair_cols)
        .count()
        .select(
            least("small_user", "large_user").alias("user_a"),
            greatest("small_user", "large_user").alias("user_b"),
            intersection_size.alias("shared_products"),
            (intersection_size / (total_size - intersection_size)).alias("jaccard"),
        )
        .filter(col("jaccard") >= min_jaccard)
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.5,
    min_products: int = 5
) -> DataFrame:
    """Find pairs of similar users for user-based collaborative filtering."""
    user_products = (
        interactions(read_clickstream(spark, data_dir)).select(*USER_PRODUCT).distinct()
    )
    return jaccard_similarity_join(
        materialize(user_products, "product-sets"), min_jaccard, min_products
    )
