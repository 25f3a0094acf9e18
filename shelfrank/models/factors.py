"""Recommendations from latent factors, learned by alternating least squares.

See Hu, Koren and Volinsky, "Collaborative filtering for implicit feedback datasets" (ICDM 2008).
"""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    desc,
    explode,
    lit,
    log1p,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from shelfrank.operators.events import (
    USER_PRODUCT,
    filter_events_before,
    get_distinct_interactions,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import get_partition_count, top_n_per_group
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import read_clickstream
from shelfrank.sources.tables import write_version

# Approximate limit on both the users and the products that a task scores at a time.
BLOCK_SIZE = 16_384

# Number of product clusters to probe per user.
DEFAULT_PROBES = 6

# Users per scoring batch, chosen so that the score matrix fits in the CPU cache.
_USERS_PER_BATCH = 32

# Fixed so that the factors depend on the data and not on the cluster configuration.
_ID_BUCKETS = 4096
_LEAST_ALS_BLOCKS = 8
_RATINGS_PER_ALS_BLOCK = 5_000_000
_KMEANS_ITERATIONS = 4

_SCORE_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "product_id": pa.int64(), "score": pa.float64()}
)


def _assign_int_ids(ratings: DataFrame, key: str) -> DataFrame:
    """Assign each `key` value the unique 32-bit `id` that ALS requires, numbering per hash bucket."""
    bucket = pmod(xxhash64(key), lit(_ID_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(key))
    keys = ratings.select(key).distinct()
    int_id = row_number.cast("bigint") * _ID_BUCKETS + bucket
    return materialize(keys.withColumn("id", int_id.cast("int")))


def fit_als_factors(ratings: DataFrame, rank: int = 32) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on the summed interaction `weight` and return user and product `features`."""
    users = _assign_int_ids(ratings, "user_id")
    products = _assign_int_ids(ratings, "product_id")
    if users.isEmpty():
        empty_features = array().cast("array<float>").alias("features")
        return users.select("user_id", empty_features), products.select(
            "product_id", empty_features
        )
    # ALS reads its input several times, so materialize it to avoid recomputing these joins.
    indexed_ratings = materialize(
        ratings.join(users.withColumnRenamed("id", "user"), "user_id")
        .join(products.withColumnRenamed("id", "item"), "product_id")
        .select("user", "item", log1p("weight").cast("float").alias("rating"))
    )
    num_blocks = max(_LEAST_ALS_BLOCKS, ratings.count() // _RATINGS_PER_ALS_BLOCK)
    model = ALS(
        rank=rank,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=7,
        alpha=10.0,
        regParam=0.1,
        maxIter=8,
    ).fit(indexed_ratings)
    return (
        users.join(model.userFactors, "id").drop("id"),
        products.join(model.itemFactors, "id").drop("id"),
    )


def _top_products_per_block(
    block_probes: DataFrame,
    products: DataFrame,
    seen_products: DataFrame,
    count: int,
    block_size: int,
) -> DataFrame:
    """Return the top `count` unseen products for each user and probed `block`.

    `seen_products` is unioned with the probes so that each probe's vector is shuffled only once.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def get_top_indices(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The smallest of `count` chunk maxima is a cheap lower bound on the top `count` scores.
        chunks = np.array_split(scores, min(count, scores.shape[1]), axis=1)
        threshold = np.min([chunk.max(axis=1) for chunk in chunks], axis=0)
        candidates = np.flatnonzero(
            scores >= np.maximum(threshold, np.finfo(scores.dtype).min)[:, None]
        )
        row, column = np.divmod(candidates, scores.shape[1])
        order = np.lexsort((-scores[row, column], row))
        top = order[np.arange(len(row)) - np.searchsorted(row, row) < count]
        return row[top], column[top]

    def score_block(user_rows: pa.Table, block: pa.Table) -> pa.Table:
        users = user_rows.filter(user_rows["touched"].is_null()).sort_by("user_id")
        if not users.num_rows or not block.num_rows:
            return _SCORE_SCHEMA.empty_table()
        block = block.sort_by("product_id")
        product_ids = block["product_id"].to_numpy()
        product_factors = to_matrix(block)
        results = []
        user_index = pc.index_in(
            user_rows["user_id"], users["user_id"], skip_nulls=True
        ).cast("int64")
        seen = (
            pa.table({"by": user_index, "id": user_rows["touched"]})
            .drop_null()
            .sort_by("by")
        )
        seen_rows = seen["by"].to_numpy()
        seen_cols = np.searchsorted(product_ids, seen["id"].to_numpy())
        for start in range(0, users.num_rows, _USERS_PER_BATCH):
            batch = users.slice(start, _USERS_PER_BATCH)
            user_factors = to_matrix(batch)
            seen_slice = slice(*np.searchsorted(seen_rows, [start, start + len(batch)]))
            scores = user_factors @ product_factors.T
            scores[seen_rows[seen_slice] - start, seen_cols[seen_slice]] = -np.inf
            row, column = get_top_indices(scores)
            score = np.einsum(
                "ij,ij->i", user_factors[row], product_factors[column], dtype=np.float64
            )
            results.append(
                (batch["user_id"].to_numpy()[row], product_ids[column], score)
            )
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.table(columns, schema=_SCORE_SCHEMA)

    tile_keys = ["block", "shard"]
    num_partitions = get_partition_count(block_probes, block_probes.count() * count)
    shard_counts = block_probes.groupBy("block").agg(
        ceil(F.count("*") / block_size).alias("shards")
    )
    # Materialize so that Spark knows this table is small and does not shuffle the probes to join it.
    shard_counts = materialize(shard_counts, "crowds")
    sharded_users = (
        lookup_join(
            block_probes.unionByName(seen_products, allowMissingColumns=True),
            shard_counts,
            ["block"],
        )
        .withColumn("shard", pmod(xxhash64("user_id"), "shards"))
        .select(*tile_keys, "user_id", "features", "touched")
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    replicated_products = (
        products.join(shard_counts, "block")
        .withColumn("shard", shard_ids)
        .drop("shards")
    )
    tiles = sharded_users.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    tiles = tiles.cogroup(
        replicated_products.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        score_block, "user_id bigint, product_id bigint, score double"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @pandas_udf("long")
    def find_nearest(features: pd.Series) -> pd.Series:
        half_squared_norms = (centroids**2).sum(axis=1) / 2
        return features.map(
            lambda vector: (centroids @ vector - half_squared_norms).argmax()
        )

    return find_nearest("features")


def cluster_products(products: DataFrame, block_size: int) -> DataFrame:
    """Assign each of n products a `block` by k-means on `features`, with about sqrt(n) clusters.

    Clusters with more than `block_size` products are split into multiple blocks.
    """
    num_clusters = math.ceil(math.sqrt(products.count()))
    seeds = products.orderBy(xxhash64("product_id")).take(num_clusters)
    if not seeds:
        return products.withColumn("block", col("product_id"))
    centroids = np.array([seed.features for seed in seeds])
    for _ in range(_KMEANS_ITERATIONS):
        _, _, centroids = _compute_block_centroids(
            products.withColumn("block", _nearest_centroid(centroids))
        )
    clustered = materialize(
        products.withColumn("cluster", _nearest_centroid(centroids))
    )
    split_counts = clustered.groupBy("cluster").agg(
        ceil(F.count("*") / block_size).alias("parts")
    )
    block = col("cluster") + num_clusters * pmod(xxhash64("product_id"), "parts")
    product_blocks = lookup_join(clustered, split_counts, ["cluster"]).withColumn(
        "block", block
    )
    return materialize(product_blocks.drop("cluster", "parts"), "product-blocks")


def _compute_block_centroids(
    products: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's id, size and centroid, rounded to be independent of summation order."""
    means = (
        products.select("block", posexplode("features"))
        .groupBy("block", "pos")
        .agg(F.count("*").alias("members"), F.round(avg("col"), 6).alias("centre"))
        .toPandas()
    )
    sizes = means.groupby("block").members.max()
    centroids = means.pivot(index="block", columns="pos", values="centre")
    return sizes.index.to_numpy(), sizes.to_numpy(), centroids.to_numpy()


def plan_block_probes(
    users: DataFrame,
    products: DataFrame,
    interactions: DataFrame,
    count: int,
    probes: int,
) -> DataFrame:
    """Return one row per user and `block` to probe, taking the top `probes` by centroid score.

    More blocks are added until they are guaranteed to hold `count` products the user has not seen.
    """
    block_ids, sizes, centroids = _compute_block_centroids(products)

    @pandas_udf("array<long>")
    def select_blocks(features: pd.Series, required_counts: pd.Series) -> pd.Series:
        def select_for_user(user_vector: np.ndarray, required_count: int) -> np.ndarray:
            order = np.argsort(-(centroids @ user_vector), kind="stable")
            return block_ids[
                order[
                    : max(
                        probes,
                        np.searchsorted(sizes[order].cumsum(), required_count) + 1,
                    )
                ]
            ]

        return pd.Series(map(select_for_user, features, required_counts))

    users_with_counts = users.join(
        interactions.groupBy("user_id").count(), "user_id", "left"
    ).fillna({"count": 0})
    selected_blocks = select_blocks.asNondeterministic()(
        "features", col("count") + count
    )
    users_with_blocks = users_with_counts.select(
        *users.columns, selected_blocks.alias("blocks")
    )
    return users_with_blocks.select(*users.columns, explode("blocks").alias("block"))


def recommend_unseen_products(
    users: DataFrame,
    products: DataFrame,
    interactions: DataFrame,
    count: int,
    probes: int = DEFAULT_PROBES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each user's top `count` unseen products by inner product within the probed clusters.

    The cost per user scales with the square root of the catalog size.
    """
    products = cluster_products(products, block_size)
    block_probes = materialize(
        plan_block_probes(users, products, interactions, count, probes), "visits"
    )
    block_interactions = lookup_join(
        interactions, products.select("product_id", "block"), ["product_id"]
    )
    seen_products = block_interactions.select(
        "user_id", "block", col("product_id").alias("touched")
    )
    scores = _top_products_per_block(
        block_probes, products, seen_products, count, block_size
    )
    ranked = top_n_per_group(scores, ["user_id"], [desc("score"), "product_id"], count)
    return ranked.select("user_id", "rank", "product_id", "score")


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    count: int = 10,
    probes: int = DEFAULT_PROBES,
    folder: str | None = None,
) -> DataFrame:
    """Fit latent factors on the interactions before `as_of` and recommend unseen products."""
    folder = resolve_work_dir(spark, "factors", folder)
    history = get_distinct_interactions(
        filter_events_before(read_clickstream(spark, data_dir), as_of)
    )
    ratings = materialize(
        history.groupBy(*USER_PRODUCT).agg(F.sum("weight").alias("weight"))
    )
    users, products = fit_als_factors(ratings)
    users = write_version(users, f"{folder}/user_factors")
    products = write_version(products, f"{folder}/product_factors")
    recommendations = recommend_unseen_products(users, products, ratings, count, probes)
    return write_version(recommendations, f"{folder}/factor_lists")
