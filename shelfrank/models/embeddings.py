"""Product embeddings that place consecutively browsed products close together.

Each product is initialized with a random vector and iteratively updated to the normalized mean of
its neighbors in the browsing graph (Chen et al., "Fast and accurate network embeddings via very
sparse random projection", CIKM 2019). Each iteration is a join and an aggregation, so unlike
word2vec, no single machine has to hold the embeddings for the whole catalog.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    lit,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.functions.vectors import l2_norm
from shelfrank.operators.events import filter_events_before, get_distinct_interactions
from shelfrank.operators.graph import symmetrize_pairs
from shelfrank.operators.sessions import count_transitions
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF, SESSION_GAP
from shelfrank.sources.readers import read_clickstream
from shelfrank.sources.tables import write_version


def _random_vector(node_col: str, dimensions: int) -> Column:
    return array(
        *[xxhash64(node_col, lit(axis + 1)) / 2.0**63 for axis in range(dimensions)]
    )


def _center_and_normalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Mean-center and L2-normalize each `vector`, using a random one if it equals the mean."""
    means = vectors.agg(
        *[avg(col("vector")[axis]) for axis in range(dimensions)]
    ).first()
    centered = zip_with(
        "vector", lit([mean or 0.0 for mean in means]), lambda x, mean: x - mean
    )
    nonzero_vector = when(l2_norm("vector") > 1e-9, col("vector"))
    return (
        vectors.withColumn("vector", centered)
        .withColumn(
            "vector", nonzero_vector.otherwise(_random_vector("node", dimensions))
        )
        .withColumn("length", array_repeat(l2_norm("vector"), dimensions))
        .select(
            "node",
            zip_with("vector", "length", lambda x, norm: x / norm).alias("vector"),
        )
    )


def compute_diffusion_embeddings(
    nodes: DataFrame, edges: DataFrame, dimensions: int, steps: int
) -> DataFrame:
    """Return a unit `vector` per `node` after `steps` of weighted neighbor averaging with self-loops."""
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(1)
    )
    all_edges = materialize(
        edges.select("source", "target", "weight").union(self_loops), "links"
    )
    vectors = nodes.select("node", _random_vector("node", dimensions).alias("vector"))
    weighted_sum = array(
        *[F.sum(col("vector")[axis] * col("weight")) for axis in range(dimensions)]
    )
    # Compute the initial vectors directly on the edges. A join would broadcast them, because Spark
    # estimates their size from the much smaller ids they are derived from.
    messages = all_edges.withColumn("vector", _random_vector("source", dimensions))
    for _ in range(steps):
        aggregated = messages.groupBy(col("target").alias("node")).agg(
            weighted_sum.alias("vector")
        )
        vectors = _center_and_normalize(materialize(aggregated, "vectors"), dimensions)
        messages = all_edges.join(vectors.withColumnRenamed("node", "source"), "source")
    return vectors


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    dimensions: int = 32,
    steps: int = 3,
    min_interactions: int = 5,
    gap: timedelta = SESSION_GAP,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a unit-length embedding per product from browsing history before `as_of`."""
    history = get_distinct_interactions(
        filter_events_before(read_clickstream(spark, data_dir), as_of)
    )
    products = materialize(
        history.groupBy(col("product_id").alias("node"))
        .agg(count("*").alias("interactions"))
        .filter(col("interactions") >= min_interactions),
        "vocabulary",
    )
    transitions = symmetrize_pairs(
        count_transitions(history, gap).toDF("source", "target", "moves")
    )
    # Down-weight popular neighbors, since best sellers co-occur with almost every product.
    edges = (
        transitions.join(products.select(col("node").alias("target")), "target")
        .join(products.withColumnRenamed("node", "source"), "source")
        .withColumn(
            "weight", col("moves") * sqrt(min_interactions / col("interactions"))
        )
    )
    embeddings = products.join(
        compute_diffusion_embeddings(products, edges, dimensions, steps), "node"
    )
    path = f"{resolve_work_dir(spark, 'embeddings', folder)}/product_vectors"
    return write_version(
        embeddings.toDF("product_id", "interactions", "embedding"), path
    )
