"""Standalone jobs that compute the recommender's signal tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfrank.functions.time import utc_date
from shelfrank.operators import ranking
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import get_distinct_interactions
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.plans.recommend.lists import (
    compute_neighbours_asof,
    compute_trending_asof,
)
from shelfrank.session import resolve_work_dir
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.readers import read_clickstream, read_product_changes
from shelfrank.sources.tables import BatchLog


class SignalTables:
    """Versioned neighbour and trending tables, written in batch and read by streaming jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.neighbours = BatchLog(
            spark, f"{folder}/neighbours", ranking.NEIGHBOUR_SCHEMA
        )
        self.trending = BatchLog(spark, f"{folder}/trending", ranking.TRENDING_SCHEMA)

    def refresh(
        self, events: DataFrame, as_of: datetime, params: RankingParams
    ) -> None:
        """Write a new version of both tables. Readers see it only once both writes complete."""
        version = self.neighbours.next_batch()
        self.neighbours.write(compute_neighbours_asof(events, as_of, params), version)
        self.trending.write(compute_trending_asof(events, as_of, params), version)

    def version(self) -> int | None:
        """Return the latest complete version, or None if there is none."""
        return self.trending.last_batch()

    def current(self) -> tuple[DataFrame, DataFrame]:
        """Read the neighbour and trending tables at the latest complete version."""
        version = self.version()
        return self.neighbours.read_batch(version), self.trending.read_batch(version)


def product_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    folder: str | None = None,
) -> DataFrame:
    """Write each product's top co-browsed products as a new version of the neighbour table."""
    tables = SignalTables(spark, resolve_work_dir(spark, "signals", folder))
    return tables.neighbours.append(
        compute_neighbours_asof(read_clickstream(spark, data_dir), as_of, params)
    )


def trending_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Rank the most popular products in the lookback window (one week by default)."""
    return compute_trending_asof(read_clickstream(spark, data_dir), as_of, params)


def user_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Compute user-product affinity from recent interactions."""
    weighted = get_distinct_interactions(
        read_clickstream(spark, data_dir), params.weights
    )
    return ranking.user_affinity(weighted, as_of, params.affinity_lookback)


def trending_by_category(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Rank the most popular products per day and category, using the category at event time."""
    weighted = get_distinct_interactions(read_clickstream(spark, data_dir))
    scores = (
        enrich_asof(
            weighted, read_product_changes(spark, data_dir), "product_id", ["category"]
        )
        .dropna(subset=["category"])
        .groupBy(utc_date("ts").alias("event_date"), "category", "product_id")
        .agg(F.sum("weight").alias("score"))
    )
    ranked = top_n_per_group(
        scores, ["event_date", "category"], [desc("score"), "product_id"], size
    )
    return ranked.select("event_date", "category", "rank", "product_id", "score")
