"""Batch recommender: build priced per-user lists from events, catalog and promotions."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfrank.functions.time import to_timestamp_column, shift_time, in_time_range
from shelfrank.operators import ranking
from shelfrank.operators.changelog import latest_by_key, get_unarchived_records
from shelfrank.operators.events import (
    filter_events_before,
    get_distinct_interactions,
    interactions,
    is_event_type,
    filter_product_events,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import find_skewed_keys, spread
from shelfrank.operators.promotions import (
    PRICE_COLUMNS,
    price_catalog,
    build_offers_by_scope,
)
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.feeds import INPUT_FEEDS
from shelfrank.sources.readers import (
    Source,
    read_clickstream,
    read_feed,
    read_product_changes,
    read_promo_rules,
    read_records,
)
from shelfrank.sources.records import REJECT_SCHEMA, split_rejects, validate_records
from shelfrank.sources.sinks import RecordSink, Sink, TableSink, write_recommendations
from shelfrank.sources.tables import BatchLog, write_version

RANKED_COLUMNS = ("user_id", "as_of", "rank", "product_id", "score", "reason")
LIST_COLUMNS = (*RANKED_COLUMNS, *PRICE_COLUMNS)

# Default as-of timestamp for topic replays.
REPLAY_AS_OF = datetime(2024, 2, 4, tzinfo=UTC)


class Inputs(NamedTuple):
    """Sources for the recommender's three input feeds."""

    events: Source
    product_changes: Source
    promo_rules: Source

    @classmethod
    def archives(cls, data_dir: str) -> "Inputs":
        """Create inputs that read the typed archives in `data_dir`."""
        return cls(*(Source.archive(data_dir, feed) for feed in INPUT_FEEDS))

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "Inputs":
        """Create inputs that read the three Kafka topics."""
        return cls(
            *(Source.kafka(bootstrap_servers, feed, **options) for feed in INPUT_FEEDS)
        )


def compute_neighbours_asof(
    events: DataFrame, as_of: datetime, params: RankingParams
) -> DataFrame:
    """Compute the product neighbour table from all events before `as_of`."""
    history = interactions(filter_events_before(events, as_of), params.weights)
    return ranking.product_neighbours(
        history,
        params.session_gap,
        params.basket_size,
        params.neighbours,
        events.count(),
    )


def compute_trending_asof(
    events: DataFrame, as_of: datetime, params: RankingParams
) -> DataFrame:
    """Compute the trending products at `as_of`."""
    weighted = get_distinct_interactions(events, params.weights)
    return ranking.trending_products(
        weighted, as_of, params.trending_lookback, params.trending_size
    )


def _get_users_and_purchases(
    events: DataFrame, as_of: datetime, params: RankingParams
) -> tuple[DataFrame, ...]:
    """Return the users known at `as_of` and their purchases, scanning the history once."""
    history = filter_product_events(
        filter_events_before(events, as_of), "purchase", *params.weights
    )
    purchased_id = when(is_event_type("purchase"), col("product_id")).alias("bought")
    user_history = history.select(
        "user_id", purchased_id, is_event_type(*params.weights).alias("counts")
    )
    user_history = materialize(user_history.distinct(), "shoppers")
    return user_history.filter("counts").select("user_id").distinct(), user_history


def personal_candidates(
    events: DataFrame,
    product_changes: DataFrame,
    as_of: datetime,
    params: RankingParams,
    *,
    attributes: Sequence[str] = (),
    for_ranking: bool = True,
) -> DataFrame:
    """Return each user's eligible co-browsing and trending candidates at `as_of`.

    The stock filter and catalog `attributes` are applied to the neighbour and trending tables
    before the per-user fan-out.
    `for_ranking` repartitions by user so that only each user's top candidates move downstream.
    """
    users, user_history = _get_users_and_purchases(events, as_of, params)
    catalog = latest_by_key(product_changes, "product_id", as_of)
    neighbours = ranking.filter_in_stock(
        compute_neighbours_asof(events, as_of, params),
        catalog,
        "neighbour_id",
        attributes,
    )
    trending = ranking.filter_in_stock(
        compute_trending_asof(events, as_of, params), catalog, "product_id", attributes
    )
    affinity = ranking.user_affinity(
        get_distinct_interactions(events, params.weights),
        as_of,
        params.affinity_lookback,
    )
    recent_events = events.filter(
        in_time_range("ts", shift_time(as_of, -params.affinity_lookback), as_of)
    )
    estimated_rows = (
        recent_events.count() * params.neighbours
        + user_history.count() * params.trending_size
    )
    scored = ranking.score_candidates(affinity, neighbours, estimated_rows, attributes)
    merged = ranking.merge_candidates(
        scored, trending, users, estimated_rows, attributes
    )
    candidates = ranking.drop_purchased_from_history(merged, user_history)
    if not for_ranking:
        return candidates
    return ranking.repartition_by_user(
        candidates,
        estimated_rows,
        find_skewed_keys(recent_events, "user_id", params.neighbours),
    )


def popular_candidates(
    events: DataFrame,
    product_changes: DataFrame,
    as_of: datetime,
    params: RankingParams,
) -> DataFrame:
    """Return each user's eligible trending candidates at `as_of`."""
    users, user_history = _get_users_and_purchases(events, as_of, params)
    catalog = latest_by_key(product_changes, "product_id", as_of)
    trending = ranking.filter_in_stock(
        compute_trending_asof(events, as_of, params), catalog
    )
    estimated_rows = user_history.count() * params.trending_size
    candidates = ranking.build_trending_candidates(trending, users, estimated_rows)
    # The history side sets the join's parallelism. Spark would skip repartitioning the candidates.
    unpurchased = ranking.drop_purchased_from_history(
        candidates, spread(user_history, ["user_id", "bought"], estimated_rows)
    )
    return ranking.repartition_by_user(unpurchased, estimated_rows)


def with_prices(
    ranked: DataFrame,
    product_changes: DataFrame,
    promo_rules: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Add the price and best promotion at `as_of` to ranked rows and select the output columns."""
    prices = price_catalog(product_changes, build_offers_by_scope(promo_rules), as_of)
    priced = lookup_join(ranked, prices, ["product_id"], "left")
    return priced.withColumn("as_of", to_timestamp_column(as_of)).select(*LIST_COLUMNS)


def recommend(
    events: DataFrame,
    product_changes: DataFrame,
    promo_rules: DataFrame,
    as_of: datetime,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Build priced recommendations for every user with an interaction before `as_of`.

    The full history is scanned twice: once for sessions, and once for users and their purchases.
    """
    candidates = personal_candidates(events, product_changes, as_of, params)
    ranked = ranking.top_k_per_user(candidates, params.list_size)
    return with_prices(ranked, product_changes, promo_rules, as_of)


def run_recommender(
    spark: SparkSession,
    inputs: Inputs,
    sink: Sink,
    as_of: datetime,
    batch_id: int,
    params: RankingParams = DEFAULT_RANKING,
) -> None:
    """Read the input feeds, build recommendations for `as_of` and publish them as `batch_id`."""
    recommendations = recommend(
        read_clickstream(spark, inputs.events),
        read_product_changes(spark, inputs.product_changes),
        read_promo_rules(spark, inputs.promo_rules),
        as_of,
        params,
    )
    write_recommendations(recommendations, sink, batch_id)


def recommend_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    batch_id: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Recommend priced, in-stock products to each user and write the lists under a batch id."""
    sink = TableSink(f"{resolve_work_dir(spark, 'recommend', folder)}/lists")
    run_recommender(spark, Inputs.archives(data_dir), sink, as_of, batch_id, params)
    return sink.read(spark, batch_id).select(*LIST_COLUMNS)


def recommend_popular(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    folder: str | None = None,
) -> DataFrame:
    """Build fallback recommendations from the trending products each user has not purchased."""
    candidates = popular_candidates(
        read_clickstream(spark, data_dir),
        read_product_changes(spark, data_dir),
        as_of,
        params,
    )
    recommendations = ranking.top_k_per_user(candidates, params.list_size).withColumn(
        "as_of", to_timestamp_column(as_of)
    )
    path = f"{resolve_work_dir(spark, 'popular', folder)}/popular_lists"
    return write_version(recommendations.select(*RANKED_COLUMNS), path)


def candidate_pool(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
) -> DataFrame:
    """Return all scored, eligible candidates per user for a downstream ranker."""
    events = read_clickstream(spark, data_dir)
    changes = read_product_changes(spark, data_dir)
    return personal_candidates(events, changes, as_of, params, for_ranking=False)


def recommend_topic_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPLAY_AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    batch_id: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild recommendations from the archives and retained topic records, including late ones."""
    folder = resolve_work_dir(spark, "replay", folder)
    feed_dfs, rejected_dfs = [], []
    for feed in INPUT_FEEDS:
        validated = materialize(
            validate_records(read_records(spark, data_dir, feed), feed)
        )
        valid, rejected = split_rejects(validated, feed)
        archive = read_feed(spark, data_dir, feed)
        feed_dfs.append(
            archive.unionByName(
                materialize(get_unarchived_records(valid, archive, feed))
            )
        )
        rejected_dfs.append(rejected)
    quarantine = BatchLog(spark, f"{folder}/quarantine", REJECT_SCHEMA)
    quarantine.write(reduce(DataFrame.unionByName, rejected_dfs), batch_id)

    sink = RecordSink(f"{folder}/records")
    write_recommendations(recommend(*feed_dfs, as_of, params), sink, batch_id)
    return sink.read(spark, batch_id).select(*LIST_COLUMNS)
