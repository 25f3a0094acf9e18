"""Incrementally maintained counts of products browsed in the same session."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct

from shelfrank.functions.time import shift_time
from shelfrank.operators.events import EVENT_ORDER, interactions
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import explode_basket_pairs
from shelfrank.operators.sessions import (
    SESSION_KEY,
    build_activity_spans,
    assign_session_start,
    get_first_products_per_session,
    aggregate_product_visits,
)
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.loads import split_into_loads
from shelfrank.sources.partitioning import (
    BucketPartitioning,
    DatePartitioning,
    expand_day_partitions,
    day_range_from_earliest,
)
from shelfrank.sources.readers import read_clickstream
from shelfrank.sources.tables import PartitionedTable

_PAIR_KEY = ["product_a", "product_b"]
_SESSION_SCHEMA = (
    "user_id bigint, first_ts timestamp, last_ts timestamp,"
    " basket array<struct<ts: timestamp, event_id: bigint, product_id: bigint>>"
)


class PairCounts:
    """Persisted pair counts and the session summaries used to update them incrementally.

    A summary holds a session's time range and first products. A merged session's first products
    are a subset of those of its source sessions, so a load never rereads historical events. It
    merges with the affected summaries, retracts their pairs and adds those of the merged sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, params: RankingParams = DEFAULT_RANKING
    ) -> None:
        self.params = params
        self.sessions = PartitionedTable(
            spark,
            f"{folder}/baskets",
            _SESSION_SCHEMA,
            DatePartitioning("last_ts"),
            ["user_id", "last_ts"],
        )
        self.pairs = PartitionedTable(
            spark,
            f"{folder}/pair_counts",
            "product_a bigint, product_b bigint, shared_sessions bigint",
            BucketPartitioning("product_a", bits=10),
            _PAIR_KEY,
        )

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events into the counts. Previously merged events have no effect."""
        # Pairs are written last, so an interrupted merge is retried with the same batch ID.
        batch_id = self.pairs.next_batch()
        gap = self.params.session_gap
        interaction_events = interactions(events, self.params.weights)
        spans = assign_session_start(build_activity_spans(interaction_events, gap), gap)
        incoming = self._summarize(
            aggregate_product_visits(interaction_events, gap), spans
        )

        days, min_ts, _ = DatePartitioning("first_ts").extent(incoming)
        candidates = self.sessions.read(
            batch_id, day_range_from_earliest(expand_day_partitions(days, back=gap))
        )
        stored = lookup_join(
            candidates, incoming.select("user_id").distinct(), ["user_id"], "left_semi"
        )
        stored = materialize(stored.filter(col("last_ts") >= shift_time(min_ts, -gap)))
        merged = incoming
        if not stored.isEmpty():
            fragments = assign_session_start(stored.unionByName(incoming), gap)
            merged = self._summarize(
                fragments.select(*SESSION_KEY, inline("basket")), fragments
            )
        self.sessions.merge(merged, batch_id, clear=stored)

        deltas = materialize(
            self._votes(merged, 1)
            .union(self._votes(stored, -1))
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("vote").alias("correction"))
            .filter(col("correction") != 0)
        )
        current = self.pairs.lookup(deltas.select(*_PAIR_KEY), batch_id)
        updated = deltas.join(current, _PAIR_KEY, "left").withColumn(
            "shared_sessions", coalesce("shared_sessions", lit(0)) + col("correction")
        )
        self.pairs.merge(updated, batch_id, clear=col("shared_sessions") == 0)

    def _summarize(self, visits: DataFrame, spans: DataFrame) -> DataFrame:
        entry = struct(*EVENT_ORDER, "product_id")
        baskets = get_first_products_per_session(
            visits, self.params.basket_size
        ).groupBy(*SESSION_KEY)
        end_times = spans.groupBy(*SESSION_KEY).agg(F.max("last_ts").alias("last_ts"))
        summaries = baskets.agg(collect_list(entry).alias("basket")).join(
            end_times, SESSION_KEY
        )
        return materialize(
            summaries.withColumnRenamed("session_start", "first_ts"), "sessions"
        )

    @staticmethod
    def _votes(sessions: DataFrame, delta: int) -> DataFrame:
        baskets = sessions.select(col("basket.product_id").alias("basket"))
        return explode_basket_pairs(baskets).withColumn("vote", lit(delta))


def pair_counts_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: datetime = AS_OF,
    later_loads: int = 2,
    params: RankingParams = DEFAULT_RANKING,
    folder: str | None = None,
) -> DataFrame:
    """Count co-browsed product pairs from an initial load, then apply incremental loads."""
    counts = PairCounts(spark, resolve_work_dir(spark, "pair-counts", folder), params)
    events = read_clickstream(spark, data_dir)
    for load in split_into_loads(events, "event_id", first_load_until, later_loads):
        counts.merge(load)
    return counts.pairs.read()
