"""Streaming recommender: each micro-batch refreshes recommendations for its active users."""

from abc import abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.time import MICROSECOND, shift_time
from shelfrank.operators import ranking
from shelfrank.operators.changelog import trim_changelog, changes_of, enrich_asof
from shelfrank.operators.events import INTERACTION_SCHEMA, interactions, split_late
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import find_skewed_keys
from shelfrank.operators.promotions import apply_best_promo, build_offers_by_scope
from shelfrank.operators.publications import (
    WITHDRAWAL_VALUES,
    is_status_record,
    newest_lists,
    filter_active_lists,
)
from shelfrank.plans.recommend.lists import LIST_COLUMNS, Inputs
from shelfrank.plans.recommend.signals import SignalTables
from shelfrank.session import materialize_with_checkpoint
from shelfrank.settings import ALLOWED_LATENESS, AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.feeds import CLICKSTREAM, LIST_SCHEMA, PRODUCT_ATTRIBUTES
from shelfrank.sources.partitioning import (
    BY_USER,
    DatePartitioning,
    expand_day_partitions,
)
from shelfrank.sources.readers import (
    Source,
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)
from shelfrank.sources.sinks import RecordSink, Sink, write_recommendations
from shelfrank.sources.tables import BatchLog
from shelfrank.streaming.job import SEED_BATCH, StreamJob
from shelfrank.streaming.replay import replay

_INITIAL_OVERFETCH_FACTOR = 2

# As-of times vary widely between users, so short buckets would mostly hold a single candidate.
_STOCK_BUCKET_DURATION = timedelta(weeks=4)


class ListRefresher(StreamJob):
    """Ingests interactions and publishes new recommendation lists for the affected users.

    Each list is computed as of just after the user's latest interaction, using the latest signal
    tables. An empty list is published as a withdrawal. A batch reads the date partitions in its
    users' lookback window, their `shoppers` buckets, and the changelog of their candidate products.

    Stream batches and the backfills between them share one sequence of batch ids.

    Attributes:
        late: Late events held for backfill, keyed by stream batch id.
    """

    late: BatchLog

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        sink: Sink | None = None,
        signals: SignalTables | None = None,
        params: RankingParams = DEFAULT_RANKING,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.sink = sink or RecordSink(f"{self.folder}/published")
        self.signals = signals or SignalTables(spark, self.folder)
        self.params = params
        self.interactions = self.ledger("interactions", INTERACTION_SCHEMA)
        self.shoppers = self.table("shoppers", ranking.USER_HISTORY_SCHEMA, BY_USER)
        self.outbox = self.versions("outbox", LIST_SCHEMA)
        self.lists = self.table("lists", LIST_SCHEMA, BY_USER, "user_id")
        self.backfills = self.log("backfills", "id bigint")

    @abstractmethod
    def changes_of(self, products: DataFrame) -> DataFrame:
        """Return all ingested changes for the `product_id`s in `products`."""

    @abstractmethod
    def rule_changes(self) -> DataFrame:
        """Return all ingested promotion rule changes."""

    def land(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the interactions in `events` that have not been ingested yet."""
        new_rows = self.interactions.append_new(
            interactions(events, self.params.weights), batch_id
        )
        self.shoppers.update(
            ranking.to_user_history(new_rows), batch_id, ranking.last_traces
        )
        return new_rows

    def refresh(self, events: DataFrame, stream_batch_id: int) -> None:
        """Ingest a micro-batch of events and replace the affected users' lists."""
        batch_id = stream_batch_id
        for backfill_id in sorted(self.backfills.batches()):
            batch_id += backfill_id <= batch_id
        if self.backfills.next_batch() > self.lists.next_batch():
            raise RuntimeError(
                "a backfill was interrupted; run it again before the stream"
            )
        users = self.land(events, batch_id).select("user_id")
        self._publish(
            lambda: self._lists(self.shoppers.lookup(users, batch_id + 1)), batch_id
        )

    def refresh_signals(self, as_of: datetime) -> None:
        """Rebuild the signal tables from stored interactions. Safe while the stream is running."""
        self.signals.refresh(self.interactions.read(), as_of, self.params)

    def backfill(self, signals_as_of: datetime | None = None) -> int:
        """Ingest late events, publish the lists that changed, and return the backfill's batch id.

        If `signals_as_of` is set, also rebuild the signal tables, which may change any user's list.
        Stop the stream first. An interrupted or repeated backfill never double-counts events.
        """
        batch_id = self.lists.next_batch()
        if not self.backfills.location(batch_id):
            if self.interactions.next_batch() > batch_id:
                raise RuntimeError(
                    "a batch was interrupted; let the stream finish it first"
                )
            self.backfills.write(self.spark.range(0), batch_id)
        prior_backfills = list(self.backfills.batches(batch_id))
        last_backfilled = (
            prior_backfills[0] - len(prior_backfills) if prior_backfills else SEED_BATCH
        )
        users = self.land(
            self.late.read_numbered(after=last_backfilled), batch_id
        ).select("user_id")

        def build_corrections() -> DataFrame:
            if signals_as_of is None:
                return self._changed(self._lists(self.shoppers.lookup(users)))
            self.refresh_signals(signals_as_of)
            return self._changed(self._lists(self.shoppers.read()))

        self._publish(build_corrections, batch_id)
        return batch_id

    def _publish(self, build_lists: Callable[[], DataFrame], batch_id: int) -> None:
        # Retries resend the first attempt's output, even if more data has been ingested since.
        if not self.outbox.location(batch_id):
            self.outbox.write(build_lists(), batch_id)
        lists = self.outbox.read_batch(batch_id)
        write_recommendations(lists, self.sink, batch_id)
        self.lists.merge(lists, batch_id, clear=is_status_record())

    def _lists(self, user_history: DataFrame) -> DataFrame:
        """Build a recommendation list or a withdrawal for each user in `user_history`."""
        params = self.params
        latest_activity = user_history.groupBy("user_id").agg(
            shift_time(F.max("ts"), MICROSECOND).alias("as_of")
        )
        user_as_of = materialize_with_checkpoint(latest_activity)
        days, start, end = DatePartitioning("as_of").extent(user_as_of)
        recent_events = self.interactions.read(
            only=expand_day_partitions(days, back=params.affinity_lookback)
        )
        events_with_as_of = lookup_join(recent_events, user_as_of, ["user_id"])
        affinity = materialize_with_checkpoint(
            ranking.user_affinity(events_with_as_of, "as_of", params.affinity_lookback)
        )

        neighbours, trending = self.signals.current()
        matched_neighbours = neighbours.join(
            affinity.select("product_id").distinct(), "product_id"
        )
        candidate_ids = trending.select("product_id").union(
            matched_neighbours.select("neighbour_id")
        )
        changes = materialize_with_checkpoint(
            trim_changelog(self.changes_of(candidate_ids), "product_id", start, end)
        )

        estimated_rows = (
            affinity.count() * params.neighbours
            + user_as_of.count() * params.trending_size
        )
        skewed_users = find_skewed_keys(affinity, "user_id", params.neighbours)

        def build_unpurchased_candidates(
            scored: DataFrame, fallback_users: DataFrame
        ) -> DataFrame:
            merged = ranking.merge_candidates(
                scored, trending, fallback_users, estimated_rows
            )
            return ranking.drop_purchased_from_history(merged, user_history)

        def select_top_in_stock(candidates: DataFrame) -> DataFrame:
            candidates = materialize_with_checkpoint(
                lookup_join(candidates, user_as_of, ["user_id"])
            )
            enriched = enrich_asof(
                candidates,
                changes,
                "product_id",
                PRODUCT_ATTRIBUTES,
                "as_of",
                _STOCK_BUCKET_DURATION,
            )
            return ranking.top_k_per_user(enriched.filter("in_stock"), params.list_size)

        # The top few candidates fill most users' lists. Look up stock for the remaining
        # candidates only when a list is still incomplete.
        fetch_limit = params.list_size * _INITIAL_OVERFETCH_FACTOR
        scored = ranking.score_candidates(
            affinity, neighbours, estimated_rows, crowded=skewed_users
        )
        top_scored = materialize_with_checkpoint(
            ranking.top_k_per_user(scored.withColumn("tier", lit(0)), fetch_limit)
        )
        users_at_limit = top_scored.filter(col("rank") == fetch_limit).select("user_id")
        initial_candidates = build_unpurchased_candidates(
            top_scored, user_as_of.join(users_at_limit, "user_id", "left_anti")
        )
        top_k = materialize_with_checkpoint(select_top_in_stock(initial_candidates))
        complete_users = top_k.filter(col("rank") == params.list_size)
        incomplete_users = materialize_with_checkpoint(
            users_at_limit.join(complete_users, "user_id", "left_anti")
        )
        if not incomplete_users.isEmpty():
            refill_affinity = lookup_join(
                affinity, incomplete_users, ["user_id"], "left_semi"
            )
            refill_candidates = build_unpurchased_candidates(
                ranking.score_candidates(refill_affinity, neighbours, estimated_rows),
                incomplete_users,
            )
            refill_top_k = select_top_in_stock(
                ranking.prune_candidates(
                    refill_candidates, changes, start, params.list_size
                )
            )
            top_k = top_k.join(incomplete_users, "user_id", "left_anti").unionByName(
                refill_top_k
            )
        lists = apply_best_promo(
            top_k,
            materialize_with_checkpoint(build_offers_by_scope(self.rule_changes())),
            "as_of",
        )
        return user_as_of.join(lists.drop("as_of"), "user_id", "left").fillna(
            WITHDRAWAL_VALUES
        )

    def _changed(self, lists: DataFrame) -> DataFrame:
        """Return only the lists that differ from their stored version."""
        lists = materialize_with_checkpoint(lists.select(*LIST_COLUMNS))
        combined = lists.filter(~is_status_record()).unionByName(
            self.lists.lookup(lists.select("user_id"))
        )
        changed_rows = combined.groupBy(*LIST_COLUMNS).count().filter(col("count") == 1)
        return lists.join(changed_rows, "user_id", "left_semi")

    def result(self) -> DataFrame:
        """Return the current recommendation list for every user."""
        return self.lists.read()


class StreamRecommender(ListRefresher):
    """Refreshes recommendations from a typed event stream and changelogs written by other jobs.

    Changelog files are listed again in every batch to pick up all data written so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        product_changes: Source | str,
        promo_rules: Source | str,
        sink: Sink | None = None,
        signals: SignalTables | None = None,
        params: RankingParams = DEFAULT_RANKING,
    ) -> None:
        super().__init__(
            spark, folder, delay, sink=sink, signals=signals, params=params
        )
        self.product_changes = product_changes
        self.promo_rules = promo_rules
        self.late = self.log("late", CLICKSTREAM.schema)

    def changes_of(self, products: DataFrame) -> DataFrame:
        return changes_of(
            read_product_changes(self.spark, self.product_changes), products
        )

    def rule_changes(self) -> DataFrame:
        return read_promo_rules(self.spark, self.promo_rules)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time, late = split_late(batch_df, self.delay)
        self.late.write(late, batch_id)
        self.refresh(on_time, batch_id)


def start_recommender(
    spark: SparkSession,
    inputs: Inputs,
    sink: Sink,
    signals: SignalTables,
    folder: str,
    params: RankingParams = DEFAULT_RANKING,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume the streaming recommender, with its checkpoint in `folder`."""
    job = StreamRecommender(
        spark,
        folder,
        product_changes=inputs.product_changes,
        promo_rules=inputs.promo_rules,
        sink=sink,
        signals=signals,
        params=params,
    )
    return job.start(
        read_clickstream(spark, inputs.events, streaming=True), every=trigger_interval
    )


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Refresh active users' priced lists from the stream, using signals computed at `as_of`."""
    job = StreamRecommender(
        spark, folder, product_changes=data_dir, promo_rules=data_dir, params=params
    )
    job.signals.refresh(read_clickstream(spark, data_dir), as_of, params)
    return replay(job, data_dir, loads)


def backfill_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    params: RankingParams = DEFAULT_RANKING,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish lists from on-time events, backfill late events, and compare the lists by rank.

    Both the original and the corrected lists are rebuilt from the published records alone.
    """
    job = StreamRecommender(
        spark, folder, product_changes=data_dir, promo_rules=data_dir, params=params
    )
    if job.signals.version() is None:
        job.signals.refresh(
            job.on_time(read_clickstream(spark, data_dir)), as_of, params
        )
    replay(job, data_dir, loads)
    job.backfill(as_of)

    published = job.sink.read(spark).select(*LIST_COLUMNS, "batch_id")
    pre_backfill = published.filter(col("batch_id") < min(job.backfills.batches()))
    old_lists, new_lists = (
        filter_active_lists(materialize_with_checkpoint(newest_lists(df)))
        for df in (pre_backfill, published)
    )
    old_lists = old_lists.select(
        "user_id", "rank", col("product_id").alias("old_product_id")
    )
    return old_lists.join(new_lists.drop("batch_id"), ["user_id", "rank"], "full_outer")
