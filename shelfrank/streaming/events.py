"""Event-level streaming jobs: deduplication, pricing and running totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfrank.operators.changelog import trim_changelog, changes_of
from shelfrank.operators.events import is_event_type, split_late
from shelfrank.operators.ordering import bounds
from shelfrank.operators.promotions import add_prices_asof, build_offers_by_scope
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.feeds import CLICKSTREAM
from shelfrank.sources.partitioning import BY_USER
from shelfrank.sources.readers import Source, read_product_changes, read_promo_rules
from shelfrank.streaming.job import InteractionJob, StreamJob
from shelfrank.streaming.replay import replay


class EventDeduplicator(StreamJob):
    """Deduplicates events, appending on-time ones to the output and late ones to a side table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.events = self.ledger("events", CLICKSTREAM.schema)
        self.late = self.ledger("late", CLICKSTREAM.schema)

    def write_batch(self, df: DataFrame, batch: int) -> None:
        on_time_df, late_df = split_late(df, self.delay)
        self.events.append_new(on_time_df, batch)
        self.late.append_new(late_df, batch)

    def result(self) -> DataFrame:
        return self.events.read()


def dedup_events_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Deduplicate the event stream and route late events to a side table."""
    return replay(EventDeduplicator(spark, folder), data_dir, loads)


class PricedEvents(InteractionJob):
    """Appends each on-time interaction with its price and best promotion as of event time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        product_changes: Source | str,
        promo_rules: Source | str,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.product_changes = product_changes
        self.promo_rules = promo_rules
        self.priced = self.log(
            "priced",
            "event_id bigint, ts timestamp, user_id bigint, product_id bigint, price_cents bigint,"
            " rule_id bigint, final_price_cents bigint",
        )

    def take_in(self, interactions_df: DataFrame, batch: int) -> None:
        # Re-read the changelogs for each batch to pick up newly arrived files.
        changes_df = read_product_changes(self.spark, self.product_changes)
        changes_df = changes_of(changes_df, interactions_df.select("product_id"))
        changes_df = trim_changelog(
            changes_df, "product_id", *bounds(interactions_df, "ts")
        )
        offers = build_offers_by_scope(read_promo_rules(self.spark, self.promo_rules))
        self.priced.write(add_prices_asof(interactions_df, changes_df, offers), batch)

    def result(self) -> DataFrame:
        return self.priced.read()


def price_events_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Enrich each streamed interaction with its price and best promotion as of event time."""
    job = PricedEvents(spark, folder, product_changes=data_dir, promo_rules=data_dir)
    return replay(job, data_dir, loads)


def _aggregate_user_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("events", "purchases", "revenue_cents")
    ]
    time_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return totals.groupBy("user_id").agg(*sums, *time_bounds)


class UserTotals(StreamJob):
    """Maintains per-user event and purchase counts, revenue, and first and last event times."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.counted = self.ledger(
            "counted",
            "event_id bigint, ts timestamp, user_id bigint, event_type string, value_cents bigint",
        )
        self.totals = self.table(
            "totals",
            "user_id bigint, events bigint, purchases bigint, revenue_cents bigint,"
            " first_ts timestamp, last_ts timestamp",
            BY_USER,
        )

    def write_batch(self, df: DataFrame, batch: int) -> None:
        revenue = coalesce(when(is_event_type("purchase"), col("value_cents")), lit(0))
        increments_df = self.counted.append_new(self.on_time(df), batch).withColumns(
            {
                "events": lit(1),
                "purchases": is_event_type("purchase").cast("int"),
                "revenue_cents": revenue,
                "first_ts": col("ts"),
                "last_ts": col("ts"),
            }
        )
        self.totals.update(increments_df, batch, _aggregate_user_totals)

    def result(self) -> DataFrame:
        return self.totals.read()


def user_totals_restart(
    spark: SparkSession, data_dir: str, *, loads: int = 3, folder: str | None = None
) -> DataFrame:
    """Compute running totals per user, simulating a crash between a write and its commit."""
    return replay(UserTotals(spark, folder), data_dir, loads, drill=True)
