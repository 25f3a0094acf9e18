"""Ingest the three feeds with a retention policy that limits table and checkpoint growth."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.functions.time import DAY, EPOCH, as_utc, to_timestamp_column
from shelfrank.operators.changelog import get_latest_changes
from shelfrank.operators.events import EVENT_ORDER, USER_PRODUCT, filter_product_events
from shelfrank.operators.ordering import first_per_group
from shelfrank.sources.feeds import (
    CLICKSTREAM,
    INPUT_FEEDS,
    PRODUCT_CHANGES,
    PROMO_RULES,
    Feed,
)
from shelfrank.sources.partitioning import BY_USER, BucketPartitioning
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import run_until_caught_up, build_incremental_streams

RETENTION_CUTOFF = datetime(2024, 1, 21, tzinfo=UTC)


class RetainedFeeds(StreamJob):
    """Ingests and deduplicates the feeds; `clean_up` then purges expired rows.

    Ingestion and cleanup are both idempotent, so the tables are versioned independently of the
    stream and cleanup can run between any two batches.
    """

    feeds = INPUT_FEEDS
    # Have Spark purge all checkpoint entries except those needed for a restart.
    settings = {
        "spark.sql.streaming.minBatchesToRetain": "1",
        "spark.sql.streaming.asyncLogPurge.enabled": "false",
        "spark.sql.streaming.fileSource.log.cleanupDelay": "0",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.checkpoint = checkpoint or self.checkpoint
        self.landed = {
            CLICKSTREAM: self.ledger(CLICKSTREAM.table, CLICKSTREAM.schema)
        } | {
            feed: self.table(
                feed.table, feed.schema, BucketPartitioning(feed.key), *feed.identity
            )
            for feed in (PRODUCT_CHANGES, PROMO_RULES)
        }
        self.old_purchases = self.table("old_purchases", CLICKSTREAM.schema, BY_USER)

    def plan(self, *streams: DataFrame) -> DataFrame:
        tagged_streams = (
            stream.withColumn("topic", lit(feed.topic))
            for feed, stream in zip(self.feeds, streams, strict=True)
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tagged_streams,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for feed, table in self.landed.items():
            table.append_new(
                batch_df.filter(col("topic") == feed.topic), table.next_batch()
            )

    def clean_up(self, cutoff: datetime) -> None:
        """Delete data that is not needed for queries as of `cutoff` or later.

        From older events, retain each user's first purchase of each product. From older changes,
        retain the latest per key, including deletes, so an out-of-order change cannot restore a
        deleted key.
        """
        is_expired = col("ts") < to_timestamp_column(cutoff)
        events = self.landed[CLICKSTREAM]
        if days := {
            day for day in events.partitions() if day < (as_utc(cutoff) - EPOCH) / DAY
        }:
            expiring_events = events.read(only=days)
            self.old_purchases.update(
                filter_product_events(expiring_events.filter(is_expired), "purchase"),
                self.old_purchases.next_batch(),
                lambda purchases: first_per_group(purchases, USER_PRODUCT, EVENT_ORDER),
            )
            events.replace(
                expiring_events.filter(~is_expired), events.next_batch(), days
            )
        for feed in (PRODUCT_CHANGES, PROMO_RULES):
            table = self.landed[feed]
            changes = table.read()
            retained_changes = changes.filter(~is_expired).union(
                get_latest_changes(changes.filter(is_expired), feed.key)
            )
            table.replace(retained_changes, table.next_batch())
        for table in (*self.landed.values(), self.old_purchases):
            table.clean(keep=1)

    def read(self, feed: Feed) -> DataFrame:
        """Return the retained rows for `feed`."""
        df = self.landed[feed].read()
        return df if feed.is_changelog else df.union(self.old_purchases.read())

    def result(self) -> DataFrame:
        """Return the feed, id, version, timestamp and kind of every retained row."""
        feed_dfs = (
            self.read(feed).select(
                lit(feed.topic).alias("feed"),
                col(feed.identity[0]).alias("id"),
                lit(col("version") if feed.is_changelog else None)
                .cast("int")
                .alias("version"),
                "ts",
                col("op" if feed.is_changelog else "event_type").alias("kind"),
            )
            for feed in self.feeds
        )
        return reduce(DataFrame.union, feed_dfs)


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RETENTION_CUTOFF,
    loads: int = 3,
    folder: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest the feeds and purge expired rows not needed for pricing or the purchase filter."""
    job = RetainedFeeds(spark, folder, checkpoint)
    for streams in build_incremental_streams(job, data_dir, loads):
        run_until_caught_up(job, streams)
        job.clean_up(cutoff)
    return job.result()
