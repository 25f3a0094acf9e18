"""Ingestion of raw topics into clean tables, with a quarantine for undecodable records.

Rows are deduplicated against the stored tables, so records may be read in any order.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from shelfrank.functions.time import utc_date
from shelfrank.operators.changelog import (
    build_scd2_history,
    deduplicate_records,
    is_upsert,
    get_latest_changes,
)
from shelfrank.operators.events import split_late
from shelfrank.plans.catalog.state import SNAPSHOT_COLUMNS
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.feeds import (
    CLICKSTREAM,
    PRODUCT_CHANGES,
    PROMO_RULES,
    RULE_ATTRIBUTES,
    Feed,
)
from shelfrank.sources.partitioning import (
    BY_EVENT_DATE,
    BY_EVENT_ID,
    BY_PRODUCT,
    BucketPartitioning,
)
from shelfrank.sources.readers import read_product_changes, read_promo_rules
from shelfrank.sources.records import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    REJECT_SCHEMA,
    split_rejects,
    validate_records,
)
from shelfrank.streaming.job import SEED_BATCH, StreamJob
from shelfrank.streaming.replay import replay


class TopicIngest(StreamJob):
    """Decodes one topic's records once per batch and quarantines the invalid ones."""

    reads_records = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        feed: Feed,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.feed = feed
        self.feeds = (feed,)
        self.decoded_schema = f"{self.feed.schema}, {POSITION_SCHEMA}"
        self.quarantine = self.log("quarantine", REJECT_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take(batch_df, batch_id)

    def take(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Decode, validate and write a batch of records, and return the accepted rows."""
        with cached(validate_records(records, self.feed)) as validated_df:
            valid_df, rejected_df = split_rejects(validated_df, self.feed)
            self.quarantine.write(rejected_df, batch_id)
            return self.land(valid_df, batch_id)

    @abstractmethod
    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's decoded records, and return the accepted rows."""


class ClickIngest(TopicIngest):
    """Classifies every event record as exactly one of: accepted, duplicate, late or quarantined.

    Duplicates can have different event dates, so `claims` indexes the accepted records by event ID
    range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, folder, delay, feed=CLICKSTREAM)
        record_id_schema = f"event_id bigint, {POSITION_SCHEMA}"
        self.late = self.log("late", self.decoded_schema)
        self.landed = self.table("landed", self.decoded_schema, BY_EVENT_DATE)
        self.claims = self.table(
            "claims", f"{record_id_schema}, arrived_at timestamp", BY_EVENT_ID
        )
        self.resends = self.log("resends", f"{record_id_schema}, was_landed boolean")

    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        on_time_df, late_df = split_late(valid_df, self.delay)
        self.late.write(late_df, batch_id)
        existing = deduplicate_records(
            self.claims.lookup(on_time_df.select("event_id"), batch_id), self.feed
        )
        candidates = on_time_df.withColumn("was_landed", lit(False)).unionByName(
            existing.withColumn("was_landed", lit(True)), allowMissingColumns=True
        )
        with cached(
            deduplicate_records(candidates, self.feed, desc("was_landed"))
        ) as deduplicated:
            appended = self.landed.append(
                deduplicated.filter(~col("was_landed")), batch_id
            )
            self.claims.append(appended, batch_id)
            self.resends.write(
                candidates.join(deduplicated, POSITION_COLUMNS, "left_anti"), batch_id
            )
        return appended

    def result(self) -> DataFrame:
        """Return accepted records, except the few superseded by a duplicate that arrived first."""
        next_batch_id = self.resends.next_batch()
        superseded = self.resends.read(next_batch_id).filter("was_landed")
        deduplicated = self.landed.read(next_batch_id).join(
            superseded, POSITION_COLUMNS, "left_anti"
        )
        return deduplicated.select(
            *self.feed.columns, utc_date("ts").alias("event_date")
        )


def ingest_clickstream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the raw event topic by event date, excluding invalid, late and duplicate records."""
    return replay(ClickIngest(spark, folder), data_dir, loads)


class ChangeIngest(TopicIngest):
    """Appends valid records from a changelog topic to a table seeded from its archive."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, feed: Feed
    ) -> None:
        super().__init__(spark, folder, feed=feed)
        self.changes = self.table(
            "changes", self.decoded_schema, BucketPartitioning(feed.key)
        )

    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        return self.changes.append(valid_df, batch_id)

    def seed(self, archive: DataFrame) -> None:
        """Load the archive, unless a streaming batch has already been written."""
        if self.changes.next_batch() <= 0:
            null_position_columns = {
                "partition_no": lit(None).cast("int"),
                "log_offset": lit(None).cast("bigint"),
            }
            self.land(archive.withColumns(null_position_columns), SEED_BATCH)

    def changelog(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return deduplicated changes prior to batch `before`, optionally filtered to `keys`."""
        changes = (
            self.changes.read(before)
            if keys is None
            else self.changes.lookup(keys, before)
        )
        return deduplicate_records(changes, self.feed).select(*self.feed.columns)

    def result(self) -> DataFrame:
        return self.changelog()


class CatalogIngest(ChangeIngest):
    """Maintains the latest change per product.

    Deletes are retained as tombstones, so older upserts cannot restore a deleted product.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, feed=PRODUCT_CHANGES)
        self.catalog = self.table("catalog", self.decoded_schema, BY_PRODUCT)

    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        def get_latest_per_product(changes: DataFrame) -> DataFrame:
            return get_latest_changes(
                deduplicate_records(changes, self.feed), "product_id"
            )

        appended = super().land(valid_df, batch_id)
        self.catalog.update(appended, batch_id, get_latest_per_product)
        return appended

    def result(self) -> DataFrame:
        return self.catalog.read().filter(is_upsert()).select(*SNAPSHOT_COLUMNS)


def ingest_product_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the current catalog from the archive, then keep it up to date from the raw topic."""
    job = CatalogIngest(spark, folder)
    job.seed(read_product_changes(spark, data_dir))
    return replay(job, data_dir, loads)


class RuleIngest(ChangeIngest):
    """Maintains SCD Type 2 rule history, rebuilding it for the rules changed in each batch."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, feed=PROMO_RULES)
        attributes_schema = StructType(
            [self.feed.payload_type[name] for name in RULE_ATTRIBUTES]
        ).toDDL()
        self.history = self.table(
            "history",
            f"rule_id bigint, version int, valid_from timestamp, valid_to timestamp, {attributes_schema}",
            BucketPartitioning("rule_id"),
            "rule_id",
        )

    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        appended = super().land(valid_df, batch_id)
        changed_rule_ids = appended.select("rule_id").distinct()
        versions = build_scd2_history(
            self.changelog(batch_id + 1, changed_rule_ids), "rule_id"
        )
        self.history.merge(versions, batch_id, clear=changed_rule_ids)
        return appended

    def result(self) -> DataFrame:
        return self.history.read()


def ingest_promo_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 rule history from the archive, then update it from the raw topic."""
    job = RuleIngest(spark, folder)
    job.seed(read_promo_rules(spark, data_dir))
    return replay(job, data_dir, loads)
