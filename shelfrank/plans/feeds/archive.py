"""Raw event validation, archive merges and backfills of late-arriving events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfrank.functions.time import DAY, floor_time, utc_date
from shelfrank.operators.changelog import get_unarchived_records
from shelfrank.operators.events import (
    dedup_events,
    get_distinct_interactions,
    split_late,
)
from shelfrank.session import cached, resolve_work_dir
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.feeds import CLICKSTREAM
from shelfrank.sources.partitioning import BY_EVENT_DATE
from shelfrank.sources.readers import read_clickstream, read_records
from shelfrank.sources.records import (
    POSITION_COLUMNS,
    REJECT_SCHEMA,
    VALID,
    split_rejects,
    validate_records,
)
from shelfrank.sources.tables import BatchLog, PartitionedTable, write_version


def decode_click_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write raw event records as typed rows or rejects, and return each record with its status."""
    folder = resolve_work_dir(spark, "decoded", folder)
    records = read_records(spark, data_dir, CLICKSTREAM)
    with cached(validate_records(records, CLICKSTREAM)) as validated:
        valid, rejected = split_rejects(validated, CLICKSTREAM)
        valid = write_version(valid, f"{folder}/valid")
        rejected = write_version(rejected, f"{folder}/rejected")
    rejected = rejected.withColumnsRenamed(
        {"reason": "status", "payload": "rejected_payload"}
    )
    return (
        valid.withColumn("status", lit(VALID))
        .unionByName(rejected, allowMissingColumns=True)
        .select(
            "partition_no",
            "log_offset",
            "status",
            *CLICKSTREAM.payload_type.names,
            "rejected_payload",
        )
    )


class ClickArchive:
    """Deduplicated event archive, partitioned by event date. Merges only append new files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{CLICKSTREAM.schema}, event_date date, origin string"
        self.events = BatchLog(spark, f"{folder}/events", schema, ["event_date"])
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", REJECT_SCHEMA)

    def create(self, events: DataFrame) -> None:
        """Initialize the archive from typed events if it does not already exist."""
        if self.events.last_batch() is None:
            self._add(dedup_events(events), "archive")

    def merge(self, records: DataFrame) -> None:
        """Append new events and quarantine invalid records, skipping any already stored."""
        with cached(validate_records(records, CLICKSTREAM)) as validated:
            valid, rejected = split_rejects(validated, CLICKSTREAM)
            self.quarantine.append(
                rejected.join(self.quarantine.read(), POSITION_COLUMNS, "left_anti")
            )
            self._add(
                get_unarchived_records(valid, self.events.read(), CLICKSTREAM), "topic"
            )

    def _add(self, events: DataFrame, origin: str) -> None:
        enriched = events.withColumns(
            {"event_date": utc_date("ts"), "origin": lit(origin)}
        )
        self.events.append(enriched)


def merge_click_archive(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Merge the raw event topic into the date-partitioned archive without adding duplicates."""
    archive = ClickArchive(spark, resolve_work_dir(spark, "click-archive", folder))
    archive.create(read_clickstream(spark, data_dir))
    archive.merge(read_records(spark, data_dir, CLICKSTREAM))
    return archive.events.read()


class DailyActivity:
    """Daily activity per product, built from on-time events and backfilled with late events.

    On-time and late totals are stored separately. A backfill overwrites the late totals rather than
    incrementing them, which makes it idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.late_events = PartitionedTable(
            spark,
            f"{folder}/late_events",
            CLICKSTREAM.schema,
            BY_EVENT_DATE,
            ["event_id"],
        )
        self.days = PartitionedTable(
            spark,
            f"{folder}/daily_activity",
            "ts timestamp, product_id bigint, on_time_events bigint, on_time_weight bigint,"
            " late_events bigint, late_weight bigint",
            BY_EVENT_DATE,
        )
        # Each backfill is checkpointed under the ID of the first unprocessed batch of late events.
        self.backfills = BatchLog(spark, f"{folder}/backfills", "id bigint")

    def build(
        self, events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        """Write on-time totals and stage late events for backfill. Expects complete days."""
        on_time, late = split_late(events, allowed_lateness)
        self.late_events.append_new(late, self.late_events.next_batch())
        self._set_totals("on_time", on_time, BY_EVENT_DATE.extent(on_time).partitions)

    def backfill(self) -> None:
        """Recompute late totals for days that received late events since the last backfill."""
        end_batch_id = self.late_events.next_batch()
        days = self.late_events.changed(self.backfills.last_batch() or 0, end_batch_id)
        self._set_totals("late", self.late_events.read(end_batch_id, days), days)
        self.backfills.write(self.days.spark.range(0), end_batch_id)

    def read(self) -> DataFrame:
        """Return daily activity with combined on-time and late totals."""
        return self.days.read().select(
            utc_date("ts").alias("event_date"),
            "product_id",
            "on_time_events",
            "late_events",
            (col("on_time_events") + col("late_events")).alias("events"),
            (col("on_time_weight") + col("late_weight")).alias("weight"),
        )

    def _set_totals(self, prefix: str, events: DataFrame, days: set[int]) -> None:
        count_col = f"{prefix}_events"
        weight_col = f"{prefix}_weight"
        totals = (
            get_distinct_interactions(events)
            .groupBy(floor_time("ts", DAY).alias("ts"), "product_id")
            .agg(count("*").alias(count_col), F.sum("weight").alias(weight_col))
        )
        stored = self.days.read(only=days).drop(count_col, weight_col)
        merged = totals.join(stored, ["ts", "product_id"], "full_outer").fillna(0)
        self.days.replace(merged, self.days.next_batch())


def backfill_late_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    folder: str | None = None,
) -> DataFrame:
    """Build daily product activity from on-time events, then backfill late events."""
    activity = DailyActivity(spark, resolve_work_dir(spark, "daily-activity", folder))
    activity.build(read_clickstream(spark, data_dir), allowed_lateness)
    activity.backfill()
    return activity.read()
