"""Erasure of inactive users from stored events, raw records and published recommendations."""

import warnings
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelfrank.functions.time import to_timestamp_column
from shelfrank.operators.joins import lookup_join
from shelfrank.session import resolve_work_dir
from shelfrank.sources.feeds import CLICKSTREAM, RECOMMENDATIONS, RECORD_SCHEMA
from shelfrank.sources.partitioning import BY_USER
from shelfrank.sources.readers import (
    read_clickstream,
    read_recommendations,
    read_records,
)
from shelfrank.sources.records import VALID, validate_records
from shelfrank.sources.tables import BatchLog, PartitionedTable

ACTIVE_SINCE = datetime(2024, 1, 21, tzinfo=UTC)


def add_owner_ids(records: DataFrame) -> DataFrame:
    """Add the inferred `user_id` to raw event records, along with `ts` for valid records.

    Valid records take the user ID from the payload. Invalid records parse it from the record key.
    """
    is_valid = col("status") == VALID
    key = col("record_key")
    key_user_id = when(
        key.try_cast("bigint").cast("string") == key, key.try_cast("bigint")
    )
    return validate_records(
        records.withColumn("raw", col("payload")), CLICKSTREAM
    ).withColumns(
        {
            "payload": col("raw"),
            "user_id": when(is_valid, col("user_id")).otherwise(key_user_id),
            "ts": when(is_valid, col("ts")),
        }
    )


class PersonalDataStore:
    """Copies of the tables that contain user identifiers, bucketed by user."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schemas = {
            "events": CLICKSTREAM.schema,
            "records": f"{RECORD_SCHEMA}, user_id bigint, ts timestamp",
            "showings": RECOMMENDATIONS.schema,
        }
        self.copies = {
            name: PartitionedTable(spark, f"{folder}/{name}", schema, BY_USER)
            for name, schema in schemas.items()
        }
        count_fields = ", ".join(f"{name}_erased bigint" for name in schemas)
        self.receipts = BatchLog(
            spark,
            f"{folder}/receipts",
            f"user_id bigint, last_active timestamp, {count_fields}",
        )

    def store(
        self, events: DataFrame, records: DataFrame, impressions: DataFrame
    ) -> None:
        """Initialize any tables that do not exist yet with deduplicated source rows."""
        sources = (
            events.distinct(),
            add_owner_ids(records.distinct()),
            impressions.distinct(),
        )
        for table, df in zip(self.copies.values(), sources, strict=True):
            if table.last_batch() is None:
                table.append(df, 0)

    def erase_inactive(self, active_since: datetime) -> DataFrame:
        """Erase users with no activity at or after `active_since` and return all erasure receipts.

        Receipts are written first and determine which users to erase, so an interrupted run can be
        retried. Each user gets at most one receipt.
        """
        pending = self._inactive(active_since).join(
            self.receipts.read(), "user_id", "left_anti"
        )
        self.receipts.append(pending)
        receipts = self.receipts.read()
        for table in self.copies.values():
            self._erase(table, receipts.select("user_id"))
        return receipts

    def _inactive(self, active_since: datetime) -> DataFrame:
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                table.read().withColumn("copy", lit(name))
                for name, table in self.copies.items()
            ),
        )
        counts = [
            count_if(col("copy") == name).alias(f"{name}_erased")
            for name in self.copies
        ]
        last_active = col("last_active")
        # Require an impression: an invalid record's key alone does not prove that a user exists.
        impressions_only = last_active.isNull() & (col("showings_erased") > 0)
        users = combined.groupBy("user_id").agg(
            F.max("ts").alias("last_active"), *counts
        )
        return users.filter(
            impressions_only | (last_active < to_timestamp_column(active_since))
        )

    @staticmethod
    def _erase(table: PartitionedTable, users: DataFrame) -> None:
        if buckets := BY_USER.extent(table.lookup(users)).partitions:
            retained = lookup_join(
                table.read(only=buckets), users, ["user_id"], "left_anti"
            )
            table.replace(retained, table.next_batch(), buckets)
        table.clean(keep=1)
        if not table.lookup(users).isEmpty():
            raise RuntimeError(f"rows of erased shoppers are left in {table.path}")
        if superseded := table.superseded():
            warnings.warn(
                f"erased rows may remain in an earlier run's {superseded}", stacklevel=3
            )


def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    *,
    active_since: datetime = ACTIVE_SINCE,
    folder: str | None = None,
) -> DataFrame:
    """Erase inactive users from stored copies of their data and return the erasure receipts."""
    data_store = PersonalDataStore(
        spark, resolve_work_dir(spark, "personal-data", folder)
    )
    data_store.store(
        read_clickstream(spark, data_dir),
        read_records(spark, data_dir, CLICKSTREAM),
        read_recommendations(spark, data_dir),
    )
    return data_store.erase_inactive(active_since)
