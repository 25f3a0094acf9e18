"""A persisted SCD Type 2 history table that supports out-of-order changes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.changelog import (
    to_validity_periods,
    diff_snapshots,
    with_valid_to,
)
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.sources.feeds import PRODUCT_CHANGES, Feed
from shelfrank.sources.loads import split_into_loads
from shelfrank.sources.partitioning import BucketPartitioning
from shelfrank.sources.readers import read_product_changes
from shelfrank.sources.tables import PartitionedTable

INITIAL_LOAD_CUTOFF = datetime(2024, 1, 15, tzinfo=UTC)


class HistoryTable:
    """Version history for each key in a changelog.

    Deletes and immediately superseded changes are stored but excluded from reads, because they
    may close the validity period of a late-arriving change.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        self.feed = feed
        schema = f"{feed.payload_schema}, valid_to timestamp"
        self.versions = PartitionedTable(
            spark, path, schema, BucketPartitioning(feed.key), feed.identity
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes`, writing only new versions and those whose validity now ends earlier."""
        key = self.feed.key
        columns = self.feed.payload_type.names
        existing = materialize(
            self.versions.lookup(changes.select(key), batch_id), "stored-versions"
        )
        merged = with_valid_to(
            existing.select(*columns).union(changes.select(*columns)), key
        )
        self.versions.merge(
            diff_snapshots(existing, merged, self.feed.identity), batch_id
        )

    def read(self) -> DataFrame:
        """Return the effective versions with their validity periods `[valid_from, valid_to)`."""
        attributes = [
            name
            for name in self.feed.payload_type.names
            if name not in self.feed.required
        ]
        return to_validity_periods(self.versions.read()).select(
            self.feed.key, "version", "valid_from", "valid_to", *attributes
        )


def product_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    initial_load_cutoff: datetime = INITIAL_LOAD_CUTOFF,
    num_incremental_loads: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Build the product history from an initial load, then merge the incremental loads."""
    path = f"{resolve_work_dir(spark, 'product-history', folder)}/product_history"
    history = HistoryTable(spark, path, PRODUCT_CHANGES)
    changes = read_product_changes(spark, data_dir)
    for batch in split_into_loads(
        changes, "product_id", initial_load_cutoff, num_incremental_loads
    ):
        history.merge(batch, history.versions.next_batch())
    return history.read()
