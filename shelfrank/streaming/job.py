"""Base classes for streaming jobs: checkpointed micro-batches with idempotent writes.

No job uses a Spark watermark, which would drop rows from a lagging partition. Lateness is
determined from each row alone, and events are deduplicated against the stored events for the same
date, so rows may be read in any order.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.time import format_duration
from shelfrank.operators.events import INTERACTION_SCHEMA, interactions, split_late
from shelfrank.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
    resolve_work_dir,
)
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.feeds import CLICKSTREAM, Feed
from shelfrank.sources.partitioning import BY_EVENT_DATE, Partitioning
from shelfrank.sources.tables import (
    BatchLog,
    HighWaterMark,
    PartitionedTable,
    SnapshotTable,
)

BatchWriter = Callable[[DataFrame, int], None]

# Batch ID for a job's initial load. Streaming batch IDs start at 0.
SEED_BATCH = -1


def run_checkpointed(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query from `checkpoint`, triggering at interval `every` or running until caught up.

    Spark retries a written but uncommitted batch with the same batch ID. Output is therefore
    exactly-once as long as `write_batch` overwrites its previous output for that ID.
    """
    trigger = (
        {"processingTime": format_duration(every)} if every else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    Attributes:
        feeds: The input feeds, in the order they are passed to `plan`.
        reads_records: Whether the feeds are read as raw, undecoded topic records.
        settings: Spark configuration overrides for the query.
        delay: Allowed lateness. An event that took longer than this to arrive is late.
    """

    feeds: tuple[Feed, ...] = (CLICKSTREAM,)
    reads_records = False
    settings: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        self.spark = spark
        self.folder = resolve_work_dir(spark, type(self).__name__, folder)
        self.checkpoint = f"{self.folder}/checkpoint"
        self.delay = delay

    def plan(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables. Must be idempotent for a given batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def finish(self) -> None:
        """Flush any pending output once no more input is expected."""
        return None

    def start(
        self,
        *streams: DataFrame,
        every: timedelta | None = None,
        write: BatchWriter | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with one stream per feed. `write` overrides `write_batch`."""
        settings = {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
            **self.settings,
        }
        with session_settings(self.spark, settings):
            stream_df = self.plan(*streams)
            return run_checkpointed(
                stream_df, write or self.write_batch, self.checkpoint, every
            )

    def log(self, name: str, schema: str) -> BatchLog:
        """Return an append-only log table, for output that batches do not read back."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def versions(self, name: str, schema: str) -> SnapshotTable:
        """Return a snapshot table, for small state that each batch rewrites in full."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema)

    def table(
        self, name: str, schema: str, partitioning: Partitioning, *key_columns: str
    ) -> PartitionedTable:
        """Return a partitioned table, in which each batch accesses only some partitions."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partitioning, key_columns
        )

    def ledger(self, name: str, schema: str) -> PartitionedTable:
        """Return an event table partitioned by date and keyed by `event_id`.

        Duplicates share an event date, so `append_new` finds them in the same partition.
        """
        return self.table(name, schema, BY_EVENT_DATE, "event_id")

    def high_water(self, *columns: str) -> HighWaterMark:
        """Return the job's high-water mark for the given timestamp columns."""
        return HighWaterMark(self.spark, f"{self.folder}/high_water", columns)

    def on_time(self, events: DataFrame) -> DataFrame:
        """Filter out late events."""
        return split_late(events, self.delay)[0]


class InteractionJob(StreamJob):
    """A job that processes each on-time interaction exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.counted = self.ledger("counted", INTERACTION_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        return interactions(self.on_time(stream))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take_in(self.counted.append_new(batch_df, batch_id), batch_id)

    @abstractmethod
    def take_in(self, new_interactions: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the interactions not seen in any earlier batch."""
