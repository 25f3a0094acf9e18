"""Sinks that publish recommendation lists to Kafka or to files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.sources.feeds import RECOMMENDATIONS
from shelfrank.sources.readers import KAFKA
from shelfrank.sources.records import encode_records, validate_records
from shelfrank.sources.tables import BatchLog

# `batch_id` is also stored outside the payload so that readers can skip batches without decoding.
_PUBLISHED_RECORD_SCHEMA = (
    "record_key string, payload string, batch_id bigint, partition_no int"
)


@dataclass(frozen=True)
class TableSink:
    """A file sink for typed rows. Each file holds complete lists, sorted by user and rank."""

    path: str

    def write(self, df: DataFrame, batch: int) -> None:
        """Write `df` as `batch`, replacing any previous write of that batch."""
        sorted_df = df.repartition("user_id").sortWithinPartitions("user_id", "rank")
        self._log(df.sparkSession).write(sorted_df, batch)

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch` is None."""
        log = self._log(spark)
        return log.read() if batch is None else log.read_batch(batch)

    def _log(self, spark: SparkSession) -> BatchLog:
        return BatchLog(spark, self.path, RECOMMENDATIONS.schema)


@dataclass(frozen=True)
class RecordSink:
    """A file sink that emulates the Kafka topic: JSON records keyed and partitioned by user."""

    path: str

    def write(self, df: DataFrame, batch: int) -> None:
        """Encode and write `df` as `batch`, replacing any previous write of that batch."""
        self.records(df.sparkSession).write(encode_records(df, RECOMMENDATIONS), batch)

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """Read and decode one batch, or all batches if `batch` is None."""
        log = self.records(spark)
        return decode_published(log.read() if batch is None else log.read_batch(batch))

    def records(self, spark: SparkSession) -> BatchLog:
        """Return the batch log of raw records."""
        return BatchLog(spark, self.path, _PUBLISHED_RECORD_SCHEMA, ["partition_no"])


@dataclass(frozen=True)
class KafkaSink:
    """A sink for the Kafka recommendation topic.

    Delivery is at-least-once: consumers deduplicate on `(user_id, batch_id, rank)`.
    """

    servers: str
    topic: str = RECOMMENDATIONS.topic
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, batch: int) -> None:
        """Encode and publish `df`. The producer partitions the records by key."""
        defaults = {"kafka.bootstrap.servers": self.servers, "kafka.acks": "all"}
        kafka_df = encode_records(df, RECOMMENDATIONS).select(
            col("record_key").alias("key"), col("payload").alias("value")
        )
        options = {**defaults, "topic": self.topic, **self.options}
        kafka_df.write.format(KAFKA).options(**options).mode("append").save()


Sink = TableSink | RecordSink | KafkaSink


def decode_published(records: DataFrame) -> DataFrame:
    """Decode published records into typed rows, keeping `record_key` and `partition_no`."""
    decoded_df = validate_records(records.drop("batch_id"), RECOMMENDATIONS)
    return decoded_df.select("record_key", "partition_no", *RECOMMENDATIONS.columns)


def write_recommendations(df: DataFrame, sink: Sink, batch_id: int) -> None:
    """Publish recommendation lists as one batch, adding `batch_id` to every row."""
    sink.write(df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id)
