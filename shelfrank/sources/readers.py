"""Batch and streaming readers for feeds in Kafka or in files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.sources.feeds import (
    CATALOG_DUMP_SCHEMA,
    CATALOG_DUMP_TABLE,
    CLICKSTREAM,
    PRODUCT_CHANGES,
    PROMO_RULES,
    PROMO_TRIAL_SCHEMA,
    PROMO_TRIAL_TABLE,
    RECOMMENDATIONS,
    RECORD_SCHEMA,
    Feed,
)
from shelfrank.sources.records import decode_records

KAFKA = "kafka"


@dataclass(frozen=True)
class Source:
    """Source configuration for a feed: a Spark format, a path and reader options.

    `encoded` sources hold raw topic records; the others hold typed rows.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    encoded: bool = False

    @classmethod
    def kafka(cls, servers: str, feed: Feed, **options: str) -> "Source":
        """Create a source that reads the feed's topic from the earliest offset.

        The topic must use `LogAppendTime`, since record timestamps become `arrived_at`. Pass
        `minPartitions` to read with more tasks than the topic has partitions.
        """
        defaults = {
            "kafka.bootstrap.servers": servers,
            "subscribe": feed.topic,
            "startingOffsets": "earliest",
        }
        return cls(format=KAFKA, options={**defaults, **options}, encoded=True)

    @classmethod
    def archive(cls, data_dir: str, feed: Feed) -> "Source":
        """Create a source for the feed's typed archive table in `data_dir`."""
        return cls(f"{data_dir}/{feed.table}.parquet")

    @classmethod
    def retained(cls, data_dir: str, feed: Feed) -> "Source":
        """Create a source for the copy of the topic's retained records in `data_dir`."""
        return cls(f"{data_dir}/{feed.table}_wire.parquet", encoded=True)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to `RECORD_SCHEMA`."""
    return kafka_df.select(
        col("partition").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
    )


def _load(
    spark: SparkSession, source: Source, schema: str, streaming: bool
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(source.format).options(**source.options)
    if source.format == KAFKA:
        return from_kafka(reader.load())
    return reader.schema(schema).load(source.path)


def read_records(
    spark: SparkSession, source: Source | str, feed: Feed, streaming: bool = False
) -> DataFrame:
    """Read raw records from a `Source`, or the feed's retained records from a data directory."""
    if isinstance(source, str):
        source = Source.retained(source, feed)
    return _load(spark, source, RECORD_SCHEMA, streaming)


def read_feed(
    spark: SparkSession, source: Source | str, feed: Feed, streaming: bool = False
) -> DataFrame:
    """Read typed rows from a `Source`, or the feed's archive table from a data directory.

    Invalid records in an encoded source are dropped; use `decode_records` to keep them.
    """
    if isinstance(source, str):
        source = Source.archive(source, feed)
    if not source.encoded:
        return _load(spark, source, feed.schema, streaming)
    valid_df, _ = decode_records(read_records(spark, source, feed, streaming), feed)
    return valid_df.select(*feed.columns)


def read_clickstream(
    spark: SparkSession, source: Source | str, streaming: bool = False
) -> DataFrame:
    """Read clickstream events, including duplicates and late arrivals."""
    return read_feed(spark, source, CLICKSTREAM, streaming)


def read_product_changes(
    spark: SparkSession, source: Source | str, streaming: bool = False
) -> DataFrame:
    """Read the product changelog (upserts and deletes)."""
    return read_feed(spark, source, PRODUCT_CHANGES, streaming)


def read_promo_rules(
    spark: SparkSession, source: Source | str, streaming: bool = False
) -> DataFrame:
    """Read the promotion rule changelog (upserts and deletes)."""
    return read_feed(spark, source, PROMO_RULES, streaming)


def read_recommendations(
    spark: SparkSession, source: Source | str, streaming: bool = False
) -> DataFrame:
    """Read published recommendations, including redelivered rows."""
    return read_feed(spark, source, RECOMMENDATIONS, streaming)


def read_catalog_dumps(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read full catalog snapshots, one per `dump_date`."""
    if isinstance(source, str):
        source = Source(f"{source}/{CATALOG_DUMP_TABLE}.parquet")
    return _load(spark, source, CATALOG_DUMP_SCHEMA, streaming=False)


def read_promo_trial(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read purchases from the randomised promotion trial, each with its trial `arm`."""
    if isinstance(source, str):
        source = Source(f"{source}/{PROMO_TRIAL_TABLE}.parquet")
    return _load(spark, source, PROMO_TRIAL_SCHEMA, streaming=False)
