"""Feed health metrics for sizing streaming jobs and tuning their allowed lateness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from shelfrank.functions.time import epoch_micros, utc_date
from shelfrank.operators.events import dedup_events, is_late
from shelfrank.sources.feeds import INPUT_FEEDS
from shelfrank.sources.readers import read_clickstream, read_records

_PARTITION_KEY = ["topic", "partition_no"]

# Limits each quantile's rank error to 1/10,000 of the day's event count.
_QUANTILE_ACCURACY = 10_000


def _count_offset_gaps(records: DataFrame) -> DataFrame:
    """Compute `offset_gaps` per partition as the number of consecutive offset runs minus one.

    A topic has too few partitions to sort each in a single task, so offsets are packed into a
    bitmap of 64-bit words. A run starts at each set bit whose preceding bit, which may be in the
    previous word, is clear.
    """
    bit_index = col("log_offset").bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    word_index = shiftright("log_offset", 6).alias("word")
    words = records.groupBy(*_PARTITION_KEY, word_index).agg(
        bit_or(bit_mask).alias("bits")
    )
    carry_bits = words.select(
        *_PARTITION_KEY,
        (col("word") + 1).alias("word"),
        shiftrightunsigned("bits", 63).alias("carry"),
    )
    preceding_bits = shiftleft("bits", 1).bitwiseOR(coalesce("carry", lit(0)))
    run_count = bit_count(col("bits").bitwiseAND(bitwise_not(preceding_bits)))
    return (
        words.join(carry_bits, [*_PARTITION_KEY, "word"], "left")
        .groupBy(*_PARTITION_KEY)
        .agg((F.sum(run_count) - 1).alias("offset_gaps"))
    )


def profile_partitions(records: DataFrame) -> DataFrame:
    """Compute volume, offset and key skew statistics per `topic` and partition."""
    key_stats = records.groupBy(*_PARTITION_KEY, "record_key").agg(
        count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )
    has_key = col("record_key").isNotNull()
    top_key = F.min(
        when(has_key, struct((-col("records")).alias("lack"), "record_key"))
    )
    profiles = key_stats.groupBy(*_PARTITION_KEY).agg(
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(when(has_key, 0).otherwise(col("records"))).alias("null_keys"),
        count("record_key").alias("distinct_keys"),
        top_key["record_key"].alias("top_key"),
        coalesce(-top_key["lack"], lit(0)).alias("top_key_records"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    columns = profiles.columns
    columns.insert(columns.index("null_keys"), "offset_gaps")
    return profiles.join(_count_offset_gaps(records), _PARTITION_KEY).select(*columns)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input topics by partition for volume, offset gaps and key skew."""
    topics = [
        read_records(spark, data_dir, feed).withColumn("topic", lit(feed.topic))
        for feed in INPUT_FEEDS
    ]
    return profile_partitions(reduce(DataFrame.union, topics))


def approx_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate daily arrival delay quantiles to tune the allowed lateness of streaming jobs."""
    events = dedup_events(
        read_clickstream(spark, data_dir).select("event_id", "ts", "arrived_at")
    )
    delay = epoch_micros("arrived_at") - epoch_micros("ts")
    probabilities = [permille / 1000 for permille in permilles]
    daily_stats = events.groupBy(utc_date("ts").alias("event_date")).agg(
        count("*").alias("events"),
        count_if(is_late()).alias("late_events"),
        percentile_approx(delay, probabilities, _QUANTILE_ACCURACY).alias("delays"),
    )
    by_permille = map_from_arrays(lit(list(permilles)), "delays")
    return daily_stats.select(
        "*", explode(by_permille).alias("permille", "delay_micros")
    ).select("event_date", "permille", "events", "late_events", "delay_micros")
