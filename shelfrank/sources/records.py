"""Decode topic records into typed rows and rejected records, and encode rows as records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions import payloads
from shelfrank.sources.feeds import DELETE, RECORD_ORDER, TOPIC_PARTITIONS, UPSERT, Feed

VALID = "valid"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
UNKNOWN_OP = "unknown_op"

POSITION_COLUMNS = ["partition_no", "log_offset"]
POSITION_SCHEMA = "partition_no int, log_offset bigint"
REJECT_SCHEMA = f"topic string, {POSITION_SCHEMA}, arrived_at timestamp, payload string, reason string"


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse each payload into typed columns and add a validation `status`. Supports streaming.

    A record is `malformed` unless its payload is a single JSON object whose declared fields are
    null or match the schema, `missing_field` if a required field is absent or null, `unknown_op`
    if its changelog operation is neither upsert nor delete, and otherwise `valid`. Only invalid
    records keep their raw payload, as `rejected_payload`.
    """
    schema = feed.payload_type
    payload = col("payload")
    fields = col("_members")
    typed_cols = [
        payloads.cast_variant(fields[f.name], f.dataType).alias(f.name) for f in schema
    ]

    is_malformed = fields.isNull()
    for name in schema.names:
        is_malformed |= col(name).isNull() & payloads.has_value(fields[name])
    has_missing_field = lit(False)
    for name in feed.required:
        has_missing_field |= col(name).isNull()
    status = when(is_malformed, MALFORMED).when(has_missing_field, MISSING_FIELD)
    if feed.is_changelog:
        status = status.when(~col("op").isin(UPSERT, DELETE), UNKNOWN_OP)

    # Generators block predicate pushdown, so exploding these single-element arrays stops a
    # downstream filter on `status` from re-parsing the payload for every field it references.
    parsed = explode(array(payloads.parse_payload(payload, schema.names)))
    return (
        records.withColumn("_parsed", parsed)
        .withColumn("_members", payloads.unwrap_single_object(col("_parsed"), payload))
        .select("*", inline(array(struct(*typed_cols))))
        .withColumn("status", status.otherwise(VALID))
        .withColumn("rejected_payload", when(col("status") != VALID, payload))
        .drop("_parsed", "_members", "payload")
    )


def split_rejects(validated_df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split validated records into `(valid, rejected)`, keeping partition and offset in both."""
    is_valid = col("status") == VALID
    valid_df = validated_df.filter(is_valid).select(
        *feed.payload_type.names, *RECORD_ORDER
    )
    rejected_df = validated_df.filter(~is_valid).select(
        lit(feed.topic).alias("topic"),
        *RECORD_ORDER,
        col("rejected_payload").alias("payload"),
        col("status").alias("reason"),
    )
    return valid_df, rejected_df


def decode_records(records: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Decode records into `(valid, rejected)`. Every record appears in exactly one of the two."""
    return split_rejects(validate_records(records, feed), feed)


def encode_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Add `record_key`, a JSON `payload` and a `partition_no` hashed from the key alone."""
    key = col(feed.key).cast("string")
    return df.withColumns(
        {
            "record_key": key,
            "payload": payloads.to_payload(feed.payload_type.names),
            "partition_no": pmod(xxhash64(key), lit(TOPIC_PARTITIONS)).cast("int"),
        }
    )
