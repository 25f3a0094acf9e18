"""Idempotent publishing of recommendations that span multiple batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.ordering import prune_to_range
from shelfrank.session import resolve_work_dir
from shelfrank.sources.feeds import RECOMMENDATIONS
from shelfrank.sources.readers import read_recommendations
from shelfrank.sources.sinks import RecordSink, decode_published


def publish_idempotently(df: DataFrame, sink: RecordSink) -> None:
    """Publish the rows of `df` that are not already in the sink, in one atomic write."""
    records = sink.records(df.sparkSession)
    existing_records = prune_to_range(records.read(), df, "batch_id")
    join_keys = list(RECOMMENDATIONS.identity)
    unpublished = df.distinct().join(
        decode_published(existing_records), join_keys, "left_anti"
    )
    sink.write(unpublished, records.next_batch())


def publish_recommendations(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish the recommendation log as keyed JSON records and return the sink's contents."""
    sink = RecordSink(f"{resolve_work_dir(spark, 'publish', folder)}/records")
    publish_idempotently(read_recommendations(spark, data_dir), sink)
    return sink.read(spark)
