"""Serving table that holds the latest recommendation list for each user."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.publications import newest_lists, filter_active_lists
from shelfrank.sources.feeds import RECOMMENDATIONS
from shelfrank.sources.partitioning import BY_USER
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay


class ServingTable(StreamJob):
    """Upserts recommendation lists that may be duplicated, out of order or split across batches.

    Withdrawals are stored as tombstones, so redelivering a withdrawn list cannot restore it.
    """

    feeds = (RECOMMENDATIONS,)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.lists = self.table("lists", RECOMMENDATIONS.schema, BY_USER)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lists.update(batch_df, batch_id, newest_lists)

    def result(self) -> DataFrame:
        return filter_active_lists(self.lists.read())


def serving_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None
) -> DataFrame:
    """Upsert each user's latest list from the at-least-once recommendation stream."""
    return replay(ServingTable(spark, folder), data_dir, loads)
