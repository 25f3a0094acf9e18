"""Streaming lists of the products each user most recently interacted with.

Duplicate events cannot change a list, so the input streams are not deduplicated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.functions.time import DAY
from shelfrank.operators import recency
from shelfrank.operators.events import interactions
from shelfrank.operators.joins import lookup_join
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.partitioning import (
    BY_EVENT_DATE,
    BY_USER,
    DatePartitioning,
    expand_day_partitions,
    day_range_from_earliest,
)
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay


class RecentProducts(StreamJob):
    """Maintains each user's `size` most recent products, with no expiry."""

    schema = recency.RECENT_INTERACTION_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        size: int = 10,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.size = size
        self.lists = self.table("lists", self.schema, BY_USER)

    def plan(self, stream: DataFrame) -> DataFrame:
        return interactions(self.on_time(stream)).withColumn(
            "position", lit(None).cast("int")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lists.update(
            batch_df,
            batch_id,
            lambda interactions_df: recency.get_latest_interactions(
                interactions_df, self.size
            ),
        )

    def result(self) -> DataFrame:
        return recency.to_serving_format(self.lists.read())


def recent_products_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Track the ten products each user most recently interacted with in the event stream."""
    return replay(RecentProducts(spark, folder), data_dir, loads)


class ExpiringProducts(RecentProducts):
    """Maintains lists only for visits that are still active as of the latest interaction.

    Each batch moves expired visits from `lists` to the side table `ended`. They are read back only
    when a batch contains events old enough to fall within `ttl` of an expired visit and extend it.
    """

    schema = (
        f"{recency.RECENT_INTERACTION_SCHEMA}, first_ts timestamp, last_ts timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        size: int = 10,
        ttl: timedelta = 3 * DAY,
    ) -> None:
        super().__init__(spark, folder, delay, size=size)
        self.ttl = ttl
        self.ended = self.table("ended", self.schema, DatePartitioning("last_ts"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days_to_scan = day_range_from_earliest(
            expand_day_partitions(
                BY_EVENT_DATE.extent(batch_df).partitions, back=self.ttl
            )
        )
        user_ids = batch_df.select("user_id").distinct()
        expired_visits = lookup_join(
            self.ended.read(batch_id, days_to_scan), user_ids, ["user_id"]
        )
        interactions_df = recency.to_single_event_visits(batch_df).select(
            *self.lists.schema.names
        )
        interactions_df = interactions_df.unionByName(
            self.lists.read(batch_id)
        ).unionByName(expired_visits)
        with cached(
            recency.get_latest_interactions_per_visit(
                interactions_df, self.size, self.ttl
            )
        ) as visits:
            is_active = recency.is_active_visit(visits, self.ttl)
            self.ended.append(visits.filter(~is_active), batch_id)
            self.lists.replace(
                visits.filter(is_active), batch_id, self.lists.partitions(batch_id)
            )


def recent_products_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = 3 * DAY,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Track recent products for active users, expiring a user's list after `ttl` of inactivity."""
    return replay(ExpiringProducts(spark, folder, ttl=ttl), data_dir, loads)
