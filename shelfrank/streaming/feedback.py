"""Streaming click attribution for published recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.time import shift_time
from shelfrank.operators.events import USER_PRODUCT
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.publications import is_status_record
from shelfrank.plans.feedback.responses import (
    CLICK_SCHEMA,
    IMPRESSION_KEY,
    filter_click_events,
    attribute_clicks,
)
from shelfrank.settings import ALLOWED_LATENESS, CLICK_WINDOW
from shelfrank.sources.feeds import CLICKSTREAM, RECOMMENDATIONS
from shelfrank.sources.partitioning import DatePartitioning, expand_day_partitions
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay


class ClickFeedback(StreamJob):
    """Maintains click counts per impression, emitting each impression as soon as it is read.

    A stream-stream outer join would delay an impression until its attribution window closes, and
    would lose matches if one stream lagged. Instead, both sides are persisted, and each batch
    recomputes the counts of the impressions that it can affect.
    """

    feeds = (RECOMMENDATIONS, CLICKSTREAM)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        window: timedelta = CLICK_WINDOW,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.window = window
        impression_schema = (
            "user_id bigint, batch_id bigint, rank int, product_id bigint, ts timestamp"
        )
        outcome_schema = "click_count bigint, first_click_ts timestamp"
        self.clicks = self.ledger("clicks", CLICK_SCHEMA)
        self.feedback = self.table(
            "feedback",
            f"{impression_schema}, {outcome_schema}",
            DatePartitioning("ts"),
            *IMPRESSION_KEY,
        )

    def plan(self, recommendations: DataFrame, events: DataFrame) -> DataFrame:
        published = recommendations.filter(~is_status_record())
        impressions = published.select(
            *IMPRESSION_KEY, "product_id", col("as_of").alias("ts")
        )
        return impressions.unionByName(
            filter_click_events(self.on_time(events)), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_click = col("event_id").isNotNull()
        new_clicks = self.clicks.append_new(batch_df.filter(is_click), batch_id)
        days, min_ts, max_ts = DatePartitioning("ts").extent(batch_df)
        time_filter = col("ts").between(
            shift_time(min_ts, -self.window), shift_time(max_ts, self.window)
        )
        days_to_scan = expand_day_partitions(days, self.window, self.window)

        new_impressions = batch_df.filter(~is_click).drop("event_id")
        stored_impressions = (
            self.feedback.read(batch_id, days_to_scan)
            .filter(time_filter)
            .select(*new_impressions.columns)
        )
        clicked_keys = new_clicks.select(*USER_PRODUCT).distinct()
        impressions = new_impressions.unionByName(
            lookup_join(stored_impressions, clicked_keys, USER_PRODUCT, "left_semi")
        )
        impressions = impressions.distinct().withColumnRenamed("ts", "as_of")
        clicks = self.clicks.read(batch_id + 1, days_to_scan).filter(time_filter)
        attributed = attribute_clicks(
            impressions, clicks, self.window
        ).withColumnRenamed("as_of", "ts")
        self.feedback.merge(attributed, batch_id)

    def result(self) -> DataFrame:
        return self.feedback.read().drop("ts")


def recommendation_click_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Join the recommendation and click streams to produce click feedback for every impression."""
    return replay(ClickFeedback(spark, folder), data_dir, loads)
