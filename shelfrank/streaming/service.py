"""End-to-end live service over the three raw topics: ingest, quarantine, refresh and publish."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.changelog import deduplicate_records
from shelfrank.operators.ordering import bounds
from shelfrank.plans.recommend.lists import Inputs
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS, DEFAULT_RANKING, RankingParams
from shelfrank.sources.feeds import (
    CLICKSTREAM,
    INPUT_FEEDS,
    PRODUCT_CHANGES,
    PROMO_RULES,
)
from shelfrank.sources.partitioning import BY_EVENT_ID
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
    read_records,
)
from shelfrank.sources.sinks import Sink
from shelfrank.streaming.ingest import ChangeIngest, ClickIngest
from shelfrank.streaming.job import SEED_BATCH
from shelfrank.streaming.recommender import ListRefresher
from shelfrank.streaming.replay import replay


class LiveService(ListRefresher):
    """Reads all topics in one query, so a checkpoint records consistent offsets across them."""

    feeds = INPUT_FEEDS
    reads_records = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        sink: Sink | None = None,
        params: RankingParams = DEFAULT_RANKING,
    ) -> None:
        super().__init__(spark, folder, delay, sink=sink, params=params)
        self.clicks = ClickIngest(spark, f"{self.folder}/clicks", delay)
        self.catalog = ChangeIngest(
            spark, f"{self.folder}/catalog", feed=PRODUCT_CHANGES
        )
        self.rules = ChangeIngest(spark, f"{self.folder}/rules", feed=PROMO_RULES)
        self.late = self.clicks.late
        self.counted = self.table("counted", "event_id bigint", BY_EVENT_ID, "event_id")

    def seed(self, archives: Inputs) -> None:
        """Load the archives before the first run and build the signal tables if they are absent."""
        if self.shoppers.last_batch() is not None:
            return
        events = read_clickstream(self.spark, archives.events)
        self.catalog.seed(read_product_changes(self.spark, archives.product_changes))
        self.rules.seed(read_promo_rules(self.spark, archives.promo_rules))
        if self.signals.version() is None:
            _, latest_arrival = bounds(events, "arrived_at")
            self.signals.refresh(events, latest_arrival, self.params)
        self.counted.append_new(events, SEED_BATCH)
        super().land(events, SEED_BATCH)

    def changes_of(self, products: DataFrame) -> DataFrame:
        return self.catalog.changelog(keys=products)

    def rule_changes(self) -> DataFrame:
        return self.rules.changelog()

    def land(self, events: DataFrame, batch_id: int) -> DataFrame:
        # Redelivered records may have a different date, so deduplicate on event id alone.
        new_ids = self.counted.append_new(events, batch_id)
        new_events = deduplicate_records(events, CLICKSTREAM).join(
            new_ids, "event_id", "left_semi"
        )
        with cached(new_events):
            return super().land(new_events, batch_id)

    def plan(self, *streams: DataFrame) -> DataFrame:
        tagged_streams = [
            stream.withColumn("topic", lit(feed.topic))
            for feed, stream in zip(self.feeds, streams, strict=True)
        ]
        return reduce(DataFrame.unionByName, tagged_streams)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events, _, _ = (
                ingest.take(
                    batch_df.filter(col("topic") == ingest.feed.topic), batch_id
                )
                for ingest in (self.clicks, self.catalog, self.rules)
            )
        self.refresh(events, batch_id)


def start_service(
    spark: SparkSession,
    archives: Inputs,
    topics: Inputs,
    sink: Sink,
    folder: str,
    params: RankingParams = DEFAULT_RANKING,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume the live service, with its tables and checkpoint in `folder`."""
    service = LiveService(spark, folder, sink=sink, params=params)
    service.seed(archives)
    streams = [
        read_records(spark, source, feed, streaming=True)
        for source, feed in zip(topics, INPUT_FEEDS, strict=True)
    ]
    return service.start(*streams, every=every)


def recommend_live_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    params: RankingParams = DEFAULT_RANKING,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run the live service over the retained topics and return each active user's list."""
    service = LiveService(spark, folder, params=params)
    service.seed(Inputs.archives(data_dir))
    return replay(service, data_dir, loads)
