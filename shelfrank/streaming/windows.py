"""Streaming window aggregations of product activity, with trending lists and spike detection.

Windows are never finalized: each batch adds its interactions to the stored totals in the affected
date partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from shelfrank.functions.time import DAY, HOUR, epoch_micros, micros
from shelfrank.operators.events import add_up_windows, assign_windows
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.settings import ALLOWED_LATENESS, DEFAULT_RANKING, RankingParams
from shelfrank.sources.partitioning import DatePartitioning, expand_day_partitions
from shelfrank.streaming.job import InteractionJob
from shelfrank.streaming.replay import replay


class WindowedActivity(InteractionJob):
    """Maintains the interaction count and total weight per product and time window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        size: timedelta = DAY,
        slide: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.size = size
        self.slide = slide
        self.totals = self.table(
            "totals",
            "window_start timestamp, window_end timestamp, product_id bigint, events bigint,"
            " weight bigint",
            DatePartitioning("window_start"),
        )

    def take_in(self, new_events: DataFrame, batch_id: int) -> None:
        self.totals.update(
            assign_windows(new_events, self.size, self.slide), batch_id, add_up_windows
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def tumbling_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate streaming product activity in tumbling windows of one UTC day."""
    return replay(WindowedActivity(spark, folder, size=DAY), data_dir, loads)


def sliding_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate streaming product activity in one-day windows that slide every six hours."""
    return replay(
        WindowedActivity(spark, folder, size=DAY, slide=6 * HOUR), data_dir, loads
    )


class TrendingLists(WindowedActivity):
    """Maintains a trending list as of each midnight, recomputing those a batch affects."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        params: RankingParams = DEFAULT_RANKING,
    ) -> None:
        super().__init__(spark, folder, delay, size=params.trending_lookback, slide=DAY)
        self.params = params
        self.lists = self.table(
            "lists",
            "as_of timestamp, rank int, product_id bigint, score bigint",
            DatePartitioning("as_of"),
        )

    def take_in(self, new_events: DataFrame, batch_id: int) -> None:
        super().take_in(new_events, batch_id)
        updated_totals = self.totals.read(
            batch_id + 1, self.totals.changed(batch_id, batch_id + 1)
        )
        scores = updated_totals.withColumnsRenamed(
            {"window_end": "as_of", "weight": "score"}
        )
        order_by = [desc("score"), "product_id"]
        top_products = top_n_per_group(
            scores, ["as_of"], order_by, self.params.trending_size
        )
        self.lists.replace(top_products, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()


def trending_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Maintain each day's top products over the trailing week from the event stream."""
    return replay(TrendingLists(spark, folder), data_dir, loads)


class DemandSpikes(WindowedActivity):
    """Detects hours where a product reaches `min_events` and `factor` times its baseline mean."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        min_events: int = 10,
        factor: int = 8,
        baseline: timedelta = DAY,
    ) -> None:
        super().__init__(spark, folder, delay, size=HOUR)
        self.min_events = min_events
        self.factor = factor
        self.baseline = baseline
        self.spikes = self.table(
            "spikes",
            "product_id bigint, hour_start timestamp, events bigint, prior_events bigint",
            DatePartitioning("hour_start"),
        )

    def take_in(self, new_events: DataFrame, batch_id: int) -> None:
        super().take_in(new_events, batch_id)
        # An out-of-order event can raise a later hour's baseline and invalidate its spike.
        days = expand_day_partitions(
            self.totals.changed(batch_id, batch_id + 1), ahead=self.baseline
        )
        hourly_totals = self.totals.read(
            batch_id + 1, expand_day_partitions(days, back=self.baseline)
        )
        window_spec = Window.partitionBy("product_id").orderBy(
            epoch_micros("hour_start")
        )
        prior_events = F.sum("events").over(
            window_spec.rangeBetween(-micros(self.baseline), -1)
        )
        spikes = (
            hourly_totals.withColumnRenamed("window_start", "hour_start")
            .withColumn("prior_events", coalesce(prior_events, lit(0)))
            .filter(self.spikes.partitioning.number().isin(days))
            .filter(col("events") >= self.min_events)
            .filter(
                col("events") * (self.baseline // HOUR)
                >= col("prior_events") * self.factor
            )
        )
        self.spikes.replace(spikes, batch_id, days)

    def result(self) -> DataFrame:
        return self.spikes.read()


def demand_spike_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Detect products whose hourly traffic spikes above their trailing 24-hour average."""
    return replay(DemandSpikes(spark, folder), data_dir, loads)
