"""Hourly completeness tracking for the event topic, whose partitions may lag each other."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from shelfrank.functions.time import DAY, HOUR, MINUTE, floor_time, micros, shift_time
from shelfrank.operators.joins import lookup_join
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.feeds import CLICKSTREAM, TOPIC_PARTITIONS
from shelfrank.sources.partitioning import (
    BY_EVENT_DATE,
    DatePartitioning,
    HourPartitioning,
)
from shelfrank.sources.readers import read_records
from shelfrank.streaming.ingest import TopicIngest
from shelfrank.streaming.replay import run_until_caught_up, build_incremental_streams


class HourlyIngest(TopicIngest):
    """Writes each valid record by event hour, unless its topic partition has closed that hour.

    Each topic partition has its own high-water mark (the `clock` column): the running maximum of
    `least(ts, arrived_at)`. The partition closes an hour once its mark passes the end of that hour
    by more than `delay`. Whether a record is late therefore depends only on its own partition,
    which must be read in order of arrival time and offset.

    Attributes:
        partitions: All topic partitions. One with no records blocks every hour from completing.
        completed: Hours closed by all partitions, each added after its records are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        partitions: Collection[int] = range(TOPIC_PARTITIONS),
    ) -> None:
        super().__init__(spark, folder, delay, feed=CLICKSTREAM)
        self.partitions = partitions
        self.accepted = self.table(
            "accepted", self.decoded_schema, HourPartitioning("ts")
        )
        self.stragglers = self.table("stragglers", self.decoded_schema, BY_EVENT_DATE)
        self.clocks = self.versions("clocks", "partition_no int, clock timestamp")
        counts_schema = (
            "hour_start timestamp, events bigint, users bigint, stragglers bigint"
        )
        self.hours = self.table(
            "hours", counts_schema, DatePartitioning("hour_start"), "hour_start"
        )
        self.completed = self.table(
            "completed",
            "hour_start timestamp",
            DatePartitioning("hour_start"),
            "hour_start",
        )

    def land(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        timestamped = valid_df.withColumn("clock", least("ts", "arrived_at"))
        previous_marks = self.clocks.latest(before=batch_id)
        with cached(self._with_clocks(timestamped, previous_marks)) as records:
            is_late = self._closes(col("clock"), floor_time("ts", HOUR))
            accepted = self.accepted.append(records.filter(~is_late), batch_id)
            self.stragglers.append(records.filter(is_late), batch_id)
        marks_by_partition = previous_marks.union(
            timestamped.select(*previous_marks.columns)
        ).groupBy("partition_no")
        self.clocks.write(
            marks_by_partition.agg(F.max("clock").alias("clock")), batch_id
        )
        self._recount(HourPartitioning("ts").extent(valid_df).partitions, batch_id)
        self._mark_complete(batch_id)
        return accepted

    def _closes(self, high_water_mark: Column, hour_start: Column | str) -> Column:
        return high_water_mark > shift_time(hour_start, HOUR + self.delay)

    @staticmethod
    def _with_clocks(records: DataFrame, previous_marks: DataFrame) -> DataFrame:
        """Replace `clock` with its running max per partition, using one-minute arrival slices."""
        sliced = records.withColumn("slice", floor_time("arrived_at", MINUTE))
        partition_window = Window.partitionBy("partition_no").orderBy("slice")
        preceding_max = F.max("clock").over(
            partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_start_marks = (
            sliced.groupBy("partition_no", "slice")
            .agg(F.max("clock").alias("clock"))
            .unionByName(previous_marks, allowMissingColumns=True)
            .select("partition_no", "slice", preceding_max.alias("carried"))
        )
        slice_window = Window.partitionBy("partition_no", "slice").orderBy(
            "arrived_at", "log_offset"
        )
        joined = lookup_join(sliced, slice_start_marks, ["partition_no", "slice"])
        return joined.withColumn(
            "clock", greatest("carried", F.max("clock").over(slice_window))
        )

    def _recount(self, hours: set[int], batch_id: int) -> None:
        days = {hour * HOUR // DAY for hour in hours}
        late_df = self.stragglers.read(batch_id + 1, days).filter(
            HourPartitioning("ts").number().isin(hours)
        )
        counts = (
            self.accepted.read(batch_id + 1, hours)
            .unionByName(late_df.select("ts"), allowMissingColumns=True)
            .groupBy(floor_time("ts", HOUR).alias("hour_start"))
            .agg(
                count_distinct("event_id").alias("events"),
                count_distinct("user_id").alias("users"),
                count_if(col("event_id").isNull()).alias("stragglers"),
            )
        )
        self.hours.merge(counts, batch_id)

    def _slowest_clock(self, before: int) -> int | None:
        marks_df = self.clocks.latest(before).select(
            "partition_no", unix_micros("clock")
        )
        marks = [*map(dict(marks_df.collect()).get, self.partitions)]
        return None if None in marks else min(marks, default=None)

    def _mark_complete(self, batch_id: int) -> None:
        if (current_mark := self._slowest_clock(batch_id + 1)) is None:
            return
        days = self.hours.partitions(batch_id + 1)
        if (previous_mark := self._slowest_clock(batch_id)) is not None:
            first_open_day = (previous_mark - micros(HOUR + self.delay)) // micros(DAY)
            days = {day for day in days if day >= first_open_day} | self.hours.changed(
                batch_id
            )
        is_closed = self._closes(timestamp_micros(lit(current_mark)), "hour_start")
        self.completed.append_new(
            self.hours.read(batch_id + 1, days).filter(is_closed), batch_id
        )

    def result(self) -> DataFrame:
        """Return hourly accepted event, user and late record counts, with a completeness flag."""
        completed_hours = self.completed.read().withColumn("complete", lit(True))
        return (
            self.hours.read()
            .join(completed_hours, "hour_start", "left")
            .fillna({"complete": False})
        )


def catch_up_partitions_stream(
    spark: SparkSession, data_dir: str, *, loads: int = 2, folder: str | None = None
) -> DataFrame:
    """Replay the event topic with its last partition lagging, and mark the completed hours."""
    partition_ids = (
        read_records(spark, data_dir, CLICKSTREAM).select("partition_no").distinct()
    )
    job = HourlyIngest(
        spark,
        folder,
        partitions=[partition_id for (partition_id,) in partition_ids.collect()],
    )
    is_lagging = col("partition_no") == max(job.partitions, default=0)
    for streams in build_incremental_streams(job, data_dir, loads, is_lagging):
        run_until_caught_up(job, streams)
    return job.result()
