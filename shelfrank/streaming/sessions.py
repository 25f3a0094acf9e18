"""Streaming sessionization, including sessions that are still open."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.time import shift_time
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.sessions import build_activity_spans, sessions_from_spans
from shelfrank.settings import ALLOWED_LATENESS, SESSION_GAP
from shelfrank.sources.partitioning import DatePartitioning, day_range_from_earliest
from shelfrank.streaming.job import InteractionJob
from shelfrank.streaming.replay import replay


class LiveSessions(InteractionJob):
    """Merges each batch's activity spans with the stored sessions they overlap.

    Spark emits session windows only once they close, and a shared account's session never does.
    Sessions are partitioned by end date, so a batch can prune those that ended before it begins.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        gap: timedelta = SESSION_GAP,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.gap = gap
        self.sessions = self.table(
            "sessions",
            "user_id bigint, session_start timestamp, session_end timestamp, events bigint",
            DatePartitioning("session_end"),
            "user_id",
            "session_end",
        )

    def take_in(self, new_events: DataFrame, batch_id: int) -> None:
        spans = build_activity_spans(new_events, self.gap).select(
            "user_id", "first_ts", "last_ts", "events"
        )
        user_time_ranges = new_events.groupBy("user_id").agg(
            F.min("ts").alias("earliest"),
            shift_time(F.max("ts"), self.gap).alias("latest"),
        )
        candidate_sessions = self.sessions.read(
            batch_id,
            day_range_from_earliest(self.counted.changed(batch_id, batch_id + 1)),
        )
        overlapping_sessions = lookup_join(
            candidate_sessions, user_time_ranges, ["user_id"]
        ).filter("session_end >= earliest AND session_start <= latest")
        stored_spans = overlapping_sessions.select(
            "user_id", "session_start", shift_time("session_end", -self.gap), "events"
        ).toDF(*spans.columns)
        merged_sessions = sessions_from_spans(stored_spans.union(spans), self.gap)
        self.sessions.merge(merged_sessions, batch_id, clear=overlapping_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read()


def sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Sessionize the event stream, handling out-of-order events."""
    return replay(LiveSessions(spark, folder), data_dir, loads)
