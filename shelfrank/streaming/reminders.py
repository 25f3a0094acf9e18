"""Browse abandonment reminders for products that a user clicked but did not return to."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from shelfrank.functions.time import DAY, HOUR, epoch_micros, micros, shift_time
from shelfrank.operators.events import (
    EVENT_ORDER,
    INTERACTION_SCHEMA,
    USER_PRODUCT,
    interactions,
    is_event_type,
)
from shelfrank.operators.ordering import with_next
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS
from shelfrank.sources.partitioning import BY_EVENT_DATE, expand_day_partitions
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay

_REMINDER_SCHEMA = (
    "event_id bigint, user_id bigint, product_id bigint, due_at timestamp, ts timestamp"
)


def flag_abandoned_clicks(events: DataFrame, wait: timedelta) -> DataFrame:
    """Return clicks, flagged `abandoned` if no event for that user and product follows in time.

    A follow-up must occur before `due_at`. `events` must be deduplicated clicks and purchases.
    """
    with_next_ts = with_next(events, USER_PRODUCT, EVENT_ORDER, "ts", ["next_ts"])
    clicks = with_next_ts.filter(is_event_type("click")).withColumn(
        "due_at", shift_time("ts", wait)
    )
    has_follow_up = col("next_ts") < col("due_at")
    return clicks.withColumn("abandoned", ~has_follow_up.eqNullSafe(True))


class AbandonedInterest(StreamJob):
    """Appends each reminder once, when the watermark reaches its due time.

    The watermark trails the stream by the allowed lateness plus `grace` for lagging partitions.
    A click read later than that is evaluated immediately. A follow-up event read later than that
    adds the corresponding reminder to `retractions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        wait: timedelta = DAY,
        grace: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.wait = wait
        self.grace = grace
        self.signals = self.ledger("signals", INTERACTION_SCHEMA)
        self.clock = self.high_water("ts", "frontier")
        self.reminders = self.ledger("reminders", _REMINDER_SCHEMA)
        self.retractions = self.ledger("retractions", _REMINDER_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        return interactions(self.on_time(stream))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.signals.append_new(
            batch_df.filter(is_event_type("click", "purchase")), batch_id
        )
        # Cap event time at ingestion time so device clock skew cannot push the watermark ahead.
        watermark_col = shift_time(least("ts", "arrived_at"), -self.delay - self.grace)
        self.clock.advance(batch_df.withColumn("frontier", watermark_col), batch_id)
        (_, prev_watermark), (_, watermark) = self.clock.micros(
            batch_id
        ), self.clock.micros(batch_id + 1)
        self._settle(
            expand_day_partitions(self.signals.changed(batch_id), back=self.wait),
            prev_watermark,
            watermark,
        )

    def finish(self) -> None:
        """Evaluate the clicks due by the latest event time. The job can still be resumed."""
        max_event_time, watermark = self.clock.micros()
        self._settle(set(), watermark, max_event_time)

    def _settle(
        self, affected_days: set[int], prev_watermark: int | None, until: int | None
    ) -> None:
        """Evaluate clicks in `affected_days` and those due between `prev_watermark` and `until`."""
        if until is None:
            return

        def get_click_day(due_at: int) -> int:
            return (due_at - micros(self.wait)) // micros(DAY)

        since = until if prev_watermark is None else prev_watermark
        due_click_days = range(get_click_day(since), get_click_day(until) + 1)
        days = {
            day
            for day in self.signals.partitions()
            if day in affected_days or day in due_click_days
        }
        events = self.signals.read(only=expand_day_partitions(days, ahead=self.wait))
        clicks = flag_abandoned_clicks(events, self.wait).filter(
            BY_EVENT_DATE.number().isin(days)
        )
        sent_reminders = self.reminders.read(only=days)
        # Both tables deduplicate clicks, so their batch ids need not match the stream's.
        with cached(clicks):
            to_retract = sent_reminders.join(
                clicks.filter("NOT abandoned"), "event_id", "left_semi"
            )
            self.retractions.append_new(to_retract, self.retractions.next_batch())
            due_reminders = clicks.filter(
                col("abandoned") & (epoch_micros("due_at") <= until)
            )
            self.reminders.append_new(due_reminders, self.reminders.next_batch())

    def result(self) -> DataFrame:
        active_reminders = self.reminders.read().join(
            self.retractions.read(), "event_id", "left_anti"
        )
        return active_reminders.drop("ts")


def abandoned_interest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Emit a reminder when a clicked product is not clicked again or purchased within a day."""
    return replay(AbandonedInterest(spark, folder), data_dir, loads)
