"""Tests that streaming results are unaffected by redelivery, out-of-order input and crashes."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfrank import jobs
from shelfrank.functions.time import DAY, EPOCH, HOUR
from shelfrank.settings import AS_OF, DEFAULT_RANKING
from shelfrank.sources.feeds import CLICKSTREAM, PRODUCT_CHANGES, PROMO_RULES
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)
from shelfrank.streaming.events import EventDeduplicator, PricedEvents, UserTotals
from shelfrank.streaming.feedback import ClickFeedback
from shelfrank.streaming.hot_keys import HotKeys
from shelfrank.streaming.ingest import CatalogIngest, ClickIngest, RuleIngest
from shelfrank.streaming.prices import LivePrices
from shelfrank.streaming.recent import ExpiringProducts, RecentProducts
from shelfrank.streaming.recommender import StreamRecommender
from shelfrank.streaming.reminders import AbandonedInterest
from shelfrank.streaming.replay import (
    run_until_caught_up,
    build_incremental_streams,
    replay,
)
from shelfrank.streaming.serving import ServingTable
from shelfrank.streaming.sessions import LiveSessions
from shelfrank.streaming.windows import DemandSpikes, TrendingLists, WindowedActivity
from tests.feeding import READ_ORDERS, feed_batch, run_with_faults
from tests.shops import TICK, change, event, read_table, make_record, rule
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    get_sample_data_dir,
    collect_rows,
)
from tests.topics import (
    merge_archive_and_topic,
    as_tuples,
    deduplicate_rows,
    read_valid_rows,
)

JOBS = {
    "dedup_events_stream": lambda spark, data_dir: EventDeduplicator(spark),
    "price_events_stream": lambda spark, data_dir: PricedEvents(
        spark, product_changes=data_dir, promo_rules=data_dir
    ),
    "user_totals_restart": lambda spark, data_dir: UserTotals(spark),
    "tumbling_activity_stream": lambda spark, data_dir: WindowedActivity(spark),
    "sliding_activity_stream": lambda spark, data_dir: WindowedActivity(
        spark, slide=6 * HOUR
    ),
    "trending_stream": lambda spark, data_dir: TrendingLists(spark),
    "sessions_stream": lambda spark, data_dir: LiveSessions(spark),
    "recent_products_stream": lambda spark, data_dir: RecentProducts(spark),
    "recent_products_expiry_stream": lambda spark, data_dir: ExpiringProducts(spark),
    "abandoned_interest_stream": lambda spark, data_dir: AbandonedInterest(spark),
    "serving_table_upsert": lambda spark, data_dir: ServingTable(spark),
    "recommendation_click_stream": lambda spark, data_dir: ClickFeedback(spark),
    "live_prices_stream": lambda spark, data_dir: LivePrices(spark),
}
# These jobs correlate rows close in time, so they are also tested in arrival and random order.
ORDER_DEPENDENT_JOBS = [
    "sessions_stream",
    "abandoned_interest_stream",
    "recommendation_click_stream",
]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        *product(JOBS, ["by partition", "newest first"]),
        *product(ORDER_DEPENDENT_JOBS, ["by arrival", "at random"]),
        *product(["serving_table_upsert", "live_prices_stream"], ["at random"]),
    ],
)
def test_job_tolerates_reordering_and_crash(
    spark, awkward_tables, awkward_dir, name, order
):
    job = JOBS[name](spark, awkward_dir)
    assert_matches_reference_sql(
        run_with_faults(job, awkward_tables, order), name, awkward_dir
    )
    if isinstance(job, EventDeduplicator):
        assert collect_rows(job.late.read(), "event_id") == get_late_event_ids(
            awkward_tables
        )


def get_late_event_ids(tables):
    late_events = (
        r
        for r in tables["clickstream"]
        if r["arrived_at"] > r["ts"] + timedelta(minutes=10)
    )
    return sorted({(row["event_id"],) for row in late_events})


@pytest.mark.parametrize("order", READ_ORDERS)
def test_frequent_spikes_and_expirations_match_reference_in_any_order(
    spark, shop, order
):
    rng = random.Random(0)
    hours = [rng.randrange(30 * 24) for _ in range(200)]
    sparse = [
        event(n, at(hours=hour), n % 14, rng.randrange(15))
        for n, hour in enumerate(hours)
    ]
    burst_slots = [
        (hour, i) for hour in range(20, 200, 7) for i in range(rng.randrange(8, 16))
    ]
    bursts = [
        event(500 + n, at(hours=hour), 20 + n % 3, 0)
        for n, (hour, _) in enumerate(burst_slots)
    ]
    tables = {"clickstream": rng.sample(sparse + bursts, len(sparse + bursts))}
    for job, name in [
        (DemandSpikes(spark), "demand_spike_stream"),
        (ExpiringProducts(spark), "recent_products_expiry_stream"),
    ]:
        result = run_with_faults(job, tables, order)
        assert result.count() > 3
        assert_matches_reference_sql(result, name, shop(**tables))


def test_recommender_tolerates_reordering_and_crash(spark, awkward_tables, awkward_dir):
    job = StreamRecommender(spark, product_changes=awkward_dir, promo_rules=awkward_dir)
    job.signals.refresh(read_clickstream(spark, awkward_dir), AS_OF, DEFAULT_RANKING)
    assert_matches_reference_sql(
        run_with_faults(job, awkward_tables), "recommend_stream", awkward_dir
    )
    assert collect_rows(job.late.read().distinct(), "event_id") == get_late_event_ids(
        awkward_tables
    )
    consumer = ServingTable(spark)
    consumer.write_batch(job.sink.read(spark), 0)
    assert collect_rows(consumer.result().drop("batch_id")) == collect_rows(
        job.result()
    )


def test_batch_skips_unaffected_date_partitions(spark):
    job = DemandSpikes(spark)
    feed_batch(job, [event(day, at(days=day)) for day in range(100)])
    required_partitions = {f"date={at(days=day):%Y-%m-%d}" for day in (49, 50, 51)}
    # Corrupt the files in all other date partitions so that reading them fails the test.
    for file in Path(job.folder).glob("*/batch=0/*/rows/*/*.parquet"):
        if file.parent.name.removeprefix("event_") not in required_partitions:
            file.write_bytes(b"unreadable")
    feed_batch(
        job, [event(1000 + n, at(days=50)) for n in range(9)] + [event(50, at(days=50))]
    )
    written_partitions = {
        path.name for path in Path(job.folder).glob("*/batch=1/*/rows/*=*")
    }
    assert written_partitions == {"event_date=2024-02-20", "date=2024-02-20"}
    assert collect_rows(job.result()) == [(1, at(days=50), 10, 1)]


def test_micro_batches_enable_adaptive_query_execution(spark):
    class Probe(EventDeduplicator):
        def write_batch(self, batch_df, batch_id):
            self.adaptive = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")

    job = Probe(spark)
    feed_batch(job, [event(1, at())])
    assert job.adaptive == "true"


def test_restarted_replay_does_not_reprocess_input(spark, awkward_tables, awkward_dir):
    job = HotKeys(spark)
    run_until_caught_up(job, build_incremental_streams(job, awkward_dir, loads=4)[0])
    totals = dict(
        collect_rows(replay(job, awkward_dir, loads=2), "key_kind", "total_rows")
    )
    assert totals["user"] == len(awkward_tables["clickstream"])
    assert job.summary.last_batch() == 1


@pytest.mark.parametrize(
    ("events", "attempts"),
    [(1, [2]), (3, [1, 2, 1]), (500, [1, 2, 1])],
    ids=["one", "few", "many"],
)
def test_restart_retries_batch_despite_tied_arrival_times(
    spark, shop, tmp_path, events, attempts
):
    data_dir = shop(clickstream=[event(n, at()) for n in range(events)] * 2)
    totals = jobs.user_totals_restart(spark, data_dir, folder=str(tmp_path))
    assert collect_rows(totals, "events") == [(events,)]
    batch_dirs = sorted(tmp_path.glob("totals/batch=*"))
    assert [
        len(list(batch_dir.glob("attempt=*"))) for batch_dir in batch_dirs
    ] == attempts


def test_out_of_order_event_merges_two_sessions(spark):
    job = LiveSessions(spark)
    feed_batch(job, [event(1, at()), event(2, at(hours=6, minutes=5))])
    assert collect_rows(job.result(), "events") == [(1,), (1,)]
    feed_batch(job, [event(3, at(hours=6), arrived_at=at(hours=6, minutes=10))])
    assert collect_rows(job.result()) == [(1, at(), at(hours=12, minutes=5), 3)]


def test_future_event_time_does_not_close_windows_early(spark):
    job = WindowedActivity(spark)
    feed_batch(job, [event(1, at(days=400), arrived_at=at(hours=1))])
    feed_batch(job, [event(2, at(hours=2))])
    feed_batch(job, [event(3, at(hours=3))])
    assert collect_rows(job.result(), "window_start", "events") == [
        (at(), 2),
        (at(days=400), 1),
    ]


def test_epoch_arrival_time_does_not_drop_events(spark):
    job = EventDeduplicator(spark)
    feed_batch(job, [event(1, at(), arrived_at=EPOCH)] * 2)
    assert collect_rows(job.result(), "event_id", "arrived_at") == [(1, EPOCH)]


def test_out_of_order_event_can_retract_spike(spark):
    job = DemandSpikes(spark)
    baseline = [event(n, at(hours=1 + n // 5)) for n in range(30)]
    spike_events = [event(100 + n, at(hours=25)) for n in range(10)]
    feed_batch(job, [event(99, at(hours=1) - TICK), *baseline, *spike_events])
    assert collect_rows(job.result()) == [(1, at(hours=25), 10, 30)]
    feed_batch(
        job,
        [event(200, at(hours=25) - TICK, arrived_at=at(hours=25, minutes=5))],
        crash=True,
    )
    assert collect_rows(job.result()) == []


def test_idle_user_state_expires_and_out_of_order_event_fills_inactivity_gap(spark):
    job = ExpiringProducts(spark, ttl=3 * DAY)
    idle_user_events = [event(user, at(), user_id=user) for user in (9, 90_000)]
    feed_batch(
        job,
        [
            *idle_user_events,
            event(2, at(), product_id=5),
            event(3, at(days=3) + TICK, product_id=6),
        ],
    )
    assert collect_rows(job.lists.read(), "user_id", "product_id") == [(1, 6)]
    feed_batch(job, [event(5, at(days=6), product_id=6)])
    feed_batch(job, [event(4, at(days=3), product_id=7)])
    assert collect_rows(job.lists.read(), "user_id", "position", "product_id") == [
        (1, 1, 6),
        (1, 2, 7),
        (1, 3, 5),
    ]


def test_epoch_event_time_does_not_drop_events(spark):
    job = WindowedActivity(spark)
    feed_batch(job, [event(1, at()), event(2, EPOCH)])
    feed_batch(job, [event(2, EPOCH), event(3, EPOCH - TICK)])
    assert collect_rows(job.result(), "window_start", "events") == [
        (EPOCH - DAY, 1),
        (EPOCH, 1),
        (at(), 1),
    ]


def test_reminder_is_not_duplicated_after_finish_and_can_be_retracted(spark):
    job = AbandonedInterest(spark)
    feed_batch(
        job, [event(1, at(), event_type="click"), event(2, at(days=1), user_id=2)]
    )
    job.finish()
    reminder = [(1, 1, 1, at(days=1))]
    assert collect_rows(job.result()) == reminder
    for event_id, hours in [(3, 24.5), (4, 72)]:
        feed_batch(job, [event(event_id, at(hours=hours), user_id=2)])
        assert collect_rows(job.result()) == reminder
    feed_batch(job, [event(5, at(hours=3), event_type="purchase")])
    assert collect_rows(job.result()) == []
    assert collect_rows(job.reminders.read(), "event_id") == collect_rows(
        job.retractions.read(), "event_id"
    )


def test_reminder_is_emitted_only_after_allowed_lateness(spark):
    job = AbandonedInterest(spark)
    clicks = [event(n, at(), product_id=n, event_type="click") for n in (1, 2)]
    feed_batch(job, [*clicks, event(3, at(days=1, minutes=1), user_id=2)])
    assert collect_rows(job.result()) == []
    on_time_purchase = event(
        4, at(days=1) - TICK, 1, 1, "purchase", arrived_at=at(days=1, minutes=9)
    )
    feed_batch(job, [on_time_purchase, event(5, at(days=2), user_id=2)])
    feed_batch(job, [*clicks, event(6, at(days=3), user_id=2)])
    assert collect_rows(job.result()) == [(2, 1, 2, at(days=1))]


def test_prices_reflect_active_rules_and_only_changes_are_written(spark):
    job = LivePrices(spark)
    sale = rule(1, 1, at(), category="toys", ends_at=at(days=2))
    feed_batch(job, [change(1, 1, at()), change(2, 1, at(), category="tools")], [sale])
    feed_batch(job, [change(3, 1, at(days=1))], [])
    assert collect_rows(job.result(), "product_id", "final_price_cents") == [
        (1, 900),
        (2, 1000),
        (3, 900),
    ]
    feed_batch(job, [change(3, 2, at(days=2), "delete")], [])
    assert collect_rows(job.result(), "product_id", "final_price_cents") == [
        (1, 1000),
        (2, 1000),
    ]
    feed_batch(job, [change(1, 2, at(days=3)), change(20_000, 1, at(days=3))], [])
    assert job.prices.changed(since=3) == {1}


def count_events_per_key(events):
    columns = {"user": "user_id", "product": "product_id"}
    return {
        kind: Counter(row[name] for row in events if row[name] is not None)
        for kind, name in columns.items()
    }


def test_hot_key_estimates_stay_within_error_bounds(spark):
    data_dir = get_sample_data_dir("sf0.1")
    actual = collect_rows(jobs.approx_hot_keys_stream(spark, data_dir))
    for kind, counts in count_events_per_key(
        read_table(data_dir, "clickstream")
    ).items():
        total = counts.total()
        estimates = {
            key: (approx, total_rows)
            for k, key, approx, total_rows in actual
            if k == kind
        }
        assert {key for key, count in counts.items() if count > 0.005 * total} <= set(
            estimates
        )
        for key, (approx, total_rows) in estimates.items():
            assert total_rows == total
            assert counts[key] >= 0.003 * total
            assert abs(approx - counts[key]) <= 0.001 * total


def test_hot_key_state_is_bounded_and_crash_does_not_double_count(spark):
    job = HotKeys(spark, hot_share=0.3, counters=9)
    events = [
        event(n, at(), user_id=n if n % 3 else -1, product_id=None) for n in range(300)
    ]
    feed_batch(job, events[:150])
    feed_batch(job, events[150:], crash=True)
    ((kind, key, approx, total),) = collect_rows(job.result())
    assert (kind, key, total) == ("user", -1, 300)
    assert 70 <= approx <= 100
    assert job.summary.latest().count() <= 9


def landed_events(data_dir):
    allowed_lateness = timedelta(minutes=10)
    on_time_events = [
        r
        for r in read_valid_rows(data_dir, CLICKSTREAM)
        if r["arrived_at"] <= r["ts"] + allowed_lateness
    ]
    return [
        {**row, "event_date": row["ts"].date()}
        for row in deduplicate_rows(on_time_events, CLICKSTREAM)
    ]


def group_changes_by_key(data_dir, feed):
    by_key = defaultdict(list)
    for row in sorted(
        merge_archive_and_topic(data_dir, feed), key=lambda r: (r["ts"], r["version"])
    ):
        by_key[row[feed.key]].append(row)
    return by_key.values()


def current_catalog(data_dir):
    latest_changes = [
        changes[-1] for changes in group_changes_by_key(data_dir, PRODUCT_CHANGES)
    ]
    return [row for row in latest_changes if row["op"] == "upsert"]


def rule_history(data_dir):
    return [
        {**row, "valid_from": row["ts"], "valid_to": next_row.get("ts")}
        for changes in group_changes_by_key(data_dir, PROMO_RULES)
        for row, next_row in zip(changes, [*changes[1:], {}], strict=True)
        if row["op"] == "upsert" and row["ts"] != next_row.get("ts")
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.ingest_clickstream, landed_events),
        (jobs.ingest_product_changes, current_catalog),
        (jobs.ingest_promo_rules, rule_history),
    ],
)
def test_ingest_matches_reference_on_sample_data(spark, job, expected):
    data_dir = get_sample_data_dir("sf0.01")
    result = job(spark, data_dir)
    assert_same_rows(result, as_tuples(expected(data_dir), result.columns))


def test_each_click_record_is_routed_to_exactly_one_table(
    spark, awkward_tables, awkward_dir
):
    job = ClickIngest(spark)
    result = run_with_faults(job, awkward_tables)
    assert_same_rows(result, as_tuples(landed_events(awkward_dir), result.columns))
    side_output_count = sum(
        log.read().count() for log in (job.resends, job.late, job.quarantine)
    )
    assert result.count() + side_output_count == len(awkward_tables["clickstream_wire"])
    assert not job.resends.read().filter(col("was_landed")).isEmpty()


def test_redelivered_record_is_ingested_once(spark):
    job = ClickIngest(spark)
    for _ in range(2):
        feed_batch(job, [make_record(0, event(1, at()))])
    assert collect_rows(job.result(), "event_id") == [(1,)]


def test_catalog_ingest_tolerates_reordering_and_crash(
    spark, awkward_tables, awkward_dir
):
    job = CatalogIngest(spark)
    job.seed(read_product_changes(spark, awkward_dir))
    result = run_with_faults(job, awkward_tables)
    assert_same_rows(result, as_tuples(current_catalog(awkward_dir), result.columns))


def test_rule_ingest_tolerates_reordering_and_crash(spark, awkward_tables, awkward_dir):
    job = RuleIngest(spark)
    job.seed(read_promo_rules(spark, awkward_dir))
    result = run_with_faults(job, awkward_tables)
    assert_same_rows(result, as_tuples(rule_history(awkward_dir), result.columns))
