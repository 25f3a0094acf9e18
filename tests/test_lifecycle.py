"""Tests for lifecycle jobs: list withdrawal, hourly window finalization, retention and erasure."""

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank import jobs
from shelfrank.plans.feeds.erasure import ACTIVE_SINCE, PersonalDataStore
from shelfrank.sources.feeds import CLICKSTREAM
from shelfrank.sources.readers import (
    read_clickstream,
    read_recommendations,
    read_records,
)
from shelfrank.streaming.hours import HourlyIngest
from shelfrank.streaming.retention import RETENTION_CUTOFF, RetainedFeeds
from shelfrank.streaming.withdrawals import ListWithdrawals
from tests.feeding import READ_ORDERS, feed_batch, run_with_faults
from tests.shops import TICK, change, event, read_table, make_record, make_impression
from tests.support import (
    assert_matches_reference_sql,
    at,
    get_sample_data_dir,
    collect_rows,
)
from tests.topics import decode


def read_column_from_disk(directory: Path, column: str) -> list:
    """Read a column from all Parquet files under a directory, regardless of table version."""
    files = directory.rglob("*.parquet")
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


@pytest.mark.parametrize("order", ["at random", "by arrival", "newest first"])
def test_consumer_converges_to_active_lists(spark, awkward_tables, awkward_dir, order):
    job = ListWithdrawals(spark)
    lifecycles_df = run_with_faults(job, awkward_tables, order)
    assert_matches_reference_sql(lifecycles_df, "withdraw_lists_stream", awkward_dir)
    active_df = lifecycles_df.filter("replaced_at IS NULL AND withdrawn_at IS NULL")
    log_df = read_recommendations(spark, awkward_dir).distinct()
    expected_df = log_df.join(active_df, ["user_id", "batch_id"], "left_semi")
    assert collect_rows(job.serving.result()) == collect_rows(
        expected_df, *log_df.columns
    )


def test_withdrawal_survives_redelivery_but_is_reverted_by_correction(spark):
    job = ListWithdrawals(spark)
    impressions = [make_impression(1, 7, rank, rank, at(days=1)) for rank in (1, 2)]
    purchases = [event(1, at(days=2), 1, 1, "purchase")]
    changes = [
        change(1, 1, at()),
        change(2, 1, at()),
        change(2, 2, at(days=3), in_stock=False),
    ]
    feed_batch(job, impressions, purchases, changes)
    feed_batch(job, impressions, [], [])
    assert collect_rows(job.result()) == [(1, 7, at(days=1), None, at(days=3))]
    assert collect_rows(job.serving.result()) == []
    feed_batch(job, [], [], [change(2, 3, at(days=3))])
    assert collect_rows(job.serving.result(), "product_id") == [(1,), (2,)]
    notices_df = job.sink.read(spark).filter("rank = 0")
    assert collect_rows(notices_df, "score", "reason") == [
        (0, "withdrawn"),
        (2, "reinstated"),
    ]


def compute_expected_hours(records: list[dict]) -> list[tuple]:
    max_event_times = {record["partition_no"]: [] for record in records}
    accepted = defaultdict(list)
    late_counts = Counter()

    def is_closed(partition, hour):
        return any(
            ts > hour + timedelta(minutes=70) for ts in max_event_times[partition]
        )

    for record in sorted(records, key=itemgetter("arrived_at", "log_offset")):
        if row := decode(record["payload"], CLICKSTREAM)[1]:
            partition = record["partition_no"]
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            late_counts[hour] += is_closed(partition, hour)
            accepted[hour] += [] if is_closed(partition, hour) else [row]
            max_event_times[partition] = [
                max([*max_event_times[partition], min(row["ts"], record["arrived_at"])])
            ]
    return [
        (
            hour,
            *(
                len({row[column] for row in hour_rows})
                for column in ("event_id", "user_id")
            ),
            late_counts[hour],
            all(is_closed(partition, hour) for partition in max_event_times),
        )
        for hour, hour_rows in sorted(accepted.items())
    ]


def test_partition_catch_up_matches_reference_on_sample_topic(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = compute_expected_hours(read_table(data_dir, "clickstream_wire"))
    assert collect_rows(jobs.catch_up_partitions_stream(spark, data_dir)) == expected


def test_no_hour_is_complete_until_all_partitions_are_read(spark, awkward_tables):
    job = HourlyIngest(spark)
    records = awkward_tables["clickstream_wire"]
    for partition in range(3):
        assert job.completed.read().isEmpty()
        feed_batch(
            job,
            [r for r in records if r["partition_no"] == partition],
            crash=partition == 2,
        )
    assert collect_rows(job.result()) == compute_expected_hours(records)
    tables = job.accepted, job.stragglers, job.quarantine
    assert sum(table.read().count() for table in tables) == len(records)


def test_hour_closes_only_when_event_and_arrival_times_exceed_allowed_lateness(spark):
    job = HourlyIngest(spark, partitions=[0])
    cutoff = at(minutes=70)
    times = [(at(days=9), cutoff), (cutoff, cutoff + TICK), (at(), cutoff + TICK)]
    times += [(cutoff + TICK, cutoff + TICK), (at(), cutoff + TICK)]
    records = [
        make_record(n, event(n, ts, arrived_at=arrived_at))
        for n, (ts, arrived_at) in enumerate(times)
    ]
    feed_batch(job, records[:3])
    assert collect_rows(job.result())[0] == (at(), 1, 1, 0, False)
    feed_batch(job, records[3:])
    assert collect_rows(job.result())[0] == (at(), 1, 1, 1, True)


@pytest.mark.parametrize("order", ["at random", "newest first"])
def test_retention_cleanup_keeps_only_required_rows(
    spark, awkward_tables, awkward_dir, order
):
    job = RetainedFeeds(spark)
    for batch in (0, 1, 2, 0):
        batch_inputs = [
            READ_ORDERS[order](awkward_tables[feed.table], feed, batch)
            for feed in job.feeds
        ]
        feed_batch(job, *batch_inputs, crash=batch == 1)
        job.clean_up(RETENTION_CUTOFF)
    assert_matches_reference_sql(job.result(), "retention_cleanup", awkward_dir)
    tables = [*job.landed.values(), job.old_purchases]
    assert (
        sum(len(read_column_from_disk(Path(table.path), "ts")) for table in tables)
        == job.result().count()
    )
    assert len(list(Path(job.checkpoint, "offsets").glob("[0-9]*"))) <= 2


def make_erasure_dataset(shop):
    """Build a dataset with active users 1-2, inactive users 3-4 and synthetic malformed payloads."""
    before_cutoff = ACTIVE_SINCE - TICK
    malformed = [("3", "{"), ("03", "{"), ("5", None), (None, "")]
    return shop(
        clickstream=[
            event(1, ACTIVE_SINCE, 1),
            event(2, before_cutoff, 2),
            *[event(3, at(), 3)] * 2,
        ],
        clickstream_wire=[
            make_record(0, event(4, ACTIVE_SINCE, 2), record_key="3"),
            make_record(1, event(5, before_cutoff, 3), record_key="1"),
            *(
                make_record(2 + n, event(6, at()), record_key=key, payload=payload)
                for n, (key, payload) in enumerate(malformed)
            ),
        ],
        recommendation_log=[
            make_impression(user, 1, 1, 1, at(days=29)) for user in (1, 3, 4, 4)
        ],
    )


EXPECTED_RECEIPTS = [(3, ACTIVE_SINCE - TICK, 1, 2, 1), (4, None, 0, 0, 1)]


def test_erasure_deletes_rows_from_disk_and_is_idempotent(spark, shop, tmp_path):
    data_dir = make_erasure_dataset(shop)
    for _ in range(2):
        assert (
            collect_rows(
                jobs.erase_inactive_users(spark, data_dir, folder=str(tmp_path))
            )
            == EXPECTED_RECEIPTS
        )
        assert sorted(read_column_from_disk(tmp_path / "events", "user_id")) == [1, 2]
        assert sorted(read_column_from_disk(tmp_path / "records", "log_offset")) == [
            0,
            3,
            4,
            5,
        ]
        assert read_column_from_disk(tmp_path / "showings", "user_id") == [1]


def test_rerun_completes_interrupted_erasure_and_warns_about_undeleted_files(
    spark, shop, tmp_path, monkeypatch
):
    data_dir = make_erasure_dataset(shop)
    data_store = PersonalDataStore(spark, str(tmp_path))
    records_df = read_records(spark, data_dir, CLICKSTREAM)
    data_store.store(
        read_clickstream(spark, data_dir),
        records_df,
        read_recommendations(spark, data_dir),
    )
    monkeypatch.setattr(data_store.copies["showings"], "replace", None)
    with pytest.raises(TypeError):
        data_store.erase_inactive(ACTIVE_SINCE)
    with pytest.warns(UserWarning, match="showings/batch=0"):
        assert (
            collect_rows(
                jobs.erase_inactive_users(spark, data_dir, folder=str(tmp_path))
            )
            == EXPECTED_RECEIPTS
        )
    assert collect_rows(data_store.copies["showings"].read(), "user_id") == [(1,)]
