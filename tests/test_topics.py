"""Tests for decoding, profiling, merging and publishing topic records."""

import json
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfrank import jobs
from shelfrank.definitions import build_definition_sql
from shelfrank.plans.feeds.archive import ClickArchive
from shelfrank.sources.feeds import (
    CLICKSTREAM,
    INPUT_FEEDS,
    PRODUCT_CHANGES,
    RECOMMENDATIONS,
)
from shelfrank.sources.readers import read_clickstream, read_records
from shelfrank.sources.records import decode_records, validate_records
from tests.shops import event, read_table, make_record
from tests.support import (
    assert_same_rows,
    at,
    fetch_reference_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.topics import merge_archive_and_topic, as_tuples, decode

for_each_dataset = pytest.mark.parametrize("kind", ["sample", "awkward"])


def make_click_payload(**fields) -> str:
    """Build an event payload from valid defaults, overridden by raw JSON values in `fields`."""
    fields = {
        "event_id": "1",
        "ts": '"2024-01-01T00:00:00Z"',
        "user_id": "2",
        "event_type": '"view"',
        **fields,
    }
    return "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"


# Synthetic payloads, most of them intentionally invalid.
CLICK_PAYLOADS_BY_STATUS = {
    "valid": [
        make_click_payload(),
        f" \n{make_click_payload()}\t",
        make_click_payload(event_id=str(2**63 - 1), user_id=str(-(2**63))),
        make_click_payload(product_id="null", event_type='""'),
        make_click_payload(
            context='{"event_id": "x", "ts": [1, {"a": null}]}', _end_mark='"x"'
        ),
        make_click_payload(EVENT_ID='"x"', trace=json.dumps("x" * 100_000)),
        make_click_payload().replace("user_id", "user\\u005fid"),
    ],
    "missing_field": [
        "{}",
        make_click_payload(ts="null"),
        make_click_payload().replace("user_id", "User_Id"),
        f'{{"nested": {make_click_payload()}}}',
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "{oops",
        f"[{make_click_payload()}]",
        make_click_payload()[:-1],
        make_click_payload() + "x",
        make_click_payload() + "]",
        make_click_payload() + make_click_payload(),
        f"{make_click_payload()},{make_click_payload()}",
        make_click_payload().replace('"', "'"),
        '{"event_id": "x"}',
        *(
            make_click_payload(event_id=text)
            for text in ('"1"', "1.0", "1e2", "01", "true", "[1]", str(2**63))
        ),
        *(make_click_payload(event_type=text) for text in ("5", "true", "{}")),
        make_click_payload(value_cents="NaN"),
        make_click_payload(ts="1704067200"),
        *(
            make_click_payload(ts=json.dumps(text))
            for text in (
                "2024-01-01",
                "2024-01-01T00:00",
                "2024-1-1T00:00:00",
                "2024-02-30T00:00:00Z",
                "2023-02-29 00:00:00",
                "2024-01-01T24:00:00Z",
                "2024-01-01T00:00:60Z",
                "2024-01-01T00:00:00.Z",
                "2024-01-01T00:00:00 UTC",
                "2024-01-01T00:00:00+25:00",
                "2024-01-01T00:00:00Z\n",
                " 2024-01-01T00:00:00Z",
            )
        ),
    ],
}


def get_validation_statuses(spark, feed, payloads):
    records = spark.createDataFrame(list(enumerate(payloads)), "n int, payload string")
    return [
        status
        for _, status in collect_rows(validate_records(records, feed), "n", "status")
    ]


@pytest.mark.parametrize("status", CLICK_PAYLOADS_BY_STATUS)
def test_payload_status(spark, status):
    payloads = CLICK_PAYLOADS_BY_STATUS[status]
    actual = dict(
        zip(
            payloads, get_validation_statuses(spark, CLICKSTREAM, payloads), strict=True
        )
    )
    assert actual == dict.fromkeys(payloads, status)


def test_change_payloads_require_known_op_and_strict_types(spark):
    base = {"product_id": 1, "version": 1, "ts": "2024-01-01 00:00:00", "op": "delete"}
    overrides = [
        {},
        {"op": "Upsert"},
        {"op": None},
        {"version": 2**31},
        {"in_stock": "true"},
    ]
    payloads = [json.dumps({**base, **override}) for override in overrides]
    expected = ["valid", "unknown_op", "missing_field", "malformed", "malformed"]
    assert get_validation_statuses(spark, PRODUCT_CHANGES, payloads) == expected


def test_payload_timestamps_default_to_utc_without_offset(spark):
    timestamps = {
        "2024-01-01 05:00:00": at(hours=5),
        "2024-01-01T05:00:00+02:00": at(hours=3),
        "2024-01-01T05:00:00.5-00:30": at(hours=5.5, seconds=0.5),
        "2024-01-01T05:00:00.123456789Z": at(hours=5, microseconds=123456),
    }
    records = spark.createDataFrame(
        [(text, make_click_payload(ts=json.dumps(text))) for text in timestamps],
        "text string, payload string",
    )
    assert (
        dict(collect_rows(validate_records(records, CLICKSTREAM), "text", "ts"))
        == timestamps
    )


def test_payload_is_parsed_once_with_downstream_filter(spark, awkward_dir, capsys):
    valid_df, _ = decode_records(
        read_records(spark, awkward_dir, CLICKSTREAM), CLICKSTREAM
    )
    valid_df.filter(col("user_id") > 0).explain()
    assert capsys.readouterr().out.count("from_json") == 1


@for_each_dataset
def test_decode_click_records(spark, folders, kind):
    data_dir = folders[kind]
    expected = []
    for raw in read_table(data_dir, "clickstream_wire"):
        status, row = decode(raw["payload"], CLICKSTREAM)
        rejected_payload = None if row else raw["payload"]
        expected.append(
            {**raw, **row, "status": status, "rejected_payload": rejected_payload}
        )
    result = jobs.decode_click_records(spark, data_dir)
    assert_same_rows(result, as_tuples(expected, result.columns))


@for_each_dataset
def test_topic_health(spark, folders, kind):
    data_dir = folders[kind]
    partitions = defaultdict(list)
    for feed in INPUT_FEEDS:
        for raw in read_table(data_dir, f"{feed.table}_wire"):
            partitions[feed.topic, raw["partition_no"]].append(raw)
    expected = []
    for partition, records in partitions.items():
        offsets = sorted(raw["log_offset"] for raw in records)
        gaps = sum(
            next_offset - offset > 1 for offset, next_offset in pairwise(offsets)
        )
        key_counts = Counter(raw["record_key"] for raw in records)
        null_key_count = key_counts.pop(None, 0)
        top_key_stats = min(
            key_counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        payload_bytes = sum(len((raw["payload"] or "").encode()) for raw in records)
        offset_stats = len(records), offsets[0], offsets[-1], gaps
        expected.append(
            (
                *partition,
                *offset_stats,
                null_key_count,
                len(key_counts),
                *top_key_stats,
                payload_bytes,
            )
        )
    assert_same_rows(jobs.topic_health(spark, data_dir), expected)


def test_offset_gap_count_handles_bitmap_word_boundaries_and_int64_limits(spark, shop):
    offsets = [-(2**63), *range(-65, 200), 255, 256, 319, 321, 2**63 - 2, 2**63 - 1]
    data_dir = shop(
        clickstream_wire=[make_record(offset, event(1, at())) for offset in offsets]
    )
    health = jobs.topic_health(spark, data_dir)
    assert collect_rows(health, "offset_gaps", "top_key", "top_key_records") == [
        (5, None, 0)
    ]


@for_each_dataset
def test_topic_merge_is_idempotent(spark, folders, kind, tmp_path):
    data_dir = folders[kind]
    archived_ids = {row["event_id"] for row in read_table(data_dir, "clickstream")}
    expected = merge_archive_and_topic(data_dir, CLICKSTREAM)
    for row in expected:
        row["event_date"] = row["ts"].date()
        row["origin"] = "archive" if row["event_id"] in archived_ids else "topic"
    for _ in range(2):
        result = jobs.merge_click_archive(spark, data_dir, folder=str(tmp_path))
        assert_same_rows(result, as_tuples(expected, result.columns))

    payloads = [raw["payload"] for raw in read_table(data_dir, "clickstream_wire")]
    payload_statuses = [
        (payload, decode(payload, CLICKSTREAM)[0]) for payload in payloads
    ]
    quarantined = (
        ClickArchive(spark, str(tmp_path)).quarantine.read().select("payload", "reason")
    )
    assert_same_rows(
        quarantined, [entry for entry in payload_statuses if entry[1] != "valid"]
    )


def test_merge_adds_files_only_to_partitions_with_new_events(spark, shop, tmp_path):
    archived_events = [event(1, at(days=0)), event(2, at(days=1))]
    topic_records = [
        make_record(0, archived_events[0]),
        make_record(1, event(3, at(days=1))),
    ]
    data_dir = shop(clickstream=archived_events, clickstream_wire=topic_records)
    archive = ClickArchive(spark, str(tmp_path))
    archive.create(read_clickstream(spark, data_dir))
    files_before = set(Path(archive.events.path).rglob("*.parquet"))
    archive.merge(read_records(spark, data_dir, CLICKSTREAM))
    changed_files = files_before ^ set(Path(archive.events.path).rglob("*.parquet"))
    assert [file.parent.name for file in changed_files] == ["event_date=2024-01-02"]


@for_each_dataset
def test_topic_replay_matches_batch_run_on_merged_feeds(
    spark, folders, kind, shop, tmp_path
):
    data_dir = folders[kind]
    merged_dir = shop(
        **{feed.table: merge_archive_and_topic(data_dir, feed) for feed in INPUT_FEEDS}
    )
    next_week_sql = build_definition_sql("recommend_batch")
    for day, shifted_day in (
        ("01-28", "02-04"),
        ("01-26", "02-02"),
        ("01-21", "01-28"),
    ):
        next_week_sql = next_week_sql.replace(f"2024-{day}", f"2024-{shifted_day}")
    result = jobs.recommend_topic_replay(spark, data_dir, folder=str(tmp_path))
    assert_same_rows(result, fetch_sql_rows(merged_dir, next_week_sql))
    topics = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("topic").distinct()
    )
    assert topics == [(feed.topic,) for feed in INPUT_FEEDS]


@for_each_dataset
def test_publishing_is_idempotent(spark, folders, kind, tmp_path):
    data_dir = folders[kind]
    expected = fetch_reference_rows("showings", data_dir)
    for _ in range(2):
        published = jobs.publish_recommendations(spark, data_dir, folder=str(tmp_path))
        assert_same_rows(published.select(*RECOMMENDATIONS.columns), expected)
    partition_assignments = set(
        collect_rows(published, "user_id", "record_key", "partition_no")
    )
    assert len(partition_assignments) == len(
        {user for user, _, _ in partition_assignments}
    )
    assert all(key == str(user) for user, key, _ in partition_assignments)
    assert {partition for _, _, partition in partition_assignments} == {0, 1, 2}
