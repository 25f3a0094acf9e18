"""Tests for table storage, the shared directory and Kafka message formats."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from shelfrank.session import materialize, session_settings, get_shared_dir
from shelfrank.sources import readers, sinks
from shelfrank.sources.feeds import CLICKSTREAM
from shelfrank.sources.folders import ManagedFileSystem
from shelfrank.sources.partitioning import BucketPartitioning
from shelfrank.sources.tables import (
    KEEP_VERSIONS_KEY,
    BatchLog,
    PartitionedTable,
    SnapshotTable,
)
from tests.shops import event, make_record, make_impression
from tests.support import at, collect_rows


def test_rewriting_batch_replaces_previous_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert collect_rows(log.read()) == collect_rows(log.latest()) == []
    log.write(spark.range(2), 0)
    log.write(spark.range(5, 9), 1)
    log.write(spark.range(7, 8), 1)
    assert collect_rows(log.read()) == [(0,), (1,), (7,)]
    assert collect_rows(log.latest()) == [(7,)]
    assert collect_rows(log.latest(before=1)) == [(0,), (1,)]


def test_readers_ignore_uncommitted_writes(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(1))
    for attempt_dir in ("batch=0/attempt=1", "batch=1/attempt=0"):
        writer_without_marker = spark.range(9).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer_without_marker.parquet(f"{tmp_path}/{attempt_dir}")
    assert collect_rows(log.read()) == collect_rows(log.latest()) == [(0,)]
    log.append(spark.range(1, 2))
    assert collect_rows(log.read_numbered()) == [(0, 0), (1, 1)]


def make_key_partitioned_table(spark, table_dir):
    """Create a table with one partition per key."""
    partitioning = BucketPartitioning("key", bits=0)
    return PartitionedTable(
        spark, str(table_dir), "key int, item int", partitioning, ["key"]
    )


def pairs(spark, rows):
    return spark.createDataFrame(rows, "key int, item int")


def test_partition_is_compacted_after_repeated_appends(spark, tmp_path):
    table = make_key_partitioned_table(spark, tmp_path)
    table.most_pieces = 3
    table.append(pairs(spark, [(9, 9)]), -1)
    for batch_id in [0, 1, 2, 3, 3, 4]:
        assert collect_rows(table.append(pairs(spark, [(1, batch_id)]), batch_id)) == [
            (1, batch_id)
        ]
    for before in range(6):
        assert collect_rows(table.read(before)) == [
            *((1, n) for n in range(before)),
            (9, 9),
        ]
    assert len(table.read(only={1}).inputFiles()) == 3
    assert table.changed(since=0) == {1}


def test_merge_replaces_rows_by_key_in_new_version(spark, tmp_path):
    table = make_key_partitioned_table(spark, tmp_path)
    batches = [
        {1: [1, 2], 2: [3]},
        {1: [4]},
        {2: [], 3: [5]},
        {3: [], 2: [6]},
        {4: [7]},
        {1: []},
    ]
    state, history = {}, []
    for batch_id, updates in enumerate(batches):
        history.append(sorted((key, item) for key in state for item in state[key]))
        state |= updates
        rows = [(key, item) for key in updates for item in updates[key] or [None]]
        table.merge(pairs(spark, rows), batch_id, isnull("item"))
    assert [
        collect_rows(table.read(before=batch_id)) for batch_id in range(len(batches))
    ] == history
    assert collect_rows(table.read()) == [(2, 6), (4, 7)]
    assert collect_rows(table.lookup(spark.range(3).toDF("key"))) == [(2, 6)]
    assert len(table.lookup(spark.range(3).toDF("key")).inputFiles()) == 1


def test_retention_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    make_key_partitioned_table(spark, tmp_path).append(pairs(spark, [(1, 0)]), 0)
    with session_settings(spark, {KEEP_VERSIONS_KEY: "2"}):
        table = make_key_partitioned_table(spark, tmp_path)
        snapshot_table = SnapshotTable(spark, f"{tmp_path}/small", "id bigint")
    table.replace(pairs(spark, [(1, 1), (2, 1)]), 1)
    for batch_id in (2, 3, 4):
        table.replace(pairs(spark, [(1, batch_id)]), batch_id)
        snapshot_table.write(spark.range(1), batch_id)
    assert collect_rows(table.read(before=4)) == [(1, 3), (2, 1)]
    retained = [
        (path.parts[-4], path.name) for path in sorted(tmp_path.glob("*/*/rows/*=*"))
    ]
    assert retained == [
        (f"batch={n}", f"bucket={key}") for n, key in [(0, 1), (1, 2), (3, 1), (4, 1)]
    ]
    assert len(list(tmp_path.glob("small/*/attempt=*"))) == 2
    with pytest.raises(PermissionError):
        ManagedFileSystem(spark, str(tmp_path)).remove(str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def connector_folder(monkeypatch, tmp_path):
    """Stub the Kafka connector with ORC files that accept the same options and columns."""
    monkeypatch.setattr(readers, "KAFKA", "orc")
    monkeypatch.setattr(sinks, "KAFKA", "orc")
    return str(tmp_path / "topic")


def test_kafka_messages_are_decoded(spark, connector_folder):
    source_event = event(1, at(), arrived_at=at(seconds=3))
    payloads = [make_record(0, source_event)["payload"].encode(), b"\xff\xfe", None]
    spark.createDataFrame(
        [
            (b"1", payload, 2, n, source_event["arrived_at"])
            for n, payload in enumerate(payloads)
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    ).write.orc(connector_folder)
    source = readers.Source.kafka(
        "broker.invalid:9092", CLICKSTREAM, path=connector_folder
    )
    assert collect_rows(readers.read_clickstream(spark, source)) == [
        tuple(source_event.values())
    ]


def test_kafka_messages_are_keyed_by_user_id(spark, shop, connector_folder):
    row = make_impression(2**62, 0, 1, 5, at(microseconds=1))
    recommendations_df = readers.read_recommendations(
        spark, shop(recommendation_log=[row])
    ).drop("batch_id")
    sink = sinks.KafkaSink("broker.invalid:9092", options={"path": connector_folder})
    sinks.write_recommendations(recommendations_df, sink, batch_id=7)
    ((key, value),) = collect_rows(spark.read.orc(connector_folder), "key", "value")
    assert key == str(2**62)
    assert json.loads(value) == {
        **row,
        "as_of": "2024-01-01T00:00:00.000001Z",
        "batch_id": 7,
    }
