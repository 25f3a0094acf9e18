"""End-to-end tests for the recommender entry points, sinks, live service and CLI."""

from contextlib import nullcontext
from datetime import timedelta

import pytest

from shelfrank import cli, jobs
from shelfrank.plans.recommend.lists import LIST_COLUMNS, Inputs
from shelfrank.plans.recommend.signals import SignalTables
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.feeds import CLICKSTREAM, INPUT_FEEDS
from shelfrank.sources.readers import Source, read_clickstream
from shelfrank.sources.sinks import RecordSink, TableSink
from shelfrank.streaming.recommender import StreamRecommender, start_recommender
from shelfrank.streaming.service import LiveService, start_service
from tests.feeding import feed_batch
from tests.shops import TICK, change, event, read_table, make_record, rule, write_table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    get_sample_data_dir,
    fetch_reference_rows,
    collect_rows,
)
from tests.topics import merge_archive_and_topic, deduplicate_rows, read_valid_rows

# User 9 viewed products 1 and 2 together, so they form a co-occurrence pair.
HISTORY = [
    event(1, at(), 9, 1),
    event(2, at(minutes=1), 9, 2, arrived_at=at(minutes=2)),
]
CATALOG = [change(1, 1, at(), in_stock=False), change(2, 1, at())]


def test_batch_rerun_overwrites_recommendations(spark, awkward_dir, tmp_path):
    jobs.recommend_batch(spark, awkward_dir, batch_id=4, folder=str(tmp_path))
    top_one_params = RankingParams(list_size=1)
    jobs.recommend_batch(
        spark, awkward_dir, params=top_one_params, batch_id=4, folder=str(tmp_path)
    )
    stored_df = TableSink(f"{tmp_path}/lists").read(spark)
    assert set(collect_rows(stored_df, "batch_id", "rank")) == {(4, 1)}


@pytest.mark.parametrize(
    "name",
    ["backfill_late_activity", "product_history_merge", "pair_counts_incremental"],
)
def test_incremental_merge_is_idempotent(spark, awkward_dir, tmp_path, name):
    options = {} if name == "backfill_late_activity" else {"later_loads": 1}
    for _ in range(2):
        result = getattr(jobs, name)(
            spark, awkward_dir, folder=str(tmp_path), **options
        )
    assert_matches_reference_sql(result, name, awkward_dir)


def test_late_event_can_evict_pair_from_basket(spark, shop):
    late_event = event(3, at(), product_id=3, arrived_at=at(days=29))
    events = [
        event(1, at(hours=1), product_id=1),
        event(2, at(hours=2), product_id=2),
        late_event,
    ]
    counts = jobs.pair_counts_incremental(
        spark,
        shop(clickstream=events),
        later_loads=1,
        params=RankingParams(basket_size=2),
    )
    assert collect_rows(counts) == [(1, 3, 1)]


def test_promo_rule_added_between_batches_applies_to_next_batch(spark, shop, tmp_path):
    def write_input_file(table, name, new_rows):
        write_table(tmp_path / table / f"{name}.parquet", table, new_rows)

    signals = SignalTables(spark, f"{tmp_path}/signals")
    signals.refresh(
        read_clickstream(spark, shop(clickstream=HISTORY)), at(days=1), DEFAULT_RANKING
    )
    inputs = Inputs(*(Source(f"{tmp_path}/{feed.table}") for feed in INPUT_FEEDS))
    sink = TableSink(f"{tmp_path}/lists")
    write_input_file("product_change", "all", CATALOG)
    for batch_id, rules in enumerate([[], [rule(1, 1, at())]]):
        write_input_file("promo_rule", batch_id, rules)
        write_input_file(
            "clickstream", batch_id, [event(10 + batch_id, at(days=1, hours=batch_id))]
        )
        assert start_recommender(
            spark, inputs, sink, signals, f"{tmp_path}/job"
        ).awaitTermination(300)
    assert collect_rows(
        sink.read(spark), "batch_id", "product_id", "score", "final_price_cents"
    ) == [
        (0, 2, 1, 1000),
        (1, 2, 2, 900),
    ]


def test_live_service_consumes_all_topics_and_recovers_from_crash(spark, shop):
    service = LiveService(spark)
    service.seed(Inputs.archives(shop(clickstream=HISTORY, product_change=CATALOG)))
    view = event(10, at(days=1))
    # The malformed payload is synthetic test data.
    clicks = [
        make_record(0, view),
        make_record(1, view),
        make_record(2, HISTORY[0]),
        make_record(3, view, payload="{"),
    ]
    feed_batch(service, clicks, [], [make_record(0, rule(1, 1, at()))], crash=True)
    recommendation = (1, at(days=1) + TICK, 1, 2, 1, "cooccurrence", 1000, 1, 900)
    assert collect_rows(service.result()) == [recommendation]
    assert collect_rows(service.clicks.quarantine.read(), "log_offset", "reason") == [
        (3, "malformed")
    ]

    product_delete = change(2, 2, at(days=2), "delete")
    feed_batch(
        service,
        [make_record(4, event(11, at(days=2)))],
        [make_record(0, product_delete)],
        [],
    )
    assert collect_rows(service.result()) == []
    withdrawal = (1, at(days=2) + TICK, 0, 0, 0, "withdrawn", None, None, None)
    published_rows = collect_rows(service.sink.read(spark).drop("partition_no"))
    assert published_rows == [("1", *recommendation, 0), ("1", *withdrawal, 1)]


def make_recommender(spark, shop):
    """Build a recommender that recommends product 2 to users who view product 1."""
    data_dir = shop(clickstream=HISTORY, product_change=CATALOG)
    job = StreamRecommender(spark, product_changes=data_dir, promo_rules=data_dir)
    job.signals.refresh(read_clickstream(spark, data_dir), at(days=1), DEFAULT_RANKING)
    return job


def test_retry_publishes_same_rows_after_signal_refresh(spark, shop):
    job = make_recommender(spark, shop)
    batch_df = read_clickstream(spark, shop(clickstream=[event(10, at(days=1))]))
    job.write_batch(batch_df, 0)
    first_attempt_rows = collect_rows(job.sink.read(spark))
    job.refresh_signals(at(days=2))
    job.write_batch(batch_df, 0)
    assert collect_rows(job.sink.read(spark)) == first_attempt_rows
    assert collect_rows(job.result(), "product_id") == [(2,)]


def test_backfilled_purchase_withdraws_recommendations_and_stream_resumes(spark, shop):
    job = make_recommender(spark, shop)
    purchase = event(12, at(hours=20), 1, 2, "purchase", arrived_at=at(days=1))
    feed_batch(
        job,
        [event(10, at(days=1)), event(11, at(days=1), user_id=2), purchase, purchase],
    )

    sink, job.sink = job.sink, None
    with pytest.raises(AttributeError):
        job.backfill()
    with pytest.raises(RuntimeError, match="backfill was interrupted"):
        job.refresh(job.late.read(), 1)
    job.sink = sink
    assert [job.backfill(), job.backfill()] == [1, 2]

    late_view = event(14, at(days=1), user_id=2, arrived_at=at(days=2))
    feed_batch(job, [event(13, at(days=2), user_id=3), late_view], crash=True)
    job.backfill()
    assert collect_rows(sink.read(spark), "batch_id", "user_id", "reason", "score") == [
        (0, 1, "cooccurrence", 1),
        (0, 2, "cooccurrence", 1),
        (1, 1, "withdrawn", 0),
        (3, 3, "cooccurrence", 1),
        (4, 2, "cooccurrence", 2),
    ]
    assert collect_rows(job.result(), "user_id", "score") == [(2, 2), (3, 1)]


def test_service_backfills_late_records_and_skips_duplicates(spark, shop):
    service = LiveService(spark)
    service.seed(Inputs.archives(shop(clickstream=HISTORY, product_change=CATALOG)))
    late_events = [
        event(event_id, at(hours=23), arrived_at=at(days=2))
        for event_id in (10, 11, 11)
    ]
    records = [
        make_record(*entry)
        for entry in enumerate([event(10, at(days=1)), *late_events])
    ]
    feed_batch(service, records, [], [])
    service.backfill()
    assert collect_rows(service.sink.read(spark), "batch_id", "score") == [
        (0, 1),
        (1, 2),
    ]


def test_backfill_matches_full_recompute(spark, shop, awkward_tables):
    def compute_reference_lists(events):
        on_time_events = [{**row, "arrived_at": row["ts"]} for row in events]
        lists = fetch_reference_rows(
            "recommend_stream",
            shop(**{**awkward_tables, "clickstream": on_time_events}),
        )
        return {(user, rank): (as_of, *rest) for user, as_of, rank, *rest in lists}

    late_only_user_event = event(
        9000, at(days=20), user_id=77, product_id=101, arrived_at=at(days=25)
    )
    events = [*awkward_tables["clickstream"], late_only_user_event]
    old = compute_reference_lists(
        r for r in events if r["arrived_at"] <= r["ts"] + timedelta(minutes=10)
    )
    new = compute_reference_lists(events)
    null_row = (None,) * 7
    expected = [
        (*key, old.get(key, null_row)[1], *new.get(key, null_row)) for key in old | new
    ]
    data_dir = shop(**{**awkward_tables, "clickstream": events})
    assert_same_rows(jobs.backfill_recommendations(spark, data_dir), expected)


def test_running_recommender_uses_refreshed_signals(spark, shop, tmp_path):
    data_dir = shop(product_change=CATALOG)
    job = StreamRecommender(spark, product_changes=data_dir, promo_rules=data_dir)
    write_table(tmp_path / "first.parquet", "clickstream", HISTORY)
    events = read_clickstream(spark, Source(str(tmp_path)), streaming=True)
    query = job.start(events, every=timedelta(seconds=1))
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == []
        job.refresh_signals(at(days=1))
        write_table(
            tmp_path / "_second.parquet", "clickstream", [event(10, at(days=1))]
        )
        (tmp_path / "_second.parquet").rename(tmp_path / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "user_id", "product_id", "reason") == [
        (1, 2, "cooccurrence")
    ]


def compute_expected_final_lists(data_dir, shop):
    """Return the merged data directory and final recommendations for users active on the topic."""
    archived_events = deduplicate_rows(read_table(data_dir, "clickstream"), CLICKSTREAM)
    allowed_lateness = timedelta(minutes=10)
    on_time_events = [
        r
        for r in read_valid_rows(data_dir, CLICKSTREAM)
        if r["arrived_at"] <= r["ts"] + allowed_lateness
    ]
    merged_events = deduplicate_rows(archived_events + on_time_events, CLICKSTREAM)
    active_users = {
        row["user_id"]
        for row in merged_events[len(archived_events) :]
        if row["product_id"] is not None
        and row["event_type"] in DEFAULT_RANKING.weights
    }
    merged_dir = shop(
        clickstream=[{**row, "arrived_at": row["ts"]} for row in merged_events],
        **{
            feed.table: merge_archive_and_topic(data_dir, feed)
            for feed in INPUT_FEEDS[1:]
        },
    )
    lists = [
        row
        for row in fetch_reference_rows("recommend_stream", merged_dir)
        if row[0] in active_users
    ]
    assert lists
    return merged_dir, lists


def test_live_service_matches_reference_on_merged_feeds(spark, shop, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    merged_dir, expected = compute_expected_final_lists(data_dir, shop)
    service = LiveService(spark, str(tmp_path))
    sink = RecordSink(f"{tmp_path}/topic")
    service.signals.refresh(read_clickstream(spark, merged_dir), AS_OF, DEFAULT_RANKING)
    filters = [{"pathGlobFilter": f"{feed.table}_wire.parquet"} for feed in INPUT_FEEDS]
    topics = Inputs(*(Source(data_dir, options=options) for options in filters))
    query = start_service(spark, Inputs.archives(data_dir), topics, sink, str(tmp_path))
    assert query.awaitTermination(300)
    assert_same_rows(
        sink.read(spark).filter("rank > 0").select(*LIST_COLUMNS), expected
    )


def test_live_service_handles_edge_case_topics(spark, shop, awkward_dir, tmp_path):
    merged_dir, expected = compute_expected_final_lists(awkward_dir, shop)
    signals = SignalTables(spark, str(tmp_path))
    signals.refresh(read_clickstream(spark, merged_dir), AS_OF, DEFAULT_RANKING)
    lists = jobs.recommend_live_topics(
        spark, awkward_dir, loads=1, folder=str(tmp_path)
    )
    assert_same_rows(lists, expected)


def test_settings_are_parsed_using_default_value_types():
    settings = [
        "as_of=2024-01-02",
        "session_gap=30m",
        "weights=view:1,click:3",
        "folder=lists",
    ]
    assert cli.parse_job_arguments(jobs.recommend_batch, settings) == {
        "as_of": at(days=1),
        "folder": "lists",
        "params": RankingParams(
            {"view": 1, "click": 3}, session_gap=timedelta(minutes=30)
        ),
    }


def test_count_setting_without_default_is_parsed_as_int():
    assert cli.parse_job_arguments(jobs.sessions_stream, ["loads=4"]) == {"loads": 4}


def test_unknown_setting_is_rejected():
    with pytest.raises(SystemExit, match="no setting 'size'"):
        cli.main(["run", "catalog_snapshot", "tables", "size=3"])


def test_cli_lists_and_runs_jobs(spark, shop, tmp_path, monkeypatch, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(jobs.__all__)
    monkeypatch.setattr(cli, "build_session", lambda name: nullcontext(spark))
    data_dir = shop(product_change=CATALOG)
    output = f"{tmp_path}/out"
    cli.main(
        ["run", "catalog_snapshot", data_dir, "as_of=2024-01-01", "--output", output]
    )
    assert collect_rows(spark.read.parquet(output), "product_id") == [(1,), (2,)]
