"""Property tests for invariants across operators, using randomly generated datasets."""

from itertools import pairwise

import pytest

from shelfrank import jobs
from shelfrank.operators.changelog import (
    build_scd2_history,
    trim_changelog,
    is_valid_at,
    latest_by_key,
)
from shelfrank.operators.events import split_late
from shelfrank.plans.recommend.lists import recommend
from shelfrank.session import session_settings
from shelfrank.settings import AS_OF
from shelfrank.sources.feeds import INPUT_FEEDS, PRODUCT_ATTRIBUTES
from shelfrank.sources.readers import (
    read_catalog_dumps,
    read_clickstream,
    read_feed,
    read_product_changes,
)
from tests.shops import TICK, make_edge_case_dataset
from tests.support import assert_matches_reference_sql, at, collect_rows

pytestmark = pytest.mark.parametrize("seed", [2, 3])


def test_split_late_preserves_all_events(spark, shop, seed):
    events = read_clickstream(spark, shop(**make_edge_case_dataset(seed)))
    on_time, late = split_late(events)
    assert collect_rows(on_time.union(late)) == collect_rows(events)


def test_scd2_history_has_no_overlaps_and_matches_snapshots(spark, shop, seed):
    changes = read_product_changes(spark, shop(**make_edge_case_dataset(seed)))
    history = build_scd2_history(changes, "product_id")
    for earlier, later in pairwise(
        collect_rows(history, "product_id", "valid_from", "valid_to")
    ):
        assert earlier[0] != later[0] or earlier[1] < earlier[2] <= later[1]

    snapshot_times = [at(days=15), at(days=21) - TICK, at(days=21)]
    trimmed = trim_changelog(
        changes, "product_id", snapshot_times[0], snapshot_times[-1]
    )
    for as_of in snapshot_times:
        current = collect_rows(
            history.filter(is_valid_at(as_of)), "product_id", "version"
        )
        for changelog in (changes, trimmed):
            assert (
                collect_rows(
                    latest_by_key(changelog, "product_id", as_of),
                    "product_id",
                    "version",
                )
                == current
            )


def test_replaying_dump_changes_reproduces_every_dump(spark, shop, seed):
    data_dir = shop(**make_edge_case_dataset(seed))
    dumps = collect_rows(read_catalog_dumps(spark, data_dir))
    changes = collect_rows(jobs.catalog_dump_changes(spark, data_dir))
    catalog = {}
    for dump_date in sorted({day for _, day, *_ in dumps}):
        for _, product, change_type, *values in (
            row for row in changes if row[0] == dump_date
        ):
            assert (catalog.pop(product, None) is None) == (change_type == "insert")
            if change_type != "delete":
                catalog[product] = values
        assert catalog == {
            product: values for product, day, *values in dumps if day == dump_date
        }


def test_reconciled_changelog_matches_latest_dump(spark, shop, seed):
    data_dir = shop(**make_edge_case_dataset(seed))
    changes = read_product_changes(spark, data_dir).drop("arrived_at")
    reconciled = changes.unionByName(jobs.catalog_reconcile(spark, data_dir))
    catalog = latest_by_key(reconciled, "product_id", at(days=25))
    latest_dump = (
        read_catalog_dumps(spark, data_dir)
        .filter("dump_date = '2024-01-26'")
        .distinct()
    )
    columns = "product_id", *PRODUCT_ATTRIBUTES
    assert collect_rows(catalog, *columns) == collect_rows(latest_dump, *columns)


def test_recommendations_are_independent_of_partitioning_and_join_strategy(
    spark, shop, seed
):
    data_dir = shop(**make_edge_case_dataset(seed))
    feeds = [read_feed(spark, data_dir, feed).repartition(seed) for feed in INPUT_FEEDS]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference_sql(
            recommend(*feeds, AS_OF), "recommend_batch", data_dir
        )
