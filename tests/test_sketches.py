"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from shelfrank import jobs
from tests.shops import TICK
from tests.support import fetch_reference_rows, collect_rows

for_each_dataset = pytest.mark.parametrize("kind", ["sample", "awkward", "crowded"])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@for_each_dataset
def test_product_reach(spark, folders, kind):
    data_dir = folders[kind]
    interactions = fetch_reference_rows(
        "interactions", data_dir, "product_id, ts::DATE, user_id"
    )
    users = group_by_key(
        ((product, week), user)
        for product, day, user in interactions
        for week in (day - timedelta(days=day.weekday()), None)
    )
    actual = collect_rows(jobs.approx_product_reach(spark, data_dir))
    assert len(actual) == len(users)
    for product, week, interaction_count, estimate in actual:
        exact = len(set(users[product, week]))
        assert interaction_count == len(users[product, week])
        assert abs(estimate - exact) <= max(0.05 * exact, 1)


@for_each_dataset
def test_rolling_active_users(spark, folders, kind):
    data_dir = folders[kind]
    users = group_by_key(
        fetch_reference_rows("shop_events", data_dir, "ts::DATE, user_id")
    )
    actual = collect_rows(jobs.approx_rolling_active_users(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, n) for day in sorted(users) for n in (1, 7, 28)
    ]
    for day, window_days, estimate in actual:
        exact = len(
            {
                user
                for lag in range(window_days)
                for user in users[day - timedelta(days=lag)]
            }
        )
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


@for_each_dataset
def test_audience_overlap(spark, folders, kind):
    data_dir = folders[kind]
    brand_user_pairs = fetch_reference_rows(
        "enrich_events_asof", data_dir, "DISTINCT brand, user_id"
    )
    users = {
        brand: set(ids)
        for brand, ids in group_by_key(brand_user_pairs).items()
        if brand is not None
    }
    actual = collect_rows(jobs.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(users), 2))
    for a, b, union_estimate, intersection_estimate in actual:
        tolerance = max(0.05 * len(users[a] | users[b]), 2)
        assert abs(union_estimate - len(users[a] | users[b])) <= tolerance
        assert abs(intersection_estimate - len(users[a] & users[b])) <= tolerance


@for_each_dataset
def test_delay_quantiles(spark, folders, kind):
    data_dir = folders[kind]
    events = fetch_reference_rows("shop_events", data_dir, "ts, arrived_at")
    delays = group_by_key(
        (ts.date(), (arrived_at - ts) // TICK) for ts, arrived_at in events
    )
    actual = collect_rows(jobs.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (d, p) for d in sorted(delays) for p in (500, 900, 990, 999)
    ]
    for day, permille, count, late_count, delay in actual:
        sorted_delays = sorted(delays[day])
        min_rank = bisect_left(sorted_delays, delay) + 1
        max_rank = bisect_right(sorted_delays, delay)
        tolerance = 0.0005 * count + 1
        assert (count, late_count) == (
            len(sorted_delays),
            sum(value > 600e6 for value in sorted_delays),
        )
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance
