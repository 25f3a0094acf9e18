"""Operator tests using brute-force comparisons on random rows and hand-picked edge cases."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfrank.functions.money import apply_discount
from shelfrank.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    format_duration,
    floor_time,
    shift_time,
    utc_date,
)
from shelfrank.operators import changelog, cooccurrence, promotions, ranking
from shelfrank.operators.events import (
    get_distinct_interactions,
    interactions,
    split_late,
    aggregate_windowed_activity,
)
from shelfrank.operators.joins import asof_join, count_in_forward_window, range_join
from shelfrank.operators.ordering import with_next, with_previous
from shelfrank.operators.recency import get_recent_products
from shelfrank.operators.sessions import sessionize
from shelfrank.session import session_settings
from shelfrank.settings import RankingParams
from shelfrank.sources.readers import (
    Source,
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)
from shelfrank.streaming.job import run_checkpointed
from tests.shops import TICK, change, event, rule
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    collect_rows,
)

POINT_SCHEMA = "key long, ts timestamp, id long"


def make_random_points(seed, count):
    """Generate pre- and post-epoch rows whose timestamps often tie or fall on bucket boundaries."""
    rng = random.Random(seed)
    origins = [at(), at(), at(days=-19723, hours=-2)]
    times = [rng.choice(origins) + rng.randrange(50) * 5 * MINUTE for _ in range(count)]
    return [
        (
            rng.choice([1, 1, 1, 2, 3 + seed]),
            ts + rng.choice([0, 0, 1, -1]) * TICK,
            row_id,
        )
        for row_id, ts in enumerate(times)
    ]


@pytest.fixture(scope="module")
def points(spark):
    left_rows = make_random_points(1, 300)
    right_rows = make_random_points(2, 120)
    return (
        left_rows,
        right_rows,
        *(
            spark.createDataFrame(rows, POINT_SCHEMA).cache()
            for rows in (left_rows, right_rows)
        ),
    )


@pytest.mark.parametrize("operator", [with_previous, with_next])
def test_lag_and_lead_across_time_buckets(points, operator):
    rows, _, df, _ = points
    expected, previous_by_key = [], {}
    for row in sorted(rows, reverse=operator is with_next):
        previous_ids = previous_by_key.get(row[0], [None] * 3)
        expected.append((*row, *previous_ids))
        previous_by_key[row[0]] = [row[2], *previous_ids[:2]]
    assert_same_rows(
        operator(df, ["key"], ["ts", "id"], "id", ["a", "b", "c"]), expected
    )


@pytest.mark.parametrize(
    ("combine", "fold", "forward"),
    [(F.max, max, False), (F.sum, sum, False), (F.min, min, True)],
)
def test_asof_join(points, combine, fold, forward):
    left_rows, right_rows, *dfs = points
    expected = []
    for key, ts, row_id in left_rows:
        matches = [
            n
            for k, t, n in right_rows
            if k == key and (t >= ts if forward else t <= ts)
        ]
        expected.append((key, ts, row_id, fold(matches) if matches else None))
    options = {"at": "ts", "mark_at": "ts", "combine": combine, "forward": forward}
    assert_same_rows(
        asof_join(*dfs, ["key"], value=col("id"), name="x", **options), expected
    )


def test_count_in_forward_window(points):
    left_rows, right_rows, *dfs = points
    expected = []
    for key, ts, row_id in left_rows:
        matches = [
            t for k, t, _ in right_rows if k == key and ts <= t < ts + 20 * MINUTE
        ]
        expected.append((key, ts, row_id, len(matches), min(matches, default=None)))
    assert_same_rows(
        count_in_forward_window(*dfs, ["key"], "ts", 20 * MINUTE), expected
    )


def test_range_join_with_ranges_of_any_length(spark, points):
    left_rows, right_rows, _, right_df = points
    lengths = [timedelta(0), TICK, 5 * MINUTE, 3 * HOUR, 40_000 * DAY]
    ranges = [
        (key, ts, ts + lengths[row_id % 5], row_id) for key, ts, row_id in left_rows
    ]
    ranges_df = spark.createDataFrame(
        ranges, "key long, low timestamp, high timestamp, range long"
    )
    expected = [
        (r, n)
        for key, a, b, r in ranges
        for k, t, n in right_rows
        if k == key and a < t <= b
    ]
    joined = range_join(ranges_df, right_df, ["key"], "low", "high", "ts")
    assert_same_rows(joined.select("range", "id"), expected)


def make_random_baskets(seed):
    rng = random.Random(seed)
    sizes = [1, 2, 2, 3, 3, 3, 3, 3, 3, 5, 5, 8, 8, 10, 12, 14]
    return [
        sorted(rng.sample(range(14), size)) for size in rng.sample(sizes, len(sizes))
    ]


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pair_support_includes_large_baskets(spark, min_support):
    baskets = make_random_baskets(min_support)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    df = spark.createDataFrame(basket_items, "basket long, item long")
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_support
    ]
    assert_same_rows(
        cooccurrence.find_frequent_pairs(df, min_support, small=3), expected
    )


def test_frequent_itemset_support_includes_large_baskets(spark):
    baskets = make_random_baskets(5)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(basket, size)
    )
    df = spark.createDataFrame(basket_items, "basket long, item long")
    expected = [entry for entry in counts.items() if entry[1] >= 4]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_same_rows(cooccurrence.find_frequent_itemsets(df, 4, 4, small=3), expected)


def test_sequential_pair_support_includes_large_baskets(spark):
    rng = random.Random(1)
    antecedents, consequents = (
        [
            (n, item, rng.randrange(4))
            for n, basket in enumerate(make_random_baskets(seed))
            for item in basket
        ]
        for seed in (1, 2)
    )
    counts = Counter(
        (a, b)
        for n, a, s in antecedents
        for m, b, t in consequents
        if n == m and a != b and s < t
    )
    dfs = [
        spark.createDataFrame(rows, "basket long, item long, ts long")
        for rows in (antecedents, consequents)
    ]
    expected = [(*pair, count) for pair, count in counts.items() if count >= 2]
    assert_same_rows(cooccurrence.find_sequential_pairs(*dfs, 2, small=4), expected)


def test_huge_basket_counts_toward_support_without_pair_explosion(spark):
    huge_basket = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    basket_items = huge_basket.union(
        spark.createDataFrame([(1, 5), (1, 6)], huge_basket.schema)
    )
    assert collect_rows(cooccurrence.find_frequent_pairs(basket_items, 2)) == [
        (5, 6, 2)
    ]


def test_salted_join_matches_plain_join(spark):
    left = spark.range(50).select((col("id") > 2).alias("key"), col("id").alias("a"))
    right = left.withColumnRenamed("a", "b")
    joined = cooccurrence.salted_join(left, right, ["key"], strip=4)
    assert collect_rows(joined) == collect_rows(left.join(right, "key"))


def test_time_arithmetic_ignores_session_time_zone_and_dst(spark):
    before_dst = at(days=69, hours=1)
    before_epoch = at(days=-19723) - TICK
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = spark.range(1).select(
            shift_time(before_dst, DAY),
            utc_date(before_dst),
            floor_time(before_epoch, DAY),
        )
        assert collect_rows(result) == [
            (at(days=70, hours=1), date(2024, 3, 10), at(days=-19724))
        ]


def test_discounts_truncate_toward_zero_without_overflow(spark):
    cases = [
        (999, 333, 966),
        (-999, 333, -966),
        (2**63 - 1, 10_000, 0),
        (None, 1, None),
    ]
    df = spark.createDataFrame(cases, "price long, bps int, final long")
    assert_same_rows(
        df.withColumn("final", apply_discount(col("price"), col("bps"))), cases
    )


def test_deleted_product_is_absent_until_reinserted(spark, shop):
    changes = [
        change(1, 1, at()),
        change(1, 2, at(days=1), "delete"),
        change(1, 3, at(days=2)),
    ]
    changes_df = read_product_changes(spark, shop(product_change=changes * 2))
    history = changelog.build_scd2_history(changes_df, "product_id")
    assert collect_rows(history, "valid_from", "valid_to") == [
        (at(), at(days=1)),
        (at(days=2), None),
    ]
    for as_of, versions in [
        (at(days=1) - TICK, [(1,)]),
        (at(days=1), []),
        (at(days=2), [(3,)]),
    ]:
        assert (
            collect_rows(
                changelog.latest_by_key(changes_df, "product_id", as_of), "version"
            )
            == versions
        )


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    old = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "id int, value string"
    )
    new = spark.createDataFrame(
        [(1, None), (2, "x"), (4, None)], "id int, value string"
    )
    expected = [(2, "update", "x"), (3, "delete", None), (4, "insert", None)]
    assert collect_rows(changelog.diff_snapshots(old, new, ["id"])) == expected


def test_best_rule_is_selected_by_priority_then_discount_then_lowest_id(spark, shop):
    now = at(days=5)
    rules = [
        rule(1, 1, at(), priority=9, ends_at=now),
        rule(2, 1, at(), priority=1, discount_bps=9000),
        rule(3, 1, at(), priority=2, discount_bps=500),
        rule(
            4, 1, now, priority=2, starts_at=now, category="toys", min_price_cents=1000
        ),
        rule(5, 1, at(), priority=2, brand="Acme"),
    ]
    products = [change(1, 1, at()), change(2, 1, at(), price_cents=999)]
    data_dir = shop(product_change=products, promo_rule=rules)
    offers = promotions.build_offers_by_scope(read_promo_rules(spark, data_dir))
    priced = promotions.price_catalog(
        read_product_changes(spark, data_dir), offers, now
    )
    assert collect_rows(priced) == [(1, 1000, 4, 900), (2, 999, 5, 900)]


def test_only_the_first_products_of_a_long_session_are_paired(spark, shop):
    events = [event(n, at(minutes=n), product_id=1000 - n) for n in range(1000)]
    interactions_df = interactions(read_clickstream(spark, shop(clickstream=events)))
    expected = [(*pair, 1) for pair in combinations(range(951, 1001), 2)]
    assert (
        collect_rows(ranking.count_product_pairs(interactions_df, HOUR, 50)) == expected
    )


def test_purchased_unknown_and_out_of_stock_products_are_not_eligible(spark, shop):
    stock = {1: True, 2: True, 3: False, 4: None}
    data_dir = shop(
        clickstream=[event(1, at(), 1, 1, "purchase"), event(2, at(), 1, 2, "click")],
        product_change=[
            change(p, 1, at(), in_stock=in_stock) for p, in_stock in stock.items()
        ],
    )
    candidates = spark.range(1, 6).select(
        lit(1).alias("user_id"), col("id").alias("product_id")
    )
    catalog = changelog.latest_by_key(
        read_product_changes(spark, data_dir), "product_id", at()
    )
    eligible = ranking.filter_eligible_candidates(
        candidates, read_clickstream(spark, data_dir), catalog
    )
    assert collect_rows(eligible, "product_id") == [(2,)]


def test_events_exactly_one_gap_apart_share_a_session(spark, shop):
    events = [event(1, at()), event(2, at(minutes=1)), event(3, at(minutes=2) + TICK)]
    sessions = sessionize(read_clickstream(spark, shop(clickstream=events)), MINUTE)
    assert collect_rows(sessions, "session_end", "events") == [
        (at(minutes=2), 2),
        (at(minutes=3) + TICK, 1),
    ]


@pytest.mark.parametrize(
    ("ttl", "name"),
    [(None, "recent_products_stream"), (3 * DAY, "recent_products_expiry_stream")],
)
def test_recent_products_in_batch(spark, awkward_dir, ttl, name):
    on_time, _ = split_late(read_clickstream(spark, awkward_dir))
    assert_matches_reference_sql(
        get_recent_products(interactions(on_time), 10, ttl), name, awkward_dir
    )


@pytest.mark.parametrize("slide", [None, 6 * HOUR, 7 * HOUR])
def test_windows_match_spark_builtin_in_batch_and_streaming(
    spark, awkward_dir, tmp_path, slide
):
    interactions_df = interactions(read_clickstream(spark, awkward_dir))
    window = F.window("ts", "1 day", format_duration(slide or DAY))
    totals = interactions_df.groupBy(window, "product_id").agg(
        F.count("*"), F.sum("weight")
    )
    expected = collect_rows(totals.select("window.*", "*").drop("window"))
    assert (
        collect_rows(aggregate_windowed_activity(interactions_df, DAY, slide))
        == expected
    )
    streamed = []
    stream_df = aggregate_windowed_activity(
        interactions(read_event_stream(spark, awkward_dir)), DAY, slide
    )
    query = run_checkpointed(
        stream_df, lambda batch, _: streamed.extend(collect_rows(batch)), str(tmp_path)
    )
    assert query.awaitTermination(300) and streamed == expected


def read_event_stream(spark, data_dir):
    source = Source(data_dir, options={"pathGlobFilter": "clickstream.parquet"})
    return read_clickstream(spark, source, streaming=True)


def drain_stream(stream_df, output_dir):
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    assert (
        writer.trigger(availableNow=True)
        .start(f"{output_dir}/rows")
        .awaitTermination(300)
    )
    return stream_df.sparkSession.read.parquet(f"{output_dir}/rows")


def test_streaming_price_enrichment_matches_batch(spark, awkward_dir, tmp_path):
    changes = read_product_changes(spark, awkward_dir)
    offers = promotions.build_offers_by_scope(read_promo_rules(spark, awkward_dir))
    streamed = promotions.add_prices_asof(
        read_event_stream(spark, awkward_dir), changes, offers
    )
    batch = promotions.add_prices_asof(
        read_clickstream(spark, awkward_dir), changes, offers
    )
    assert_same_rows(drain_stream(streamed, tmp_path), collect_rows(batch))


def test_stream_emits_sessions_closed_by_watermark(spark, awkward_dir, tmp_path):
    events = interactions(read_event_stream(spark, awkward_dir)).withWatermark(
        "ts", "1 minute"
    )
    streamed = collect_rows(
        drain_stream(sessionize(get_distinct_interactions(events)), tmp_path)
    )
    sessions = collect_rows(
        sessionize(get_distinct_interactions(read_clickstream(spark, awkward_dir)))
    )
    watermark = max(end for _, _, end, _ in sessions) - 6 * HOUR - MINUTE
    assert streamed == [session for session in sessions if session[2] <= watermark]


@pytest.mark.parametrize("wrong", [{"list_size": 0}, {"session_gap": timedelta(0)}])
def test_invalid_ranking_params_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        RankingParams(**wrong)
