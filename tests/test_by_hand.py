"""Job tests with hand-computed expected results, covering ties and boundary conditions."""

import math
from collections import Counter
from datetime import date

import pytest

from shelfrank import jobs
from shelfrank.functions.time import DAY, HOUR, MINUTE, WEEK
from shelfrank.settings import AS_OF
from tests.shops import TICK, change, event, rule, make_impression
from tests.support import assert_same_rows, at, fetch_reference_rows, collect_rows

JANUARY_1 = date(2024, 1, 1)
JANUARY_2 = date(2024, 1, 2)


def make_duplicated_events(*interactions) -> list[dict]:
    """Build two copies of each `(ts, user_id, product_id[, event_type])` event, with IDs from 0."""
    return [
        event(event_id, *interaction)
        for event_id, interaction in enumerate(interactions)
    ] * 2


def test_recommend_varied_allows_two_products_per_category(spark, shop):
    categories = {
        1: "toys",
        2: "toys",
        3: "toys",
        4: None,
        5: None,
        6: None,
        7: "tools",
    }
    data_dir = shop(
        clickstream=make_duplicated_events(
            *((AS_OF - 3 * DAY, product, product) for product in categories)
        ),
        product_change=[
            change(p, 1, at(), category=name) for p, name in categories.items()
        ],
    )
    result_df = jobs.recommend_varied(spark, data_dir).filter("user_id = 1")
    assert collect_rows(result_df, "rank", "product_id") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (4, 5),
        (5, 7),
    ]


def test_explanations_pick_top_contributor_and_break_ties_by_lowest_id(spark, shop):
    co_views = [(at(), 9, product) for product in (1, 2, 3)]
    tied = [(AS_OF - 2 * DAY, 1, 2), (AS_OF - TICK, 1, 1), (AS_OF, 1, 2)]
    untied = [(AS_OF - 2 * DAY, 2, 1), (AS_OF - TICK, 2, 2, "click")]
    data_dir = shop(
        clickstream=make_duplicated_events(*co_views, *tied, *untied),
        product_change=[change(3, 1, at())],
    )
    assert collect_rows(jobs.explain_recommendations(spark, data_dir)) == [
        (1, 1, 3, 2, 1, 1),
        (2, 1, 3, 3, 2, 2),
    ]


def test_revalidation_reranks_reprices_and_excludes_withdrawn_lists(spark, shop):
    latest = [
        make_impression(1, 5, product, product, AS_OF) for product in (1, 2, 3, 4)
    ]
    others = [
        make_impression(1, 4, 1, 4, at()),
        make_impression(1, 6, 1, 4, AS_OF + TICK),
    ]
    others += [make_impression(2, 1, 1, 4, at())]
    data_dir = shop(
        recommendation_log=[
            *latest,
            *others,
            make_impression(2, 2, 0, 0, at(), reason="withdrawn"),
        ],
        clickstream=make_duplicated_events(
            (AS_OF - TICK, 1, 1, "purchase"), (AS_OF, 1, 2, "purchase")
        ),
        product_change=[
            *(change(product, 1, at()) for product in range(5)),
            change(3, 2, AS_OF, in_stock=False),
            change(4, 2, AS_OF, price_cents=500),
        ],
    )
    lists_df = jobs.revalidate_lists(spark, data_dir)
    actual = collect_rows(lists_df, "user_id", "rank", "product_id", "price_cents")
    assert actual == [(1, 1, 2, 1000), (1, 2, 4, 500)]


def test_funnel_requires_ordered_steps_within_one_session(spark, shop):
    step_times_by_user = {
        1: [at(), at(), at()],
        2: [at() + TICK, at(), at(hours=1)],
        3: [at(), at(hours=1), at(hours=1) - TICK],
        4: [at(), at(hours=6), at(hours=12) + TICK],
    }
    interactions = [
        (ts, user, 1, event_type)
        for user, times in step_times_by_user.items()
        for ts, event_type in zip(times, ["view", "click", "purchase"], strict=True)
    ]
    data_dir = shop(
        clickstream=make_duplicated_events(*interactions, (at() - TICK, 5, 1)),
        product_change=[change(1, 1, at())],
    )
    assert collect_rows(jobs.conversion_funnel(spark, data_dir)) == [
        (None, 1, 0, 0, 0.0),
        ("toys", 4, 3, 1, 0.25),
    ]


def test_alerts_require_ten_percent_drop_or_restock_and_view_in_prior_week(spark, shop):
    t = at(days=10)
    changes = [
        *[change(1, 1, at(), in_stock=False), change(1, 2, t, price_cents=900)],
        *[change(2, 1, at(), in_stock=None), change(2, 2, t, price_cents=901)],
    ]
    views = [(t - WEEK, 1, 1), (t - WEEK - TICK, 2, 1), (t, 3, 1), (t - DAY, 1, 2)]
    buyer_events = [
        (t - DAY, 4, 1),
        (t - TICK, 4, 1, "purchase"),
        (t, 1, 1, "purchase"),
    ]
    data_dir = shop(
        clickstream=make_duplicated_events(*views, *buyer_events),
        product_change=changes,
    )
    assert collect_rows(jobs.product_alerts(spark, data_dir)) == [
        (1, 1, "back_in_stock", t, 900),
        (1, 1, "price_drop", t, 900),
    ]


def test_price_timeline_splits_intervals_only_on_pricing_changes(spark, shop):
    changes = [
        change(1, 1, at()),
        change(1, 2, at(days=1), in_stock=False),
        change(1, 3, at(days=3), price_cents=999),
        change(1, 4, at(days=5), "delete"),
        change(1, 5, at(days=6), "delete"),
        change(1, 6, at(days=6)),
    ]
    promo = rule(
        8, 1, at(), min_price_cents=1000, starts_at=at(days=2), ends_at=at(days=7)
    )
    result_df = jobs.effective_price_timeline(
        spark, shop(product_change=changes, promo_rule=[promo])
    )
    assert collect_rows(result_df) == [
        (1, at(), at(days=2), 1000, None, 1000),
        (1, at(days=2), at(days=3), 1000, 8, 900),
        (1, at(days=3), at(days=5), 999, None, 999),
        (1, at(days=6), at(days=7), 1000, 8, 900),
        (1, at(days=7), None, 1000, None, 1000),
    ]


def test_corrections_list_events_that_arrived_before_their_catalog_change(spark, shop):
    change_arrival = at(days=2)
    changes = [
        change(1, 1, at(), arrived_at=at(hours=1)),
        change(1, 2, at(days=1), "delete", arrived_at=change_arrival),
    ]
    events = [
        event(1, at()),
        event(2, at(days=1) - TICK),
        event(3, at(days=1), arrived_at=change_arrival - TICK),
        event(4, at(days=1), arrived_at=change_arrival),
    ]
    result_df = jobs.late_catalog_corrections(
        spark, shop(clickstream=events, product_change=changes)
    )
    assert collect_rows(result_df) == [
        (1, 1, None, 1, None, 1000),
        (3, 1, 1, 2, 1000, None),
    ]


def test_backtest_counts_hits_at_each_cutoff(spark, shop):
    train = [(AS_OF - 3 * DAY, product, product) for product in (1, 2, 3, 4)]
    holdout = [(AS_OF, 1, 3), (AS_OF, 1, 4), (AS_OF + DAY, 2, 99), (AS_OF, 50, 1)]
    data_dir = shop(
        clickstream=make_duplicated_events(*train, *holdout),
        product_change=[change(product, 1, at()) for product in (1, 2, 3, 4)],
    )
    ideal_dcg = 1 + 1 / math.log2(3)
    metrics = [
        (1, 2, 0.0, 0.0, 0.0, 0.0),
        (3, 2, 0.5, 1 / 6, 0.25, 0.5 / ideal_dcg / 2),
        (5, 2, 0.5, 0.2, 0.5, (0.5 + 1 / math.log2(5)) / ideal_dcg / 2),
    ]
    expected = [(method, *row) for method in ("personal", "popular") for row in metrics]
    assert_same_rows(jobs.recommender_backtest(spark, data_dir), expected)


def test_coverage_uses_catalog_snapshot_at_midnight(spark, shop):
    changes = [change(product, 1, at(), in_stock=False) for product in (1, 2, 3)]
    changes += [
        change(4, 1, at() + TICK),
        *(change(p, 2, at(days=1), "delete") for p in range(5)),
    ]
    impressions = [
        make_impression(1, n, 1, product, at(days=1) - TICK)
        for n, product in enumerate([1, 1, 2, 4])
    ]
    log = [*impressions, *impressions, make_impression(1, 9, 1, 1, at(days=1))]
    data_dir = shop(recommendation_log=log, product_change=changes)
    result_df = jobs.recommendation_coverage(spark, data_dir)
    assert_same_rows(
        result_df,
        [(JANUARY_1, 3, 2, 3, 2 / 3, 8 / 18), (JANUARY_2, 0, 0, 0, None, None)],
    )


def test_bot_detection_requires_thirty_events_within_a_minute(spark, shop):
    start = at(minutes=14, seconds=30)
    ends = {1: start + MINUTE - TICK, 2: start + MINUTE}
    bursts = [
        (ts, user, None) for user, end in ends.items() for ts in [*[start] * 29, end]
    ]
    tied_bursts = [
        (ts, 3, n % 2) for ts in (at(hours=2), at(hours=1)) for n in range(31)
    ]
    assert collect_rows(
        jobs.automated_users(
            spark, shop(clickstream=make_duplicated_events(*bursts, *tied_bursts))
        )
    ) == [
        (1, 30, start, 30, 0),
        (3, 31, at(hours=1), 62, 2),
    ]


def test_missing_products_are_deleted_unlaunched_or_unknown(spark, shop):
    changes = [change(1, 1, AS_OF, in_stock=False), change(2, 1, AS_OF + TICK)]
    changes += [change(3, 1, at()), change(3, 2, AS_OF, "delete")]
    events = make_duplicated_events(
        *((at(), 1, product) for product in (1, 2, 3, 4, 4, None))
    )
    result_df = jobs.missing_catalog_products(
        spark, shop(clickstream=events, product_change=changes)
    )
    assert collect_rows(result_df) == [(2, 1), (3, 1), (4, 2)]


def test_stockout_interval_includes_start_and_excludes_end(spark, shop):
    stock = [(1, False), (2, False), (3, None), (4, False), (4, True), (5, False)]
    changes = [
        change(1, n, at(days=day), in_stock=state)
        for n, (day, state) in enumerate(stock)
    ]
    events = make_duplicated_events(
        (at(days=1), 1, 1), (at(days=2), 1, 1, "click"), (at(days=3), 2, 1)
    )
    assert collect_rows(
        jobs.stockout_demand(spark, shop(clickstream=events, product_change=changes))
    ) == [
        (1, at(days=1), at(days=3), 1, 1, 0, 1),
        (1, at(days=5), None, 0, 0, 0, 0),
    ]


def test_substitutes_rank_by_price_difference_then_id(spark, shop):
    prices = {2: 1010, 3: 990, 4: 1010, 5: 1000}
    changes = [
        change(product, 1, at(), price_cents=price) for product, price in prices.items()
    ]
    changes += [change(1, 1, at(), in_stock=False), change(0, 1, at(), category="Toys")]
    result_df = jobs.substitute_products(spark, shop(product_change=changes))
    assert collect_rows(result_df) == [(1, 1, 5, 0), (1, 2, 2, 10), (1, 3, 3, 10)]


def test_cohorts_are_grouped_by_utc_date(spark, shop):
    midnight = at(days=1)
    events = make_duplicated_events(
        (midnight - TICK, 1, 1), (midnight, 1, 1), (at(), 2, 1), (midnight, 3, 1)
    )
    assert collect_rows(jobs.cohort_retention(spark, shop(clickstream=events))) == [
        (JANUARY_1, 0, 2, 2, 1.0),
        (JANUARY_1, 1, 1, 2, 0.5),
        (JANUARY_2, 0, 1, 1, 1.0),
    ]


def test_promo_cost_includes_campaign_start_and_excludes_end(spark, shop):
    data_dir = shop(
        clickstream=make_duplicated_events(
            *((at(hours=hour), 1, 1, "purchase") for hour in (1, 2, 3))
        ),
        product_change=[change(1, 1, at(), price_cents=999)],
        promo_rule=[rule(8, 1, at(), starts_at=at(hours=1), ends_at=at(hours=3))],
    )
    assert collect_rows(jobs.promo_cost_report(spark, data_dir)) == [
        (JANUARY_1, None, 1, 1, 999, 0, 999),
        (JANUARY_1, 8, 2, 1, 1998, 198, 1800),
    ]


def test_attribution_window_includes_impression_time_and_excludes_end(spark, shop):
    log = [
        make_impression(1, 1, 1, 1, at()),
        make_impression(1, 2, 3, 1, at()),
        make_impression(1, 2, 2, 1, at()),
    ]
    purchases = [(ts, 1, 1, "purchase") for ts in (at(), at(days=1))]
    clicks = [(at(), 1, 1, "click"), (at(hours=1), 2, 1, "click")]
    data_dir = shop(
        recommendation_log=[*log, make_impression(2, 1, 1, 1, at())],
        clickstream=make_duplicated_events(*purchases, *clicks),
    )
    attributions = collect_rows(
        jobs.purchase_attribution(spark, data_dir), "event_id", "batch_id", "rank"
    )
    assert attributions == [(0, 2, 2), (1, None, None)]
    rates = collect_rows(
        jobs.recommendation_click_rates(spark, data_dir), "rank", "click_rate"
    )
    assert rates == [(1, 0.5), (2, 1.0), (3, 1.0)]


def test_audit_validates_each_row_as_of_its_impression_time(spark, shop):
    t = at(days=1)
    changes = [change(1, 1, t + TICK), change(2, 1, t, in_stock=None, price_cents=None)]
    changes += [change(3, 1, t)]
    data_dir = shop(
        recommendation_log=[
            make_impression(1, 1, product, product, t) for product in (1, 2, 3)
        ],
        product_change=changes,
        clickstream=make_duplicated_events(
            (t - TICK, 1, 1, "purchase"), (t, 1, 3, "purchase")
        ),
    )
    assert collect_rows(
        jobs.recommendation_audit(spark, data_dir), "product_id", "fault"
    ) == [
        *[(1, "already_bought"), (1, "not_live")],
        *[(2, "out_of_stock"), (2, "stale_price")],
    ]


def test_transitions_order_by_time_then_id_with_inclusive_session_gap(spark, shop):
    events = make_duplicated_events(
        (at(), 1, 2), (at(), 1, 1), (at(hours=6), 1, 2), (at(hours=12) + TICK, 1, 3)
    )
    data_dir = shop(clickstream=events)
    assert collect_rows(jobs.next_product_transitions(spark, data_dir)) == [
        (1, 2, 1, 1.0),
        (2, 1, 1, 1.0),
    ]
    first_events = collect_rows(
        jobs.first_contact(spark, data_dir), "product_id", "event_id"
    )
    assert first_events == [(1, 1), (2, 0), (3, 3)]


def test_new_arrivals_rank_by_score_then_launch_then_id(spark, shop):
    changes = [
        change(1, 1, AS_OF - WEEK - TICK),
        change(2, 1, AS_OF - WEEK),
        change(3, 1, AS_OF - HOUR, category=None),
        *(change(product, 1, AS_OF - DAY, brand=None) for product in range(4, 12)),
        change(12, 1, AS_OF, in_stock=False),
        change(13, 1, AS_OF, category="tools", brand="Other"),
    ]
    events = make_duplicated_events(
        (at(), 1, 1, "purchase"), (at(), 1, 4), (AS_OF, 1, 5)
    )
    data_dir = shop(clickstream=events, product_change=changes)
    result_df = jobs.recommend_new_arrivals(spark, data_dir, size=9)
    assert collect_rows(result_df, "rank", "product_id", "score") == [
        (1, 2, 11),
        *((rank, rank + 3, 6) for rank in range(2, 9)),
        (9, 3, 5),
    ]


@pytest.mark.parametrize(("kind", "capacity"), [("small", 1), ("sample", 10)])
def test_offers_match_sequential_greedy_allocation(spark, folders, kind, capacity):
    sort_columns = "tier, -score, product_id, user_id, reason"
    candidates = fetch_reference_rows("candidate_pool", folders[kind], sort_columns)
    allocations = {}
    used_capacity = Counter()
    choice_ranks = Counter()
    for _, neg_score, product, user, reason in sorted(candidates):
        choice_ranks[user] += 1
        if user not in allocations and used_capacity[product] < capacity:
            allocations[user] = (product, reason, -neg_score, choice_ranks[user])
            used_capacity[product] += 1
    expected = [(user, *allocations.get(user, [None] * 4)) for user in choice_ranks]
    assert_same_rows(
        jobs.allocate_offers(spark, folders[kind], capacity=capacity), expected
    )


def test_promo_trial_compares_arms_while_rule_is_active(spark, shop):
    arms = [(at(), "promoted")] * 200 + [(at(), "control")] * 100
    arms += [(at(), None), (at(days=1), "promoted")]
    trial = [
        {"purchase_id": n, "ts": ts, "product_id": 1, "arm": arm}
        for n, (ts, arm) in enumerate(arms)
    ]
    data_dir = shop(
        promo_trial=trial * 2,
        product_change=[change(1, 1, at())],
        promo_rule=[rule(8, 1, at(), ends_at=at(days=1))],
    )
    interval = pytest.approx(1.574, abs=1e-3), pytest.approx(2.541, abs=1e-3)
    assert collect_rows(jobs.promo_trial_effects(spark, data_dir)) == [
        (8, 200, 100, 100, 2.0, *interval)
    ]


def test_stored_segment_centroids_match_member_category_preferences(
    spark, shop, tmp_path
):
    data_dir = shop(
        clickstream=make_duplicated_events(
            (at(), 1, 1), (at(), 2, 1), (at(), 2, 2), (at(), 3, 1)
        ),
        product_change=[change(1, 1, at()), change(2, 1, at(), category="tools")],
    )
    segments_df = jobs.user_segments(spark, data_dir, folder=str(tmp_path))
    assert collect_rows(segments_df, "user_id", "segment") == [(1, 0), (2, 1), (3, 0)]
    centroids_df = spark.read.parquet(f"{tmp_path}/centres").drop("batch", "attempt")
    assert collect_rows(centroids_df) == [
        (0, "toys", 1.0),
        (1, "tools", 0.5),
        (1, "toys", 0.5),
    ]


def test_lookback_windows_include_start_and_exclude_as_of(spark, shop):
    week_boundary = [(AS_OF - WEEK, 1, 1, "purchase"), (AS_OF - WEEK - TICK, 2, 9)]
    day_boundary = [
        (AS_OF - 2 * DAY, 3, 3),
        (AS_OF - 2 * DAY - TICK, 3, 2),
        (AS_OF, 4, 3),
    ]
    data_dir = shop(
        clickstream=make_duplicated_events(*week_boundary, *day_boundary),
        product_change=[change(product, 1, AS_OF) for product in (1, 2)],
    )
    assert collect_rows(jobs.trending_products(spark, data_dir)) == [
        (1, 1, 5),
        (2, 2, 1),
        (3, 3, 1),
    ]
    assert collect_rows(jobs.user_affinity(spark, data_dir)) == [(3, 3, 1)]
    popular = collect_rows(
        jobs.recommend_popular(spark, data_dir), "user_id", "rank", "product_id"
    )
    assert popular == [(1, 1, 2), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 2)]
    candidates_df = jobs.candidate_pool(spark, data_dir).filter("user_id = 3")
    assert collect_rows(candidates_df) == [
        (3, 1, 1, "trending", 5),
        (3, 2, 0, "cooccurrence", 1),
    ]


def test_best_rule_is_selected_by_priority_then_discount_then_id(spark, shop):
    rules = [
        rule(1, 1, at(), priority=0, discount_bps=9000),
        rule(2, 1, at(), discount_bps=500),
        rule(3, 1, AS_OF, starts_at=AS_OF, min_price_cents=1000),
        rule(4, 1, at(), category="toys", brand="Acme"),
        rule(5, 1, at(), priority=9, ends_at=AS_OF),
    ]
    changes = [
        change(n, 1, AS_OF, price_cents=price)
        for n, price in enumerate([1000, 999, None])
    ]
    events = make_duplicated_events((AS_OF, 1, 0), (AS_OF - TICK, 1, 0))
    data_dir = shop(clickstream=events, product_change=changes, promo_rule=rules)
    expected_prices = [(0, 1000, 3, 900), (1, 999, 4, 900), (2, None, None, None)]
    assert collect_rows(jobs.priced_catalog(spark, data_dir)) == expected_prices
    matches = collect_rows(jobs.match_promos(spark, data_dir), "event_id", "rule_id")
    assert matches == [(0, 1), (0, 2), (0, 3), (0, 4), (1, None)]
    versions = collect_rows(
        jobs.enrich_events_asof(spark, data_dir), "event_id", "version"
    )
    assert versions == [(0, 1), (1, None)]


def test_catalog_dump_diff_is_case_sensitive_and_null_safe(spark, shop):
    defaults = {
        "category": "toys",
        "brand": "Acme",
        "price_cents": 1000,
        "in_stock": True,
    }
    old = {1: {}, 2: {}, 3: {"brand": None}, 4: {}}
    new = {1: {}, 2: {"brand": "ACME"}, 3: {"brand": None}, 5: {}}
    data_dir = shop(
        catalog_dump=[
            {"product_id": product, "dump_date": day, **defaults, **overrides}
            for day, dump in ((JANUARY_1, old), (JANUARY_2, new))
            for product, overrides in dump.items()
        ],
        product_change=[
            *(change(p, 1, at(days=1)) for p in old),
            change(5, 7, at(days=1) + TICK),
        ],
    )
    changes_df = jobs.catalog_dump_changes(spark, data_dir).filter(
        "dump_date > '2024-01-01'"
    )
    assert collect_rows(changes_df, "product_id", "change_type") == [
        (2, "update"),
        (4, "delete"),
        (5, "insert"),
    ]
    corrections = collect_rows(
        jobs.catalog_reconcile(spark, data_dir), "product_id", "version", "op"
    )
    assert corrections == [
        (2, 2, "upsert"),
        (3, 2, "upsert"),
        (4, 2, "delete"),
        (5, 8, "upsert"),
    ]


def test_recategorized_product_uses_category_at_event_time(spark, shop):
    changed_at = AS_OF - WEEK
    data_dir = shop(
        clickstream=[
            event(1, changed_at - WEEK, event_type="purchase", value_cents=-5),
            event(2, changed_at, event_type="purchase"),
        ],
        product_change=[change(1, 1, at()), change(1, 2, changed_at, category="tools")],
    )
    trending = collect_rows(
        jobs.trending_by_category(spark, data_dir), "event_date", "category"
    )
    assert trending == [(date(2024, 1, 14), "toys"), (date(2024, 1, 21), "tools")]
    expected_profile = [(1, "tools", 1, 2.5, 2 / 3), (1, "toys", 1, 1.25, 1 / 3)]
    assert_same_rows(jobs.user_category_profile(spark, data_dir), expected_profile)
    rollup_df = jobs.revenue_rollup(spark, data_dir).filter(
        "grain IN ('category', 'total')"
    )
    assert collect_rows(
        rollup_df, "category", "purchases", "buyers", "revenue_cents"
    ) == [
        (None, 2, 1, -5),
        ("tools", 1, 1, 0),
        ("toys", 1, 1, -5),
    ]


def test_churn_compares_distinct_products_with_previous_batch(spark, shop):
    batches = {2: [1, 2, 2], 9: [2, 3, 4]}
    log = [
        make_impression(1, n, rank, p, at())
        for n in batches
        for rank, p in enumerate(batches[n], 1)
    ]
    assert collect_rows(
        jobs.recommendation_churn(spark, shop(recommendation_log=log))
    ) == [
        (1, 2, None, 0, 2, 0, None),
        (1, 9, 2, 1, 2, 1, 0.25),
    ]


def test_purchase_pairs_require_two_sessions_and_strictly_later_purchase(spark, shop):
    session = [(at(), 1, "view"), (at(), 2, "purchase"), (at() + TICK, 3, "purchase")]
    interactions = [
        (ts, user, product, event_type)
        for user in (1, 2)
        for ts, product, event_type in session
    ]
    other_purchases = [
        (at(), 3, 2, "purchase"),
        (at(), 3, 4, "purchase"),
        (at(), 4, 5, "purchase"),
    ]
    data_dir = shop(clickstream=make_duplicated_events(*interactions, *other_purchases))
    assert collect_rows(jobs.viewed_then_bought(spark, data_dir)) == [(1, 3, 1, 2)]
    expected = [(2, 3, 2, 2 / 3, 4 / 3), (3, 2, 2, 1.0, 4 / 3)]
    assert_same_rows(jobs.bought_together_rules(spark, data_dir), expected)
