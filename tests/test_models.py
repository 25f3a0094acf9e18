"""Tests for the ML jobs on held-out data and on small datasets with known results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, randn

from shelfrank import jobs
from shelfrank.models.factors import (
    cluster_products,
    plan_block_probes,
    recommend_unseen_products,
)
from shelfrank.models.propensity import PROPENSITY_AS_OF
from shelfrank.models.segments import k_means
from shelfrank.session import session_settings
from shelfrank.settings import AS_OF
from shelfrank.streaming.online_ranker import OnlineRanker
from tests.feeding import feed_batch
from tests.shops import change, event, rule, make_impression
from tests.support import (
    assert_same_rows,
    at,
    get_sample_data_dir,
    fetch_reference_rows,
    collect_rows,
)


def area_under_curve(labels, scores):
    labels = np.asarray(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def split_user_interactions(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, ts in fetch_reference_rows(
        "interactions", data_dir, "user_id, product_id, ts"
    ):
        (train if ts < AS_OF else holdout)[user].add(product)
    return train, holdout


def get_validated_factor_lists(spark, data_dir, train):
    catalog = set().union(*train.values())
    recs = defaultdict(list)
    for user, rank, product, score in collect_rows(
        jobs.factor_recommendations(spark, data_dir)
    ):
        assert rank == len(recs[user]) + 1
        assert np.isfinite(score)
        recs[user].append((-score, product))
    for user, seen in train.items():
        products = {product for _, product in recs[user]}
        assert recs[user] == sorted(recs[user])
        assert len(recs[user]) == len(products) == min(10, len(catalog) - len(seen))
        assert products <= catalog and products.isdisjoint(seen)
    return {user: {product for _, product in entries} for user, entries in recs.items()}


def test_factor_recommendations_approach_popularity_hit_rate_with_higher_coverage(
    spark,
):
    data_dir = get_sample_data_dir("sf0.01")
    train, holdout = split_user_interactions(data_dir)
    model_recs = get_validated_factor_lists(spark, data_dir, train)
    user_counts = Counter(product for seen in train.values() for product in seen)
    most_popular = [product for product, _ in user_counts.most_common()]
    baseline_recs = {
        u: set(islice((p for p in most_popular if p not in train[u]), 10))
        for u in train
    }

    def count_hits(recs):
        return sum(bool(products & holdout[user]) for user, products in recs.items())

    assert count_hits(model_recs) >= 0.8 * count_hits(baseline_recs)
    assert len(set().union(*model_recs.values())) >= 2 * len(
        set().union(*baseline_recs.values())
    )


def test_factor_recommendations_are_short_only_with_too_few_unseen_products(
    spark, shop
):
    user_products = (
        [(1, p) for p in range(12)] + [(2, p) for p in range(9)] + [(2**62, 0)]
    )
    data_dir = shop(
        clickstream=[event(n, at(), *pair) for n, pair in enumerate(user_products)]
    )
    recs = get_validated_factor_lists(
        spark, data_dir, split_user_interactions(data_dir)[0]
    )
    assert {user: len(products) for user, products in recs.items()} == {
        1: 0,
        2: 3,
        2**62: 10,
    }


def test_probing_every_cluster_returns_exact_top_k(spark):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(30, 4)).astype("float32")
    products = (rng.normal(size=(90, 4)) * rng.exponential(size=(90, 1))).astype(
        "float32"
    )
    users[0] = 0
    seen = rng.random((30, 90)) < np.linspace(0, 1, 30)[:, None]
    scores = users.astype(float) @ products.astype(float).T
    expected = [
        (user, rank, int(product), scores[user, product])
        for user in range(30)
        for rank, product in enumerate(
            [p for p in np.argsort(-scores[user], kind="stable") if not seen[user, p]][
                :5
            ],
            1,
        )
    ]

    def make_df(key, vectors):
        return spark.createDataFrame(
            enumerate(vectors.tolist()), f"{key} long, features array<float>"
        )

    seen_df = spark.createDataFrame(
        np.argwhere(seen).tolist(), "user_id long, product_id long"
    )
    result = recommend_unseen_products(
        make_df("user_id", users), make_df("product_id", products), seen_df, 5, 99, 8
    )
    assert_same_rows(result, expected)


def test_candidates_per_user_grow_sublinearly_with_catalog_size(spark):
    def make_random_vectors(key, count):
        features = array(*(randn(count + n) for n in range(4))).cast("array<float>")
        return spark.range(count).select(
            col("id").alias(key), features.alias("features")
        )

    def count_candidates_per_user(catalog_size):
        products = cluster_products(
            make_random_vectors("product_id", catalog_size), 1000
        )
        users = make_random_vectors("user_id", 50)
        return (
            plan_block_probes(users, products, users, 10, 6)
            .join(products, "block")
            .count()
            / 50
        )

    assert count_candidates_per_user(10_000) < 7 * count_candidates_per_user(400) < 1200


def test_factor_recommendations_are_independent_of_shuffle_partitions(spark):
    rankings = []
    for num_partitions in ("4", "5"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            result = jobs.factor_recommendations(spark, get_sample_data_dir("sf0.001"))
            rankings.append(collect_rows(result, "user_id", "rank", "product_id"))
    assert rankings[0] == rankings[1]


def test_consecutively_browsed_products_have_similar_embeddings(spark):
    data_dir = get_sample_data_dir("sf0.01")
    interactions = sorted(
        fetch_reference_rows(
            "interactions", data_dir, "user_id, ts, event_id, product_id"
        )
    )
    counts = Counter(product for _, ts, _, product in interactions if ts < AS_OF)
    result = collect_rows(jobs.product_embeddings(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        item for item in counts.items() if item[1] >= 5
    )

    vectors = {product: np.array(vector) for product, _, vector in result}
    matrix = np.stack(list(vectors.values()))
    assert matrix.shape[1] == 32
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    consecutive_similarities = [
        vectors[a] @ vectors[b]
        for (user, ts, _, a), (next_user, next_ts, _, b) in pairwise(interactions)
        if user == next_user and AS_OF <= ts and next_ts - ts <= timedelta(hours=6)
        if a != b and a in vectors and b in vectors
    ]
    mean_similarity = (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].mean()
    assert np.mean(consecutive_similarities) >= mean_similarity + 0.2


def test_embeddings_separate_disjoint_groups_and_include_isolated_products(spark, shop):
    sequences = [
        event(n, at(minutes=n), n % 2, 10 * (n % 2) + n % 3) for n in range(60)
    ]
    isolated = [event(100 + n, at(days=n), 2**62, -1) for n in range(5)]
    too_rare = [event(200, at(), 5, 99)] * 9 + [event(201, at(), 5, None)]
    result = collect_rows(
        jobs.product_embeddings(
            spark, shop(clickstream=sequences + isolated + too_rare)
        )
    )
    vectors = {product: np.array(vector) for product, _, vector in result}
    assert list(vectors) == [-1, 0, 1, 2, 10, 11, 12]
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    assert min(vectors[0] @ vectors[1], vectors[10] @ vectors[12]) > 0.9
    assert vectors[0] @ vectors[10] < 0


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_click_ranker_meets_min_auc_and_is_calibrated(spark, sample, least_area):
    scored = jobs.click_ranker(spark, get_sample_data_dir(sample)).toPandas()
    assert area_under_curve(scored.clicked, scored.click_probability) >= least_area
    assert scored.click_probability.mean() == pytest.approx(
        scored.clicked.mean(), rel=0.3
    )


def test_click_ranker_scores_every_holdout_impression(spark, awkward_dir):
    events = fetch_reference_rows(
        "shop_events", awkward_dir, "event_type, user_id, product_id, ts"
    )
    impressions = fetch_reference_rows(
        "showings", awkward_dir, "user_id, batch_id, rank, product_id, as_of"
    )
    hour = timedelta(hours=1)

    def was_clicked(user, product, as_of):
        return any(
            e[:3] == ("click", user, product) and as_of <= e[3] < as_of + hour
            for e in events
        )

    expected = [
        (*row[:4], was_clicked(row[0], *row[3:]))
        for row in impressions
        if row[4] >= AS_OF
    ]
    result = collect_rows(jobs.click_ranker(spark, awkward_dir))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 < row[5] < 1 for row in result)


def test_online_ranker_improves_on_its_prior(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scored = jobs.online_ranker_stream(spark, data_dir).toPandas()
    assert len(scored) == len(fetch_reference_rows("showings", data_dir))
    is_initial_model = scored.model_version == scored.model_version.min()
    assert scored[is_initial_model].click_probability.nunique() == 1
    trained = scored[~is_initial_model]
    assert area_under_curve(trained.clicked, trained.click_probability) >= 0.7
    assert trained.click_probability.mean() == pytest.approx(
        trained.clicked.mean(), rel=0.3
    )


def test_online_ranker_is_idempotent_and_order_independent(spark):
    def make_batch(day):
        impressions = [
            make_impression(u, day, 1 + u % 2, 1, at(days=day, minutes=u))
            for u in range(20)
        ]
        clicks = [
            event(100 * day + u, impressions[u]["as_of"], u, 1, "click")
            for u in (0, 2, 4, 5)
        ]
        return impressions, clicks

    in_order = OnlineRanker(spark)
    out_of_order = OnlineRanker(spark)
    for day in range(3):
        feed_batch(in_order, *make_batch(day))
        with_duplicates = [
            new + old
            for new, old in zip(make_batch(2 - day), make_batch(2), strict=True)
        ]
        feed_batch(out_of_order, *with_duplicates, crash=day == 1)
    assert_same_rows(out_of_order.result(), collect_rows(in_order.result()))
    assert len(set(collect_rows(out_of_order.result(), "click_probability"))) == 5


def test_online_ranker_is_independent_of_load_count_and_shuffle_partitions(
    spark, awkward_dir
):
    expected = collect_rows(jobs.online_ranker_stream(spark, awkward_dir))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            jobs.online_ranker_stream(spark, awkward_dir, loads=4), expected
        )


def test_propensity_meets_min_auc_and_is_calibrated(spark):
    data_dir = get_sample_data_dir("sf0.01")
    interactions = fetch_reference_rows(
        "interactions", data_dir, "user_id, event_type, ts"
    )
    known_users = {user for user, _, ts in interactions if ts < PROPENSITY_AS_OF}
    buyers = {
        user
        for user, event_type, ts in interactions
        if event_type == "purchase" and ts >= PROPENSITY_AS_OF
    }
    users, purchased, probability = zip(
        *collect_rows(jobs.purchase_propensity(spark, data_dir)), strict=True
    )
    assert list(users) == sorted(known_users)
    assert list(purchased) == [user in buyers for user in users]
    assert area_under_curve(purchased, probability) >= 0.65
    assert np.mean(probability) == pytest.approx(np.mean(purchased), rel=0.3)


def test_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    counts = Counter(
        fetch_reference_rows("interactions", data_dir, "product_id, ts::DATE")
    )
    known_products = sorted({product for product, day in counts if day < AS_OF.date()})
    days = [AS_OF.date() + timedelta(days=step) for step in range(3)]
    result = collect_rows(jobs.demand_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [
        (p, day, counts[p, day]) for p in known_products for day in days
    ]
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    naive_error = sum(
        abs(actual - counts[p, day - timedelta(days=7)]) for p, day, actual, _ in result
    )
    assert min(forecast for *_, forecast in result) >= 0
    assert error <= 0.95 * naive_error


def test_forecast_with_long_half_life_uses_history_older_than_a_year(spark, shop):
    old_events = [event(n, AS_OF - timedelta(weeks=100)) for n in range(200)]
    forecast = jobs.demand_forecast(
        spark, shop(clickstream=old_events), days=1, half_life=timedelta(days=10**7)
    )
    assert collect_rows(forecast, "forecast") == [(pytest.approx(2, rel=1e-3),)]


def estimate_elasticity_mle(observations):
    """Find the elasticity MLE by bisection, given `(price, views, purchases)` rows per product."""

    def log_likelihood_gradient(beta):
        total = 0
        for prices, views, purchases in (
            np.array(rows, float).T for rows in observations.values()
        ):
            x = np.log(prices)
            weights = views * np.exp(beta * x - (beta * x).max())
            total += purchases @ x - purchases.sum() * (weights @ x) / weights.sum()
        return total

    low, high = -1e4, 1e4
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if log_likelihood_gradient(middle) > 0 else (low, middle)
        )
    return low


def test_elasticity_matches_mle_or_is_null_when_undefined(spark, shop):
    categories = {
        None: {1: [(100, 20, 8), (200, 20, 2)]},
        "mixed": {
            2: [(90, 9, 1), (100, 30, 6), (170, 4, 0)],
            3: [(5, 3, 0), (9, 50, 40)],
        },
        "steep": {4: [(1000, 200, 1), (1001, 1, 30)]},
        "all cheapest": {5: [(100, 5, 2), (200, 5, 0)], 6: [(100, 5, 3)]},
        "unsold": {7: [(100, 5, 0), (200, 5, 0)]},
    }
    changes, interactions = [], []
    for category, products in categories.items():
        for product, observations in products.items():
            # Prices with no views and zero prices must be ignored.
            for day, (price, views, purchases) in enumerate(
                [*observations, (777, 0, 4), (0, 3, 3)]
            ):
                attributes = {"category": category, "price_cents": price}
                changes.append(change(product, day, at(days=day), **attributes))
                event_types = ["view"] * views + ["purchase"] * purchases
                interactions += [
                    (at(days=day), 1, product, event_type) for event_type in event_types
                ]
    events = [event(n, *interaction) for n, interaction in enumerate(interactions)]
    result = jobs.price_elasticity(
        spark, shop(clickstream=events * 2, product_change=changes)
    )
    assert collect_rows(result) == [
        (None, 1, 40, 10, pytest.approx(-2)),
        ("all cheapest", 2, 15, 5, None),
        (
            "mixed",
            2,
            96,
            47,
            pytest.approx(estimate_elasticity_mle(categories["mixed"])),
        ),
        ("steep", 1, 201, 31, pytest.approx(np.log(6000) / np.log(1.001))),
        ("unsold", 1, 10, 0, None),
    ]


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (jobs.demand_forecast, AS_OF, "actual"),
        (jobs.purchase_propensity, PROPENSITY_AS_OF, "purchased"),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward_tables, awkward_dir, shop, job, cutoff, outcome
):
    history = [row for row in awkward_tables["clickstream"] if row["ts"] < cutoff]
    expected_df = job(spark, shop(clickstream=history)).drop(outcome)
    assert_same_rows(job(spark, awkward_dir).drop(outcome), collect_rows(expected_df))


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_segments_are_compact_and_converged(spark, folders, kind):
    data_dir = folders[kind]
    shares = pd.DataFrame(
        fetch_reference_rows(
            "user_category_profile", data_dir, "user_id, category, share"
        )
    )
    vectors = shares.pivot(index=0, columns=1, values=2).fillna(0).sort_index()
    users, segments, distances = map(
        np.array, zip(*collect_rows(jobs.user_segments(spark, data_dir)), strict=True)
    )
    assert list(users) == list(vectors.index)
    assert list(dict.fromkeys(segments)) == list(range(8))

    centroids = vectors.groupby(segments).mean().to_numpy()
    centroid_distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments], abs=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    assert (distances**2).sum() <= 0.75 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("tastes", "segments"), [(1, 1), (3, 3), (6, 4)])
def test_segment_count_is_min_of_k_and_distinct_profiles(spark, tastes, segments):
    shares = [
        (user, category, share)
        for user in range(12)
        for category, share in (
            ("a", 1 - user % tastes / 20),
            ("b", user % tastes / 20),
        )
    ]
    df = spark.createDataFrame(shares, "user_id long, category string, share double")
    assignments, _ = k_means(df.checkpoint(), 4)
    assert {segment for _, segment, _ in collect_rows(assignments)} == set(
        range(segments)
    )


def test_uplift_recovers_known_effect_despite_day_and_product_confounders(spark, shop):
    rng = random.Random(1)
    categories = ["doubled", "unaffected", "never promoted"]
    changes = [
        change(product, 1, at(), category=categories[product % 3])
        for product in range(30)
    ]
    campaign = {"starts_at": at(days=6), "ends_at": at(days=9)}
    rules = [rule(n, 1, at(), category=categories[n], **campaign) for n in (0, 1)]
    purchases = []
    for product in range(30):
        for day in range(12):
            day_effect = 3 if 6 <= day < 9 else 1
            product_effect = 2 if product % 3 == 0 else 1
            lift = 2 if day_effect > 1 and product % 3 == 0 else 1
            times = [
                at(days=day + rng.random())
                for _ in range(5 * day_effect * product_effect * lift)
            ]
            purchases += [(ts, 1, product, "purchase") for ts in times]
    events = [event(n, *purchase) for n, purchase in enumerate(purchases)]
    data_dir = shop(clickstream=events, product_change=changes, promo_rule=rules)

    doubled, unaffected = (
        jobs.promo_uplift(spark, data_dir).orderBy("rule_id").collect()
    )
    assert (doubled.products, doubled.product_days, doubled.purchases) == (10, 30, 1800)
    assert doubled.extra_purchases == pytest.approx(900, rel=0.05)
    assert doubled.lift_low < 2 < doubled.lift_high
    assert unaffected.lift_low < 1 < unaffected.lift_high


def test_uplift_attributes_purchases_to_the_applied_rule(spark, awkward_dir):
    priced = fetch_reference_rows(
        "priced_interactions", awkward_dir, "event_type, rule_id, price_cents"
    )
    promoted = [
        (r, price)
        for event_type, r, price in priced
        if event_type == "purchase" and r is not None
    ]
    assert any(price == 0 for _, price in promoted)
    purchases_by_rule = Counter(r for r, _ in promoted)
    result = collect_rows(jobs.promo_uplift(spark, awkward_dir), "rule_id", "purchases")
    assert {rule_id: count for rule_id, count in result if count} == purchases_by_rule
