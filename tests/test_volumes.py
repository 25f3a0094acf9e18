"""Shuffle volume, write volume and per-task row counts of expensive jobs on synthetic data."""

import re
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_distinct,
    lit,
    sin,
    spark_partition_id,
    timestamp_seconds,
)

from shelfrank import jobs
from shelfrank.models.embeddings import compute_diffusion_embeddings
from shelfrank.models.factors import recommend_unseen_products
from shelfrank.models.uplift import build_sales_cells
from shelfrank.operators import cooccurrence, graph, ordering, ranking
from shelfrank.operators.changelog import enrich_asof
from shelfrank.plans.products.pair_counts import PairCounts
from shelfrank.session import session_settings
from shelfrank.sources.partitioning import BY_EVENT_DATE
from shelfrank.sources.readers import read_clickstream
from shelfrank.sources.tables import PartitionedTable
from tests.load import measure_job
from tests.shops import change, event
from tests.support import assert_same_rows, at, fetch_reference_rows, collect_rows


@pytest.fixture
def measure(spark):
    """Wrap `measure_job`. Tests using this run serially so Spark retains their stage metrics."""
    return lambda job, **options: measure_job(spark, job, **options)


def make_ring_graph(spark, num_nodes, out_degree):
    """Build a directed ring graph in which each node links to the next `out_degree` nodes."""
    return spark.range(num_nodes * out_degree, numPartitions=2).selectExpr(
        f"id div {out_degree} AS source",
        f"(id div {out_degree} + id % {out_degree} + 1) % {num_nodes} AS target",
        "1L AS weight",
    )


def test_personalized_pagerank_writes_only_pushed_visits(spark, measure):
    metrics = measure(
        lambda: graph.personalized_pagerank(
            make_ring_graph(spark, 200, 8), 0.3, 0.03, 0.0099
        )
    )
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that forked to start Spark.
    exact = restart = 0.3 * np.eye(200)
    for _ in range(100):
        exact = (
            restart
            + 0.7 * sum(np.roll(exact, offset + 1, axis=1) for offset in range(8)) / 8
        )
    assert {(a, b) for a, b, _ in metrics.result} >= set(
        map(tuple, np.argwhere(exact >= 0.03))
    )
    assert all(0 <= exact[a, b] - score <= 0.0099 for a, b, score in metrics.result)
    assert metrics.written < 5 * 200 * 8


def make_overlapping_baskets(spark):
    """Build three baskets of 200 items each, with items 0 to 3 in every basket."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id % 3 AS basket",
        "if(id < 12, id div 3, id) AS item",
        "timestamp_seconds(id) AS ts",
    )


def test_infrequent_pairs_are_not_shuffled(spark, measure):
    baskets = make_overlapping_baskets(spark).drop("ts")
    singletons = baskets.selectExpr(
        "explode(array(10 + 2 * item, 11 + 2 * item))", "item"
    ).distinct()
    metrics = measure(
        lambda: cooccurrence.find_frequent_pairs(baskets.union(singletons), 3)
    )
    assert metrics.result == [(a, b, 3) for a, b in combinations(range(4), 2)]
    assert metrics.shuffled < 3 * 200 * 199 / 2 / 2


def test_trending_candidates_are_built_in_parallel_and_aggregated_after_shuffle(
    spark, capsys
):
    users = spark.range(400).toDF("user_id").distinct()
    trending = spark.range(20).selectExpr("id AS product_id", "id AS score")
    candidates = ranking.build_trending_candidates(trending, users)
    assert len(set(collect_rows(candidates.select(spark_partition_id())))) == 8
    scored = users.selectExpr("user_id", "user_id AS product_id", "99L AS score")
    merged = ranking.merge_candidates(scored, trending, users)
    merged.explain()
    assert re.search(r"partial_max.*\n.*Exchange", capsys.readouterr().out)
    assert collect_rows(merged.groupBy("tier").count()) == [
        (0, 400),
        (1, 400 * 20 - 20),
    ]


def test_larger_itemsets_add_no_shuffle_even_with_split_baskets(spark, measure):
    baskets = make_overlapping_baskets(spark).drop("ts")
    pair_metrics = measure(
        lambda: cooccurrence.find_frequent_itemsets(baskets, 3, 2, small=2)
    )
    itemset_metrics = measure(
        lambda: cooccurrence.find_frequent_itemsets(baskets, 3, 4, small=2)
    )
    assert itemset_metrics.result == sorted(
        (s, 3) for size in (2, 3, 4) for s in combinations(range(4), size)
    )
    assert itemset_metrics.shuffled == pair_metrics.shuffled


def test_pair_counts_initial_load_writes_sessions_not_individual_events(
    spark, shop, measure
):
    events = [event(n, at(minutes=20 * (n // 10)), n % 10, n % 3) for n in range(600)]
    counts = PairCounts(spark, f"{shop()}/counts")

    def run_initial_load():
        counts.merge(read_clickstream(spark, shop(clickstream=events)))
        return counts.pairs.read()

    metrics = measure(run_initial_load)
    assert metrics.result == [(0, 1, 10), (0, 2, 10), (1, 2, 10)]
    assert metrics.written <= 2 * (10 + 3)


def test_pagerank_does_not_reshuffle_edges_between_iterations(spark, measure):
    edges = make_ring_graph(spark, 200, 50).withColumn("weight", col("target") + 1)
    nodes = spark.range(200, numPartitions=2).toDF("node")
    coarse_metrics = measure(lambda: graph.pagerank(nodes, edges, 0.85, 10))
    fine_metrics = measure(lambda: graph.pagerank(nodes, edges, 0.85, 0.01))
    extra_iterations = (fine_metrics.written - coarse_metrics.written) / 200
    assert extra_iterations >= 1
    assert (
        fine_metrics.shuffled - coarse_metrics.shuffled
    ) / extra_iterations < 6 * 200 * (spark.sparkContext.defaultParallelism + 2)


def test_sales_cells_are_aggregated_after_repartitioning(spark, capsys):
    purchases = spark.createDataFrame(
        [(1, at(days=n)) for n in (0, 1, 1)], ["product_id", "ts"]
    )
    periods = spark.createDataFrame(
        [(1, at(), None, 7, "0")],
        "product_id long, valid_from timestamp, valid_to timestamp, rule_id long,"
        " price_band string",
    )
    cells = build_sales_cells(purchases, periods)
    cells.explain()
    assert re.search(
        r"partial_sum\(days_on_sale.*\n.*Exchange", capsys.readouterr().out
    )
    assert collect_rows(cells.select("purchases", F.round("days_on_sale", 6))) == [
        (1, 1.0),
        (2, 1.0),
    ]


def test_initial_embeddings_are_generated_on_edges_without_a_join(spark, measure):
    nodes = spark.range(100, numPartitions=2).toDF("node")
    metrics = measure(
        lambda: compute_diffusion_embeddings(
            nodes, make_ring_graph(spark, 100, 30), 4, 1
        )
    )
    assert [np.linalg.norm(vector) for _, vector in metrics.result] == pytest.approx(
        [1] * 100
    )
    assert metrics.shuffled < 100 * 30


def test_sequential_pairs_are_counted_without_shuffling_pairs(spark, measure):
    baskets = make_overlapping_baskets(spark)
    all_baskets = baskets.union(
        baskets.selectExpr("10 + item", "item", "ts").filter("item > 3")
    )
    metrics = measure(
        lambda: cooccurrence.find_sequential_pairs(all_baskets, all_baskets, 2)
    )
    assert metrics.result == [(a, b, 3) for a, b in combinations(range(4), 2)]
    assert metrics.shuffled < 3 * 200 * 199 / 2 / 2
    assert (
        collect_rows(
            cooccurrence.find_sequential_pairs(all_baskets, all_baskets, 2, small=2)
        )
        == metrics.result
    )


@pytest.fixture(scope="module")
def busy_dir(shop):
    """Create 400 products, 500 users with four events each, and a guest with 60 views of six products."""
    products = np.random.default_rng(3).integers(400, size=2000).tolist()
    visits = [
        (n // 4, p, "view" if n % 9 else "purchase") for n, p in enumerate(products)
    ]
    visits += [(-1, n % 6, "view") for n in range(60)]
    history = [
        event(n, at(days=26, seconds=n), *visit) for n, visit in enumerate(visits)
    ]
    return shop(
        clickstream=history
        + [event(-1 - n, at(days=28), n, products[4 * n]) for n in range(100)],
        product_change=[
            change(p, 1, at(), category=("toys", None)[p % 2], in_stock=p % 10 > 0)
            for p in range(400)
        ],
    )


@pytest.fixture
def rows_per_task(spark, busy_dir, measure, monkeypatch):
    """Run a job targeting 1000 rows per task, check its result and return actual rows per task."""
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1000)

    def run_job(job_name):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            metrics = measure(lambda: getattr(jobs, job_name)(spark, busy_dir))
        assert_same_rows(metrics.result, fetch_reference_rows(job_name, busy_dir))
        return metrics.per_task

    return run_job


def test_pair_and_candidate_partitions_scale_with_history_size(rows_per_task):
    assert rows_per_task("candidate_pool") <= 1000


def test_only_top_candidates_per_user_reach_final_shuffle(rows_per_task):
    assert rows_per_task("recommend_batch") <= 1000


def test_only_skewed_users_are_split_across_partitions(spark):
    candidates = spark.range(1000).selectExpr(
        "if(id < 100, id % 10, -1) user_id", "id product_id"
    )
    skewed_users = ordering.find_skewed_keys(
        candidates, "user_id", ordering.ROWS_PER_TASK // 100
    )
    repartitioned = ranking.repartition_by_user(candidates, 0, skewed_users).withColumn(
        "task", spark_partition_id()
    )
    tasks_per_user = repartitioned.groupBy("user_id").agg(count_distinct("task"))
    assert collect_rows(tasks_per_user) == [(-1, 8), *((user, 1) for user in range(10))]


def test_categories_are_joined_before_products_fan_out_to_users(rows_per_task):
    assert rows_per_task("recommend_varied") <= 1000


@pytest.mark.parametrize("name", ["recommend_popular", "recommender_backtest"])
def test_trending_candidate_partitions_scale_with_user_count(rows_per_task, name):
    assert rows_per_task(name) <= 1000


def test_top_k_per_user_shuffles_scores_once(spark, measure):
    affinity = spark.range(200).selectExpr(
        "id div 2 user_id", "id % 2 product_id", "1L affinity"
    )
    neighbours = spark.range(100).selectExpr(
        "id % 2 AS product_id", "id % 99 AS neighbour_id", "id AS shared_sessions"
    )
    scored = ranking.score_candidates(affinity, neighbours, crowded=[7])
    metrics = measure(
        lambda: ranking.top_k_per_user(scored.withColumn("tier", lit(0)), 2)
    )
    expected_top_k = [(0, 99, 0, 1), (98, 98, 0, 2)]
    assert metrics.result == [
        (user, *row) for user in range(100) for row in expected_top_k
    ]
    assert metrics.shuffled <= 200 + 100 + 100 * 100 + 2 * (99 + 8)


def test_sparse_asof_lookups_share_product_state_within_a_wide_time_bucket(
    spark, measure
):
    lookups = spark.range(600, numPartitions=2).selectExpr(
        "id", "1L AS product_id", "timestamp_seconds(3600 * id) AS ts"
    )
    changes = lookups.filter("id % 100 = 0").selectExpr(
        "*", "id AS version", "'upsert' AS op"
    )
    metrics = measure(
        lambda: enrich_asof(
            lookups, changes, "product_id", ["version"], "ts", timedelta(weeks=1)
        )
    )
    assert [row[-1] for row in metrics.result] == [n - n % 100 for n in range(600)]
    assert metrics.shuffled < 700


def test_user_vectors_are_shuffled_once_per_visited_block(spark, measure):
    def make_vectors(key, count):
        features = array(cos("id"), sin("id")).cast("array<float>").alias("features")
        return spark.range(count, numPartitions=2).select(
            col("id").alias(key), features
        )

    users = make_vectors("user_id", 3000)
    products = make_vectors("product_id", 36)
    interactions = users.selectExpr("user_id", "user_id % 36 AS product_id")
    metrics = measure(
        lambda: recommend_unseen_products(users, products, interactions, 1),
        broadcast="10k",
    )
    assert [row[2] for row in metrics.result] == [
        max(
            (np.cos(user - product), product)
            for product in set(range(36)) - {user % 36}
        )[1]
        for user in range(3000)
    ]
    assert metrics.shuffled < 3 * 6 * 3000


@pytest.mark.parametrize(("copies", "shuffles"), [(100, 1), (2_000_000, 2)])
def test_append_new_shuffles_once_unless_a_key_is_heavily_duplicated(
    spark, tmp_path, measure, copies, shuffles
):
    schema = "event_id bigint, ts timestamp"
    table = PartitionedTable(spark, str(tmp_path), schema, BY_EVENT_DATE, ["event_id"])
    ids = spark.range(-copies, 3000, numPartitions=2).selectExpr(
        "greatest(id, 0) AS event_id"
    )
    events = ids.withColumn("ts", timestamp_seconds(col("event_id") * 100))
    metrics = measure(lambda: table.append_new(events, 0).select("event_id"))
    assert metrics.result == [(n,) for n in range(3000)]
    assert table.partitions() == {0, 1, 2, 3}
    assert metrics.shuffled < shuffles * 3000 + 200
