"""Test vector-approximation (VA-file) search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.vector_search import (
    build_approximation_file,
    to_fixed_point,
    top_inner_products,
)
from tests.support import collect_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


@pytest.mark.parametrize(
    ("bits", "reach"), [(1, 3), (3, 1000), (8, 1000), (8, 1 << 29)]
)
def test_results_are_exact_at_any_quantization_level(spark, bits, reach):
    rng = random.Random(bits)
    repeated_vector = [reach] * 8
    vectors = [
        (
            n,
            (
                repeated_vector
                if n % 3 == 0
                else [rng.randint(-reach, reach) for _ in range(8)]
            ),
        )
        for n in rng.sample(range(1500), 1500)
    ]
    vectors_df = spark.createDataFrame(vectors, SCHEMA)
    pages = build_approximation_file(vectors_df, bits=bits, page_rows=50)
    result_df = top_inner_products(
        pages, vectors_df.filter("vec_id % 50 = 0"), query_block=7
    )
    assert collect_rows(result_df) == brute_force_knn(
        vectors, [v for v in vectors if v[0] % 50 == 0], 10
    )


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [0, 0, 9]),
        (4, [-1, 5]),
        (4, [-1, 5]),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None]), (7, [1 << 31])]
    vectors_df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).withColumn(
        "id", lit("mine")
    )
    pages = build_approximation_file(vectors_df)
    assert collect_rows(top_inner_products(pages, vectors_df)) == brute_force_knn(
        valid_rows, valid_rows[:-1], 10
    )
    assert top_inner_products(pages, vectors_df.limit(0)).isEmpty()


@pytest.mark.parametrize("count", [0, 1])
def test_returns_empty_result_without_candidates(spark, count):
    vectors_df = spark.createDataFrame([(0, [1])], SCHEMA)
    assert top_inner_products(
        build_approximation_file(vectors_df.limit(count)), vectors_df
    ).isEmpty()


def test_fixed_point_rounds_down_and_nulls_unrepresentable_values(spark):
    values = [0.5, -0.0001, math.nan, math.inf, -math.inf, 1e30, None]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert collect_rows(embeddings_df.select(to_fixed_point("embedding", 1024))) == [
        ((512, -1, *[None] * 5),)
    ]
