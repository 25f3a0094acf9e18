"""Exact top-k inner product search using vector-approximation files (VA-files).

Follows Weber, Schek and Blott (VLDB 1998). Vectors are stored in pages, both at full precision and
quantized to a grid cell with one byte per dimension. Each cell bounds the score of its vector.

1. Filter: each query block scans the cells of all pages without reading the exact column. A query's
   k-th highest lower bound is its threshold, and pages that cannot reach it are pruned.
2. Rerank: on the remaining pages, exact vectors are scored in descending order of upper bound,
   until the next bound is below the k-th best score found.

This is equivalent to visiting by ascending lower bound, with the negated score as the distance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.frames import chunk_by_size
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.session import materialize

PAGE_ROWS = 2048
QUERY_BLOCK_SIZE = 1024

_PAGE_VALUES = 1 << 17
_PAGES_PER_SHARD = 64
_GRID_COLUMNS = ["page", "ids", "origin", "step", "cells"]
_PAGE_SCHEMA = "ids binary, origin binary, step binary, cells binary, exact binary"


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to `floor(scale * x)`, or null if it does not fit a 64-bit integer."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, convert)


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = df.select(df[vec_id].cast("long"), df[vector].cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_df.toDF("id", "vector").filter(
        col("id").isNotNull() & (squared_norm < 2.0**62)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


class _Page:
    """A stored page deserialized into NumPy arrays."""

    def __init__(self, row: dict) -> None:
        self.ids, self.origin, self.step, exact = (
            np.frombuffer(row.get(name, b""), "<i8")
            for name in ("ids", "origin", "step", "exact")
        )
        self.width = len(self.origin)
        self.cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, self.width)
        self.exact = exact.reshape(-1, self.width)

    def fitted(self, queries: np.ndarray) -> np.ndarray:
        """Truncate or pad the queries to this page's width; missing components count as zero."""
        padding = max(0, self.width - queries.shape[1])
        return np.pad(queries[:, : self.width], ((0, 0), (0, padding)))

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate scores at the cell centers, and their error bound."""
        queries = self.fitted(queries).astype(float)
        half_width = (self.step - 1) / 2
        centers = self.origin + half_width + self.cells * self.step
        rounding_error = (
            (np.abs(centers).max(axis=0) + half_width) * self.width * 2.0**-50
        )
        scores = queries @ centers.T
        scores[query_ids[:, None] == self.ids] = -np.inf
        return scores, np.abs(queries) @ (half_width + rounding_error)


def build_approximation_file(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    bits: int = 8,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Store integer vectors as pages, each with its own grid of `2 ** bits` cells per dimension.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of `2 ** 31` or
    more, whose scores could overflow 64 bits. Other columns are ignored. Requires no shuffle.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell has 1 to 8 bits per dimension")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for rows in chunk_by_size(
                np.maximum(lengths, _PAGE_VALUES // page_rows), _PAGE_VALUES
            ):
                exact = _to_matrix(batch["vector"][rows])
                origin = exact.min(axis=0)
                step = ((exact.max(axis=0) - origin) >> bits) + 1
                cells = ((exact - origin) // step).astype(np.uint8)
                ids = batch["id"][rows].to_numpy()
                page = {
                    "ids": ids,
                    "origin": origin,
                    "step": step,
                    "cells": cells,
                    "exact": exact,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in page.items()}
                )

    pages = _filter_valid_vectors(vectors, vec_id, vector).mapInArrow(
        build_pages, _PAGE_SCHEMA
    )
    return materialize(
        pages.withColumn("page", monotonically_increasing_id()), "vectors"
    )


def _scan(pages: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the upper bound (`best`) and top lower bounds (`assured`) per query and candidate page."""
    schema = {"id": pa.int64(), "page": pa.int64(), "best": pa.float64()}
    schema = pa.schema(schema | {"assured": pa.list_(pa.float64())})
    if not len(pages) or not len(queries):
        return schema.empty_table()
    query_ids = queries["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"])
    upper_bounds = np.empty((len(query_ids), len(pages)))
    lower_bounds = np.full((len(query_ids), len(pages), k), -np.inf)
    for i, row in enumerate(pages.to_pylist()):
        scores, max_error = _Page(row).bounds(query_ids, query_matrix)
        count = min(k, scores.shape[1])
        scores.partition(-count, axis=1)
        upper_bounds[:, i] = scores[:, -count:].max(axis=1) + max_error
        lower_bounds[:, i, :count] = scores[:, -count:] - max_error[:, None]
    thresholds = np.sort(lower_bounds.reshape(len(query_ids), -1), axis=1)[:, -k]
    query, page = np.nonzero(upper_bounds >= thresholds[:, None])
    columns = [
        query_ids[query],
        pages["page"].take(page),
        upper_bounds[query, page],
        list(lower_bounds[query, page]),
    ]
    return pa.table(columns, schema)


def _rerank_exact(pages: pa.Table, page_queries: pa.Table, k: int) -> pa.Table:
    """Return the exact top `k` matches within one page for each query routed to it."""
    results = []
    query_ids = page_queries["id"].to_numpy()
    thresholds = page_queries["floor"].to_numpy()
    for page in map(_Page, pages.to_pylist()):
        queries = page.fitted(_to_matrix(page_queries["vector"]))
        bounds, max_error = page.bounds(query_ids, queries)
        bounds += max_error[:, None]
        for query_id, query, upper_bounds, threshold in zip(
            query_ids, queries, bounds, thresholds, strict=True
        ):
            candidates = np.flatnonzero(
                (upper_bounds >= threshold) & (page.ids != query_id)
            )
            candidates = candidates[np.argsort(-upper_bounds[candidates])]
            rows = candidates[:0]
            scores = query[:0]
            batch_size = k
            while len(candidates) and (
                len(rows) < k or upper_bounds[candidates[0]] >= scores[-1]
            ):
                rows = np.append(rows, candidates[:batch_size])
                scores = np.append(scores, page.exact[candidates[:batch_size]] @ query)
                order = np.lexsort((page.ids[rows], -scores))[:k]
                rows, scores = rows[order], scores[order]
                candidates = candidates[batch_size:]
                batch_size = 2 * batch_size
            results.append(
                np.stack([np.full(len(rows), query_id), page.ids[rows], scores])
            )
    columns = np.concatenate([np.empty((3, 0), np.int64), *results], axis=1)
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _explode_buckets(num_buckets: Column | int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets) - 1))


def _hash_bucket(num_buckets: Column | int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def top_inner_products(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "vector",
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top `k` matches in a VA-file as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id, and returns all other vectors if there are fewer than `k`.
    Ties are broken by ascending id. Shorter vectors are zero-padded. Stored rows are not
    deduplicated; queries are deduplicated by id, keeping the lexicographically smallest vector.
    Queries that fail the validation applied to stored vectors are dropped. Neither side is
    broadcast: each task processes about `query_block` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = (
        _filter_valid_vectors(queries, vec_id, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_queries = materialize(valid_queries, "queries")
    num_blocks = max(1, math.ceil(valid_queries.count() / query_block))
    num_pages = pages.count()
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(num_pages / _PAGES_PER_SHARD),
        min(num_pages, parallelism // num_blocks),
    )

    tile_keys = ["shard", "block"]
    tiled_pages = pages.select(
        *_GRID_COLUMNS, _hash_bucket(num_shards, "page"), _explode_buckets(num_blocks)
    ).toDF(*_GRID_COLUMNS, *tile_keys)
    tiled_queries = valid_queries.select(
        "*", _explode_buckets(num_shards), _hash_bucket(num_blocks, "id")
    ).toDF("id", "vector", *tile_keys)
    bounds = (
        tiled_pages.groupBy(*tile_keys)
        .cogroup(tiled_queries.groupBy(*tile_keys))
        .applyInArrow(
            lambda page_batch, query_batch: _scan(page_batch, query_batch, k),
            "id long, page long, best double, assured array<double>",
        )
    )
    bounds = materialize(bounds, "bounds")

    lower_bounds = bounds.select("id", explode("assured").alias("floor"))
    thresholds = top_n_per_group(lower_bounds, ["id"], [desc("floor")], k).filter(
        col("rank") == k
    )
    candidates = lookup_join(bounds, thresholds, ["id"]).filter(
        col("best") >= col("floor")
    )
    candidates = materialize(candidates.select("id", "page", "floor"), "visits")

    block_counts = candidates.groupBy("page").agg(
        ceil(F.count("*") / query_block).alias("blocks")
    )
    candidate_pages = lookup_join(pages, block_counts, ["page"]).withColumn(
        "block", _explode_buckets(col("blocks"))
    )
    page_queries = lookup_join(
        lookup_join(candidates, block_counts, ["page"]), valid_queries, ["id"]
    ).select(
        "page",
        _hash_bucket(col("blocks"), "id").alias("block"),
        "id",
        "floor",
        "vector",
    )
    scores = (
        candidate_pages.groupBy("page", "block")
        .cogroup(page_queries.groupBy("page", "block"))
        .applyInArrow(
            lambda page, query_batch: _rerank_exact(page, query_batch, k),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_n_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
