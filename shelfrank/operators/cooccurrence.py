"""Exact item co-occurrence counts for baskets of any size.

Baskets contain far more pairs than items, and most pairs are rare, so pairs are never shuffled.
Items are partitioned into blocks, each basket is sent as an array to the blocks of its items, and
each block computes the full support of the itemsets that start with one of its items (Li et al.,
"PFP: parallel FP-growth", RecSys 2008).

A basket containing the whole catalog is too large to expand into pairs, but must still be counted.
If two items share `s` baskets, at least one is not among the first item's `s - 1` largest. Each
item therefore excludes its `s - 1` largest baskets from pair generation (the prefix filter of
Chaudhuri, Ganti and Kaushik, ICDE 2006). Candidates are generated from the remaining baskets, and
the few deferred baskets are then probed for each candidate.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from shelfrank.functions import runs
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import spread
from shelfrank.session import materialize, get_shuffle_partitions

# Groups of up to this many rows are paired directly; larger ones are deferred or split.
MAX_SMALL_GROUP_SIZE = 256

# Baskets are shuffled in chunks of about this many times the small group size.
_GROUPS_PER_CHUNK = 16
_LEAST_BLOCKS, _MEMBERS_PER_BLOCK = 64, 500_000
# Approximate number of blocks each basket-item row is sent to. Only affects the task count.
_TYPICAL_REPLICATION = 4


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    strip: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Run a many-to-many join, salting skewed keys to distribute them across tasks.

    A key's left rows are salted into buckets of about `strip` rows, and its right rows are
    replicated to each bucket. The explicit partition count prevents Spark from coalescing the
    partitions based on their small input size.
    """
    salt_counts = left.groupBy(*keys).agg(ceil(count("*") / strip).alias("_strips"))
    salt_counts = salt_counts.filter(col("_strips") > 1)
    num_salts = coalesce("_strips", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, salt_counts, keys, "left")
            .withColumn("_strip", salt)
            .drop("_strips")
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_strip"
        )

    salted_left = add_salt(left, pmod(xxhash64(*left.columns), num_salts))
    salted_right = add_salt(
        right, explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_left.join(salted_right.hint("merge"), [*keys, "_strip"]).drop(
        "_strip"
    )


class _Members(NamedTuple):
    """Parallel arrays of occurrences: item or itemset ID, basket ID and position (`place`)."""

    item: np.ndarray
    basket: np.ndarray
    place: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Members":
        return _Members(*(column[indexer] for column in self))

    def frequent(self, min_support: int) -> tuple[np.ndarray, "_Members"]:
        """Return all distinct IDs and the frequent items' occurrences, encoded as ID indices."""
        ids, codes, counts = np.unique(
            self.item, return_inverse=True, return_counts=True
        )
        return ids, self._replace(item=codes).take(counts[codes] >= min_support)


class _SuccessorIndex:
    """Index of candidate successor items in one block's baskets, encoded as indices into `ids`."""

    def __init__(self, members: _Members, min_support: int, small: int) -> None:
        self.min_support, self.small = min_support, small
        self.ids, members = members.frequent(min_support)
        self.width = max(len(self.ids), 1)
        keys = members.basket * self.width + members.item
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = members.take(order)

    def after(
        self, prefixes: _Members, return_occurrences: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Members | None]]:
        """Yield batches of frequent pairs as `(prefix, successor, support, occurrences)`.

        `occurrences` is None unless `return_occurrences` is set.
        """
        starts = np.searchsorted(self.members.basket, prefixes.basket)
        sizes = np.searchsorted(self.members.basket, prefixes.basket, "right") - starts
        order = np.lexsort((-sizes, prefixes.item))
        prefixes = prefixes.take(order)
        starts = starts[order]
        sizes = sizes[order]
        size_rank = np.arange(len(order)) - np.searchsorted(
            prefixes.item, prefixes.item
        )
        is_deferred = (size_rank < self.min_support - 1) & (sizes > self.small)
        sizes[is_deferred] = 0
        for batch_slice in runs.steps(prefixes.item, sizes):
            batch = prefixes.take(batch_slice)
            prefix_idx, member_idx = runs.expand(
                starts[batch_slice], sizes[batch_slice]
            )
            in_order = batch.place[prefix_idx] < self.members.place[member_idx]
            prefix_idx = prefix_idx[in_order]
            member_idx = member_idx[in_order]
            pair_keys = (
                batch.item[prefix_idx] * self.width + self.members.item[member_idx]
            )
            pairs, support = np.unique(pair_keys, return_counts=True)
            pair_idx, matched_idx = self._look_up(
                pairs, support, batch.take(is_deferred[batch_slice])
            )
            support += np.bincount(pair_idx, minlength=len(pairs))
            is_frequent = support >= self.min_support
            occurrences = None
            if return_occurrences:
                pair_idx = np.append(np.searchsorted(pairs, pair_keys), pair_idx)
                successors = self.members.take(np.append(member_idx, matched_idx))
                reindexed = successors._replace(item=is_frequent.cumsum()[pair_idx] - 1)
                occurrences = reindexed.take(is_frequent[pair_idx])
            yield *np.divmod(pairs[is_frequent], self.width), support[
                is_frequent
            ], occurrences

    def _look_up(
        self, pairs: np.ndarray, partial_support: np.ndarray, deferred: _Members
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair index and successor index of each match in the deferred baskets.

        Pairs that cannot reach `min_support` are skipped.
        """
        prefix, successor = np.divmod(pairs, self.width)
        starts = np.searchsorted(deferred.item, prefix)
        lengths = np.searchsorted(deferred.item, prefix, "right") - starts
        pair_idx, deferred_idx = runs.expand(
            starts, lengths * (partial_support + lengths >= self.min_support)
        )
        probe_keys = deferred.basket[deferred_idx] * self.width + successor[pair_idx]
        member_idx = np.searchsorted(self.keys, probe_keys, "right") - 1
        is_match = (self.keys[member_idx] == probe_keys) & (
            deferred.place[deferred_idx] < self.members.place[member_idx]
        )
        return pair_idx[is_match], member_idx[is_match]


def _block_count(num_members: int) -> int:
    return max(_LEAST_BLOCKS, math.ceil(num_members / _MEMBERS_PER_BLOCK))


def _with_chunk_counts(members: DataFrame, small: int) -> DataFrame:
    """Add each basket's chunk count (`pieces`) and, for multi-chunk baskets, an ID (`whole`)."""
    num_chunks = ceil(count("*") / (small * _GROUPS_PER_CHUNK)).alias("pieces")
    large_baskets = members.groupBy("basket").agg(num_chunks).filter(col("pieces") > 1)
    large_baskets = materialize(
        large_baskets.withColumn("whole", monotonically_increasing_id()),
        "large-baskets",
    )
    return lookup_join(members, large_baskets, ["basket"], "left").fillna({"pieces": 1})


def _assign_basket_ids(chunks: pa.Table) -> np.ndarray:
    """Assign each row a dense integer ID, shared only by chunks of the same basket."""
    parent_ids = chunks["whole"].fill_null(-1).to_numpy()
    return np.unique(
        np.where(parent_ids < 0, ~np.arange(len(parent_ids)), parent_ids),
        return_inverse=True,
    )[1]


def _build_basket_suffixes(members: DataFrame, small: int) -> DataFrame:
    """Build the suffix of each basket chunk to send to each `block`.

    `items` lists that block's items (counted in `own`), followed by those of later blocks. The most
    frequent items get the last blocks, one each, so very little data is shuffled to them.
    """
    num_members = members.count()
    num_blocks = _block_count(num_members)
    top_items = (
        members.groupBy("item").count().orderBy(desc("count"), "item").limit(num_blocks)
    )
    dedicated_block = 2 * num_blocks - row_number().over(
        Window.orderBy(desc("count"), "item")
    )
    top_items = materialize(
        top_items.select("item", dedicated_block.alias("block")), "common-items"
    )
    block = coalesce("block", pmod(xxhash64("item"), lit(num_blocks))).cast("int")
    chunk_idx = floor(col("block") * col("pieces") / num_blocks)
    entries = sort_array(collect_list(struct("block", "item")))
    chunks = (
        lookup_join(_with_chunk_counts(members, small), top_items, ["item"], "left")
        .withColumn("block", block)
        .withColumn("piece", least(chunk_idx, col("pieces") - 1))
        .transform(spread, ["basket", "piece"], num_members)
        .groupBy("basket", "piece", "whole")
        .agg(entries.alias("entries"))
        .selectExpr(
            "piece", "whole", "entries.block AS blocks", "entries.item AS items"
        )
    )
    earlier_blocks = when(col("piece") > 0, sequence(lit(0), col("blocks")[0]))
    start = greatest(array_position("blocks", col("block")), lit(1)).cast("int")
    suffixes = (
        chunks.withColumn(
            "block", explode(array_union("blocks", nvl(earlier_blocks, array())))
        )
        .select(
            "block",
            "whole",
            F.slice("items", start, F.size("items")).alias("items"),
            (F.size("blocks") - F.size(array_remove("blocks", col("block")))).alias(
                "own"
            ),
        )
        .filter(col("whole").isNotNull() | (F.size("items") > 1))
    )
    return spread(suffixes, ["block"], num_members * _TYPICAL_REPLICATION)


def find_frequent_pairs(
    members: DataFrame, min_support: int, small: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Find item pairs (`first < second`) with a `support` of at least `min_support` baskets.

    `members` must have one row per `basket` and `item`.
    """
    pairs = find_frequent_itemsets(members, min_support, 2, small)
    return pairs.selectExpr("items[0] AS first", "items[1] AS second", "support")


def find_frequent_itemsets(
    members: DataFrame,
    min_support: int,
    max_size: int,
    small: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Find itemsets of size 2 to `max_size` with a `support` of at least `min_support` baskets.

    Each is returned as a sorted `items` array. Itemsets are extended one item at a time, and only
    from occurrences of itemsets already known to be frequent.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")

    def count_itemsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = pa.Table.from_batches(batches)
        row_idx = runs.owners(suffixes["items"])
        item = runs.flattened(suffixes["items"])
        in_block = (
            np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            < suffixes["own"].to_numpy()[row_idx]
        )
        # Order all baskets the same way, with this block's items first, to find each itemset once.
        position = np.unique(item, return_inverse=True)[1] + np.where(
            in_block, 0, len(row_idx)
        )
        suffix_members = _Members(item, _assign_basket_ids(suffixes)[row_idx], position)
        successors = _SuccessorIndex(suffix_members, min_support, small)

        def extend_itemsets(
            itemsets: np.ndarray, occurrences: _Members
        ) -> Iterator[pa.RecordBatch]:
            size = itemsets.shape[1] + 1
            for prefix, successor, support, next_occurrences in successors.after(
                occurrences, size < max_size
            ):
                extended = np.column_stack(
                    [itemsets[prefix], successors.ids[successor]]
                )
                if len(extended):
                    offsets = pa.array(np.arange(len(extended) + 1) * size, pa.int32())
                    items = pa.ListArray.from_arrays(offsets, np.sort(extended).ravel())
                    yield pa.record_batch({"items": items, "support": support})
                    if next_occurrences is not None:
                        yield from extend_itemsets(extended, next_occurrences)

        block_members = successors.members.take(successors.members.place < len(row_idx))
        yield from extend_itemsets(successors.ids[:, None], block_members)

    item_type = members.schema["item"].dataType.simpleString()
    blocks = _build_basket_suffixes(
        members.select("basket", "item").dropna(), small
    ).groupBy("block")
    return blocks.applyInArrow(
        count_itemsets, f"items array<{item_type}>, support bigint"
    )


def find_sequential_pairs(
    antecedents: DataFrame,
    consequents: DataFrame,
    min_support: int,
    small: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Find pairs of distinct items where `first` precedes `second` in `min_support` or more baskets.

    `antecedents` and `consequents` each have one row per `basket` and `item`, with its `ts`. Each
    antecedent is sent to its item's block, and the basket's consequents are replicated there.
    """

    def tag_role(df: DataFrame, is_antecedent: bool) -> DataFrame:
        position = (
            unix_micros("ts") if dict(df.dtypes)["ts"] == "timestamp" else col("ts")
        )
        return df.select(
            "basket", "item", position.alias("place"), lit(is_antecedent).alias("leads")
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        basket_ids = _assign_basket_ids(table)

        def extract_members(role: str) -> _Members:
            items = table[f"{role}_items"]
            positions = table[f"{role}_places"]
            basket = basket_ids[runs.owners(items)]
            return _Members(runs.flattened(items), basket, runs.flattened(positions))

        ids, prefixes = extract_members("cause").frequent(min_support)
        successors = _SuccessorIndex(extract_members("effect"), min_support, small)
        for prefix, successor, support, _ in successors.after(prefixes):
            first = ids[prefix]
            second = successors.ids[successor]
            if (is_distinct := first != second).any():
                pairs = pa.record_batch(
                    {"first": first, "second": second, "support": support}
                )
                yield pairs.filter(is_distinct)

    members = tag_role(antecedents, True).union(tag_role(consequents, False)).dropna()
    num_members = members.count()
    num_blocks = _block_count(num_members)
    item_hash = xxhash64("item")
    antecedent = struct(
        "item", "place", pmod(item_hash, lit(num_blocks)).cast("int").alias("block")
    )
    chunks = (
        _with_chunk_counts(members, small)
        .withColumn("piece", pmod(item_hash, "pieces"))
        .transform(spread, ["basket", "piece"], num_members)
        .groupBy("basket", "piece", "whole")
        .agg(
            collect_list(when(col("leads"), antecedent)).alias("cause"),
            collect_list(when(~col("leads"), struct("item", "place"))).alias("effect"),
        )
    )
    target_blocks = when(
        col("whole").isNotNull(), sequence(lit(0), lit(num_blocks - 1))
    ).when(F.size("effect") > 0, array_distinct("cause.block"))
    fields = product(("cause", "effect"), ("item", "place"))
    partitioned = (
        chunks.withColumn("block", explode(target_blocks))
        .withColumn("cause", F.filter("cause", lambda x: x["block"] == col("block")))
        .selectExpr(
            "block",
            "whole",
            *(f"{role}.{key} AS {role}_{key}s" for role, key in fields),
        )
        .transform(spread, ["block"], num_members * _TYPICAL_REPLICATION)
    )
    item_type = members.schema["item"].dataType.simpleString()
    return partitioned.groupBy("block").applyInArrow(
        count_pairs, f"first {item_type}, second {item_type}, support bigint"
    )
