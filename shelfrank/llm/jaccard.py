"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts by digest.
2. Find the trie nodes that texts share in an LSH forest. When a common passage produces an oversized
   node, an exact prefix filter on the rarest shingles separates texts that are otherwise unrelated.
3. Assign texts that share nodes to a common bucket (`home`). Each text also probes other buckets
   that contain its candidates, so it is shuffled once per bucket rather than once per pair or tree.
4. Split each bucket into blocks of bounded size and verify each block pair (a tile) on the actual
   words. This emits each text's link count and a connected text, never the full list of pairs.

Candidates are never capped. Each block of a large bucket is first compared with a single block to
find a core whose texts need no pairwise comparison. For the join, the core is a clique: texts so
close to the bucket's consensus that any two are provably linked, so their link counts are a simple
sum. For deduplication, which needs no counts, it is all texts known to be connected. Only texts
outside the core are compared with the whole bucket, using matrix products spread over many tasks.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfrank.llm.forest import LSHForest, shingle_words
from shelfrank.llm.frames import join_with_auto_broadcast, sanitize_text
from shelfrank.operators.graph import connected_components
from shelfrank.operators.joins import lookup_join
from shelfrank.session import materialize

DEFAULT_FOREST = LSHForest()
BLOCK_CHARS = 2 << 20

_TEXTS_PER_BLOCK = 512
_SHINGLES_PER_PRODUCT = 4096
_LINK_SCHEMA = "source binary, target binary, links long"
# A text's role in a bucket: core member, other member, or probe from another bucket. Core-core and
# guest-guest pairs need no comparison within the bucket.
_CORE = "core"
_RESIDENT = "resident"
_GUEST = "guest"


def _hash_text(text: Column) -> Column:
    return substring(unhex(sha2(sanitize_text(text), 256)), 1, 16)


def _build_shingle_sets(
    texts: list[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct `(shingle, text)` ids, sorted by shingle. Shingle ids are collision-free."""
    tokenized = [
        words + [b""] * (shingle_size - len(words))
        for words in map(shingle_words, texts)
    ]
    text_ids = np.repeat(np.arange(len(texts)), [len(words) for words in tokenized])
    word_ids = pd.factorize(
        np.array([word for words in tokenized for word in words], object)
    )[0]
    shingle_ids = word_ids
    for offset in range(1, shingle_size):
        shingle_ids = pd.factorize(
            shingle_ids[:-1] * len(word_ids) + word_ids[offset:]
        )[0]
    start_text_ids = text_ids[: len(shingle_ids)]
    end_text_ids = text_ids[shingle_size - 1 :]
    pairs = pd.unique(
        (shingle_ids * len(texts) + start_text_ids)[start_text_ids == end_text_ids]
    )
    return np.divmod(np.sort(pairs), len(texts))


def compute_jaccard_matrix(texts: list[str], shingle_size: int) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of `texts`, with zeros on the diagonal."""
    shingle_ids, text_ids = _build_shingle_sets(texts, shingle_size)
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = pd.factorize(shingle_ids[is_shared])[0]
    text_ids = text_ids[is_shared]
    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _linked(tile: pa.Table, forest: LSHForest) -> np.ndarray:
    return (
        compute_jaccard_matrix(tile["text"].to_pylist(), forest.words)
        >= forest.threshold
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each text's connected component."""
    roots = np.arange(len(adjacency))
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = roots[
            np.where(adjacency, roots, roots[:, None]).min(1, initial=len(adjacency))
        ]
    return roots


def _verify_candidates(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Return the link count and component root of each linked text within a block pair."""
    adjacency = _linked(tile, forest)
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks
    link_counts = adjacency @ tile["copies"].to_numpy()
    digests = tile["digest"]
    edges = {
        "source": digests,
        "target": digests.take(_find_component_roots(adjacency)),
        "links": link_counts,
    }
    return pa.table(edges).filter(link_counts > 0)


def _find_core(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Find the texts connected to the largest component in block 0 of their bucket."""
    adjacency = _linked(tile, forest)
    first_block = np.flatnonzero(tile["block"].to_numpy() == 0)
    in_core, pivot = np.zeros(len(tile), bool), 0
    if len(first_block):
        pivot = first_block[
            np.bincount(
                _find_component_roots(adjacency[np.ix_(first_block, first_block)])
            ).argmax()
        ]
        roots = _find_component_roots(adjacency)
        in_core = (roots == roots[pivot]) & adjacency.any(axis=1)
    targets = tile["digest"].take(np.full(len(tile), pivot))
    edges = {
        "source": tile["digest"],
        "target": targets,
        "links": in_core.astype(np.int64),
    }
    return pa.table(edges).filter(in_core)


def _find_clique(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Find texts close enough to their bucket's consensus that every pair must be linked.

    The consensus is the set of shingles present in a majority of block 0. In the worst case, two
    texts miss different consensus shingles and add different extra ones. If each would still meet
    the threshold against a text that deviates as much as itself, the pair meets it too.
    """
    shingle_ids, text_ids = _build_shingle_sets(tile["text"].to_pylist(), forest.words)
    in_first_block = tile["block"].to_numpy() == 0
    consensus = (
        2 * np.bincount(shingle_ids, in_first_block[text_ids]) > in_first_block.sum()
    )
    consensus_size = consensus.sum()
    overlap = np.bincount(text_ids, consensus[shingle_ids])
    missing = consensus_size - overlap
    extra = np.bincount(text_ids) - overlap
    in_core = (consensus_size - 2 * missing) / (
        consensus_size + 2 * extra
    ) >= forest.threshold
    edges = {
        "source": tile["digest"],
        "target": tile["digest"],
        "links": in_core.astype(np.int64),
    }
    return pa.table(edges).filter(in_core)


def _count_clique_links(core: DataFrame) -> DataFrame:
    """Count each text's links within its bucket's `core`, where every pair is linked."""
    aggregates = F.min("digest").alias("target"), F.sum("copies").alias("core_rows")
    with_totals = lookup_join(core, core.groupBy("home").agg(*aggregates), ["home"])
    return with_totals.selectExpr(
        "digest AS source", "target", "core_rows - copies AS links"
    )


def _fetch_texts(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the full `text` and the `copies` count onto each `digest` in `wanted`."""
    join_key = struct("doc_id", "digest").alias("key")
    lookup_df = lookup_join(wanted, texts, ["digest"]).select(
        join_key, *wanted.columns, "copies"
    )
    joined = join_with_auto_broadcast(
        docs.select(join_key, "text"), materialize(lookup_df, "wanted"), ["key"]
    )
    return joined.drop("key").distinct()


def select_rarest_shingles(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Select rare shingles as `(node, digest)` rows, such that any two linked `texts` share one.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With each text's shingles
    sorted by descending frequency, the last shingle that two linked texts share has a relative rank
    of at least the threshold in both lists. A text with enough unique shingles produces no rows.
    """
    shingle_sets = texts.select(
        "digest", forest.shingles(col("text")).alias("shingles")
    )
    with_size = shingle_sets.withColumn("size", size("shingles"))
    postings = materialize(
        with_size.select("digest", "size", explode("shingles").alias("node")), "held"
    )
    shared = postings.groupBy("node").count().where(col("count") > 1)
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc("count"), "node")
    )
    ranked = lookup_join(postings, shared, ["node"]).withColumn(
        "share", rank / col("size")
    )
    return ranked.where(col("share") >= forest.threshold).select("node", "digest")


def _split_oversized_nodes(
    leaves: DataFrame, fetch_texts: Callable[[DataFrame], DataFrame], forest: LSHForest
) -> DataFrame:
    """Replace nodes larger than `forest.crowd` with the rarest shingles of their texts."""
    oversized = leaves.groupBy("node").count().where(col("count") > forest.crowd)
    if (oversized := materialize(oversized, "crowded")).isEmpty():
        return leaves
    member_texts = fetch_texts(
        lookup_join(leaves, oversized, ["node"]).select("digest").distinct()
    )
    remaining = lookup_join(leaves, oversized, ["node"], "left_anti")
    return materialize(
        remaining.unionByName(select_rarest_shingles(member_texts, forest)), "leaves"
    )


def _settle(leaves: DataFrame) -> DataFrame:
    """Return `(node, digest)` for nodes with multiple texts, plus each text's `home` bucket.

    A text's bucket is the largest node of any text that it shares a node with.
    """
    # Pack size and node id into one integer that sorts by size first.
    rank = shiftleft(ceil(4 * log2("count")), 55) + shiftrightunsigned("node", 9)
    shared_nodes = leaves.groupBy("node").count().where(col("count") > 1)
    members = lookup_join(
        leaves, shared_nodes.select("node", rank.alias("home")), ["node"]
    )
    members = assignments = materialize(members, "members")
    for key in ("digest", "node", "digest"):
        best_buckets = assignments.groupBy(key).agg(F.max("home").alias("home"))
        assignments = lookup_join(members.drop("home"), best_buckets, [key])
    return materialize(assignments, "homes")


def _plan_bucket_probes(members: DataFrame) -> DataFrame:
    """List the other buckets each text must probe. Only lower-ranked buckets are probed."""
    node_buckets = members.select("node", col("home").alias("host")).distinct()
    probes = lookup_join(members, node_buckets, ["node"]).where(
        col("host") < col("home")
    )
    return probes.select("digest", col("host").alias("home")).distinct()


def _assign_blocks(members: DataFrame, block_chars: int) -> DataFrame:
    """Add each member's `block` and its bucket's block count per kind.

    Blocks are numbered consecutively: core first, then resident, then guest.
    """
    min_chars = max(1, block_chars // _TEXTS_PER_BLOCK)
    weight = least(greatest("chars", lit(min_chars)), lit(block_chars))
    counts, block, offset = [], lit(None), lit(0)
    for kind in (_CORE, _RESIDENT, _GUEST):
        is_kind = col("kind") == kind
        counts.append(
            ceil(F.sum(when(is_kind, weight).otherwise(0)) / block_chars).alias(kind)
        )
        block = when(is_kind, offset + pmod(xxhash64("digest"), kind)).otherwise(block)
        offset += col(kind)
    with_counts = lookup_join(members, members.groupBy("home").agg(*counts), ["home"])
    return with_counts.withColumn("block", block)


def _compare_block_pairs(
    blocks: DataFrame,
    start: Column,
    end: Column,
    compare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Pair each block with every block in `[start, end)` and run `compare` on each pair."""
    partners = explode(when(start < end, sequence(start, end - 1))).alias("partner")
    edges = (
        blocks.select("home", "digest", "copies", "text", "block", partners)
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("home", "low", "high")
        .applyInArrow(lambda tile: compare(tile.sort_by("digest")), _LINK_SCHEMA)
    )
    return materialize(edges, "links")


def _find_links(
    texts: DataFrame,
    bucket_probes: DataFrame,
    forest: LSHForest,
    block_chars: int,
    count_all: bool,
) -> DataFrame:
    """Find enough links to connect each cluster. With `count_all`, count each link exactly once."""
    probe_texts = lookup_join(bucket_probes, texts.drop("home"), ["digest"]).withColumn(
        "kind", lit(_GUEST)
    )
    n_core_blocks = col(_CORE)
    n_member_blocks = col(_CORE) + col(_RESIDENT)
    kind = col("kind")
    large_buckets = _assign_blocks(
        texts.withColumn("kind", lit(_RESIDENT)), block_chars
    ).where(n_member_blocks > 2)
    in_first_block = col("block") == 0
    block_range = in_first_block.cast("long"), when(
        in_first_block, n_member_blocks
    ).otherwise(1)
    find_core = partial(_find_clique if count_all else _find_core, forest=forest)
    core_edges = _compare_block_pairs(large_buckets, *block_range, find_core)
    cores = core_edges.select(col("source").alias("digest"), lit(_CORE).alias("kind"))
    members = lookup_join(texts, cores.distinct(), ["digest"], "left").fillna(
        {"kind": _RESIDENT}
    )
    if count_all:
        core_edges = materialize(
            _count_clique_links(members.where(kind == _CORE)), "links"
        )

    start = when(kind == _CORE, n_core_blocks).otherwise(0)
    end = when(kind == _GUEST, n_member_blocks).otherwise(n_member_blocks + col(_GUEST))
    blocks = _assign_blocks(members.unionByName(probe_texts), block_chars)
    return _compare_block_pairs(
        blocks, start, end, partial(_verify_candidates, forest=forest)
    ).union(core_edges)


def _generate_candidates(
    docs: DataFrame, sketches: DataFrame, texts: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return the full texts that share a trie node, with their buckets, and the bucket probes."""
    depth = forest.matching_depth(dict(texts.groupBy("probe_depth").count().collect()))
    leaves = forest.shared_nodes(sketches.select("digest", "paths").distinct(), depth)
    fetch_texts = partial(_fetch_texts, docs, texts)
    members = _settle(
        _split_oversized_nodes(materialize(leaves, "leaves"), fetch_texts, forest)
    )
    assignments = members.select("digest", "home").distinct()
    candidates = fetch_texts(assignments).withColumn("chars", length("text"))
    return materialize(candidates, "candidates"), materialize(
        _plan_bucket_probes(members), "visits"
    )


class _DuplicateClusters(NamedTuple):
    """Every row's `(doc_id, digest)`, and each linked digest's `n_links` and cluster `leader`."""

    rows: DataFrame
    linked: DataFrame


def _find_duplicate_clusters(
    docs: DataFrame, forest: LSHForest, block_chars: int, count_all: bool
) -> _DuplicateClusters:
    text = col("text")
    hashed_docs = docs.select(
        "doc_id", _hash_text(text).alias("digest"), sanitize_text(text).alias("text")
    )
    sketches = hashed_docs.withColumn("sketch", forest.sketch(text))
    sketches = materialize(sketches.select("doc_id", "digest", "sketch.*"), "sketches")
    non_empty = sketches.where(col("probe_depth").isNotNull())
    texts = non_empty.groupBy("digest", "probe_depth").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    texts = materialize(texts, "texts")
    edges = _find_links(
        *_generate_candidates(hashed_docs, non_empty, texts, forest),
        forest,
        block_chars,
        count_all,
    )

    vertices = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labels = lookup_join(vertices, connected_components(vertices, edges), ["node"])
    linked = (
        lookup_join(
            texts, labels.withColumnRenamed("node", "digest"), ["digest"], "left"
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .withColumn("label", coalesce("label", "digest"))
        .where(col("n_links") > 0)
    )
    representatives = linked.groupBy("label").agg(
        F.min(struct("doc_id", "digest")).alias("leader")
    )
    linked = lookup_join(linked, representatives, ["label"]).select(
        "digest", "n_links", "leader"
    )
    return _DuplicateClusters(
        sketches.select("doc_id", "digest"), materialize(linked, "classes")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = DEFAULT_FOREST,
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's `doc_id`, cluster (`class_id`) and count of other similar rows (`n_links`).

    A cluster is a connected component of linked documents, identified by its smallest id. The
    similarity threshold is inclusive. Null texts and texts with no words link to nothing. Duplicate
    rows count as extra copies, and a null id is treated like any other id. Other columns are
    ignored. Each task compares about twice `block_chars` characters at a time.
    """
    projected = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    doc_digests, linked = _find_duplicate_clusters(
        projected, forest, block_chars, count_all=True
    )
    is_singleton = col("n_links").isNull()
    return join_with_auto_broadcast(doc_digests, linked, ["digest"], "left").select(
        "doc_id",
        when(is_singleton, col("doc_id"))
        .otherwise(col("leader.doc_id"))
        .alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = DEFAULT_FOREST,
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Keep the representative row of each `cluster_near_duplicates` cluster, columns unchanged.

    If several rows have the representative's id and text, an arbitrary one is kept.
    """
    projected = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    doc_digests, linked = _find_duplicate_clusters(
        projected, forest, block_chars, count_all=False
    )
    key = struct("doc_id", "digest")
    duplicates = (
        join_with_auto_broadcast(doc_digests, linked, ["digest"])
        .groupBy(key.alias("key"), (key == col("leader")).alias("leads"))
        .count()
        .where(~col("leads") | (col("count") > 1))
    )
    duplicates = materialize(duplicates, "surplus")
    # Include the id in the join key to avoid skew: the digest alone sends all copies to one task.
    join_key = struct(
        docs[doc_id].alias("doc_id"), _hash_text(docs[text]).alias("digest")
    )
    keyed_docs = docs.select(struct("*").alias("row"), join_key.alias("key"))
    deduped = join_with_auto_broadcast(
        keyed_docs, duplicates.select("key"), ["key"], "left_anti"
    )
    if not (repeated_keys := duplicates.where("leads").select("key")).isEmpty():
        deduped = deduped.unionByName(
            join_with_auto_broadcast(keyed_docs, repeated_keys, ["key"]).dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")
