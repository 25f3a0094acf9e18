"""Test the Jaccard similarity join against a brute-force reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array_sort, col, collect_list, lit

from shelfrank.llm.forest import LSHForest
from shelfrank.llm.jaccard import (
    drop_near_duplicates,
    compute_jaccard_matrix,
    select_rarest_shingles,
    cluster_near_duplicates,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_rows


def shingles(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = {n: shingles(text) for n, text in texts.items()}
    clusters, degrees = {n: {n} for n in shingle_sets}, dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((n, min(clusters[n]), degrees[n]) for n in shingle_sets)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus() -> list[str | None]:
    rng = random.Random(0)
    long_text = prose(30_000, 7)
    words = prose(400, 5).split()
    passage = prose(70, 6)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(prose(150, 1), rng.randrange(5), rng) for _ in range(200)),
        *(
            apply_random_edits(prose(90, 10 + n % 40), rng.randrange(3), rng)
            for n in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{passage} {prose(rng.randrange(3, 60), 100 + n)}" for n in range(150)),
        *(prose(count, 8) for count in (43, 44, 54)),
        *(
            long_text,
            apply_random_edits(long_text, 400, rng),
            prose(15_000, 7) + " " + prose(15_000, 9),
        ),
        *("Two  Words", "two words", "two words more"),
    ]


@pytest.mark.parametrize("block_chars", [20_000, 2_000_000])
def test_clusters_and_degrees_match_brute_force(spark, block_chars):
    texts = make_corpus()
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), block_chars=block_chars
    )
    assert collect_rows(actual) == brute_force_clusters(dict(enumerate(texts)))


def test_deduplication_keeps_lowest_id_per_brute_force_cluster(spark):
    texts = make_corpus()
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, texts), block_chars=10_000
    )
    assert collect_rows(deduplicated, "doc_id") == sorted(
        {row[1:2] for row in brute_force_clusters(dict(enumerate(texts)))}
    )


def test_splitting_oversized_nodes_preserves_all_edges(spark):
    texts = make_corpus()
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), LSHForest(crowd=2), block_chars=20_000
    )
    assert collect_rows(actual) == brute_force_clusters(dict(enumerate(texts)))


def test_texts_sharing_only_boilerplate_share_no_rare_shingles(spark):
    texts = [f"{prose(70, 6)} {prose(30, 100 + n)}" for n in range(500)]
    texts += [texts[7] + " more", prose(44, 8), prose(54, 8)]
    nodes = select_rarest_shingles(
        make_documents_df(spark, texts).toDF("digest", "text"), LSHForest()
    )
    groups = nodes.groupBy("node").agg(
        array_sort(collect_list("digest")).alias("texts")
    )
    assert {group for (group,) in collect_rows(groups, "texts") if len(group) > 1} == {
        (7, 500),
        (501, 502),
    }


def test_edges_within_and_adjacent_to_clique_are_counted_once(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(prose(94, 1), rng.choice([1, 1, 1, 2, 3]), rng)
        for _ in range(300)
    ]
    texts += texts[:40]
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), block_chars=20_000
    )
    assert collect_rows(actual) == brute_force_clusters(dict(enumerate(texts)))


def test_lower_threshold_shortens_prefix_and_preserves_recall(spark):
    texts = make_corpus()[200:]
    forest = LSHForest(threshold=0.5)
    assert forest.matching_depth({}) == 2
    actual = cluster_near_duplicates(make_documents_df(spark, texts), forest)
    assert collect_rows(actual) == brute_force_clusters(dict(enumerate(texts)), 0.5)


def test_prefix_shortens_until_probes_meet_target_recall():
    forest = LSHForest(recall=0.99)
    assert forest.matching_depth({10: 1000}) == 9
    assert forest.matching_depth({10: 900, 7: 89, 4: 1, 2: 10}) == 4
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2)


def test_probe_recall_matches_theoretical_recall(spark):
    forest = LSHForest(trees=8, recall=0.5)
    docs = make_documents_df(spark, [prose(104, n) for n in range(3000)])
    depths = [
        depth
        for (depth,) in collect_rows(
            docs.select(forest.sketch(col("text"))["probe_depth"])
        )
    ]
    for depth in (4, 7, 10):
        measured_recall = sum(probe_depth >= depth for probe_depth in depths) / len(
            depths
        )
        assert measured_recall == pytest.approx(forest.expected_recall(depth), abs=0.03)


def test_jaccard_matrix_is_exact():
    texts = [prose(44, 8), prose(54, 8), "a b", "a b", "a b a b a b a b a b"]
    similarities = compute_jaccard_matrix(texts, 5)
    assert similarities[0, 1] == 0.8 and similarities[2, 3] == 1
    assert similarities.sum() == 3.6


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other = prose(100, 1), prose(100, 2)
    rows = [
        (3, text),
        (3, text),
        (4, text + " end"),
        (4, other),
        (None, "solo"),
        (5, None),
        (6, ""),
    ]
    rows += [(None, "twin"), (None, "twin")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit(name) for name in ("digest", "row", "leader", "_route")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated, "doc_id", "text", "digest") == [
        (*row, "digest")
        for row in [
            (None, "solo"),
            (None, "twin"),
            (3, text),
            (4, other),
            (5, None),
            (6, ""),
        ]
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
