"""Test harmonic packing for lossless round trips and correct sequence layout."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import asc, desc

from shelfrank.llm.bpe import TOKEN_DTYPE
from shelfrank.llm.packing import HarmonicPacking, pack_documents
from tests.support import collect_rows


def make_tokenized_df(spark, lengths):
    docs = [
        (n, np.arange(n, n + size, dtype=TOKEN_DTYPE).tobytes())
        for n, size in enumerate(lengths)
    ]
    return spark.createDataFrame(docs, "doc_id long, ids binary")


def group_pieces(chunks, key_col: str, offset_col: str) -> dict:
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == sum(
            previous.length for previous in groups[chunk[key_col]]
        )
        groups[chunk[key_col]].append(chunk)
    return groups


def test_every_token_is_packed_once_with_little_padding(spark):
    rng = random.Random(0)
    lengths = [
        0,
        1,
        1022,
        1023,
        1024,
        300_000,
        *(rng.randrange(1500) for _ in range(2000)),
    ]
    chunks = pack_documents(make_tokenized_df(spark, lengths), end_token=0).collect()

    by_document = group_pieces(chunks, "doc_id", "start")
    for n, size in enumerate(lengths):
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in by_document[n]), TOKEN_DTYPE
        )
        assert ids.tolist() == [*range(n, n + size), 0]
        assert {chunk.doc_tokens for chunk in by_document[n]} == {size + 1}

    sequences = group_pieces(chunks, "sequence_id", "offset").values()
    for sequence in sequences:
        assert sum(chunk.length for chunk in sequence) <= 1024
        size_class = sequence[0].size_class
        if size_class is not None and size_class < 32:
            assert len(sequence) == size_class
            assert all(
                1024 / (size_class + 1) < chunk.length <= 1024 / size_class
                for chunk in sequence
            )
    assert sum(lengths) + len(lengths) > 0.98 * 1024 * len(sequences)


def test_size_classes_have_fixed_chunk_counts_and_leftovers_are_pooled(spark):
    no_split_packing = HarmonicPacking(capacity=12, classes=4, slack=12)
    docs = make_tokenized_df(spark, [7, 6, 4, 5, 4, 3, 4, 6, 2]).coalesce(1)
    assert collect_rows(
        pack_documents(docs, no_split_packing),
        "sequence_id",
        "offset",
        "doc_id",
        "size_class",
    ) == [
        (0, 0, 0, 1),
        *[(1, 0, 1, 2), (1, 6, 3, 2)],
        *[(2, 0, 2, 3), (2, 4, 4, 3), (2, 8, 6, 3)],
        *[(3, 0, 7, None), (3, 6, 5, None), (3, 9, 8, None)],
    ]


def test_chunk_is_split_only_when_padding_exceeds_slack():
    assert list(HarmonicPacking().cut(1008)) == [(0, 1008)]
    assert list(HarmonicPacking().cut(1007)) == [(0, 512), (512, 341), (853, 154)]


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = make_tokenized_df(spark, range(0, 900, 7))
    sort_orders = asc("doc_id"), desc("doc_id")
    ascending, descending = (
        docs.coalesce(1).sortWithinPartitions(order) for order in sort_orders
    )
    assert collect_rows(pack_documents(ascending)) == collect_rows(
        pack_documents(descending)
    )


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    token_ids = np.array([5, 6], TOKEN_DTYPE).tobytes()
    rows = [
        (None, token_ids, "x"),
        (1, None, "x"),
        (2, token_ids, None),
        (2, token_ids, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary, start string")
    actual = collect_rows(
        pack_documents(docs, end_token=0), "doc_id", "start", "length"
    )
    assert actual == [(None, 0, 3), (1, 0, 1), (2, 0, 3), (2, 0, 3)]
    assert collect_rows(pack_documents(docs), "doc_id") == [(None,), (2,), (2,)]
    assert pack_documents(docs.limit(0)).isEmpty()
