"""Test byte-pair encoding and decoding against the `tokenizers` library."""

import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from shelfrank.llm.bpe import TOKEN_DTYPE, Vocabulary, decode_ids, encode_texts
from shelfrank.llm.jobs import PACKING_VOCABULARY, WORD_VOCABULARY, load_vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_rows

for_each_vocabulary = pytest.mark.parametrize(
    "name", [PACKING_VOCABULARY, WORD_VOCABULARY]
)
load_cached_vocabulary = cache(load_vocabulary)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def assert_matches_reference(name: str, texts: list[str]) -> None:
    reference = load_reference_tokenizer(name)
    encoded = load_cached_vocabulary(name).encode(pa.array(texts))
    decoded = load_cached_vocabulary(name).decode(encoded).to_pylist()
    for text, ids, decoded_text in zip(
        texts, encoded.to_pylist(), decoded, strict=True
    ):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == expected, ascii(text[:200])
        assert decoded_text == reference.decode(expected, skip_special_tokens=False)


@for_each_vocabulary
def test_random_edge_case_texts_match_reference(name):
    rng = random.Random(1)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        *"'s 'll the ing <|endoftext|> ...".split(),
        "  ",
    ]
    assert_matches_reference(
        name,
        ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)],
    )


@for_each_vocabulary
def test_assigned_unicode_planes_match_reference(name):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "a".join(map(chr, code_points[n : n + 500]))
        for n in range(0, len(code_points), 500)
    ]
    assert_matches_reference(name, texts)


@for_each_vocabulary
def test_unsplittable_words_of_any_length_match_reference(name):
    long_words = [prose(3000, 1).replace(" ", ""), "=" * 20_001, "ha" * 5000]
    assert_matches_reference(
        name, [*(c * n for c in "a.-" for n in range(1, 70)), *long_words]
    )


def test_byte_pairs_are_joinable_only_if_present_in_a_token():
    vocab = load_cached_vocabulary(PACKING_VOCABULARY)
    in_token = np.zeros((128, 128), bool)
    ids = [np.array([n], TOKEN_DTYPE).tobytes() for n in range(50_256)]
    for token in vocab.decode(pa.array(ids)).to_pylist():
        for left, right in zip(token, token[1:], strict=False):
            if (left + right).isascii():
                in_token[ord(left), ord(right)] = True
    assert (vocab.joinable[:128, :128] == in_token).all()
    assert not in_token[ord("a"), ord(" ")] and in_token[ord(" "), ord("a")]


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(600_000, 2)]
    docs = make_documents_df(spark, texts).withColumns(
        {"ids": lit(1), "_0": lit("kept")}
    )
    vocab = load_cached_vocabulary(PACKING_VOCABULARY)
    decoded = decode_ids(encode_texts(docs, vocab), vocab)
    assert collect_rows(decoded, "doc_id", "decoded", "_0") == [
        (n, text or "", "kept") for n, text in enumerate(texts)
    ]
    assert decode_ids(encode_texts(docs.limit(0), vocab), vocab).isEmpty()


def test_decode_handles_null_ids_unknown_ids_and_invalid_utf8(spark):
    vocab = load_cached_vocabulary(PACKING_VOCABULARY)
    lead_byte_id = load_reference_tokenizer(PACKING_VOCABULARY).token_to_id("Ã")
    rows = [(0, None), (1, np.array([99_999, 64, lead_byte_id], TOKEN_DTYPE).tobytes())]
    decoded = decode_ids(
        spark.createDataFrame(rows, "n int, ids binary").coalesce(1), vocab
    )
    assert collect_rows(decoded, "n", "decoded") == [(0, ""), (1, "a�")]

    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert collect_rows(
        decode_ids(encode_texts(invalid_df, vocab), vocab), "decoded"
    ) == [("a�b",)]


def test_rejects_vocabulary_with_bpe_dropout(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY).read_bytes()
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(str(tmp_path / "dropout.json"))
