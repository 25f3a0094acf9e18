"""Test the jobs and pipeline on sample tables against brute-force results and held-out labels."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfrank.llm import jobs
from shelfrank.llm.bpe import TOKEN_DTYPE
from shelfrank.llm.frames import BROADCAST_CONFIG_KEY
from shelfrank.session import materialize, session_settings
from tests.llm import test_jaccard, test_vector_search
from tests.llm.test_bpe import load_reference_tokenizer
from tests.llm.texts import prose
from tests.support import get_sample_data_dir, collect_rows, fetch_sql_rows


def sample(table: str, key_col: str, value_col: str, scale: str = "sf0.01") -> dict:
    columns = pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col], strict=True))


def get_reference_token_ids(name: str) -> dict[int, list[int]]:
    tokenizer = load_reference_tokenizer(name)
    texts = sample("documents", "doc_id", "text")
    return {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }


def test_packing_plan(spark):
    expected = get_reference_token_ids(jobs.PACKING_VOCABULARY)
    ids = {
        n: np.array([*token_ids, 0], TOKEN_DTYPE) for n, token_ids in expected.items()
    }
    chunks = jobs.packing_plan(spark, get_sample_data_dir("sf0.01")).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    num_tokens = sum(chunk.length for chunk in chunks)
    assert num_tokens == sum(map(len, ids.values()))
    assert num_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_token_digests(spark):
    tokenizer = load_reference_tokenizer(jobs.WORD_VOCABULARY)
    assert collect_rows(jobs.token_digests(spark, get_sample_data_dir("sf0.01"))) == [
        (
            n,
            len(ids),
            hashlib.sha256(np.array(ids, TOKEN_DTYPE)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for n, ids in sorted(get_reference_token_ids(jobs.WORD_VOCABULARY).items())
    ]


def test_held_out_language_accuracy(spark):
    labels = sample("documents", "doc_id", "lang")
    predictions = (
        jobs.document_languages(spark, get_sample_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and row.accepted
                for row in predictions
            ]
        )
        > 0.98
    )


def test_held_out_toxicity_precision_and_recall(spark):
    labels = sample("labels", "doc_id", "toxic", "sf0.1")
    predictions = (
        jobs.document_toxicity(spark, get_sample_data_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in predictions)
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in predictions)
    # Some toxic texts contain only insults that are too rare in the labelled data to be learned.
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.95
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9


def test_quality_rules_drop_low_quality_documents_missed_by_base_rules(spark):
    labels = sample("labels", "doc_id", "quality")
    predictions = (
        jobs.document_quality(spark, get_sample_data_dir("sf0.01"))
        .filter("not base_failed")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in predictions
                if row.doc_id in labels
            ]
        )
        > 0.99
    )


def test_near_duplicate_classes(spark):
    expected = test_jaccard.brute_force_clusters(sample("documents", "doc_id", "text"))
    assert (
        collect_rows(jobs.near_duplicate_classes(spark, get_sample_data_dir("sf0.01")))
        == expected
    )


def test_page_texts_match_article_content(spark):
    html_by_page = sample("pages", "page_id", "html")
    for page in jobs.page_texts(spark, get_sample_data_dir("sf0.01")).collect():
        article = re.search("(?s)<article>(.*)</article>", html_by_page[page.page_id])[
            1
        ]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_nearest_embeddings(spark):
    embeddings = sample("embeddings", "vec_id", "embedding").items()
    vectors = [(n, [math.floor(1024 * x) for x in vector]) for n, vector in embeddings]
    expected = test_vector_search.brute_force_knn(
        vectors, [v for v in vectors if v[0] % 100 == 0], 10
    )
    assert (
        collect_rows(jobs.nearest_embeddings(spark, get_sample_data_dir("sf0.01")))
        == expected
    )


def test_url_verdicts(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert collect_rows(jobs.url_verdicts(spark, data_dir)) == sorted(
        fetch_sql_rows(data_dir, jobs.URL_VERDICTS_SQL)
    )


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_classes, jobs.page_texts, corpus_pipeline.run]
)
def test_results_are_unchanged_with_broadcast_disabled(spark, job):
    def run_job():
        result = job(spark, get_sample_data_dir("sf0.001"))
        return collect_rows(result, *result.columns[:4])

    expected = run_job()
    settings = {
        BROADCAST_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert run_job() == expected


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (n, prose(80, n, lang), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 60)
    ]
    clean += [(None, prose(80, 500), "aa"), (501, prose(80, 501), None)]
    clean += [(502, prose(5000, 2), "aa")]
    low_quality = [
        (600 + n, prose(80, 600 + n).replace(" ", " | "), "aa") for n in range(30)
    ]
    low_quality += [(700, None, None), (701, "", "aa"), (702, "too short", "aa")]
    unknown_language = [(800, " ".join(chr(0x4E00 + n) * 6 for n in range(80)), None)]
    duplicates = [clean[0], (900, clean[1][1], "bb"), (901, clean[2][1] + " que", "cc")]
    labels = [(row[0], int(row in clean)) for row in clean + low_quality]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.createDataFrame(
        clean + low_quality + unknown_language + duplicates,
        "doc_id long, text string, lang string",
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("quality", "score", "digest", "ids")}
    )

    columns = docs.columns
    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [
        clean + unknown_language + duplicates,
        clean + duplicates,
        clean,
    ]
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert Counter(collect_rows(docs)) == Counter(
            (*row, *columns[3:]) for row in expected
        )
    packed = pack(spark, docs, str(tmp_path)).filter("start = 0")
    assert Counter(collect_rows(packed, "doc_id")) == Counter(row[:1] for row in clean)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, name):
    data_dir = get_sample_data_dir("sf0.001")
    empty_df = jobs.read_table(spark, data_dir, "documents").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, data_dir).isEmpty()


def test_language_stage_keeps_all_rows_when_none_are_labelled(spark):
    docs = spark.createDataFrame(
        [(1, "words", None)], "doc_id long, text string, lang string"
    )
    assert collect_rows(
        corpus_pipeline.filter_language(spark, docs, "")
    ) == collect_rows(docs)


def test_pipeline_packs_distinct_high_quality_documents(spark):
    texts = sample("documents", "doc_id", "text")
    quality = sample("labels", "doc_id", "quality")
    packed_ids = {
        n
        for (n,) in collect_rows(
            corpus_pipeline.run(spark, get_sample_data_dir("sf0.01")), "doc_id"
        )
    }
    assert len({texts[n] for n in packed_ids}) == len(packed_ids) > 0.65 * len(texts)
    assert all(quality.get(n, 1) == 1 for n in packed_ids)
