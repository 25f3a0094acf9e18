"""Jobs that run the text operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from shelfrank.llm.bpe import Vocabulary, decode_ids, encode_texts, token_count
from shelfrank.llm.frames import join_with_auto_broadcast
from shelfrank.llm.jaccard import cluster_near_duplicates
from shelfrank.llm.language import fit_language_model, identify_languages
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.quality import QualityRules, fit_quality_rules, evaluate_quality
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from shelfrank.llm.vector_search import (
    build_approximation_file,
    to_fixed_point,
    top_inner_products,
)
from shelfrank.llm.wrappers import extract_main_text, induce_wrappers

PACKING_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# DuckDB SQL equivalent of `url_verdicts`.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(r.host) DESC, len(r.path) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _join_labels(docs: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", label_col
    )
    return join_with_auto_broadcast(
        docs.select("doc_id", "text", "lang"), labels, ["doc_id"]
    )


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into 1024-token sequences, with a checksum per chunk."""
    vocabulary = load_vocabulary(PACKING_VOCABULARY, tokenizer_dir)
    tokenized = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return pack_documents(tokenized, end_token=END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def learn_quality_rules(docs: DataFrame, data_dir: str) -> QualityRules:
    """Fit per-language thresholds on the `docs` that have quality labels in `data_dir`."""
    return fit_quality_rules(_join_labels(docs, data_dir, "quality"))


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training as a test set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity. A third are `held_out` from training as a test set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_toxicity_model(
        _join_labels(docs.filter(~col("held_out")), data_dir, "toxic")
    )
    return score_toxicity(docs, model, threshold).select(
        "doc_id", "held_out", "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(docs, learn_quality_rules(docs, data_dir))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rule"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, induce_wrappers(pages)).select(
        "page_id", "url", "text"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top `k` inner products for each vector whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", scale).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return top_inner_products(build_approximation_file(vectors), queries, k)


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(WORD_VOCABULARY, tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
