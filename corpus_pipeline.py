"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the
full output of the previous stage. Every stage except the last returns a subset of `docs` with all
columns unchanged, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.jobs import learn_quality_rules, pack_texts, read_table
from shelfrank.llm.language import fit_language_model, filter_identified
from shelfrank.llm.quality import filter_by_quality
from shelfrank.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Thresholds are fitted on the labels in `sf_dir`; with too few labels, only the base rules apply.
    Rows are not dropped for a null id or language. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs, learn_quality_rules(docs, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the languages labelled in `docs`.

    Classification uses only the text, so a row with a null language can pass, and duplicate rows
    are all kept or all dropped. Texts with no letters are dropped. If the model learns no
    languages, `docs` is returned unchanged.
    """
    model = fit_language_model(docs)
    return filter_identified(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows are reduced to one. Texts that are null or contain no words are not grouped
    and are kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning the position and token ids of each chunk.

    A null or empty text produces only the end-of-document token.
    """
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("ngram_jaccard_join", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
