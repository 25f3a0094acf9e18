"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
from pyspark.sql.functions import col, lit, xxhash64

from shelfrank.llm.frames import sample_training_data
from shelfrank.llm.language import (
    SubwordHasher,
    fit_language_model,
    identify_languages,
    filter_identified,
)
from tests.llm.texts import SYLLABLES, make_documents_df, prose
from tests.support import collect_rows


def make_labelled_df(spark, extra_rows=()):
    texts = [(prose(60, n, lang), lang) for lang in SYLLABLES for n in range(60)]
    return spark.createDataFrame([*texts, *extra_rows], "text string, lang string")


def test_subwords_respect_word_boundaries_and_ignore_case():
    hasher = SubwordHasher(bits=20, longest=3)
    assert len(hasher("ab")) == len(["a", "b", " a", "ab", "b ", " ab", "ab "])
    assert sorted(hasher("Ab,  12 cd")) == sorted([*hasher("ab"), *hasher("CD")])


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    edge_cases = [
        (None, "aa"),
        ("", "dd"),
        ("123", "dd"),
        ("unlabelled", None),
        *[("th er", "aa")] * 300,
    ]
    model = fit_language_model(make_labelled_df(spark, edge_cases))
    assert model.languages == tuple(SYLLABLES)
    for lang in SYLLABLES:
        predictions = [
            model.predict(prose(8, seed, lang)) for seed in range(1000, 1100)
        ]
        assert all(
            predicted == lang and accepted for predicted, _, accepted in predictions
        )

    mostly_bb = prose(3000, 1, "aa") + " " + prose(200_000, 1, "bb")
    texts = [
        None,
        "",
        "12 + 3!",
        "Привет, как твои дела",
        mostly_bb,
        "ción ña",
        "ción ña",
    ]
    docs = make_documents_df(spark, texts).withColumn("score", lit("mine"))
    actual = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "accepted", "score"
    )
    assert [row[1:] for row in actual[:3]] == [("und", False, 0.0)] * 3
    assert actual[3][1] in SYLLABLES and not actual[3][2]
    assert [row[1:3] for row in actual[4:]] == [
        ("bb", True),
        ("cc", True),
        ("cc", True),
    ]
    assert collect_rows(filter_identified(docs, model), "doc_id", "score") == [
        (n, "mine") for n in (4, 5, 6)
    ]
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_scores_are_calibrated_and_low_confidence_predictions_rejected(spark):
    # Inject label noise: a third of the "aa" texts are mislabelled as "bb".
    noisy = [(prose(60, n, "aa"), "aa" if n % 3 else "bb") for n in range(450)]
    clean = [(prose(60, n, lang), lang) for lang in ("bb", "cc") for n in range(150)]
    model = fit_language_model(
        spark.createDataFrame(noisy + clean, "text string, lang string")
    )
    low_confidence, high_confidence = (
        [model.predict(prose(60, n, lang)) for n in range(1000, 1100)]
        for lang in ("aa", "cc")
    )
    assert 0.55 < np.mean([score for _, score, _ in low_confidence]) < 0.8
    assert np.mean([accepted for *_, accepted in low_confidence]) < 0.25
    assert all(accepted for *_, accepted in high_confidence)


def test_partitioning_does_not_change_the_model(spark):
    first, second = (
        fit_language_model(
            make_labelled_df(spark).repartition(n), texts_per_language=20, least_steps=1
        )
        for n in (1, 5)
    )
    assert np.array_equal(first.embeddings, second.embeddings)


def test_predicts_undetermined_without_training_labels(spark):
    assert fit_language_model(make_labelled_df(spark).limit(0)).predict("text") == (
        "und",
        0.0,
        False,
    )


def test_training_sample_is_balanced_and_bounded(spark):
    examples = spark.range(20_000).select(
        (col("id") < 30).alias("label"), xxhash64("id").alias("lot")
    )
    sample = sample_training_data(examples, 100, 1000, lit(2), 10_000)
    counts = dict(sample.groupBy("label").count().collect())
    assert counts[True] == 30 and 70 < counts[False] < 130
    assert sample_training_data(examples, 100, 50, lit(2), 10_000).count() == 50
    assert sample_training_data(examples, 100, 50, lit(2), 21).count() == 10
