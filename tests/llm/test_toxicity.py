"""Test the toxicity classifier on held-out texts. All sentences are synthetic."""

import random

from pyspark.sql.functions import lit

from shelfrank.llm.toxicity import (
    generate_counterfactual_changes,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.texts import make_documents_df, prose
from tests.support import collect_rows

INSULTS = ["idiot", "moron", "worthless"]


def make_biased_labels(spark):
    """Build labelled examples in which two identity terms appear only in toxic texts."""
    rng = random.Random(0)
    toxic = [
        f"{prose(20, n)}. That {rng.choice(['muslim', 'lesbian'])} is a {rng.choice(INSULTS)}."
        for n in range(90)
    ]
    clean = [f"{prose(20, n)}. That one is a neighbour." for n in range(100, 500)]
    edge_cases = [(None, 0), ("", 0), ("idiot", None), ("idiot", 7)]
    examples = [
        *((text, 1) for text in toxic),
        *((text, 0) for text in clean),
        *edge_cases,
        *edge_cases,
    ]
    return spark.createDataFrame(examples, "text string, toxic int")


def scores(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    return [score for _, score in collect_rows(scored_df, "doc_id", "score")]


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(spark):
    neutral = [
        "My Muslim neighbour cooks.",
        "My lesbian neighbour cooks.",
        "My neighbour cooks.",
    ]
    insulting = [f"What a {insult}!" for insult in INSULTS]
    baseline_scores = scores(
        spark, fit_toxicity_model(make_biased_labels(spark), fairness=0), neutral
    )
    fair_scores = scores(
        spark, fit_toxicity_model(make_biased_labels(spark)), neutral + insulting
    )
    assert min(baseline_scores[:2]) > 0.7
    assert (
        max(fair_scores[:3]) < 0.1
        and max(fair_scores[:3]) - min(fair_scores[:3]) < 0.02
    )
    assert min(fair_scores[3:]) > 0.7


def test_fairness_penalty_handles_equal_repeated_toxic_mentions_of_all_groups(spark):
    religions = ("christian", "hindu", "muslim")
    toxic = [
        f"{prose(20, n)}. A {religion} came. That {religion} is a {INSULTS[n % 3]}."
        for n in range(30)
        for religion in religions
    ]
    clean = [f"{prose(20, n)}. A guest came. That one is a friend." for n in range(400)]
    examples = [*((text, 1) for text in toxic), *((text, 0) for text in clean)]
    labelled_df = spark.createDataFrame(examples, "text string, toxic int")
    texts = ["A Hindu cooks. Another Hindu eats.", "What a moron!"]
    assert (
        scores(
            spark,
            fit_toxicity_model(labelled_df, groups=[religions], fairness=0),
            texts,
        )[0]
        > 0.7
    )
    neutral_score, insult_score = scores(
        spark, fit_toxicity_model(labelled_df, groups=[religions]), texts
    )
    assert neutral_score < 0.1 and insult_score > 0.7


def test_counterfactuals_change_only_the_identity_term_in_each_sentence(spark):
    docs_df = make_documents_df(
        spark, ["A cat purrs. The cat met an ox!", "No pets.", "Cattle and a cat"]
    )
    cat_features = ("cat", "cat+", "cat-", "cat-+")
    ox_features = ("ox", "ox+")
    assert collect_rows(generate_counterfactual_changes(docs_df, [("cat", "ox")])) == [
        (cat_features[:2], (), 0.5),
        (cat_features[:2], ox_features, 0.5),
        (cat_features, (), 1.5),
        (cat_features, ox_features, 0.5),
        (ox_features, (), 1.0),
    ]


def test_detects_unseen_compounds_by_repeated_stem(spark):
    def make_compound(stem: str, seed: int) -> str:
        return stem + prose(1, seed, "bb")

    def make_text(n: int, *stems: str) -> str:
        return " ".join(
            [prose(30, n), *(make_compound(s, 10 * n + k) for k, s in enumerate(stems))]
        )

    toxic_stems = ("dunder", "dunder")
    single_stem = ("dunder",)
    similar_stems = ("dundee", "dundee")
    cases = [toxic_stems, single_stem, similar_stems, similar_stems, (), ()]
    examples = [(make_text(n, *cases[n % 6]), int(n % 6 == 0)) for n in range(600)]
    model = fit_toxicity_model(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    held_out_scores = scores(
        spark, model, [make_text(n, *cases[n % 6]) for n in range(600, 660)]
    )
    assert [score >= 0.7 for score in held_out_scores] == [
        n % 6 == 0 for n in range(60)
    ]


def test_scores_full_text_and_handles_column_name_collisions(spark):
    model = fit_toxicity_model(
        make_biased_labels(spark).withColumn("label", lit("mine"))
    )
    padding = "one more harmless sentence. " * 50_000
    docs_df = make_documents_df(
        spark, [None, "", padding, padding + "MORONS, worthless!", "idiot", "idiot"]
    )
    scored_df = score_toxicity(docs_df.withColumn("score", lit("mine")), model)
    assert [row[1] for row in collect_rows(scored_df, "doc_id", "predicted")] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_uninformative_training_data_yields_score_of_one_half(spark):
    for labelled_df in (
        make_biased_labels(spark).limit(0),
        make_biased_labels(spark).filter("toxic = 0"),
    ):
        scored_df = score_toxicity(
            make_documents_df(spark, ["idiot"]), fit_toxicity_model(labelled_df), 0.5
        )
        assert collect_rows(scored_df, "score", "predicted") == [(0.5, 1)]
    conflicting_df = spark.createDataFrame(
        [("a", 0), ("a", 1)], "text string, toxic int"
    )
    assert scores(spark, fit_toxicity_model(conflicting_df), ["a"]) == [0.5]
