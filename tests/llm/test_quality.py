"""Test quality metrics against a brute-force reference, and the cutoffs' statistical guarantee."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from shelfrank.llm.quality import (
    ValidatedCutoffs,
    QualityRules,
    binomial_tail,
    validate_cutoffs,
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
    clopper_pearson_upper_bound,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_rows

BASE_ONLY_RULES = QualityRules("doc_id", {}, ValidatedCutoffs({}))
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [words[n : n + 3] for n in range(len(words) - 2)]
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    """Generate 100 words, of which `num_symbols` start with a symbol instead of a letter."""
    words = prose(100, seed).split()
    return " ".join(
        [*("#" + word[1:] for word in words[:num_symbols]), *words[num_symbols:]]
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", " ", "\x1c", "<|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)
    ]
    half_repeated = [
        f"{prose(25, 1)} {prose(num_filler, 2)} {prose(25, 1)}"
        for num_filler in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *half_repeated,
        prose(49, 3),
        prose(50, 3),
        "a a a a",
        "a a a a",
    ]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, texts).withColumn("n_words", lit("mine")),
        BASE_ONLY_RULES,
    )
    assert collect_rows(evaluated_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert evaluated_df.filter(col("kept") == col("base_failed")).isEmpty()


def test_long_text_is_counted_without_truncation(spark):
    text = " ".join(map(str, range(300_000))) + "\n0 1 2#\n0 1 2#"
    row = evaluate_quality(make_documents_df(spark, [text]), BASE_ONLY_RULES).first()
    assert (row.n_words, row.n_symbols) == (300_006, 2)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 6)


@pytest.mark.parametrize("trials", [0, 1, 7, 200])
def test_binomial_tails_are_exact(trials):
    pmf = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials + 1)
    ]
    for events in range(trials + 1):
        assert binomial_tail(events, trials, 0.05) == pytest.approx(
            sum(pmf[: events + 1])
        )


def test_cutoff_validation_stops_at_first_failing_candidate():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    candidates = [{"rule": 3.0}, {"rule": 2.0}, {"rule": 1.0}]
    assert validate_cutoffs(candidates, [0, 1, 0], 58, 0.05, 0.05).cutoffs == {}
    assert validate_cutoffs(candidates, [0, 1, 0], 59, 0.05, 0.05).cutoffs == {
        "rule": 3.0
    }
    assert validate_cutoffs(candidates, [0, 1, 30], 500, 0.05, 0.05).cutoffs == {
        "rule": 2.0
    }


def test_stratum_gets_no_cutoffs_when_they_would_reject_good_texts(spark):
    def make_stratum(lang, first_seed, count, label, symbol_count_fn):
        return [
            (make_text_with_symbols(n, symbol_count_fn(n)), lang, label)
            for n in range(first_seed, first_seed + count)
        ]

    examples = [
        *make_stratum("news", 0, 900, 1, lambda n: n % 4),
        *make_stratum("news", 1000, 900, 0, lambda n: 30 + n % 40),
        *make_stratum("code", 2000, 300, 1, lambda n: 80 if n % 5 == 0 else 0),
        *[
            (None, None, 1),
            (make_text_with_symbols(1, 0), "rare", 1),
            (make_text_with_symbols(2, 90), "news", None),
        ],
    ]
    labelled_df = spark.createDataFrame(
        examples, "text string, lang string, quality int"
    )
    rules = fit_quality_rules(labelled_df.withColumn("good", lit("mine")))
    news = rules.certificates["news"]
    assert (
        news.bound
        == clopper_pearson_upper_bound(news.lost, news.good, (1 - 0.95) / 3)
        <= 0.05
    )
    assert rules.certificates["code"].cutoffs == rules.pooled.cutoffs == {}

    cases = [("news", 2), ("news", 80), ("code", 80), (None, 80)]
    unseen_rows = [
        (n, make_text_with_symbols(5000 + n, count), lang, "mine")
        for n, (lang, count) in enumerate(cases)
    ]
    docs_df = spark.createDataFrame(
        unseen_rows, "doc_id long, text string, lang string, kept string"
    )
    assert collect_rows(filter_by_quality(docs_df, rules), "doc_id", "kept") == [
        (0, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
    assert collect_rows(
        evaluate_quality(docs_df, rules).filter("not kept"), "broken_rule"
    ) == [("symbols_per_word",)]


def test_duplicate_texts_do_not_validate_cutoffs(spark):
    examples = [*[(make_text_with_symbols(n, 0), "en", 1) for n in range(9)] * 100]
    examples += [(make_text_with_symbols(n, 50), "en", 0) for n in range(100)]
    labelled_df = spark.createDataFrame(
        examples, "text string, lang string, quality int"
    )
    for rules in map(fit_quality_rules, (labelled_df, labelled_df.limit(0))):
        assert not rules.certificates and not rules.pooled.cutoffs
    assert evaluate_quality(labelled_df.limit(0), rules).isEmpty()


def test_metric_equal_to_cutoff_passes(spark):
    rules = QualityRules("doc_id", {}, ValidatedCutoffs({"symbols_per_word": 0.25}))
    docs_df = make_documents_df(
        spark, [make_text_with_symbols(1, 25), make_text_with_symbols(1, 26)]
    )
    assert collect_rows(filter_by_quality(docs_df, rules), "doc_id") == [(0,)]
