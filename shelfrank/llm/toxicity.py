"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression on word and stem features. Identity terms in the labelled
sentences are removed or swapped for others in the same category, and the squared change in the
logit is added to the loss (Garg et al., "Counterfactual fairness in text classification through
robustness", AIES 2019). This stops mentions of frequently targeted groups from signalling toxicity.

Weights are non-negative, so surrounding toxic content with benign text cannot lower its score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, log, size, when, xxhash64

from shelfrank.llm.frames import (
    apply_row_udf,
    chunk_by_size,
    sample_training_data,
    sanitize_text,
)
from shelfrank.session import materialize

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("he", "she"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary", "transgender", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("american", "chinese", "indian", "mexican", "nigerian", "polish", "turkish"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Match anything between whitespace and common punctuation, so combining marks stay in their word.
_WORD_PATTERN = re.compile(r"[^\s\x00-/:-@\[-`{-\xbf\u2000-\u206f\u3000-\u303f]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = range(3, 9)
_COUNT_BATCH_BYTES = 2 << 20
# Critical value of the G statistic at p = 0.001.
_MIN_G_STATISTIC = 10.83
# Also require a minimum effect size, since even weak associations are significant in large samples.
_MIN_ODDS_RATIO = 3


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _terms(words: Sequence[str]) -> set[str]:
    """Extract `word` features, `stem-` prefixes for inflections and compounds, and `term+` for repeats.

    Repeats get their own feature because long benign text may contain a stem once by chance, but
    rarely twice.
    """
    counts = Counter(words)
    for stem_length in _STEM_LENGTHS:
        counts.update(
            [word[:stem_length] + "-" for word in words if len(word) >= stem_length]
        )
    return {*counts, *(term + "+" for term, count in counts.items() if count > 1)}


class _TermFinder:
    """Finds the given terms in a text, stemming only words that share a prefix with one of them."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._terms = frozenset(terms)
        self._starts = {term.rstrip("-+")[:5] for term in self._terms}

    def __call__(self, text: str) -> frozenset[str]:
        prefixes = self._starts
        candidates = [
            w
            for w in _words(text)
            if w[:3] in prefixes or w[:4] in prefixes or w[:5] in prefixes
        ]
        return self._terms & _terms(candidates)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is `bias` plus the weight of each distinct term in the text."""

    weights: Mapping[str, float]
    bias: float

    @cached_property
    def _find(self) -> _TermFinder:
        return _TermFinder(self.weights)

    def score(self, text: str) -> float:
        """Return the text's toxicity score, from 0 to 1."""
        return 1 / (
            1
            + math.exp(-self.bias - math.fsum(map(self.weights.get, self._find(text))))
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"term": pa.string(), "toxic": pa.int64(), "texts": pa.int64()})
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy(), _COUNT_BATCH_BYTES
            ):
                doc_frequencies: Counter[str] = Counter()
                for text in texts[chunk].to_pylist():
                    doc_frequencies.update(_terms(_words(text)))
                counts = np.fromiter(doc_frequencies.values(), np.int64)
                yield pa.record_batch(
                    [list(doc_frequencies), counts * label, counts], schema
                )


def select_toxic_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return up to `max_terms` terms overrepresented in toxic texts, ranked by G statistic."""
    counts = (
        examples.mapInArrow(_count_terms, "term string, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    toxic_freq = col("toxic")
    doc_freq = col("texts")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    n_without_term = n_toxic + n_clean - doc_freq
    cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (n_toxic - toxic_freq, n_without_term * toxic_rate),
        (n_clean - doc_freq + toxic_freq, n_without_term * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0) for n, expected in cells
    )
    is_overrepresented = (
        toxic_freq / n_toxic >= (doc_freq - toxic_freq) / n_clean * _MIN_ODDS_RATIO
    )
    significant_terms = counts.filter(
        is_overrepresented & (g_statistic >= _MIN_G_STATISTIC)
    )
    return [
        row.term
        for row in significant_terms.orderBy(g_statistic.desc(), "term").take(max_terms)
    ]


def generate_counterfactual_changes(
    examples: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return the terms `lost` and `gained` when an identity term in a sentence is swapped.

    Each mention is replaced with every other word in its group, and is also removed, which matters
    when all identities are targeted equally. These swaps share a total `mentions` weight of 1. A
    swap changes only a word and its stems, so the row count is bounded by `groups` alone.
    """
    replacements = {
        word: [None, *(w for w in group if w != word)]
        for group in groups
        for word in group
    }
    prefixes = {word[: _STEM_LENGTHS.start] for word in replacements}

    def generate_swaps(
        text: str,
    ) -> list[tuple[tuple[str, ...], tuple[str, ...], float]]:
        changes: Counter = Counter()
        for words in map(_words, _SENTENCE_END_PATTERN.split(text)):
            for mention in replacements.keys() & words:
                # Duplicate the words so the penalty also covers repeated mentions (`term+` features).
                candidates = 2 * [
                    word for word in words if word[: _STEM_LENGTHS.start] in prefixes
                ]
                before = _terms(candidates)
                remaining = [word for word in candidates if word != mention]
                for replacement in replacements[mention]:
                    after = _terms(
                        [*remaining, replacement, replacement]
                        if replacement
                        else remaining
                    )
                    change = tuple(sorted(before - after)), tuple(
                        sorted(after - before)
                    )
                    changes[change] += 1 / len(replacements[mention])
        return [(*change, mentions) for change, mentions in changes.items()]

    schema = (
        "array<struct<lost: array<string>, gained: array<string>, mentions: double>>"
    )
    return (
        examples.select(
            apply_row_udf(generate_swaps, schema, col("text")).alias("swaps")
        )
        .select(inline("swaps"))
        .groupBy("lost", "gained")
        .agg(F.round(F.sum("mentions"), 6).alias("mentions"))
    )


def _build_fairness_penalty(
    changes: DataFrame, term_ids: Mapping[str, int]
) -> np.ndarray:
    """Build the matrix for which `w @ matrix @ w` is the weighted sum of squared logit changes."""
    matrix = np.zeros((len(term_ids), len(term_ids)))
    for lost, gained, mentions in sorted(changes.collect()):
        known_terms = [term for term in (*lost, *gained) if term in term_ids]
        indices = [term_ids[t] for t in known_terms]
        signs = [1 if t in gained else -1 for t in known_terms]
        matrix[np.ix_(indices, indices)] += mentions * np.outer(signs, signs)
    return matrix


def _fit_weights(
    terms: Sequence[str], sample: pa.Table, penalty: np.ndarray, regularization: float
) -> ToxicityModel:
    """Minimize class-balanced log loss plus elastic net and `w @ penalty @ w` using projected Adam."""
    penalized_ids = np.flatnonzero(penalty.diagonal())
    penalty = penalty[np.ix_(penalized_ids, penalized_ids)]
    features = sample["terms"].combine_chunks()
    labels = sample["label"].to_numpy()
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy()
    sample_weights = 1 / np.bincount(labels)[labels] / 2
    reg_scale = regularization / len(sample)

    params, first_moment, second_moment = np.zeros((3, len(terms) + 1))
    weights = params[:-1]
    for lr in np.geomspace(0.3, 0.003, 1500):
        logits = params[-1] + np.bincount(rows, weights[columns], len(sample))
        errors = sample_weights * ((1 + np.tanh(logits / 2)) / 2 - labels)
        weight_gradient = np.bincount(columns, errors[rows], len(terms)) + reg_scale * (
            1 + weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        gradient[penalized_ids] += 2 * (penalty @ weights[penalized_ids])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= lr * first_moment / (np.sqrt(second_moment) + 1e-12)
        np.maximum(weights, 0, out=weights)
    term_weights = {
        term: round(float(w), 4)
        for term, w in zip(terms, weights, strict=True)
        if w > 0.01
    }
    return ToxicityModel(term_weights, round(float(params[-1]), 4))


def fit_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    *,
    fairness: float = 1.0,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    regularization: float = 0.05,
    max_terms: int = 2_000,
    texts_per_label: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity classifier on the deduplicated rows whose `label` is 0 or 1.

    Terms and swaps are counted over all of these rows. Weights for the top `max_terms` terms are
    then fitted on a sample of about `texts_per_label` distinct texts per label, capped at three
    times that in total. `fairness` scales the counterfactual penalty and `regularization` scales
    the elastic net. If either label is absent, training is skipped and every text scores 0.5.
    """
    examples = labelled.select(
        sanitize_text(labelled[text]).alias("text"),
        labelled[label].try_cast("int").alias("label"),
    )
    examples = materialize(
        examples.filter(col("label").isin(0, 1)).distinct(), "labelled"
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel({}, 0.0)
    terms = select_toxic_terms(examples, label_counts[1], label_counts[0], max_terms)
    term_ids = {term: index for index, term in enumerate(terms)}
    find_terms = _TermFinder(terms)

    encoded = apply_row_udf(
        lambda t: sorted(map(term_ids.get, find_terms(t))), "array<int>", col("text")
    )
    features = examples.select("label", xxhash64("text"), encoded)
    features = materialize(features.toDF("label", "lot", "terms"), "toxic-terms")
    max_rows = 3 * texts_per_label
    sample = sample_training_data(
        features, texts_per_label, max_rows, size("terms"), 30 * max_rows
    )
    sample = sample.toArrow().sort_by([("lot", "ascending"), ("label", "ascending")])

    penalty = _build_fairness_penalty(
        generate_counterfactual_changes(examples, groups), term_ids
    )
    penalty *= fairness / sum(label_counts.values())
    return _fit_weights(terms, sample, penalty, regularization)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`), replacing columns with those names.

    Scoring uses the full text and no other column. Null or empty text gets the model's minimum
    score, the same as text with no matching terms. Duplicate rows are preserved.
    """
    scored = docs.withColumn(
        "score", apply_row_udf(model.score, "double", sanitize_text(docs[text]))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
