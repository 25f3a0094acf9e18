"""Language identification using averaged, hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017).
It is trained with stochastic gradient descent on a bounded sample. A fifth of the sample is held
out to calibrate probabilities and choose the confidence threshold for accepting a prediction.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfrank.llm.frames import (
    apply_row_udf,
    sample_training_data,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORDS_PER_BATCH = 1 << 13
_PASSAGE_CHARS = (16, 1024)
_CALIBRATION_EVERY = 5


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(0x40000))
    codes = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SEPARATOR
        for c in characters
    ]
    return np.array(codes, np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class SubwordHasher:
    """Hashes each word's character n-grams of length 1 to `longest`, including word boundaries."""

    def __init__(self, bits: int, longest: int) -> None:
        self.bits = bits
        self.longest = longest
        self._letters = _build_letter_table()

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        codes = self._letters.take(code_points, mode="clip")
        is_letter = codes != _SEPARATOR
        hashes = codes * _HASH_MULTIPLIER
        ngram_hashes = [hashes[is_letter]]
        within_word = is_letter[1:]
        for length in range(2, self.longest + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length == 2:
                ngram_hashes.append(hashes[is_letter[:-1] | is_letter[1:]])
            else:
                within_word = within_word[:-1] & is_letter[length - 2 : -1]
                ngram_hashes.append(hashes[within_word])
        return np.concatenate(ngram_hashes) >> (32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        embeddings: One vector per hash bucket; zero for buckets not seen in training.
        weights: Maps a text's mean embedding to one logit per language.
        temperature: Divides the logits so that probabilities match holdout accuracy.
        min_score: The minimum probability required to accept a prediction.
    """

    languages: tuple[str, ...]
    subwords: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language, computed over the full text."""
        buckets = self.subwords(text)
        embedding_sum = np.zeros(len(self.weights))
        for start in range(0, len(buckets), _SUBWORDS_PER_BATCH):
            vectors = self.embeddings.take(
                buckets[start : start + _SUBWORDS_PER_BATCH], axis=0
            )
            embedding_sum += np.ones(len(vectors), np.float32) @ vectors
        return embedding_sum / max(len(buckets), 1) @ self.weights

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it meets `min_score`."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        probabilities = _softmax(self.logits(text) / self.temperature)
        score = float(probabilities.max())
        return self.languages[probabilities.argmax()], score, score >= self.min_score

    def verdict(self, text: Column) -> Column:
        """Apply `predict` to a column, returning a struct of `lang_pred`, `score` and `accepted`."""
        schema = "lang_pred string, score double, accepted boolean"
        return apply_row_udf(self.predict, schema, sanitize_text(text))


def _split_passages(
    examples: Sequence[tuple[int, str]], rng: np.random.Generator
) -> Iterator[tuple[int, str]]:
    """Split labelled texts into random-length passages so the model also learns from short inputs."""
    for label, text in examples:
        start = 0
        while start < len(text):
            end = start + int(np.exp(rng.uniform(*np.log(_PASSAGE_CHARS))))
            if any(map(str.isalpha, text[start:end])):
                yield label, text[start:end]
            start = end


def _run_sgd(
    model: LanguageModel,
    passages: Sequence[tuple[int, str]],
    order: np.ndarray,
    learning_rate: float,
) -> None:
    """Run one SGD step per passage in `order`, decaying the learning rate linearly towards zero."""
    for index, lr in zip(
        order, np.linspace(learning_rate, 0, len(order), endpoint=False), strict=True
    ):
        label, text = passages[index]
        buckets, counts = np.unique(model.subwords(text), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = model.embeddings[buckets]
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ model.weights)
        error[label] -= 1
        error *= lr
        # Normalize so the update to the mean embedding does not depend on passage length.
        embedding_update = model.weights @ error / (frequencies @ frequencies)
        model.embeddings[buckets] = vectors - np.outer(frequencies, embedding_update)
        model.weights[:] -= np.outer(mean_embedding, error)


def _fit_temperature(
    model: LanguageModel, examples: Sequence[tuple[int, str]]
) -> float:
    """Grid-search for the temperature that minimizes log loss on the labelled examples."""
    logits = np.array([model.logits(text) for _, text in examples])
    # Label smoothing (one pseudo-error) stops a perfect holdout from driving the temperature to zero.
    smoothing = 1 / (len(examples) + 2)
    n_classes = len(model.languages)
    targets = (
        np.eye(n_classes)[[label for label, _ in examples]] * (1 - smoothing)
        + smoothing / n_classes
    )

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _calibrate_model(
    model: LanguageModel,
    holdout: Sequence[tuple[int, str]],
    max_error: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature, then the lowest threshold that keeps accepted texts within `max_error`.

    The threshold is at least midway between chance and 1. Text in an unseen script has a near-zero
    mean embedding, so it scores close to chance and is rejected.
    """
    min_threshold = (1 + 1 / len(model.languages)) / 2
    if not holdout:
        return replace(model, min_score=min_threshold)
    model = replace(
        model,
        temperature=_fit_temperature(model, [*holdout, *_split_passages(holdout, rng)]),
    )
    predictions, scores, _ = zip(
        *(model.predict(text) for _, text in holdout), strict=True
    )
    is_error = np.array(predictions) != [model.languages[label] for label, _ in holdout]
    excess_error, scores = is_error - max_error, np.array(scores)
    valid_thresholds = (
        t
        for t in np.linspace(min_threshold, 1, 200)
        if excess_error[scores >= t].sum() <= 0
    )
    return replace(model, min_score=float(next(valid_thresholds, 1.0)))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    texts_per_language: int = 400,
    max_texts: int = 20_000,
    max_chars: int = 30_000_000,
    max_error: float = 0.02,
    bits: int = 16,
    embedding_dim: int = 16,
    max_subword_length: int = 4,
    least_steps: int = 5_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and at least one letter of text.

    Training uses a deduplicated sample selected by text hash: about `texts_per_language` texts per
    language, capped at `max_texts` texts and `max_chars` characters. It runs full epochs until it
    has taken at least `least_steps` steps. If no rows qualify, the model has no languages.
    """
    examples = docs.select(
        docs[lang].alias("label"), sanitize_text(docs[text]).alias("text")
    )
    examples = examples.filter(col("label").isNotNull()).withColumn(
        "lot", xxhash64("text")
    )
    sample = sample_training_data(
        examples, texts_per_language, max_texts, F.length("text"), max_chars
    )
    sampled_rows = sorted(
        (row.lot, row.label, row.text)
        for row in sample.collect()
        if any(map(str.isalpha, row.text))
    )

    rng = np.random.default_rng(seed)
    languages = tuple(sorted({language for _, language, _ in sampled_rows}))
    model = LanguageModel(
        languages,
        SubwordHasher(bits, max_subword_length),
        np.zeros((1 << bits, embedding_dim), np.float32),
        rng.normal(0, embedding_dim**-0.5, (embedding_dim, len(languages))).astype(
            np.float32
        ),
    )
    if not languages:
        return model
    training, holdout = [], []
    for label, language in enumerate(languages):
        for position, content in enumerate(
            (t for _, name, t in sampled_rows if name == language), 1
        ):
            (training if position % _CALIBRATION_EVERY else holdout).append(
                (label, content)
            )
    passages = list(_split_passages(training, rng))
    epoch_orders = [
        rng.permutation(len(passages)) for _ in range(0, least_steps, len(passages))
    ]
    _run_sgd(model, passages, np.concatenate(epoch_orders), learning_rate)
    return _calibrate_model(model, holdout, max_error, rng)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated `score` and `accepted`, replacing columns with those names.

    Predictions use the full text and no other column. Null text or text without letters is rejected
    as `und` with score 0. Ties go to the language that sorts first. Duplicate rows are preserved.
    """
    return with_struct_fields(docs, model.verdict(docs[text]))


def filter_identified(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, with their columns unchanged."""
    return docs.filter(model.verdict(docs[text])["accepted"])
