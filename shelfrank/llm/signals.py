"""Count-based signals for detecting low-quality text, and the ratios used by the quality rules."""

import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from shelfrank.llm.frames import apply_row_udf, sanitize_text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_SPACES = string.whitespace.encode()
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_capitals long"
)


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return len({start + offset for start in repeat_starts for offset in range(3)})


def _count_signals(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(encoded) - len(encoded.translate(None, characters))

    return (
        len(words),
        len(text) - count_chars(_SPACES),
        count_chars(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(_CAPITALS),
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>` and `n_capitals` the letters A to Z. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    a trigram that occurs more than once.
    """
    return apply_row_udf(_count_signals, _SCHEMA, sanitize_text(text))


def fails_base_rules(signals: Column) -> Column:
    """Return whether the text is too short or too repetitive to keep, regardless of cutoffs."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def compute_rule_metrics(signals: Column) -> dict[str, Column]:
    """Return the metric column for each quality rule. Higher is always worse."""

    def ratio(numerator: str, denominator: str) -> Column:
        return signals[numerator] / greatest(signals[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_char": ratio("n_words", "word_chars"),
        "lines_per_word": ratio("n_lines", "n_words"),
    }
