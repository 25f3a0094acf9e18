"""Quality rules with a per-stratum statistical guarantee on the false rejection rate.

The method follows Angelopoulos et al., "Learn then test" (2021). A third of the labelled texts are
used to propose increasingly strict cutoffs, and the rest are held out. Each stratum accepts the
proposals in order while an exact binomial test shows that its false rejection rate is at most
`risk`. Fixed-sequence testing needs no correction within a stratum, and a Bonferroni correction is
applied across strata, so all bounds hold simultaneously with probability `confidence`.

The guarantee applies to distinct texts that pass the base rules and come from the same
distribution as the labelled data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shelfrank.llm.frames import temp_column_name, with_struct_fields
from shelfrank.llm.signals import (
    fails_base_rules,
    compute_rule_metrics,
    compute_text_signals,
)
from shelfrank.session import materialize

Cutoffs = Mapping[str, float]

# Candidate cutoffs for every rule: a geometric grid from 0.001 to about 100, in 10% steps.
_LOWEST, _GROWTH, _LEVELS = 0.001, 1.1, 122
_CUTOFF_GRID = _LOWEST * _GROWTH ** np.arange(_LEVELS)
# Bad documents a proposal must reject per false rejection, from conservative to aggressive.
_FALSE_REJECTION_COSTS = (1000, 30, 3)
_MAX_PROPOSALS = 12


def binomial_tail(events: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF, P(X <= `events`) for X ~ Binomial(`trials`, `rate`)."""
    if events >= trials:
        return 1.0
    if events > trials * rate:
        return 1 - binomial_tail(trials - events - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = math.exp(
        log_coefficient
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= events * (1 - rate) / ((trials - events + 1) * rate)
        events -= 1
    return total


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate, at confidence `1 - alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        is_below_bound = binomial_tail(events, trials, middle) > alpha
        low, high = (middle, high) if is_below_bound else (low, middle)
    return high


def _first_failed_rule(signals: Column, cutoffs: Cutoffs) -> Column:
    metrics = compute_rule_metrics(signals)
    failed_rules = [
        when(metrics[rule] > cutoff, rule) for rule, cutoff in cutoffs.items()
    ]
    return coalesce(*failed_rules, lit(None).cast("string"))


@dataclass(frozen=True)
class ValidatedCutoffs:
    """A stratum's cutoffs and their holdout validation results.

    Attributes:
        good: The number of good texts in the stratum's holdout.
        lost: The number of those texts that the cutoffs rejected.
        bound: The upper confidence bound on the false rejection rate.
    """

    cutoffs: Cutoffs
    good: int = 0
    lost: int = 0
    bound: float = 0.0


@dataclass(frozen=True)
class QualityRules:
    """Validated cutoffs keyed by the `stratum` column, with a pooled fallback for other values."""

    stratum: str
    certificates: Mapping[str, ValidatedCutoffs]
    pooled: ValidatedCutoffs

    def broken_rule(self, signals: Column, stratum: Column) -> Column:
        """Return `base` if the base rules fail, else the first rule over its stratum's cutoff, or null."""
        failed_rule = when(fails_base_rules(signals), "base")
        for name, validated in self.certificates.items():
            in_stratum = stratum.cast("string") == name
            failed_rule = failed_rule.when(
                in_stratum, _first_failed_rule(signals, validated.cutoffs)
            )
        return failed_rule.otherwise(_first_failed_rule(signals, self.pooled.cutoffs))


def _count_rejections_by_cutoff(tuning: DataFrame) -> dict[str, np.ndarray]:
    """Count, per rule, the bad (row 0) and good (row 1) texts rejected at each grid cutoff."""
    metrics = compute_rule_metrics(col("signals"))
    levels = [
        least(ceil(log(_GROWTH, greatest(metric / _LOWEST, lit(1)))), lit(_LEVELS))
        for metric in metrics.values()
    ]
    counts = np.zeros((len(metrics), 2, _LEVELS + 1), int)
    exploded = tuning.select(posexplode(array(*levels)).alias("rule", "level"), "good")
    for rule, is_good, level, n_texts in (
        exploded.groupBy("rule", "good", "level").count().collect()
    ):
        counts[rule, int(is_good), level] = n_texts
    rejections = counts.sum(axis=2, keepdims=True) - counts.cumsum(axis=2)
    return dict(zip(metrics, rejections[:, :, :-1], strict=True))


def propose_cutoffs(tuning: DataFrame) -> list[Cutoffs]:
    """Propose increasingly strict cutoffs, tightening the highest-gain rule on the remaining texts."""
    proposals: list[Cutoffs] = []
    rejections = _count_rejections_by_cutoff(tuning)
    min_gain = max(2, max(bad[0] for bad, _ in rejections.values()) // 100)
    for cost in _FALSE_REJECTION_COSTS:
        while len(proposals) < _MAX_PROPOSALS:
            gains = {
                rule: bad - cost * good for rule, (bad, good) in rejections.items()
            }
            rule, gain = max(gains.items(), key=lambda entry: entry[1].max())
            if gain.max() < min_gain:
                break
            # When consecutive cutoffs tie, the midpoint maximizes the margin to both good and bad texts.
            best_index = gain.argmax()
            n_tied = np.cumprod(gain[best_index:] == gain[best_index]).sum()
            cutoff = (
                float(_CUTOFF_GRID[best_index] + _CUTOFF_GRID[best_index + n_tied - 1])
                / 2
            )
            proposals.append({**(proposals[-1] if proposals else {}), rule: cutoff})
            passes_rules = _first_failed_rule(col("signals"), proposals[-1]).isNull()
            rejections = _count_rejections_by_cutoff(tuning.filter(passes_rules))
    return proposals


def validate_cutoffs(
    proposals: Sequence[Cutoffs],
    false_rejections: Sequence[int],
    n_good: int,
    risk: float,
    alpha: float,
) -> ValidatedCutoffs:
    """Test proposals in order until one cannot be bounded by `risk`, and return the last that passed."""
    result = ValidatedCutoffs({}, n_good)
    for cutoffs, errors in zip(proposals, false_rejections, strict=True):
        if binomial_tail(errors, n_good, risk) > alpha:
            break
        result = ValidatedCutoffs(
            cutoffs, n_good, errors, clopper_pearson_upper_bound(errors, n_good, alpha)
        )
    return result


def _select_testable_strata(
    holdout: DataFrame, risk: float, alpha: float, max_strata: int
) -> list[str]:
    """Return the largest strata with enough samples to pass the test given zero false rejections.

    Fewer are selected if the pooled remainder would be too small to test but over 5% of the holdout.
    Selection depends only on sample sizes, never on outcomes, so the tests remain valid.
    """
    sizes = holdout.filter(col("stratum").isNotNull()).groupBy("stratum").count()
    strata = sizes.orderBy(desc("count"), "stratum").take(max_strata)
    total = holdout.count()
    while strata:
        min_samples = math.log(alpha / (len(strata) + 1)) / math.log1p(-risk)
        n_pooled = total - sum(n_good for _, n_good in strata)
        if (
            strata[-1]["count"] >= min_samples
            and not total / 20 < n_pooled < min_samples
        ):
            break
        strata.pop()
    return [name for name, _ in strata]


def fit_quality_rules(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    stratum: str = "lang",
    *,
    risk: float = 0.05,
    confidence: float = 0.95,
    most_strata: int = 100,
) -> QualityRules:
    """Fit cutoffs on all rows whose `label` is 1 (good) or 0 (bad).

    Duplicate texts count once and always fall in the same split. Strata that are null, unseen, too
    small to test or not among the `most_strata` largest form one pooled stratum. If that also has
    too few labels, it gets no cutoffs and only the base rules apply.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    examples = labelled.filter(labelled[label].try_cast("int").isin(0, 1))
    features = examples.select(
        examples[stratum].cast("string").alias("stratum"),
        (examples[label].try_cast("int") == 1).alias("good"),
        xxhash64(examples[text]).alias("lot"),
        compute_text_signals(examples[text]).alias("signals"),
    )
    signals = col("signals")
    features = materialize(
        features.filter(~fails_base_rules(signals)).distinct(), "signals"
    )
    is_tuning = pmod("lot", lit(3)) == 0
    proposals = propose_cutoffs(features.filter(is_tuning))

    holdout = features.filter(~is_tuning & col("good"))
    strata = _select_testable_strata(holdout, risk, 1 - confidence, most_strata)
    error_counts = [
        count(_first_failed_rule(signals, cutoffs)) for cutoffs in proposals
    ]
    stratum_key = when(col("stratum").isin(strata), col("stratum"))
    alpha = (1 - confidence) / (len(strata) + 1)
    cutoffs_by_stratum = {
        name: validate_cutoffs(proposals, errors, n_good, risk, alpha)
        for name, n_good, *errors in holdout.groupBy(stratum_key)
        .agg(count("*"), *error_counts)
        .collect()
    }
    pooled = cutoffs_by_stratum.pop(None, ValidatedCutoffs({}))
    return QualityRules(stratum, cutoffs_by_stratum, pooled)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules, text: str = "text"
) -> DataFrame:
    """Add the `compute_text_signals` counts, `base_failed`, `broken_rule` (null if none) and `kept`.

    Columns with those names are replaced. Null or empty text has no words and fails the base rules.
    A metric equal to its cutoff passes. Duplicate rows are preserved, and there is no shuffle.
    """
    temp_col = temp_column_name()
    signals = col(temp_col)
    fields = signals.withField("base_failed", fails_base_rules(signals)).withField(
        "broken_rule", rules.broken_rule(signals, docs[rules.stratum])
    )
    result = with_struct_fields(
        docs.withColumn(temp_col, compute_text_signals(docs[text])), fields
    ).drop(temp_col)
    return result.withColumn("kept", col("broken_rule").isNull())


def filter_by_quality(
    docs: DataFrame, rules: QualityRules, text: str = "text"
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    temp_col = temp_column_name()
    passes_rules = rules.broken_rule(col(temp_col), docs[rules.stratum]).isNull()
    return (
        docs.withColumn(temp_col, compute_text_signals(docs[text]))
        .filter(passes_rules)
        .drop(temp_col)
    )
