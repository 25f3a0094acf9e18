"""Estimate the incremental purchases attributable to each promotion.

Purchases are modelled as Poisson counts with four multiplicative effects: the product, the day,
the list price relative to the product's average, and the winning promotion. A promotion's effect
is therefore estimated by comparing the same products with and without it, controlling for other
products' sales on the same days. The estimate is observational, not experimental: any confounder
specific to those products on those days is attributed to the promotion.
"""

import json
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    tanh,
    try_divide,
    try_element_at,
)

from shelfrank.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed,
    floor_time,
    shift_time,
    utc_date,
    utc_midnight,
)
from shelfrank.operators.changelog import join_periods
from shelfrank.operators.events import dedup_events, filter_product_events
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import spread
from shelfrank.operators.promotions import build_price_history, build_offers_by_scope
from shelfrank.session import cached, materialize
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)

# Offer factors stay low-cardinality as the sales history grows, unlike the day factor.
_OFFER_FACTORS = ["price_band", "rule_id"]
_FACTORS = ["day", *_OFFER_FACTORS]
# List prices within about 10% of each other share a band.
_BAND_WIDTH = math.log(1.1)
# The fit has converged once no effect changes by more than about this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_ANDERSON_HISTORY_SIZE = 6
_Z_95 = 1.96


def _build_price_periods(
    product_changes: DataFrame, promo_rules: DataFrame
) -> DataFrame:
    """Build the price history with each list price's `price_band` relative to the product mean.

    Periods without a positive price get a separate band.
    """
    history = build_price_history(product_changes, build_offers_by_scope(promo_rules))
    history = materialize(history, "timeline")
    mean_log_prices = history.groupBy("product_id").agg(
        avg(log("price_cents")).alias("usual")
    )
    band = F.round((log("price_cents") - col("usual")) / _BAND_WIDTH).cast("int")
    band = coalesce(band.cast("string"), lit("none"))
    return lookup_join(history, mean_log_prices, ["product_id"]).select(
        "product_id", "valid_from", "valid_to", "rule_id", band.alias("price_band")
    )


def _compute_hourly_shares(purchases: DataFrame) -> np.ndarray:
    """Return the share of purchases in each UTC hour, with add-one smoothing to avoid zeros."""
    hour = floor(elapsed(floor_time("ts", DAY), "ts", HOUR))
    counts = np.ones(24)
    for hour_of_day, count in purchases.groupBy(hour).count().collect():
        counts[hour_of_day] += count
    return counts / counts.sum()


def build_sales_cells(purchases: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate `days_on_sale` and `purchases` by product, day, price band and rule.

    Only days with a purchase of any product are included. Partial days are weighted by their
    typical share of purchases, so running during peak hours does not inflate a promotion's lift.
    """
    start = col("valid_from")
    end = col("valid_to")
    midnight = utc_midnight("day")
    hourly_shares = np.append(_compute_hourly_shares(purchases), 0)

    def get_cumulative_share(at: Column) -> Column:
        hours = elapsed(midnight, at, HOUR)
        full_hours = hours.cast("int")
        preceding_share = get(
            lit((hourly_shares.cumsum() - hourly_shares).tolist()), full_hours
        )
        return preceding_share + (hours - full_hours) * get(
            lit(hourly_shares.tolist()), full_hours
        )

    def overlaps_period(day: Column) -> Column:
        not_expired = end.isNull() | (day <= utc_date(shift_time(end, -MICROSECOND)))
        return (day >= utc_date(start)) & not_expired

    overlap_start = greatest(start, midnight)
    overlap_end = least(end, shift_time(midnight, DAY))
    on_sale = get_cumulative_share(overlap_end) - get_cumulative_share(overlap_start)
    exposures = (
        periods.withColumn(
            "trading_days", purchases.agg(collect_set(utc_date("ts"))).scalar()
        )
        .withColumn("day", explode(F.filter("trading_days", overlaps_period)))
        .select(
            "product_id",
            *_FACTORS,
            on_sale.alias("days_on_sale"),
            lit(0).alias("purchases"),
        )
    )
    sales = join_periods(purchases, periods, "product_id").withColumn(
        "day", utc_date("ts")
    )
    combined = exposures.union(sales.select("product_id", *_FACTORS, lit(0.0), lit(1)))
    # Nearly every row has a unique grouping key, so map-side aggregation would only waste memory.
    (num_days,) = purchases.agg(count_distinct(utc_date("ts"))).first()
    (estimated_cells,) = periods.agg(
        F.count("*") + approx_count_distinct("product_id") * num_days
    ).first()
    return (
        spread(combined, ["product_id", "day"], estimated_cells)
        .groupBy("product_id", *_FACTORS)
        .agg(
            F.sum("days_on_sale").alias("days_on_sale"),
            F.sum("purchases").alias("purchases"),
        )
    )


def _level_name(factor: str) -> Column:
    """Return the name of the row's factor level, such as `rule_id=7`, or null if it has none."""
    return concat(lit(f"{factor}="), col(factor).cast("string"))


def _lookup_level_value(values: pd.Series, factor: str) -> Column:
    """Look up the value for the row's factor level, defaulting to 0."""
    values_json = json.dumps(values.filter(like=f"{factor}=").to_dict())
    value_map = from_json(lit(values_json), "map<string, double>")
    return coalesce(try_element_at(value_map, _level_name(factor)), lit(0.0))


def _compute_marginals(
    cells: DataFrame, day_effects: DataFrame, effects: pd.Series
) -> DataFrame:
    """Compute `expected` purchases and the residual (`surplus`) per day, price band and rule.

    Uses the maximum-likelihood product rates. `day_weight` and `day_pull` are the Hessian and the
    gradient of the day effect.
    """
    product_window = Window.partitionBy("product_id")
    day_window = Window.partitionBy("day")
    log_rate = col("day_effect") + sum(
        _lookup_level_value(effects, f) for f in _OFFER_FACTORS
    )
    exposure = col("days_on_sale") * exp(log_rate)
    rate = try_divide(
        F.sum("purchases").over(product_window), F.sum(exposure).over(product_window)
    )
    return (
        cells.join(day_effects, "day")
        .withColumn("expected", coalesce(rate * exposure, lit(0.0)))
        .groupBy(*_FACTORS, "day_effect")
        .agg(F.sum("expected").alias("expected"), F.sum("purchases").alias("purchases"))
        .withColumn("surplus", col("purchases") - col("expected"))
        .withColumn("day_weight", F.sum("expected").over(day_window) + 1)
        .withColumn("day_pull", F.sum("surplus").over(day_window) - col("day_effect"))
    )


def _build_newton_system(marginals: DataFrame) -> tuple[pd.DataFrame, pd.Series]:
    """Build the Hessian and gradient of the band and rule effects, eliminating the day effects.

    Day effects do not interact, so Spark can eliminate each independently (a Schur complement).
    The size of the collected result depends on the bands and rules, not on date range or traffic.
    """
    levels = explode(array_compact(array(*map(_level_name, _OFFER_FACTORS))))
    by_level = marginals.withColumn("level", levels)
    expected = col("expected")
    weight = col("day_weight")
    daily = by_level.groupBy("day", "day_weight", "level").agg(
        F.sum(expected).alias("expected")
    )
    level_pairs = daily.join(
        daily.select("day", "level", expected).toDF("day", "other", "its"), "day"
    )
    terms = [
        by_level.selectExpr(
            "level", "''", "surplus - expected * day_pull / day_weight"
        ),
        by_level.select("level", levels, expected),
        level_pairs.select("level", "other", -expected * col("its") / weight),
    ]
    entries = reduce(DataFrame.union, terms).toDF("level", "other", "value")
    totals = (
        entries.groupBy("level", "other").agg(F.sum("value").alias("value")).toPandas()
    )
    matrix = totals.pivot(index="level", columns="other", values="value")
    matrix = matrix.reindex(columns=["", *matrix.index]).fillna(0.0)
    return matrix[matrix.index], matrix[""]


def _anderson_step(iterates: list[np.ndarray], steps: list[np.ndarray]) -> np.ndarray:
    """Apply Anderson acceleration to the latest step using the preceding iterations.

    Refitting the product rates cancels most of each step, so plain steps would converge slowly.
    """
    iterate_diffs = np.diff(iterates, axis=0).T
    step_diffs = np.diff(steps, axis=0).T
    return (
        steps[-1]
        - (iterate_diffs + step_diffs)
        @ np.linalg.lstsq(step_diffs, steps[-1], rcond=1e-3)[0]
    )


def _fit_effects(cells: DataFrame) -> tuple[pd.Series, pd.Series]:
    """Estimate the log effect and standard error of each band and rule using Newton's method.

    All effects have a standard normal prior, so collinear effects, such as a site-wide sale and
    the days it runs, get large standard errors instead of arbitrary values.
    """
    effects = pd.Series(dtype=float)
    iterates = []
    steps = []
    day_effects = materialize(
        cells.select("day", lit(0.0).alias("day_effect")).distinct()
    )
    while True:
        marginals = materialize(
            _compute_marginals(cells, day_effects, effects), "margins"
        )
        hessian, gradient = _build_newton_system(marginals)
        # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that forked to start Spark.
        covariance = np.linalg.pinv(
            hessian.to_numpy(float) + np.eye(len(gradient)), hermitian=True
        )
        effects = effects.reindex(gradient.index, fill_value=0.0)
        iterates.append(effects.to_numpy(float))
        steps.append(covariance @ (gradient - effects).to_numpy(float))
        step = _anderson_step(
            iterates[-_ANDERSON_HISTORY_SIZE:], steps[-_ANDERSON_HISTORY_SIZE:]
        )
        step = pd.Series(step / np.abs(step).max(initial=1), gradient.index)
        effects = effects + step
        max_step = np.abs(steps[-1]).max(initial=0)

        offer_term = F.sum(
            col("expected") * sum(_lookup_level_value(step, f) for f in _OFFER_FACTORS)
        )
        day_step = tanh((F.max("day_pull") - offer_term) / F.max("day_weight"))
        day_updates = marginals.groupBy("day", "day_effect").agg(day_step.alias("move"))
        day_effects = materialize(
            day_updates.withColumn("day_effect", col("day_effect") + col("move"))
        )
        if (
            max_step < _CONVERGENCE_TOLERANCE
            and day_effects.where(F.abs("move") >= _CONVERGENCE_TOLERANCE).isEmpty()
        ):
            break
    # Demand spikes cause overdispersion relative to Poisson, so scale the standard errors to match.
    variance_ratio = F.sum(col("surplus") ** 2) / greatest(F.sum("expected"), lit(1))
    dispersion = max(1, marginals.agg(variance_ratio).first()[0] or 1)
    return effects, pd.Series(
        np.sqrt(covariance.diagonal() * dispersion), effects.index
    )


def estimate_rule_effects(cells: DataFrame) -> DataFrame:
    """Return each rule's reach, total and incremental purchases, and `lift` with a 95% interval.

    Product rates and day effects stay in Spark and are refitted on each iteration. The interval
    treats the product rates as known, so it somewhat understates the uncertainty.
    """
    partitioned = spread(cells, ["product_id"], cells.count())
    with cached(partitioned.sortWithinPartitions("product_id")) as by_product:
        effects, std_errors = _fit_effects(by_product)
    effect = _lookup_level_value(effects, "rule_id")
    margin = _lookup_level_value(std_errors, "rule_id") * _Z_95
    return (
        cells.dropna(subset=["rule_id"])
        .groupBy("rule_id")
        .agg(
            count_distinct("product_id").alias("products"),
            F.round(F.sum("days_on_sale"), 6).alias("product_days"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumns(
            {
                "extra_purchases": col("purchases") * (1 - exp(-effect)),
                "lift": exp(effect),
                "lift_low": exp(effect - margin),
                "lift_high": exp(effect + margin),
            }
        )
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental purchases, controlling for product, price and day."""
    changes = read_product_changes(spark, data_dir)
    rules = read_promo_rules(spark, data_dir)
    purchases = filter_product_events(read_clickstream(spark, data_dir), "purchase")
    purchases = materialize(
        dedup_events(purchases.select("event_id", "ts", "product_id"))
    )
    return estimate_rule_effects(
        materialize(build_sales_cells(purchases, _build_price_periods(changes, rules)))
    )
