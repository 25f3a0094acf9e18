"""Promotion lift from an A/B test that withheld promotions from a random half of visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, sqrt, try_divide, when

from shelfrank.operators.promotions import add_prices_asof, build_offers_by_scope
from shelfrank.sources.readers import (
    read_product_changes,
    read_promo_rules,
    read_promo_trial,
)

_Z_95 = 1.96


def promo_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each promotion's incremental purchases and lift against the control arm.

    Purchases in both arms are attributed to the product's best rule at purchase time. Under the
    null hypothesis, each falls in the promoted arm with probability 0.5. The confidence interval is
    the Wilson score interval for that probability, converted to odds. It has no upper bound when
    there are no control purchases.
    """
    trial = read_promo_trial(spark, data_dir).filter(
        col("arm").isin("promoted", "control")
    )
    offers = build_offers_by_scope(read_promo_rules(spark, data_dir))
    priced = add_prices_asof(
        trial.distinct(), read_product_changes(spark, data_dir), offers
    )
    promoted, control = (count_if(col("arm") == arm) for arm in ("promoted", "control"))
    pseudocount = _Z_95**2 / 2
    margin = _Z_95 * sqrt(promoted / (promoted + control) * control + pseudocount / 2)
    return (
        priced.dropna(subset=["rule_id"])
        .groupBy("rule_id")
        .agg(
            promoted.alias("promoted_purchases"),
            control.alias("control_purchases"),
            (promoted - control).alias("extra_purchases"),
            try_divide(promoted, control).alias("lift"),
            (
                (promoted + pseudocount - margin) / (control + pseudocount + margin)
            ).alias("lift_low"),
            when(
                control > 0,
                (promoted + pseudocount + margin) / (control + pseudocount - margin),
            ).alias("lift_high"),
        )
    )
