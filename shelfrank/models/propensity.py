"""Purchase propensity model."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count_distinct,
    count_if,
    log1p,
    when,
)

from shelfrank.functions.time import (
    DAY,
    WEEK,
    elapsed,
    to_timestamp_column,
    in_time_range,
)
from shelfrank.models.logistic import fit_logistic, with_probability
from shelfrank.operators.events import (
    filter_events_before,
    get_distinct_interactions,
    is_event_type,
)
from shelfrank.session import materialize
from shelfrank.sources.readers import read_clickstream

PROPENSITY_AS_OF = datetime(2024, 1, 24, tzinfo=UTC)

_FEATURES = ("views", "clicks", "purchases", "active_days", "idle_days")


def build_propensity_examples(
    events: DataFrame, cutoff: datetime, horizon: timedelta, lookback: timedelta
) -> DataFrame:
    """Build features and a `purchased` label for each user seen before `cutoff`.

    The label covers the `horizon` starting at the cutoff. Features cover a fixed `lookback` window
    before it, so they are comparable across cutoffs.
    """
    is_recent = in_time_range("ts", cutoff - lookback, cutoff)
    age_days = elapsed("ts", cutoff, DAY)
    idle_days = F.min(when(is_recent, age_days).otherwise(lookback / DAY))
    return (
        get_distinct_interactions(filter_events_before(events, cutoff + horizon))
        .groupBy("user_id")
        .agg(
            log1p(count_if(is_recent & is_event_type("view"))).alias("views"),
            log1p(count_if(is_recent & is_event_type("click"))).alias("clicks"),
            log1p(count_if(is_recent & is_event_type("purchase"))).alias("purchases"),
            log1p(count_distinct(when(is_recent, ceil(age_days)))).alias("active_days"),
            log1p(idle_days).alias("idle_days"),
            bool_or(
                is_event_type("purchase") & (col("ts") >= to_timestamp_column(cutoff))
            ).alias("purchased"),
            F.min("ts").alias("first_ts"),
        )
        .filter(col("first_ts") < to_timestamp_column(cutoff))
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = PROPENSITY_AS_OF,
    horizon: timedelta = WEEK,
    lookback: timedelta = 2 * WEEK,
) -> DataFrame:
    """Predict each user's probability of purchasing within `horizon` of `as_of`.

    The model is trained on the preceding period of the same length. Features come from the user's
    activity in the `lookback` window before each period.
    """
    events = read_clickstream(spark, data_dir)
    training = materialize(
        build_propensity_examples(events, as_of - horizon, horizon, lookback)
    )
    model = fit_logistic(training, _FEATURES, "purchased")
    scored = with_probability(
        build_propensity_examples(events, as_of, horizon, lookback),
        model,
        "purchase_probability",
    )
    return scored.select("user_id", "purchased", "purchase_probability")
