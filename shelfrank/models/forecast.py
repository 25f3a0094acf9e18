"""Top-down forecasts of daily interactions per product.

Most products have too little data to estimate their own weekly seasonality, so total shop volume is
forecast per weekday and allocated in proportion to each product's recent share.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
)

from shelfrank.functions.time import DAY, WEEK, as_utc, utc_date, utc_midnight
from shelfrank.operators.events import filter_events_before, get_distinct_interactions
from shelfrank.session import materialize
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import read_clickstream


def forecast_shop_volume(
    totals: dict[date, int], first_day: date, day: date, decay: float
) -> float:
    """Return the exponentially weighted mean of the daily `totals` before `first_day`.

    Uses only dates on the same weekday as `day`, falling back to all dates if there are none.
    """
    history_days = (first_day - min(totals, default=first_day)).days
    weights = {first_day - age * DAY: decay**age for age in range(1, history_days + 1)}
    weights = {
        past_day: w
        for past_day, w in weights.items()
        if past_day.weekday() == day.weekday()
    } or weights
    if not weights:
        return 0.0
    return sum(totals.get(past_day, 0) * w for past_day, w in weights.items()) / sum(
        weights.values()
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 3,
    half_life: timedelta = WEEK,
) -> DataFrame:
    """Return forecast and actual daily interactions per known product for `days` from `as_of`."""
    first_day = as_utc(as_of).date()
    horizon = [first_day + step * DAY for step in range(days)]
    decay = 0.5 ** (DAY / half_life)
    events = filter_events_before(
        read_clickstream(spark, data_dir), utc_midnight(lit(first_day + days * DAY))
    )
    daily_counts = materialize(
        get_distinct_interactions(events)
        .groupBy("product_id", utc_date("ts").alias("day"))
        .count(),
        "daily-demand",
    )

    history = daily_counts.filter(col("day") < first_day)
    age = datediff(lit(first_day), "day")
    totals = dict(history.groupBy("day").sum("count").collect())
    decayed_total = sum(
        count * decay ** (first_day - day).days for day, count in sorted(totals.items())
    )
    share = try_divide(F.sum(col("count") * F.pow(lit(decay), age)), lit(decayed_total))
    volumes = [
        struct(
            lit(day).alias("day"),
            lit(forecast_shop_volume(totals, first_day, day, decay)).alias("volume"),
        )
        for day in horizon
    ]
    return (
        history.groupBy("product_id")
        .agg(coalesce(share, lit(0.0)).alias("share"))
        .select("*", inline(array(*volumes)))
        .join(
            daily_counts.filter(col("day") >= first_day), ["product_id", "day"], "left"
        )
        .select(
            "product_id",
            col("day").alias("forecast_date"),
            coalesce("count", lit(0)).alias("actual"),
            F.round(col("share") * col("volume"), 6).alias("forecast"),
        )
    )
