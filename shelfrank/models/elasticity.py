"""Per-category elasticity of purchases per view with respect to list price.

Purchases are Poisson counts with mean `views * a * price ** b`. Each product has a fixed effect `a`
with a closed form, so the category's elasticity `b` depends only on within-product price changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import (
    dedup_events,
    is_event_type,
    filter_product_events,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.session import materialize
from shelfrank.sources.readers import read_clickstream, read_product_changes

# The category is wrapped in a struct to make it a null-safe join key.
_CATEGORY_KEY = "shelf"
_PRODUCT_KEYS = [_CATEGORY_KEY, "product_id"]
_TOLERANCE = 1e-7


def aggregate_by_price(events: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Count in-stock `views` and `purchases` per category, product and viewed price."""
    product_events = filter_product_events(events, "view", "purchase")
    product_events = dedup_events(
        product_events.select("event_id", "ts", "product_id", "event_type")
    )
    return (
        enrich_asof(
            product_events,
            product_changes,
            "product_id",
            ["category", "price_cents", "in_stock"],
        )
        .filter(col("in_stock") & (col("price_cents") > 0))
        .groupBy(struct("category").alias(_CATEGORY_KEY), "product_id", "price_cents")
        .agg(
            count_if(is_event_type("view")).alias("views"),
            count_if(is_event_type("purchase")).alias("purchases"),
        )
        .filter(col("views") > 0)
    )


def _newton_step(price_stats: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply one Newton step to each category's `b`, staying within the bracket `(low, high)`."""
    b = col("b")
    # Take log prices relative to the price with the largest `price ** b` so weights cannot overflow.
    x = when(b < 0, col("over_cheapest")).otherwise(-col("under_dearest"))
    weight = col("views") * exp(b * x)
    total_purchases = F.sum("purchases")
    mean = F.sum(weight * x) / F.sum(weight)
    derivatives = (
        lookup_join(price_stats, estimates, [_CATEGORY_KEY])
        .groupBy(*_PRODUCT_KEYS, "b", "low", "high")
        .agg(
            (F.sum(col("purchases") * x) - total_purchases * mean).alias("slope"),
            (
                total_purchases * (F.sum(weight * x * x) / F.sum(weight) - mean * mean)
            ).alias("bend"),
        )
        .groupBy(_CATEGORY_KEY, "b", "low", "high")
        .agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend"))
    )
    gradient = col("slope")
    low = when(gradient >= 0, b).otherwise(col("low"))
    high = when(gradient <= 0, b).otherwise(col("high"))
    newton_b = b + try_divide(gradient, "bend")
    in_bracket = (low.isNull() | (newton_b >= low)) & (
        high.isNull() | (newton_b <= high)
    )
    next_b = coalesce(
        when(in_bracket, newton_b), (low + high) / 2, 2 * b + signum(gradient)
    )
    converged = F.abs(next_b - b) <= _TOLERANCE * greatest(F.abs(b), lit(1))
    return derivatives.select(_CATEGORY_KEY, next_b, low, high, converged).toDF(
        *estimates.columns
    )


def fit_elasticities(price_stats: DataFrame) -> DataFrame:
    """Return the maximum-likelihood elasticity `b` for each category with a finite estimate."""
    product_window = Window.partitionBy(*_PRODUCT_KEYS)
    price = col("price_cents")
    min_price = F.min(price).over(product_window)
    max_price = F.max(price).over(product_window)
    price_stats = price_stats.withColumns(
        {
            "over_cheapest": log1p((price - min_price) / min_price),
            "under_dearest": log1p((max_price - price) / price),
            "informs": (min_price < max_price)
            & (F.sum("purchases").over(product_window) > 0),
        }
    )
    price_stats = materialize(price_stats.filter("informs"), "price-cells")
    null_bound = lit(None).cast("double")
    estimates = (
        price_stats.filter(col("purchases") > 0)
        .groupBy(_CATEGORY_KEY)
        .agg(least(F.max("over_cheapest"), F.max("under_dearest")).alias("room"))
        .filter(col("room") > 0)
        .select(_CATEGORY_KEY, lit(0.0), null_bound, null_bound, lit(False))
        .toDF(_CATEGORY_KEY, "b", "low", "high", "settled")
    )
    while not estimates.filter("NOT settled").isEmpty():
        estimates = materialize(_newton_step(price_stats, estimates), "elasticities")
    return estimates.select(_CATEGORY_KEY, col("b").alias("elasticity"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the list price elasticity of purchases per view for each category."""
    events = read_clickstream(spark, data_dir)
    changes = read_product_changes(spark, data_dir)
    price_stats = materialize(aggregate_by_price(events, changes), "price-cells")
    totals = price_stats.groupBy(_CATEGORY_KEY).agg(
        count_distinct("product_id").alias("products"),
        F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"),
    )
    fitted = totals.join(fit_elasticities(price_stats), _CATEGORY_KEY, "left")
    return fitted.select(
        f"{_CATEGORY_KEY}.category", "products", "views", "purchases", "elasticity"
    )
