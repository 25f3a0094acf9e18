"""Match promotion rules to priced rows and apply the best discount.

A rule is scoped to a category, a brand, both or neither. A row can match at most four scopes, so
matching uses four equi-joins to a table with one row per scope. This avoids row fan-out and
re-aggregation, and supports streaming input with a static rule history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from shelfrank.functions.money import FULL_PRICE_BPS, apply_discount
from shelfrank.functions.time import Instant, in_time_range
from shelfrank.operators.changelog import (
    CHANGE_ORDER,
    enrich_asof,
    is_upsert,
    latest_by_key,
    with_valid_to,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import collapse_to_periods
from shelfrank.session import materialize

PRICE_INPUTS = ("category", "brand", "price_cents")
PRICE_COLUMNS = ("price_cents", "rule_id", "final_price_cents")


def build_offers_by_scope(rule_changes: DataFrame) -> DataFrame:
    """Return one row per `scope` with its `offers`: valid rule versions and their active periods.

    A version is active while it is current and its campaign is running. Versions with a null
    required field or an out-of-range discount are dropped. Rules are written by hand, so the arrays
    do not grow with traffic, and each row must be checked against all offers in its scopes anyway.
    """
    required_cols = [
        "min_price_cents",
        "discount_bps",
        "priority",
        "starts_at",
        "ends_at",
    ]
    # Field order makes the maximum struct the best offer: by priority, discount, then lowest ID.
    offer = struct(
        "priority",
        "discount_bps",
        bitwise_not("rule_id").alias("seniority"),
        "rule_id",
        "version",
        "min_price_cents",
        "active_from",
        "active_to",
    )
    replaced_at = lead("ts").over(Window.partitionBy("rule_id").orderBy(*CHANGE_ORDER))
    return (
        rule_changes.withColumn("active_from", greatest("ts", "starts_at"))
        .withColumn("active_to", least(replaced_at, "ends_at"))
        .filter(is_upsert() & (col("active_from") < col("active_to")))
        .filter(col("discount_bps").between(0, FULL_PRICE_BPS))
        .dropna(subset=required_cols)
        .groupBy(struct("category", "brand").alias("scope"))
        .agg(collect_list(offer).alias("offers"))
    )


def with_offers(df: DataFrame, offers_by_scope: DataFrame) -> DataFrame:
    """Add the `offers` from each row's four matching scopes, regardless of active period."""
    category, brand, price = (col(name) for name in PRICE_INPUTS)
    any_category, any_brand = (
        lit(None).cast("string").alias(n) for n in ("category", "brand")
    )
    scopes = [
        when(category.isNotNull() & brand.isNotNull(), struct(category, brand)),
        when(category.isNotNull(), struct(category, any_brand)),
        when(brand.isNotNull(), struct(any_category, brand)),
        when(price.isNotNull(), struct(any_category, any_brand)),
    ]
    joined, offer_arrays = df, []
    for i, scope in enumerate(scopes):
        lookup_df = offers_by_scope.toDF("_scope", f"_offers_{i}")
        joined = lookup_join(
            joined.withColumn("_scope", scope), lookup_df, ["_scope"], "left"
        )
        offer_arrays.append(coalesce(f"_offers_{i}", array()))
    return joined.select(*df.columns, concat(*offer_arrays).alias("offers"))


def _matching_offers(at: Instant) -> Column:
    def is_applicable(offer: Column) -> Column:
        is_active = in_time_range(at, offer["active_from"], offer["active_to"])
        return is_active & (col("price_cents") >= offer["min_price_cents"])

    return F.filter("offers", is_applicable)


def _with_best_offer(df_with_offers: DataFrame, at: Instant) -> DataFrame:
    discount = coalesce("_best.discount_bps", lit(0))
    return (
        df_with_offers.withColumn("_best", array_max(_matching_offers(at)))
        .withColumn("rule_id", col("_best.rule_id"))
        .withColumn("final_price_cents", apply_discount(col("price_cents"), discount))
        .drop("offers", "_best")
    )


def match_promos(df: DataFrame, offers_by_scope: DataFrame, at: Instant) -> DataFrame:
    """Left-join each row to all rules that apply at `at`. Unmatched rows get null rule columns."""
    matched = with_offers(df, offers_by_scope).withColumn(
        "_offer", explode_outer(_matching_offers(at))
    )
    return matched.select(
        *df.columns,
        "_offer.rule_id",
        col("_offer.version").alias("rule_version"),
        "_offer.discount_bps",
        "_offer.priority",
    )


def apply_best_promo(
    df: DataFrame, offers_by_scope: DataFrame, at: Instant
) -> DataFrame:
    """Add the best `rule_id` at `at`, if any, and `final_price_cents`. Discounts never stack."""
    return _with_best_offer(with_offers(df, offers_by_scope), at)


def price_catalog(
    product_changes: DataFrame, offers_by_scope: DataFrame, as_of: Instant
) -> DataFrame:
    """Return the list price, best rule and final price of every product active at `as_of`."""
    catalog = latest_by_key(product_changes, "product_id", as_of)
    return apply_best_promo(catalog, offers_by_scope, as_of).select(
        "product_id", *PRICE_COLUMNS
    )


def add_prices_asof(
    df: DataFrame,
    product_changes: DataFrame,
    offers_by_scope: DataFrame,
    at: Instant = "ts",
) -> DataFrame:
    """Add the product's list price, best rule and final price as of each row's timestamp."""
    enriched = enrich_asof(df, product_changes, "product_id", PRICE_INPUTS, at)
    return apply_best_promo(enriched, offers_by_scope, at).select(
        *df.columns, *PRICE_COLUMNS
    )


def build_price_history(
    product_changes: DataFrame, offers_by_scope: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of list price, rule and final price while a product is active."""
    changes = product_changes.select("product_id", "ts", "version", "op", *PRICE_INPUTS)
    start, end = col("ts"), col("valid_to")
    versions = with_valid_to(changes, "product_id").filter(~end.eqNullSafe(start))

    # Within a product version, the price can only change when one of its offers starts or ends.
    offer_bounds = concat("offers.active_from", "offers.active_to")
    inner_bounds = F.filter(
        offer_bounds, lambda at: (at > start) & (end.isNull() | (at < end))
    )
    change_points = with_offers(versions, offers_by_scope).select(
        "product_id",
        is_upsert().alias("live"),
        "price_cents",
        "offers",
        explode(array_union(array(start), inner_bounds)).alias("ts"),
    )
    prices = materialize(_with_best_offer(change_points, "ts"), "price-moments")
    return (
        collapse_to_periods(prices, "product_id", ["live", *PRICE_COLUMNS])
        .filter("live")
        .drop("live")
    )
