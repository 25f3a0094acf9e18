"""Stockouts and restocks: lost demand, substitute products and user alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    call_function,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shelfrank.functions.time import MICROSECOND, WEEK, shift_time
from shelfrank.operators.changelog import (
    is_upsert,
    join_periods,
    get_latest_changes,
    latest_by_key,
)
from shelfrank.operators.events import (
    USER_PRODUCT,
    get_distinct_interactions,
    get_first_purchases,
    is_event_type,
    filter_product_events,
)
from shelfrank.operators.joins import cumulative_join, asof_join, lookup_join
from shelfrank.operators.ordering import (
    collapse_to_periods,
    top_n_per_group,
    with_previous,
)
from shelfrank.session import materialize
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import read_clickstream, read_product_changes

# The widest range of prices, in cents, that one task handles for one category.
_PRICE_BUCKET_SIZE = 256


def _effective_changes(product_changes: DataFrame) -> DataFrame:
    """Deduplicate to the latest change per product and timestamp."""
    return get_latest_changes(product_changes, "product_id", "ts")


def find_out_of_stock_periods(product_changes: DataFrame) -> DataFrame:
    """Return maximal periods `[valid_from, valid_to)` when a product is active but out of stock."""
    is_out_of_stock = is_upsert() & col("in_stock").eqNullSafe(False)
    stock_states = _effective_changes(product_changes).withColumn(
        "sold_out", is_out_of_stock
    )
    return (
        collapse_to_periods(stock_states, "product_id", ["sold_out"])
        .filter("sold_out")
        .drop("sold_out")
    )


def stockout_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods, with interaction and user counts for each."""
    stockouts = materialize(
        find_out_of_stock_periods(read_product_changes(spark, data_dir)), "spells"
    )
    stockout_products = stockouts.select("product_id").distinct()
    interactions = get_distinct_interactions(read_clickstream(spark, data_dir))
    interactions = lookup_join(
        interactions, stockout_products, ["product_id"], "left_semi"
    )
    stockout_key = ["product_id", "valid_from"]
    demand = (
        join_periods(interactions, stockouts, "product_id")
        .groupBy(*stockout_key)
        .agg(
            count_if(is_event_type("view")).alias("views"),
            count_if(is_event_type("click")).alias("clicks"),
            count_if(is_event_type("purchase")).alias("purchases"),
            count_distinct("user_id").alias("users"),
        )
    )
    report = stockouts.join(demand, stockout_key, "left").fillna(0)
    return report.withColumnsRenamed({"valid_from": "out_from", "valid_to": "out_to"})


def find_substitutes_by_price(catalog: DataFrame, count: int) -> DataFrame:
    """Match each out-of-stock product to the `count` closest-priced in-stock ones in its category.

    In-stock products are sorted by price in both directions, with the preceding few attached as lag
    columns. An out-of-stock product then needs only the last row at or before its price in each
    direction.
    """
    partition_cols = ["category", "rising"]
    sort_key = when(col("rising"), col("price_cents")).otherwise(
        bitwise_not("price_cents")
    )

    def explode_sort_directions(products: DataFrame) -> DataFrame:
        exploded = products.withColumn("rising", explode(lit([True, False])))
        return exploded.withColumn("position", sort_key)

    priced = catalog.dropna(subset=["category", "price_cents"])
    # Price ties go to the lowest ids, so keep only those and make them sort last.
    candidates = top_n_per_group(
        priced.filter("in_stock"), ["category", "price_cents"], ["product_id"], count
    ).withColumn("seniority", bitwise_not("product_id"))
    substitute = struct("product_id", "price_cents")
    lag_cols = [f"earlier_{offset}" for offset in range(1, count)]
    lagged_candidates = with_previous(
        explode_sort_directions(candidates),
        partition_cols,
        ["position", "seniority"],
        substitute,
        lag_cols,
        slices=call_function("div", col("position"), lit(_PRICE_BUCKET_SIZE)),
    )
    matched = cumulative_join(
        explode_sort_directions(priced.filter(~col("in_stock"))),
        materialize(lagged_candidates, "shelf"),
        partition_cols,
        position=col("position"),
        mark_position=col("position"),
        slice_width=_PRICE_BUCKET_SIZE,
        value=struct(
            "position", "seniority", array(substitute, *lag_cols).alias("offers")
        ),
        combine=F.max,
        name="nearest",
    )
    substitutes = (
        matched.withColumn("offer", explode(array_compact("nearest.offers")))
        .select(
            "product_id",
            col("offer.product_id").alias("substitute_id"),
            F.abs(col("offer.price_cents") - col("price_cents")).alias(
                "price_gap_cents"
            ),
        )
        .distinct()
    )
    ranked = top_n_per_group(
        substitutes, ["product_id"], ["price_gap_cents", "substitute_id"], count
    )
    return ranked.select("product_id", "rank", "substitute_id", "price_gap_cents")


def substitute_products(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, count: int = 3
) -> DataFrame:
    """Find in-stock substitutes for out-of-stock products by category and nearest price."""
    catalog = latest_by_key(read_product_changes(spark, data_dir), "product_id", as_of)
    return find_substitutes_by_price(
        catalog.select("product_id", "category", "price_cents", "in_stock"), count
    )


def detect_product_alerts(product_changes: DataFrame, drop_percent: int) -> DataFrame:
    """Detect restocks and in-stock price drops of at least `drop_percent`, with `alert_ts`."""
    state = when(is_upsert(), struct("price_cents", "in_stock"))
    transitions = with_previous(
        _effective_changes(product_changes), ["product_id"], ["ts"], state, ["old"]
    )
    old_price, new_price = (
        col(name).cast("decimal(20)") for name in ("old.price_cents", "price_cents")
    )
    is_price_drop = (old_price > 0) & (
        new_price * 100 <= old_price * (100 - drop_percent)
    )
    alert_types = array(
        when(is_price_drop, "price_drop"), when(~col("old.in_stock"), "back_in_stock")
    )
    return transitions.filter(is_upsert() & col("in_stock")).select(
        "product_id",
        explode(array_compact(alert_types)).alias("kind"),
        col("ts").alias("alert_ts"),
        "price_cents",
    )


def product_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_percent: int = 10,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Find users to notify of a price drop or restock on a product they recently viewed or clicked.

    Only a user's earliest alert is needed, so each event joins to just the next alert of each type.
    """
    alerts = materialize(
        detect_product_alerts(read_product_changes(spark, data_dir), drop_percent),
        "news",
    )
    events = read_clickstream(spark, data_dir)
    browse_events = (
        filter_product_events(events, "view", "click")
        .select(*USER_PRODUCT, "ts")
        .distinct()
    )
    browse_events = lookup_join(
        browse_events, alerts.select("product_id", "kind").distinct(), ["product_id"]
    )
    next_alerts = asof_join(
        browse_events,
        alerts,
        ["product_id", "kind"],
        at=shift_time("ts", MICROSECOND),
        mark_at="alert_ts",
        value=struct("alert_ts", "price_cents"),
        name="news",
        combine=F.min,
        forward=True,
    )
    return (
        next_alerts.filter(col("news.alert_ts") <= shift_time("ts", lookback))
        .groupBy(*USER_PRODUCT, "kind")
        .agg(F.min("news").alias("news"))
        .join(get_first_purchases(events), USER_PRODUCT, "left")
        .filter(col("bought_at").isNull() | (col("bought_at") >= col("news.alert_ts")))
        .select(*USER_PRODUCT, "kind", "news.*")
    )
