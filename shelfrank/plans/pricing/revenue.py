"""Revenue and promotion cost reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
)

from shelfrank.functions.time import utc_date
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import dedup_events, is_event_type
from shelfrank.operators.promotions import add_prices_asof, build_offers_by_scope
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)

# Revenue report grains, indexed by the number of rolled-up dimensions.
_GRAINS = ["brand", "category", "day", "total"]


def _extract_purchases(events: DataFrame) -> DataFrame:
    columns = "event_id", "ts", "user_id", "product_id", "value_cents"
    purchases = dedup_events(events.filter(is_event_type("purchase")).select(*columns))
    return purchases.withColumn("event_date", utc_date("ts"))


def promo_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase counts and discount totals by day and applied promotion."""
    priced = add_prices_asof(
        _extract_purchases(read_clickstream(spark, data_dir)),
        read_product_changes(spark, data_dir),
        build_offers_by_scope(read_promo_rules(spark, data_dir)),
    )
    return (
        priced.dropna(subset=["price_cents"])
        .groupBy("event_date", "rule_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            F.sum("price_cents").alias("list_cents"),
            F.sum(col("price_cents") - col("final_price_cents")).alias(
                "discount_cents"
            ),
            F.sum("final_price_cents").alias("net_cents"),
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, buyers and revenue by day, category and brand, with subtotals."""
    dimensions = "event_date", "category", "brand"
    purchases = enrich_asof(
        _extract_purchases(read_clickstream(spark, data_dir)),
        read_product_changes(spark, data_dir),
        "product_id",
        ["category", "brand"],
    )
    return (
        purchases.rollup(*dimensions)
        .agg(
            get(lit(_GRAINS), bit_count(grouping_id())).alias("grain"),
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            F.sum(coalesce("value_cents", lit(0))).alias("revenue_cents"),
        )
        .select("grain", *dimensions, "purchases", "buyers", "revenue_cents")
    )
