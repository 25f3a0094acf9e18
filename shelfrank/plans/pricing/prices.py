"""Product prices after promotions: catalog snapshots, per-event matches and full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import promotions
from shelfrank.operators.changelog import enrich_asof
from shelfrank.operators.events import get_distinct_interactions
from shelfrank.settings import AS_OF
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_promo_rules,
)


def priced_catalog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Price every active product at `as_of` with its best promotion."""
    offers = promotions.build_offers_by_scope(read_promo_rules(spark, data_dir))
    return promotions.price_catalog(
        read_product_changes(spark, data_dir), offers, as_of
    )


def match_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every promotion that applied to each interaction at its event time."""
    interaction_events = enrich_asof(
        get_distinct_interactions(read_clickstream(spark, data_dir)),
        read_product_changes(spark, data_dir),
        "product_id",
        promotions.PRICE_INPUTS,
    )
    offers = promotions.build_offers_by_scope(read_promo_rules(spark, data_dir))
    return promotions.match_promos(interaction_events, offers, "ts").select(
        "event_id",
        "product_id",
        "price_cents",
        "rule_id",
        "rule_version",
        "discount_bps",
        "priority",
    )


def effective_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's full price history after promotions, as validity intervals."""
    offers = promotions.build_offers_by_scope(read_promo_rules(spark, data_dir))
    return promotions.build_price_history(read_product_changes(spark, data_dir), offers)
