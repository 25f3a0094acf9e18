"""Current prices, updated incrementally from the catalog and promotion streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.time import in_time_range
from shelfrank.operators.changelog import is_upsert, get_latest_changes, diff_snapshots
from shelfrank.operators.promotions import (
    PRICE_COLUMNS,
    apply_best_promo,
    build_offers_by_scope,
)
from shelfrank.session import cached
from shelfrank.sources.feeds import PRODUCT_CHANGES, PROMO_RULES
from shelfrank.sources.partitioning import BY_PRODUCT
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay


def _filter_active_rules(rules: DataFrame, as_of: Column) -> DataFrame:
    return rules.filter(is_upsert() & in_time_range(as_of, "starts_at", "ends_at"))


class LivePrices(StreamJob):
    """Maintains each active product's final price as of the maximum `ts` read from either stream.

    A batch reprices only the buckets containing its products. If the set of active rules changes,
    through a rule change or a campaign starting or ending, all buckets are repriced. Only buckets
    with a price change are written.
    """

    feeds = (PRODUCT_CHANGES, PROMO_RULES)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.catalog = self.table("catalog", PRODUCT_CHANGES.schema, BY_PRODUCT)
        self.rules = self.versions("rules", PROMO_RULES.schema)
        self.clock = self.high_water("ts")
        self.prices = self.table(
            "prices",
            "product_id bigint, price_cents bigint, rule_id bigint, final_price_cents bigint",
            BY_PRODUCT,
            "product_id",
        )

    def plan(self, product_changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
        return product_changes.unionByName(rule_changes, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_rules = self.rules.latest(before=batch_id)
        with cached(batch_df):
            product_changes = batch_df.dropna(subset=["product_id"])
            self.catalog.update(
                product_changes,
                batch_id,
                lambda changes: get_latest_changes(changes, "product_id"),
            )
            rule_changes = batch_df.dropna(subset=["rule_id"]).select(
                *PROMO_RULES.columns
            )
            rules = self.rules.write(
                get_latest_changes(previous_rules.union(rule_changes), "rule_id"),
                batch_id,
            )
            self.clock.advance(batch_df, batch_id)

        (previous_ts,), (current_ts,) = self.clock.marks(
            before=batch_id
        ), self.clock.marks(before=batch_id + 1)
        active_rules_diff = diff_snapshots(
            _filter_active_rules(previous_rules, previous_ts),
            _filter_active_rules(rules, current_ts),
            ["rule_id"],
        )
        buckets = (
            self.catalog.changed(batch_id, batch_id + 1)
            if active_rules_diff.isEmpty()
            else None
        )
        active_products = self.catalog.read(batch_id + 1, buckets).filter(is_upsert())
        new_prices = apply_best_promo(
            active_products, build_offers_by_scope(rules), current_ts
        ).select("product_id", *PRICE_COLUMNS)
        price_changes = diff_snapshots(
            self.prices.read(batch_id, buckets), new_prices, ["product_id"]
        )
        self.prices.merge(price_changes, batch_id, clear=col("change_type") == "delete")

    def result(self) -> DataFrame:
        return self.prices.read()


def live_prices_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None
) -> DataFrame:
    """Maintain current final prices, repricing all affected products when a rule changes."""
    return replay(LivePrices(spark, folder), data_dir, loads)
