"""Point-in-time catalog state, as of a fixed timestamp or each event's timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from shelfrank.operators.changelog import (
    CHANGE_ORDER,
    enrich_asof,
    is_upsert,
    latest_by_key,
    find_orphan_keys,
)
from shelfrank.operators.events import (
    dedup_events,
    get_distinct_interactions,
    interactions,
)
from shelfrank.operators.joins import asof_join, range_join
from shelfrank.session import materialize
from shelfrank.settings import AS_OF
from shelfrank.sources.feeds import PRODUCT_ATTRIBUTES
from shelfrank.sources.readers import read_clickstream, read_product_changes

SNAPSHOT_COLUMNS = ("product_id", "version", "ts", *PRODUCT_ATTRIBUTES)


def catalog_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the products that are active at `as_of`, each with its latest change."""
    changes = read_product_changes(spark, data_dir)
    return latest_by_key(changes, "product_id", as_of).select(*SNAPSHOT_COLUMNS)


def enrich_events_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each weighted interaction with the product version valid at its event time."""
    return enrich_asof(
        get_distinct_interactions(read_clickstream(spark, data_dir)),
        read_product_changes(spark, data_dir),
        "product_id",
        ["version", *PRODUCT_ATTRIBUTES],
    )


def missing_catalog_products(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the interactions with products that are not active at `as_of`."""
    events = get_distinct_interactions(read_clickstream(spark, data_dir))
    catalog = catalog_snapshot(spark, data_dir, as_of=as_of)
    return find_orphan_keys(events, catalog, "product_id").withColumnRenamed(
        "rows", "interactions"
    )


def find_stale_matches(events: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Find interactions whose correct product version arrived late, and the version used instead.

    A change is visible to an event if it took effect by the event's `ts` and arrived by its
    `arrived_at`. An as-of join finds changes that did both by the earlier timestamp, which are
    always visible. A narrow range join finds those between the two, which need an explicit check.
    """
    change = struct(
        *CHANGE_ORDER,
        "arrived_at",
        when(is_upsert(), col("price_cents")).alias("price_cents")
    )
    changes = product_changes.select(
        "product_id",
        change.alias("change"),
        greatest("ts", "arrived_at").alias("settled_at"),
    ).distinct()
    distinct_interactions = dedup_events(
        interactions(events).select("event_id", "product_id", "ts", "arrived_at")
    )

    def join_latest_change(
        df: DataFrame, event_ts_col: str, change_ts_col: str, output_col: str
    ) -> DataFrame:
        value = col("change")
        return asof_join(
            df,
            changes,
            ["product_id"],
            at=event_ts_col,
            mark_at=change_ts_col,
            value=value,
            name=output_col,
        )

    stale_matches = materialize(
        join_latest_change(distinct_interactions, "ts", "change.ts", "truth")
        .filter(col("truth.arrived_at") > col("arrived_at"))
        .withColumn("earlier", least("ts", "arrived_at"))
        .withColumn("later", greatest("ts", "arrived_at")),
        "misled-events",
    )
    asof_matches = join_latest_change(stale_matches, "earlier", "settled_at", "change")
    range_matches = range_join(
        stale_matches, changes, ["product_id"], "earlier", "later", "settled_at"
    )
    visible_range_matches = range_matches.filter(
        (col("change.ts") <= col("ts"))
        & (col("change.arrived_at") <= col("arrived_at"))
    )
    return (
        asof_matches.unionByName(visible_range_matches.drop("settled_at"))
        .groupBy("event_id", "product_id", "truth")
        .agg(F.max("change").alias("known"))
        .select(
            "event_id",
            "product_id",
            col("known.version").alias("known_version"),
            col("truth.version").alias("true_version"),
            col("known.price_cents").alias("known_price_cents"),
            col("truth.price_cents").alias("true_price_cents"),
        )
    )


def late_catalog_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the interactions that a real-time job matched to a stale product version."""
    return find_stale_matches(
        read_clickstream(spark, data_dir), read_product_changes(spark, data_dir)
    )
