"""Derive change records from full catalog dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    when,
)

from shelfrank.functions.time import utc_midnight
from shelfrank.operators.changelog import latest_by_key, diff_snapshots
from shelfrank.session import resolve_work_dir
from shelfrank.sources.feeds import DELETE, PRODUCT_CHANGES, UPSERT
from shelfrank.sources.readers import read_catalog_dumps, read_product_changes
from shelfrank.sources.records import encode_records, validate_records
from shelfrank.sources.tables import write_version


def diff_consecutive_dumps(dumps: DataFrame) -> DataFrame:
    """Diff each dump against the previous one, comparing all dumps in a single join."""
    deduplicated = dumps.distinct()
    dates = dumps.agg(sort_array(collect_set("dump_date"))).scalar()
    next_date = get("dates", array_position("dates", col("dump_date")).cast("int"))
    previous_dumps = deduplicated.withColumn("dates", dates).withColumn(
        "dump_date", next_date
    )
    return diff_snapshots(
        previous_dumps.dropna(subset=["dump_date"]),
        deduplicated,
        ["dump_date", "product_id"],
    )


def build_reconciliation_changes(
    product_changes: DataFrame, dumps: DataFrame
) -> DataFrame:
    """Build changes that reconcile the changelog with the latest dump at the start of its day."""
    dump_date = lit(dumps.agg(F.max("dump_date")).first()[0]).cast("date")
    dumped_at = utc_midnight(dump_date)
    target = dumps.filter(col("dump_date") == dump_date).drop("dump_date").distinct()
    catalog = latest_by_key(product_changes, "product_id", dumped_at)
    max_versions = product_changes.groupBy("product_id").agg(
        F.max("version").alias("version")
    )
    return (
        diff_snapshots(catalog, target, ["product_id"])
        .join(max_versions, "product_id", "left")
        .withColumns(
            {
                "version": coalesce("version", lit(0)) + 1,
                "ts": dumped_at,
                "op": when(col("change_type") == "delete", DELETE).otherwise(UPSERT),
            }
        )
        .select(*PRODUCT_CHANGES.payload_type.names)
    )


def catalog_dump_changes(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write inserts, updates and deletes between consecutive dumps, partitioned by dump date."""
    path = f"{resolve_work_dir(spark, 'dump-changes', folder)}/dump_changes"
    return write_version(
        diff_consecutive_dumps(read_catalog_dumps(spark, data_dir)), path, ["dump_date"]
    )


def catalog_reconcile(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write JSON change records that correct the changelog's drift from the latest dump."""
    changes = build_reconciliation_changes(
        read_product_changes(spark, data_dir), read_catalog_dumps(spark, data_dir)
    )
    records = encode_records(changes, PRODUCT_CHANGES).select(
        "record_key", "payload", "partition_no"
    )
    path = f"{resolve_work_dir(spark, 'reconcile', folder)}/repairs"
    stored = write_version(records, path, ["partition_no"])
    return validate_records(stored, PRODUCT_CHANGES).select(*changes.columns)
