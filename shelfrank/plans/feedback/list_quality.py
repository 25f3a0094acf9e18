"""Quality checks on published recommendation lists: validity, catalog coverage and churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.time import DAY, MICROSECOND, floor_time, shift_time, utc_date
from shelfrank.operators.changelog import build_scd2_history, enrich_asof
from shelfrank.operators.events import USER_PRODUCT, get_first_purchases
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_previous
from shelfrank.plans.feedback.responses import IMPRESSION_KEY
from shelfrank.sources.readers import (
    read_clickstream,
    read_product_changes,
    read_recommendations,
)

# One task handles at most 2**6 consecutive publishing batches per user.
_BATCH_BUCKET_BITS = 6


def recommendation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impressions whose product was unavailable, incorrectly priced or already purchased."""
    impressions = (
        read_recommendations(spark, data_dir)
        .select(
            *IMPRESSION_KEY,
            "as_of",
            "product_id",
            col("price_cents").alias("shown_cents"),
        )
        .distinct()
    )
    enriched = enrich_asof(
        impressions,
        read_product_changes(spark, data_dir),
        "product_id",
        ["version", "price_cents", "in_stock"],
        at="as_of",
    )
    is_active = col("version").isNotNull()
    violations = array(
        when(~is_active, "not_live"),
        when(is_active & ~col("in_stock").eqNullSafe(True), "out_of_stock"),
        when(
            is_active & ~col("price_cents").eqNullSafe(col("shown_cents")),
            "stale_price",
        ),
        when(col("bought_at") < col("as_of"), "already_bought"),
    )
    purchases = get_first_purchases(read_clickstream(spark, data_dir))
    return lookup_join(enriched, purchases, USER_PRODUCT, "left").select(
        *IMPRESSION_KEY, explode(array_compact(violations)).alias("fault"), "product_id"
    )


def _compute_daily_catalog_growth(product_changes: DataFrame) -> DataFrame:
    """Compute the day-over-day net change in active products at the start of each `day`."""

    def build_delta(ts_col: str, delta: int):
        next_midnight = date_add(utc_date(shift_time(ts_col, -MICROSECOND)), 1)
        return struct(next_midnight.alias("day"), lit(delta).alias("growth"))

    periods = build_scd2_history(
        product_changes.select("product_id", "ts", "version", "op"), "product_id"
    )
    deltas = periods.select(
        inline(array(build_delta("valid_from", 1), build_delta("valid_to", -1)))
    )
    return (
        deltas.dropna(subset=["day"])
        .groupBy("day")
        .agg(F.sum("growth").alias("growth"))
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily catalog coverage and the Gini coefficient of product exposure.

    To avoid pairwise comparisons, the Gini coefficient is derived from each product's rank by
    descending exposure. Products with equal exposure are grouped and share their mean rank.
    """
    changes = read_product_changes(spark, data_dir)
    impressions = read_recommendations(spark, data_dir).select(
        *IMPRESSION_KEY, "as_of", "product_id"
    )
    exposures = (
        impressions.distinct()
        .groupBy(floor_time("as_of", DAY).alias("midnight"), "product_id")
        .agg(count("*").alias("exposure"))
    )
    exposure_window = Window.partitionBy("shown_date").orderBy(desc("exposure"))
    product_count = col("products")
    impressions = col("products") * col("exposure")
    daily_stats = (
        enrich_asof(exposures, changes, "product_id", ["version"], at="midnight")
        .groupBy(utc_date("midnight").alias("shown_date"), "exposure")
        .agg(count("version").alias("products"))
        .withColumn(
            "mean_place", F.sum(product_count).over(exposure_window) - product_count / 2
        )
        .groupBy("shown_date")
        .agg(
            F.sum(product_count).alias("shown_products"),
            F.sum(impressions).alias("showings"),
            F.sum(impressions * col("mean_place")).alias("summed_places"),
        )
    )

    daily_growth = (
        _compute_daily_catalog_growth(changes)
        .agg(collect_list(struct("day", "growth")))
        .scalar()
    )
    growth_to_date = F.filter(
        "calendar", lambda entry: entry["day"] <= col("shown_date")
    )
    active_count = aggregate(
        growth_to_date, lit(0).cast("bigint"), lambda acc, entry: acc + entry["growth"]
    )
    gini_denominator = col("live_products").cast("double") * col("showings")
    return (
        daily_stats.withColumn("calendar", daily_growth)
        .withColumn("live_products", active_count)
        .select(
            "shown_date",
            "live_products",
            "shown_products",
            "showings",
            try_divide("shown_products", "live_products").alias("coverage"),
            (1 - 2 * try_divide("summed_places", gini_denominator)).alias("gini"),
        )
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's list changes from one refresh to the next."""
    list_key = ["user_id", "batch_id"]
    items = (
        read_recommendations(spark, data_dir).select(*list_key, "product_id").distinct()
    )
    lists = with_previous(
        items.groupBy(*list_key).agg(count("*").alias("size")),
        ["user_id"],
        ["batch_id"],
        struct(
            col("batch_id").alias("previous_batch_id"),
            col("size").alias("previous_size"),
        ),
        ["previous"],
        slices=shiftright("batch_id", _BATCH_BUCKET_BITS),
    ).select(*list_key, "size", "previous.*")
    previous_items = items.withColumnRenamed("batch_id", "previous_batch_id")
    overlap = col("kept")
    size = col("size")
    previous_size = col("previous_size")
    return (
        items.join(lists, list_key)
        .join(
            previous_items.withColumn("stays", lit(True)),
            previous_items.columns,
            "left",
        )
        .groupBy(*lists.columns)
        .agg(count("stays").alias("kept"))
        .select(
            *list_key,
            "previous_batch_id",
            overlap,
            (size - overlap).alias("added"),
            coalesce(previous_size - overlap, lit(0)).alias("dropped"),
            (overlap / (size + previous_size - overlap)).alias("jaccard"),
        )
    )
