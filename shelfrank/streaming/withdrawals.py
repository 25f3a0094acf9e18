"""Withdraw published recommendation lists once every product is purchased or out of stock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    when,
)

from shelfrank.operators.changelog import enrich_asof, is_upsert, get_latest_changes
from shelfrank.operators.events import USER_PRODUCT, filter_product_events
from shelfrank.operators.joins import asof_join, lookup_join
from shelfrank.operators.publications import REINSTATED, WITHDRAWAL_VALUES, WITHDRAWN
from shelfrank.session import materialize_with_checkpoint
from shelfrank.sources.feeds import CLICKSTREAM, PRODUCT_CHANGES, RECOMMENDATIONS
from shelfrank.sources.partitioning import BY_PRODUCT, BY_USER, DatePartitioning
from shelfrank.sources.sinks import RecordSink
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay
from shelfrank.streaming.serving import ServingTable

_LIST_KEY = ["user_id", "batch_id"]


def add_withdrawal_times(
    lists: DataFrame, purchases: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add `withdrawn_at`, the time at which the last of a list's `products` becomes unavailable.

    The value is null unless that happens before the list is replaced (`replaced_at`). A product
    becomes permanently unavailable at the earliest time, at or after `shown_at`, when it has been
    purchased or is out of stock. `purchases` holds the first purchase `ts` per user and product.
    """
    items = lists.select(
        *_LIST_KEY, "shown_at", explode("products").alias("product_id")
    )
    items = materialize_with_checkpoint(
        enrich_asof(items, changes, "product_id", ["in_stock"], "shown_at")
    )
    is_in_stock = is_upsert() & col("in_stock").eqNullSafe(True)
    stockouts = get_latest_changes(changes, "product_id", "ts").filter(~is_in_stock)
    items = asof_join(
        items,
        stockouts,
        ["product_id"],
        at="shown_at",
        mark_at="ts",
        value=col("ts"),
        name="sold_out_at",
        combine=F.min,
        forward=True,
    )
    unavailable_at = when(col("in_stock"), least("sold_out_at", "ts")).otherwise(
        col("shown_at")
    )
    depletion_times = (
        lookup_join(items, purchases, USER_PRODUCT, "left")
        .groupBy(*_LIST_KEY)
        .agg(
            when(bool_and(unavailable_at.isNotNull()), F.max(unavailable_at)).alias(
                "gone_at"
            )
        )
    )
    withdrawal_ts = when(col("gone_at").isNotNull(), greatest("gone_at", "shown_at"))
    is_before_replacement = col("replaced_at").isNull() | (
        withdrawal_ts < col("replaced_at")
    )
    return lists.join(depletion_times, _LIST_KEY).withColumn(
        "withdrawn_at", when(is_before_replacement, withdrawal_ts)
    )


class ListWithdrawals(StreamJob):
    """Republishes lists and emits a withdrawal notice when a list has no available products.

    Each micro-batch re-evaluates only the lists affected by its rows. If a withdrawal time changes
    or the withdrawal no longer applies, it publishes a superseding notice.

    Attributes:
        serving: The consumer-side view, built only from the published records.
    """

    feeds = (RECOMMENDATIONS, CLICKSTREAM, PRODUCT_CHANGES)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        key_ddl = "user_id bigint, batch_id bigint"
        timestamp_cols = ("shown_at", "replaced_at", "withdrawn_at")
        timestamp_ddl = ", ".join(f"{name} timestamp" for name in timestamp_cols)
        rec_feed = RECOMMENDATIONS
        change_feed = PRODUCT_CHANGES
        self.showings = self.table(
            "showings", rec_feed.schema, DatePartitioning("as_of"), *rec_feed.identity
        )
        self.changes = self.table(
            "changes", change_feed.schema, BY_PRODUCT, *change_feed.identity
        )
        self.purchases = self.table(
            "purchases", "user_id bigint, product_id bigint, ts timestamp", BY_USER
        )
        self.holders = self.table(
            "holders", f"product_id bigint, {key_ddl}", BY_PRODUCT
        )
        self.lists = self.table(
            "lists",
            f"{key_ddl}, {timestamp_ddl}, products array<bigint>",
            BY_USER,
            *_LIST_KEY,
        )
        self.sink = RecordSink(f"{self.folder}/published")
        self.serving = ServingTable(spark, f"{self.folder}/serving")

    def plan(
        self, recommendations: DataFrame, events: DataFrame, changes: DataFrame
    ) -> DataFrame:
        purchases = filter_product_events(events, "purchase").select(
            "event_id", *USER_PRODUCT, "ts"
        )
        combined = recommendations.unionByName(purchases, allowMissingColumns=True)
        return combined.unionByName(changes, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_recs = self.showings.append_new(
            batch_df.dropna(subset=["batch_id"]), batch_id
        )
        new_changes = self.changes.append_new(batch_df.dropna(subset=["op"]), batch_id)
        purchases = batch_df.dropna(subset=["event_id"])
        self.purchases.update(
            purchases,
            batch_id,
            lambda df: df.groupBy(*USER_PRODUCT).agg(F.min("ts").alias("ts")),
        )
        self.holders.append(new_recs, batch_id)

        lists = materialize_with_checkpoint(
            self._lists_to_judge(new_recs, purchases, new_changes, batch_id)
        )
        items = lists.select("user_id", explode("products").alias("product_id"))
        changes = materialize_with_checkpoint(
            self.changes.lookup(items.select("product_id"))
        )
        evaluated = materialize_with_checkpoint(
            add_withdrawal_times(lists, self.purchases.lookup(items), changes)
        )
        self.lists.merge(evaluated, batch_id)

        notices = self._notices(evaluated, batch_id)
        self.sink.write(
            new_recs.unionByName(notices, allowMissingColumns=True), batch_id
        )
        self.serving.write_batch(self.sink.read(self.spark, batch_id), batch_id)

    def _lists_to_judge(
        self,
        new_recs: DataFrame,
        purchases: DataFrame,
        new_changes: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the lists to re-evaluate in this micro-batch.

        A list qualifies if it has new rows, its `replaced_at` changed, or the batch holds a change
        to one of its products or a purchase by its user from before the list was replaced.
        """
        first_changes = new_changes.groupBy("product_id").agg(
            F.min("ts").alias("news_at")
        )
        product_index = self.holders.near(first_changes, batch_id)
        affected_lists = lookup_join(
            product_index, first_changes, ["product_id"]
        ).select(*_LIST_KEY, "news_at")
        buyers = purchases.groupBy("user_id").agg(F.min("ts").alias("bought_at"))
        user_ids = new_recs.select("user_id").union(buyers.select("user_id"))
        stored_lists = self.lists.lookup(
            user_ids.union(affected_lists.select("user_id")), batch_id
        )
        new_items = new_recs.selectExpr(
            *_LIST_KEY, "as_of AS shown_at", "array(product_id) AS products"
        )
        combined = stored_lists.unionByName(
            affected_lists, allowMissingColumns=True
        ).unionByName(new_items.withColumn("grew", lit(True)), allowMissingColumns=True)
        min_aggs = (F.min(name).alias(name) for name in ("shown_at", "news_at", "grew"))
        next_shown_at = lead("shown_at").over(
            Window.partitionBy("user_id").orderBy("batch_id")
        )
        lists = combined.groupBy(*_LIST_KEY).agg(
            *min_aggs,
            array_distinct(flatten(collect_list("products"))).alias("products"),
            F.max("replaced_at").alias("was_replaced_at"),
            F.max("withdrawn_at").alias("was_withdrawn_at"),
        )
        first_event_at = least("news_at", "bought_at")
        replaced_at = col("replaced_at")
        has_relevant_event = first_event_at.isNotNull() & (
            replaced_at.isNull() | (first_event_at < replaced_at)
        )
        lists = lists.withColumn("replaced_at", next_shown_at)
        return lookup_join(lists, buyers, ["user_id"], "left").filter(
            col("grew")
            | ~replaced_at.eqNullSafe(col("was_replaced_at"))
            | has_relevant_event
        )

    @staticmethod
    def _notices(evaluated: DataFrame, batch_id: int) -> DataFrame:
        withdrawn_at = col("withdrawn_at")
        notice_cols = {
            name: lit(value) for name, value in WITHDRAWAL_VALUES.items()
        } | {
            "as_of": coalesce(withdrawn_at, col("shown_at")),
            "reason": when(withdrawn_at.isNull(), REINSTATED).otherwise(WITHDRAWN),
            "score": lit(batch_id),
        }
        revised = evaluated.filter(~withdrawn_at.eqNullSafe(col("was_withdrawn_at")))
        return revised.withColumns(notice_cols).select(*_LIST_KEY, *notice_cols)

    def result(self) -> DataFrame:
        """Return the times at which each list was shown, replaced and withdrawn."""
        return self.lists.read().drop("products")


def withdraw_lists_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    num_batches: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Withdraw each published list that runs out of available products before it is replaced."""
    return replay(ListWithdrawals(spark, folder), data_dir, num_batches)
