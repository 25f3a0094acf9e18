"""Hot key (heavy hitter) detection for users and products, with bounded state."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from shelfrank.session import cached
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay

# Maps each tracked key kind to its source column.
_KEY_COLUMNS = {"user": "user_id", "product": "product_id"}


class HotKeys(StreamJob):
    """Maintains a Misra-Gries summary of at most `counters` keys per key kind.

    Each batch's exact counts are merged in, then the (`counters` + 1)-th largest count is
    subtracted from every count (Agarwal et al., "Mergeable summaries", PODS 2012). Regardless of
    batch boundaries, no count is underestimated by more than `total_rows / (counters + 1)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        hot_share: float = 0.005,
        counters: int = 2000,
    ) -> None:
        super().__init__(spark, folder)
        self.hot_share = hot_share
        self.counters = counters
        self.summary = self.versions(
            "summary", "key_kind string, key_id bigint, approx_rows bigint"
        )
        self.totals = self.versions("totals", "key_kind string, total_rows bigint")

    def plan(self, stream: DataFrame) -> DataFrame:
        key_structs = [
            struct(lit(kind).alias("key_kind"), col(column).alias("key_id"))
            for kind, column in _KEY_COLUMNS.items()
        ]
        return stream.select(inline(array(*key_structs))).dropna(subset=["key_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy("key_kind", "key_id").count()) as counts:
            totals = self.totals.latest(before=batch_id).union(counts.drop("key_id"))
            totals = totals.groupBy("key_kind").agg(
                F.sum("total_rows").alias("total_rows")
            )
            self.totals.write(totals, batch_id)
            merged = (
                self.summary.latest(before=batch_id)
                .union(counts)
                .groupBy("key_kind", "key_id")
            )
            self.summary.write(
                self._trim(merged.agg(F.sum("approx_rows").alias("rows"))), batch_id
            )

    def _trim(self, counts: DataFrame) -> DataFrame:
        sort_order = desc("rows"), "key_id"
        top_keys_per_kind = [
            counts.filter(col("key_kind") == kind)
            .orderBy(*sort_order)
            .limit(self.counters + 1)
            for kind in _KEY_COLUMNS
        ]
        kind_window = Window.partitionBy("key_kind")
        decrement = when(
            count("*").over(kind_window) > self.counters,
            F.min("rows").over(kind_window),
        )
        trimmed = reduce(DataFrame.union, top_keys_per_kind).withColumn(
            "approx_rows", col("rows") - decrement.otherwise(0)
        )
        return trimmed.filter(col("approx_rows") > 0)

    def result(self) -> DataFrame:
        """Return the keys whose share of rows may exceed `hot_share`, given the error bound."""
        threshold = self.hot_share - 1 / (self.counters + 1)
        batch_id = self.summary.last_batch()
        candidates = self.summary.read_batch(batch_id).join(
            self.totals.read_batch(batch_id), "key_kind"
        )
        return candidates.filter(col("approx_rows") >= col("total_rows") * threshold)


def approx_hot_keys_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Estimate which users and products account for more than 0.5% of the stream's rows."""
    return replay(HotKeys(spark, folder), data_dir, loads)
