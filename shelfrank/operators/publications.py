"""Read published recommendations and the status records that withdraw or reinstate a list.

A status record has rank 0 and no product. It belongs to a list like any other row, so with a newer
batch ID it replaces the user's list with an empty one. If a list has several status records, the
one with the highest `score` takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, rank

WITHDRAWN = "withdrawn"
REINSTATED = "reinstated"

# Values for the required columns of a withdrawal record.
WITHDRAWAL_VALUES = {"rank": 0, "product_id": 0, "score": 0, "reason": WITHDRAWN}


def is_status_record() -> Column:
    """Return whether the row is a list status record rather than a recommendation."""
    return (col("rank") == 0) & col("reason").isin(WITHDRAWN, REINSTATED)


def newest_lists(published: DataFrame) -> DataFrame:
    """Return the distinct rows of each user's latest `batch_id`, including status records."""
    batch_rank = rank().over(Window.partitionBy("user_id").orderBy(desc("batch_id")))
    return (
        published.distinct()
        .withColumn("age", batch_rank)
        .filter(col("age") == 1)
        .drop("age")
    )


def filter_active_lists(latest: DataFrame) -> DataFrame:
    """Drop withdrawn lists and status records from the output of `newest_lists`."""
    statuses = (
        latest.filter(is_status_record())
        .groupBy("user_id")
        .agg(max_by("reason", "score"))
    )
    withdrawn = statuses.toDF("user_id", "verdict").filter(col("verdict") == WITHDRAWN)
    return latest.filter(~is_status_record()).join(withdrawn, "user_id", "left_anti")
