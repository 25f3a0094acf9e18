"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfrank.operators.joins import lookup_join

BATCH_BYTES = 1 << 20

# Broadcast threshold, measured on the table's JSON size, and the config key that overrides it.
BROADCAST_BYTES = 32 << 20
BROADCAST_CONFIG_KEY = "spark.shelfrank.broadcastBytes"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each under `target_size` excluding its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def apply_batch_udf(
    func: Callable[..., pa.Array], schema: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF, in chunks of about `BATCH_BYTES` of the first column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            sizes = pc.binary_length(arrays[0]).fill_null(0).to_numpy()
            for chunk in chunk_by_size(sizes, BATCH_BYTES):
                yield func(*(array[chunk] for array in arrays))
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    # Mark as nondeterministic so the optimizer doesn't copy the UDF into filters and run it twice.
    return arrow_udf(process_batches, schema).asNondeterministic()(arguments)


def apply_row_udf(func: Callable[..., object], schema: str, *columns: Column) -> Column:
    """Apply `func` to each row's values, using `apply_batch_udf` for batching."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_batch_udf(map_rows, schema, *columns)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: struct_df[temp_col][name] for name in names}
    ).drop(temp_col)


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide `df` to a narrow `lookup_df`, broadcasting a small lookup to avoid a shuffle.

    The size check scans `lookup_df` an extra time, so it should be materialized or cheap to compute.
    """
    size_bytes = lookup_df.agg(
        F.sum(octet_length(to_json(struct(*lookup_df.columns))))
    ).first()[0]
    if (size_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES))
    ):
        return df.join(broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def sample_training_data(
    examples: DataFrame,
    rows_per_label: int,
    max_rows: int,
    row_size: Column,
    max_total_size: int,
) -> DataFrame:
    """Sample about `rows_per_label` rows per `label`, using the hash in the `lot` column.

    The sample is deduplicated and safe to collect: it has at most `max_rows` rows, and the largest
    rows are dropped until the sum of `row_size` is at most `max_total_size`.
    """
    label_counts = examples.groupBy("label").agg(count("*").alias("label_rows"))
    rank = pmod("lot", lit(1 << 53)) / (1 << 53) * col("label_rows")
    sampled = (
        join_with_auto_broadcast(examples, label_counts, ["label"])
        .where(rank < rows_per_label)
        .distinct()
    )
    size_window = Window.orderBy(row_size, "lot")
    return (
        sampled.orderBy(rank, "label")
        .limit(max_rows)
        .withColumn("total_size", F.sum(row_size).over(size_window))
        .where(col("total_size") <= max_total_size)
        .select(*examples.columns)
    )
