"""Spark session defaults and shared storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# None of these settings affect results. The first group can only be set at startup.
_STARTUP_CONF: Mapping[str, str] = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_CONF: Mapping[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no usable statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "shelfrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Runtime defaults apply unless set by `settings` or the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    for key, value in {
        **_RUNTIME_CONF,
        SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(spark),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Return `folder` if given, otherwise a unique path under the shared directory."""
    return folder or f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str = "step") -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back to truncate lineage.

    The written table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = resolve_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but for long-running jobs: uses a checkpoint that Spark can clean up."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
