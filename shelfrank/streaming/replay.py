"""Replay archived tables through a streaming job.

By default, files are streamed in place. If `loads` is set, rows are split by arrival order into
that many incremental loads, and the job is restarted for each one to simulate live operation.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfrank.sources.loads import (
    compute_load_boundaries,
    arrival_order,
    assign_load_number,
)
from shelfrank.sources.readers import Source, read_feed, read_records
from shelfrank.sources.tables import BatchLog
from shelfrank.streaming.job import StreamJob

# Per-core limit on bytes read from each archive per batch. At least one file is always read.
_BYTES_PER_CORE = 256 << 20


def run_until_caught_up(job: StreamJob, streams: list[DataFrame]) -> None:
    """Resume `job` from its checkpoint and run it until all available input is processed."""
    job.start(*streams).awaitTermination()


def simulate_crash_before_commit(job: StreamJob, streams: list[DataFrame]) -> None:
    """Test recovery by failing `job` after it writes its next batch but before Spark commits it."""
    written_batch_ids = []

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.write_batch(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        raise InterruptedError(
            f"recovery drill: stopping after batch {batch_id} was written"
        )

    try:
        job.start(*streams, write=write_then_fail).awaitTermination()
    except StreamingQueryException:
        if not written_batch_ids:
            raise


def _read_streams_in_place(job: StreamJob, data_dir: str) -> list[DataFrame]:
    read = read_records if job.reads_records else read_feed
    get_source = Source.retained if job.reads_records else Source.archive
    options = {
        "maxBytesPerTrigger": str(
            _BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
        )
    }
    streams = []
    for feed in job.feeds:
        folder, _, table = get_source(data_dir, feed).path.rpartition("/")
        # Spark can stream a single file only if its path is a glob pattern.
        source = Source(f"{folder}/{{{table}}}", options=options)
        streams.append(read(job.spark, source, feed, streaming=True))
    return streams


def build_incremental_streams(
    job: StreamJob, data_dir: str, loads: int | None, is_delayed: Column | None = None
) -> list[list[DataFrame]]:
    """Return the job's input streams for each load, covering that load and all earlier ones.

    All feeds are split at the same boundaries. Fewer loads are produced only if there are too few
    rows. Rows matching `is_delayed` arrive one load late. A restarted replay reuses the previously
    staged loads.
    """
    if loads is None:
        return [_read_streams_in_place(job, data_dir)]
    spark = job.spark
    read = read_records if job.reads_records else read_feed
    archives = {feed: read(spark, data_dir, feed) for feed in job.feeds}
    sort_keys = {
        feed: arrival_order(
            feed.clock, "log_offset" if job.reads_records else feed.identity[0]
        )
        for feed in job.feeds
    }
    boundaries = compute_load_boundaries(
        [df.select(sort_keys[feed]) for feed, df in archives.items()], loads
    )
    load_offset = lit(0) if is_delayed is None else is_delayed.cast("int")

    staging_dirs = {}
    for feed, df in archives.items():
        with_load = df.withColumn(
            "load", assign_load_number(sort_keys[feed], boundaries) + load_offset
        )
        staging_log = BatchLog(
            spark, f"{job.folder}/staged/{feed.table}", with_load.schema, ["load"]
        )
        if not staging_log.location(0):
            staging_log.write(with_load, 0)
        staging_dirs[feed] = staging_log.location(0)

    load_counts = range(1, len(boundaries) + 1 + (is_delayed is not None))
    patterns = [
        *("{" + ",".join(map(str, range(count))) + "}" for count in load_counts),
        "*",
    ]
    return [
        [
            read(spark, Source(f"{folder}/load={pattern}"), feed, streaming=True)
            for feed, folder in staging_dirs.items()
        ]
        for pattern in patterns
    ]


def replay(
    job: StreamJob, data_dir: str, loads: int | None = None, drill: bool = False
) -> DataFrame:
    """Run `job` over its archived feeds and return its result.

    If `drill` is set, simulate a crash between a batch write and its commit in the middle load.
    """
    streams_by_load = build_incremental_streams(job, data_dir, loads)
    for load_index, streams in enumerate(streams_by_load):
        if drill and load_index == len(streams_by_load) // 2:
            simulate_crash_before_commit(job, streams)
        run_until_caught_up(job, streams)
    job.finish()
    return job.result()
