"""Helpers for running test micro-batches through a streaming job."""

import uuid
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame

from shelfrank.session import session_settings
from shelfrank.sources.feeds import Feed
from shelfrank.sources.readers import Source, read_feed, read_records
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import simulate_crash_before_commit
from tests.shops import write_table


def _get_table_name(job: StreamJob, feed: Feed) -> str:
    return f"{feed.table}_wire" if job.reads_records else feed.table


def feed_batch(job: StreamJob, *rows_per_feed: list[dict], crash: bool = False) -> None:
    """Run one batch of rows per feed through `job`.

    If `crash` is set, simulate a crash before the commit and then rerun the batch.
    """
    read = read_records if job.reads_records else read_feed
    streams = []
    for feed, rows in zip(job.feeds, rows_per_feed, strict=True):
        input_dir = Path(job.folder, "incoming", feed.table)
        write_table(
            input_dir / f"{uuid.uuid4()}.parquet", _get_table_name(job, feed), rows
        )
        streams.append(read(job.spark, Source(str(input_dir)), feed, streaming=True))
    with session_settings(job.spark, {"spark.sql.shuffle.partitions": "2"}):
        if crash:
            simulate_crash_before_commit(job, streams)
        assert job.start(*streams).awaitTermination(600)


def _slice_third(rows: list[dict], batch_id: int) -> list[dict]:
    return rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3]


# Strategies for splitting a feed's rows into three batches.
READ_ORDERS = {
    "at random": lambda rows, feed, batch_id: _slice_third(rows, batch_id),
    "by arrival": lambda rows, feed, batch_id: _slice_third(
        sorted(rows, key=itemgetter(feed.clock)), batch_id
    ),
    "newest first": lambda rows, feed, batch_id: READ_ORDERS["by arrival"](
        rows, feed, 2 - batch_id
    ),
    "by partition": lambda rows, feed, batch_id: [
        row for row in rows if row[feed.key] % 3 == batch_id
    ],
}


def run_with_faults(
    job: StreamJob, tables: dict[str, list[dict]], read_order: str = "at random"
) -> DataFrame:
    """Run `job` over whole tables in three batches, simulating a crash in the second.

    For jobs that read typed rows, some rows from earlier batches are redelivered in later ones.
    """
    delivered = {feed: [] for feed in job.feeds}
    for batch_id in range(3):
        rows_per_feed = []
        for feed in job.feeds:
            rows = READ_ORDERS[read_order](
                tables[_get_table_name(job, feed)], feed, batch_id
            )
            rows_per_feed.append(
                rows + ([] if job.reads_records else delivered[feed][::-4])
            )
            delivered[feed] += rows
        feed_batch(job, *rows_per_feed, crash=batch_id == 1)
    job.finish()
    return job.result()
