"""Restart scenarios for the streaming jobs.

The stored topic archive is one file, so a stream reads it in one
micro-batch.  To stop a job mid-feed, the archive is first staged as a topic
that delivers in two parts: records up to the stop point, then the rest.
The job runs on the first part and stops; the second part arrives; the job
is restarted, fails once after writing a batch but before committing it, and
is restarted again from the same checkpoint and table.  Settlement then fails a
second time, right after its versions are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from gavel import schemas
from gavel.functions.time import bucket_of, floor_div
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS
from gavel.plans import streams
from gavel.plans.inputs import batched_bids_with_copies
from gavel.session import new_work_dir
from gavel.sources import tables
from gavel.streaming import epochs, jobs


class InjectedFailure(RuntimeError):
    """Raised after a batch is written and before its progress is committed."""


def _fail_once():
    state = {"failed": False}

    def hook(epoch: int) -> None:
        if not state["failed"]:
            state["failed"] = True
            raise InjectedFailure(f"stopped after writing batch {epoch}")

    return hook


def stage_topic(spark: SparkSession, feed: DataFrame, split: F.Column) -> tuple[str, DataFrame]:
    """Folder for a staged topic, and the records that arrive after the stop."""
    topic = new_work_dir(spark, "topic")
    feed.where(split).write.mode("errorifexists").parquet(topic)
    return topic, feed.where(~split)


def _run_with_restarts(start, topic: str, later: DataFrame, failing: tuple[str, ...] = ("on_batch_written",)) -> None:
    """Run the job that ``start`` starts, once more for each hook in ``failing``, which stops it, and then to its end."""
    jobs.run_to_end(start())
    later.write.mode("append").parquet(topic)
    for hook in failing:
        try:
            jobs.run_to_end(start(**{hook: _fail_once()}))
        except (StreamingQueryException, InjectedFailure) as failure:
            if "stopped after writing batch" not in str(failure):
                raise
    jobs.run_to_end(start())


# Batch ids that are looked at together: about a day of 10-second batches.
SPAN = 8192


def default_stop_batch(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> int:
    """The lower middle of the distinct batch ids of valid bids.

    Ids are counted per span first, so that only those of one span are ever sorted.
    """
    ids = batched_bids_with_copies(spark, tables_dir, seconds).select("batch_id").distinct()
    spans = ids.groupBy(floor_div(F.col("batch_id"), SPAN).alias("span")).count().orderBy("span").collect()
    before, middle = 0, (sum(row["count"] for row in spans) + 1) // 2
    for row in spans:
        if before + row["count"] >= middle:
            inside = ids.where(F.col("batch_id").between(row.span * SPAN, row.span * SPAN + SPAN - 1))
            return sorted(found.batch_id for found in inside.collect())[middle - before - 1]
        before += row["count"]
    raise ValueError("the bid topic holds no valid bid")


def restart_bid_settlement(spark: SparkSession, tables_dir: str, stop_after: int | None = None) -> DataFrame:
    """Settle the bid topic with a stop after ``stop_after`` and a failed batch;
    the versions appended over all runs."""
    if stop_after is None:
        stop_after = default_stop_batch(spark, tables_dir)
    feed = tables.bid_feed(spark, tables_dir)
    topic, later = stage_topic(
        spark, feed, bucket_of(F.col("arrival_time"), DEFAULT_BATCH_SECONDS) <= F.lit(stop_after)
    )
    table = streams.new_version_table(spark)
    base = streams.stored_versions_path(tables_dir)

    def start(**hooks):
        return jobs.start_bid_settlement(spark, topic, table, base=base, **hooks)

    _run_with_restarts(start, topic, later, ("on_batch_written", "on_settled"))
    return epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)


def restart_auction_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the auction topic with a stop about half way and a failed batch;
    the rows appended over all runs."""
    feed = tables.auction_feed(spark, tables_dir)
    micros = F.unix_micros(F.col("arrival_time"))
    middle = feed.agg(F.percentile_approx(micros, 0.5).alias("m")).head()[0]
    topic, later = stage_topic(spark, feed, micros <= F.lit(middle))
    table = streams.new_auction_table(spark)

    def start(**hooks):
        return jobs.start_auction_ingest(spark, topic, table, **hooks)

    _run_with_restarts(start, topic, later)
    return epochs.read_epochs(spark, table, schemas.AUCTIONS, since=0)
