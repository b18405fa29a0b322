"""The closing job: close auctions past their deadline and award each to whoever led at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.operators import lifecycle
from gavel.operators.bidding import TOPS_PER_TASK, dealt
from gavel.operators.versions import distinct_versions
from gavel.sources.tables import scan_auctions
from gavel.streaming import epochs
from gavel.streaming.snapshots import SnapshotTable

LISTING = ["auction_id", "create_time"]
AWARDS = T.StructType(
    [
        T.StructField("auction_id", T.LongType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("deadline", T.TimestampNTZType()),
        T.StructField("winner", T.IntegerType()),
        T.StructField("final_price", T.DoubleType()),
    ]
)


def auction_book(spark: SparkSession, path: str) -> SnapshotTable:
    """The auction table that the closing job keeps: every row, with ``expired`` set once its listing is closed."""
    return SnapshotTable(spark, path, schemas.AUCTIONS, "auction_id")


def read_awards(spark: SparkSession, awards: str) -> DataFrame:
    """All awards, one row a closed listing."""
    folders = [epochs.epoch_path(awards, epoch) for epoch in epochs.complete_epochs(spark, awards)]
    return spark.read.schema(AWARDS).parquet(*folders) if folders else spark.createDataFrame([], AWARDS)


def close_auctions(
    spark: SparkSession, auctions: str, versions: DataFrame, book: str, awards: str, as_of, *, auctions_base: str | None = None
) -> None:
    """Award every listing whose deadline is before ``as_of``, then mark its rows closed in ``book``.

    ``auctions`` is the table of the ingest job, ``auctions_base`` stored
    auctions from before it; rows that came since the last run join the book first.
    A listing is awarded once: later runs, and later bids, leave its award alone.
    Awards are written before rows are marked, so a run that fails in
    between is finished by the next one.  Closed rows never open again.
    """
    table = auction_book(spark, book)
    before = table.current()
    last = max(epochs.complete_epochs(spark, auctions), default=-1)
    fresh = epochs.read_epochs(spark, auctions, schemas.AUCTIONS, since=before.progress + 1, before=last + 1)
    if before.number < 0:
        fresh = epochs.read_epochs(spark, auctions, schemas.AUCTIONS, before=last + 1)
        if auctions_base:
            fresh = fresh.unionByName(scan_auctions(spark, auctions_base))
    rows = table.read(snapshot=before).unionByName(fresh)
    size = rows.count()

    due = lifecycle.listings(dealt(rows, size // TOPS_PER_TASK + 1, "auction_id")).where(F.col("deadline") < lifecycle.as_wall_clock(as_of))
    due = due.join(read_awards(spark, awards), LISTING, "left_anti")
    if not due.isEmpty():
        run = max(epochs.complete_epochs(spark, awards), default=-1) + 1
        # A listing has a row at least, so there are no more of them than rows.
        tasks = (size + versions.count()) // TOPS_PER_TASK + 1
        due, versions = dealt(due, tasks, "auction_id"), dealt(versions, tasks)
        epochs.write_epoch(lifecycle.awards(due, distinct_versions(versions)), awards, run)

    closed = read_awards(spark, awards).select(*LISTING, F.lit(True).alias("_closed"))
    unmarked = rows.where(~F.col("expired").eqNullSafe(F.lit(True))).join(closed, LISTING, "left_semi")
    buckets = table.buckets_of(unmarked.select("auction_id"), fresh.select("auction_id"))
    if buckets:
        marked = table.read(buckets, before).unionByName(fresh).join(closed, LISTING, "left")
        expired = F.when(F.col("_closed"), F.lit(True)).otherwise(F.col("expired"))
        table.replace(marked.withColumn("expired", expired), buckets, last, size)
