"""A one-row-per-auction leader table, upserted after every settlement batch.

Plain Parquet has no MERGE, so the table is hash-partitioned into a fixed
number of buckets by ``bid_item`` and each batch rewrites only the buckets
it touches: the touched buckets are read, merged with the batch's new
versions (newest ``batch_id`` wins, so applying a batch twice changes
nothing), cut from their lineage with ``checkpoint()``, and written back
with dynamic partition overwrite.  The number of buckets is the knob that
keeps one bucket's files a sensible size as the table grows.

Each row also records the ``write_epoch`` of the micro-batch that wrote its
version, so a retried batch can tell its own earlier writes from the state
it started from.  Replacing a bucket is not atomic on plain files, so the
settlement job rebuilds the table from the versioned table (the source of
truth) whenever it starts; a crash in the middle of a replacement is then
repaired by the restart that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.operators.bidding import dealt, settling_tasks
from gavel.session import checkpoint_root
from gavel.streaming.epochs import EPOCH

BUCKET = "bucket"
DEFAULT_BUCKETS = 16
LEADER_COLUMNS = schemas.ACCEPTED_COLUMNS + [EPOCH]
LEADER_FILES = T.StructType(
    schemas.ACCEPTED.fields
    + [T.StructField(EPOCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
)


def bucket_of(bid_item: Column, buckets: int) -> Column:
    """The leader-table bucket of an auction id (of any integer type)."""
    return F.pmod(F.xxhash64(bid_item.cast("bigint")), F.lit(buckets)).cast("int")


def newest_versions(versions: DataFrame, tasks: int) -> DataFrame:
    """Per auction, its version with the largest ``batch_id`` and the epoch that wrote it.

    Finding it sorts the versions, so they are dealt over ``tasks`` tasks.
    """
    newest = dealt(versions, tasks).groupBy("bid_item").agg(
        F.max_by(F.struct(*LEADER_COLUMNS[1:]), F.col("batch_id")).alias("v")
    )
    return newest.select("bid_item", *[F.col(f"v.{c}").alias(c) for c in LEADER_COLUMNS[1:]])


def leader_rows(spark: SparkSession, table: str, only_buckets: list[int] | None = None) -> DataFrame:
    """The leader table's files: leaders with their ``write_epoch`` and ``bucket``.

    ``only_buckets`` is pushed to the scan as a partition filter, so only
    those bucket folders are listed and read.
    """
    rows = spark.read.schema(LEADER_FILES).parquet(table)
    if only_buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(only_buckets))
    return rows


def touched_buckets(rows: DataFrame, buckets: int) -> list[int]:
    """The buckets holding the auctions of ``rows``.

    At most ``buckets`` small integers reach the driver, however large
    ``rows`` is; they become a static partition filter.
    """
    ids = rows.select(bucket_of(F.col("bid_item"), buckets).alias(BUCKET)).distinct()
    return sorted(r[BUCKET] for r in ids.collect())


def read_leaders(spark: SparkSession, table: str) -> DataFrame:
    """The leader table, one row per auction."""
    return leader_rows(spark, table).select(*schemas.ACCEPTED_COLUMNS)


def _write_buckets(rows: DataFrame, table: str, buckets: int, tasks: int, *, replace_all: bool) -> None:
    """Write leaders to their buckets, a large bucket in several files, so that at least ``tasks`` tasks share the work."""
    files = tasks // buckets + 1
    part = F.pmod(F.hash("bid_item"), F.lit(files))
    writer = (
        rows.withColumn(BUCKET, bucket_of(F.col("bid_item"), buckets))
        .repartition(buckets * files, BUCKET, part)
        .write.mode("overwrite")
        .partitionBy(BUCKET)
    )
    # A rebuild also removes buckets that it doesn't write, whatever the session's mode.
    writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(table)


def build_leaders(versions: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """(Re)build the whole leader table from versions carrying ``write_epoch``."""
    tasks = settling_tasks(versions)
    _write_buckets(newest_versions(versions, tasks), table, buckets, tasks, replace_all=True)


def upsert_leaders(
    spark: SparkSession, versions: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Apply new versions (with ``write_epoch``) in place, rewriting touched buckets only."""
    fresh = versions.select(*LEADER_COLUMNS)
    stored = leader_rows(spark, table, touched_buckets(fresh, buckets))
    both = stored.drop(BUCKET).unionByName(fresh)
    tasks = settling_tasks(both)
    merged = newest_versions(both, tasks)
    # The merge reads the files it replaces; materialise it in the shared
    # checkpoint folder before the overwrite removes them.
    checkpoint_root(spark)
    _write_buckets(merged.checkpoint(eager=True), table, buckets, tasks, replace_all=False)


def stored_prices_before(
    spark: SparkSession, table: str, bid_items: DataFrame, epoch: int, buckets: int = DEFAULT_BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Leaders of the given auctions as they stood before micro-batch ``epoch``.

    Only the buckets of ``bid_items`` are read.  Returns ``(known, rewritten)``:
    leader rows written before ``epoch``, and the auction ids whose leader
    this same epoch already wrote in an earlier attempt, which the caller
    must price from the versioned table instead.
    """
    wanted = bid_items.select(F.col("bid_item").cast("bigint").alias("bid_item")).distinct()
    rows = leader_rows(spark, table, touched_buckets(wanted, buckets)).join(
        wanted, "bid_item", "left_semi"
    )
    known = rows.where(F.col(EPOCH) < F.lit(epoch)).select("bid_item", "bid_price", "batch_id")
    rewritten = rows.where(F.col(EPOCH) >= F.lit(epoch)).select("bid_item")
    return known, rewritten
