"""Helpers shared by the corpus operators: stored intermediate tables and bitmap filters."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import new_work_dir, remove_work_dir

# 2^24 slots: 2 MB of bits in at most 2^18 rows, whatever the number of keys.
FILTER_BITS = 24

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, rows: int = 1000, size: int = 1 << 23) -> None:
    """Lower the session's rows per Arrow batch to ``rows``, and end a batch sooner at ``size`` bytes.

    Python workers hold a batch at a time, and the default suits numbers:
    10,000 long texts with what is made of them can take hundreds of MB.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)
    spark.conf.set(BATCH_BYTES, size)


def release_memory() -> None:
    """Give what a Python worker no longer uses back to the system: workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work behind
    ``df``, and gives later joins real sizes to plan with: a small side is
    broadcast, and a skewed partition of a large one can be split.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored`` for a table that nothing reads once the block ends; its files are deleted then."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    remove_work_dir(df.sparkSession, path)


def key_filter(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> DataFrame:
    """A bitmap of the values of ``key``, as rows (_word, _mask) of 64 slots each.

    Its size is bounded by ``bits`` and not by the number of keys, so it can
    always be broadcast.  With many keys it fills up and lets more rows pass.
    """
    slots = keys.select(_slot(key, bits).alias("slot"))
    return slots.groupBy(F.shiftright("slot", 6).alias("_word")).agg(F.bit_or(_bit(F.col("slot"))).alias("_mask"))


def flag_listed(rows: DataFrame, key: Column, listed: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add the boolean ``flag``: true for every row whose ``key`` went into ``listed``, and for few others."""
    slot = _slot(key, bits)
    marked = rows.join(F.broadcast(listed), F.shiftright(slot, 6) == listed["_word"], "left")
    hit = F.coalesce(F.col("_mask").bitwiseAND(_bit(slot)) != 0, F.lit(False))
    return marked.withColumn(flag, hit).drop("_word", "_mask")


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << bits).cast("bigint"))


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` less those whose ``key`` is in the stored table ``dropped``.

    Only rows that a bitmap of the dropped keys lets through are shuffled to
    be compared exactly, so the texts of most kept rows never move.
    """
    dropped = dropped.select(key)
    flagged = flag_listed(rows, F.col(key), key_filter(dropped, F.col(key)), "_listed")
    sure = flagged.where(~F.col("_listed"))
    return sure.unionByName(flagged.where("_listed").join(dropped, key, "left_anti")).drop("_listed")
