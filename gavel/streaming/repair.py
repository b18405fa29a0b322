"""Repair a table of accepted bids whose settlement skipped some bids, by the changes it needs and nothing else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators.bidding import assign_batches, settle, version_changes
from gavel.operators.versions import VERSION_KEY, distinct_versions
from gavel.streaming.snapshots import SnapshotTable


def version_table(spark: SparkSession, path: str) -> SnapshotTable:
    """A table of accepted bids that changes in single steps."""
    return SnapshotTable(spark, path, schemas.ACCEPTED, "bid_item")


def settle_without(table: SnapshotTable, bids: DataFrame, missed: Column, base: DataFrame) -> None:
    """Fill ``table`` with the versions of ``base`` and what settling the bids that are not ``missed`` adds."""
    base = distinct_versions(base)
    versions = base.unionByName(settle(assign_batches(bids.where(~missed)), base))
    table.replace(versions, list(range(table.buckets)), 0)


def repair_versions(table: SnapshotTable, bids: DataFrame, missed: Column, base: DataFrame, changes: str) -> DataFrame:
    """Bring ``table`` to what settling all ``bids`` gives; returns the changes, also written to the folder ``changes``.

    ``base`` holds the versions from before the bids, which never change.  Only
    auctions with a missed bid are settled again, as no other can differ.  A
    change is a version with ``change``: 'removed' when only the damaged
    table had it, 'added' when it was lacking.  A second run finds none.
    """
    affected = bids.where(missed).select(F.col("bid_item").cast("bigint").alias("bid_item")).distinct()
    buckets = table.buckets_of(affected)
    present, stored = table.read(buckets), distinct_versions(base.join(affected, "bid_item", "left_semi"))
    right = stored.unionByName(settle(assign_batches(bids.join(affected, "bid_item", "left_semi")), stored))
    found = version_changes(present.join(affected, "bid_item", "left_semi"), right)
    found.write.mode("errorifexists").parquet(changes)
    found = table.spark.read.schema(found.schema).parquet(changes)
    if not found.isEmpty():
        kept = present.join(found.where("change = 'removed'"), VERSION_KEY, "left_anti")
        added = found.where("change = 'added'").select(*schemas.ACCEPTED_COLUMNS)
        table.replace(kept.unionByName(added), buckets, table.current().progress + 1)
    return found
