"""Reports over the tables that the ingest and settlement jobs write, also while they run.

``auctions`` and ``versions`` name the jobs' tables; the ``_base`` folders hold
stored rows from before the jobs, in plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.operators import board, lifecycle
from gavel.operators.bidding import dealt_together
from gavel.operators.versions import auction_history, retain_versions
from gavel.sources import tables
from gavel.streaming import epochs


def _settled_rows(spark: SparkSession, table: str, schema) -> DataFrame:
    """The rows of a job's table up to its last complete micro-batch.

    One that is being written, or written again after a failure, is left out
    whole, so everything made from the result sees the same state.
    """
    last = max(epochs.complete_epochs(spark, table), default=epochs.SEED_EPOCH)
    return epochs.read_epochs(spark, table, schema, before=last + 1)


def job_auctions(spark: SparkSession, table: str, base: str | None = None) -> DataFrame:
    """All auctions of an ingest job."""
    rows = _settled_rows(spark, table, schemas.AUCTIONS)
    return rows.unionByName(tables.scan_auctions(spark, base)) if base else rows


def job_versions(spark: SparkSession, table: str, base: str | None = None) -> DataFrame:
    """All accepted versions of a settlement job."""
    rows = _settled_rows(spark, table, schemas.ACCEPTED)
    return rows.unionByName(tables.scan_accepted_bids(spark, base)) if base else rows


def report(auctions: DataFrame, versions: DataFrame, auction_id: int | None = None) -> DataFrame:
    """The board, or the board row of one auction."""
    if auction_id is None:
        return board.auction_board(*dealt_together(auctions, versions))
    return board.auction_detail(auctions, versions, auction_id)


def history(versions: DataFrame, auction_id: int | None = None, keep: int = 5) -> DataFrame:
    """The newest ``keep`` prices and their times of every auction, or of one."""
    if auction_id is not None:
        versions = versions.where(versions["bid_item"] == auction_id)
    return auction_history(retain_versions(versions, keep))


def pages(auctions: DataFrame, versions: DataFrame, auction_id: int | None = None, keep: int = 5) -> DataFrame:
    """Board rows with the newest ``keep`` prices and their times: all of them, or an auction's first listing."""
    if auction_id is not None:
        auctions = lifecycle.auction_by_id(auctions, auction_id)
        versions = versions.where(versions["bid_item"] == auction_id)
    else:
        auctions, versions = dealt_together(auctions, versions)
    return board.auction_pages(auctions, versions, keep)
