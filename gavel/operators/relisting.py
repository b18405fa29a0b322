"""Listings that share an auction id.

A producer that restarts numbers its auctions from the start again, so one id
can name several listings, told apart by ``create_time``.  Bids and versions
carry only the id.  These operators give each of them its listing by time and
then settle, or report, listing by listing.

A version of batch b belongs to the newest listing of its id that was created
before b ended, else to the earliest one.  Both sides meet in one window
over the id, sorted by batch: Spark spills it to disk, and it sees batch tops
and versions, of which an auction has at most one a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_SECOND, floor_div, wall_clock_as_utc, wall_clock_literal
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS, batch_top_bids
from gavel.schemas import ACCEPTED_COLUMNS

# Before every batch: where the earliest listing of an id begins.
FIRST_BATCH = -(2**62)
LISTING = ["bid_item", "create_time"]


def listing_starts(auctions: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Each listing once: bid_item, the first ``batch_id`` that belongs to it, create_time and seller.

    Of rows that repeat a listing with different sellers the smallest ``auctioner_id`` counts.
    """
    once = auctions.groupBy(F.col("auction_id").alias("bid_item"), "create_time").agg(F.min("auctioner_id").alias("seller"))
    created = F.timestamp_diff("MICROSECOND", wall_clock_literal("1970-01-01 00:00:00"), wall_clock_as_utc(F.col("create_time")))
    earliest = F.row_number().over(Window.partitionBy("bid_item").orderBy("create_time")) == 1
    start = F.when(earliest, F.lit(FIRST_BATCH)).otherwise(floor_div(created, seconds * MICROS_PER_SECOND))
    return once.select("bid_item", start.alias("batch_id"), "create_time", "seller")


def with_listing(rows: DataFrame, auctions: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """``rows`` (with bid_item, batch_id) and the ``create_time`` and ``seller`` of their listing.

    Both are NULL for ids without an auction row.
    """
    starts = listing_starts(auctions, seconds).select(
        "bid_item", "batch_id", F.struct("create_time", "seller").alias("_listing")
    )
    both = rows.withColumn("_row", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    # Starts sort before the rows of their batch, and of two in one batch the newer one counts.
    so_far = (
        Window.partitionBy("bid_item")
        .orderBy("batch_id", F.col("_row").asc_nulls_first(), "_listing.create_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = both.withColumn("_listing", F.last("_listing", ignorenulls=True).over(so_far)).where("_row")
    return placed.select(*rows.columns, "_listing.create_time", "_listing.seller")


def settle_listings(
    batched: DataFrame, stored: DataFrame, auctions: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS
) -> DataFrame:
    """Versions that settling ``batched`` bids appends when each listing is settled by itself.

    The price to beat is that of the listing's newest version, so a new
    listing under a used id starts at 0, not at the old auction's price.
    """
    tops = batch_top_bids(batched).withColumn("_stored", F.lit(False))
    versions = stored.select(*ACCEPTED_COLUMNS, F.lit(True).alias("_stored"))
    placed = with_listing(tops.unionByName(versions), auctions, seconds)
    price, is_stored = F.col("bid_price"), F.col("_stored")
    earlier = Window.partitionBy(*LISTING).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    floors = placed.withColumns(
        {
            "_earlier": F.max(F.when(~is_stored, price)).over(earlier),
            "_latest": F.max_by(price, F.when(is_stored, F.col("batch_id"))).over(Window.partitionBy(*LISTING)),
        }
    )
    accepted = floors.where(~is_stored & (price > F.greatest(F.lit(0.0), "_earlier", "_latest")))
    return accepted.select("bid_item", "create_time", *ACCEPTED_COLUMNS[1:])


def shill_suspects(versions: DataFrame, auctions: DataFrame, min_raises: int = 2) -> DataFrame:
    """Bidders who raised the price of a seller's listings at least ``min_raises`` times but lead none of them in the end.

    ``versions`` holds each version once.  ``lifted`` sums by how much each of the bidder's versions
    topped the listing's version before it; a listing's first version adds 0.
    """
    placed = with_listing(versions, auctions).where(F.col("create_time").isNotNull())
    in_order = Window.partitionBy(*LISTING).orderBy("batch_id")
    steps = placed.withColumns(
        {
            "_step": F.coalesce(F.col("bid_price") - F.lag("bid_price").over(in_order), F.lit(0.0)),
            "_leads": F.lead("batch_id").over(in_order).isNull(),
        }
    )
    # One row a listing and bidder first, so that listings need no distinct count.
    held = steps.groupBy(*LISTING, "seller", "bider_id").agg(
        F.count("*").alias("raises"), F.sum("_step").alias("lifted"), F.max("_leads").alias("leads")
    )
    pairs = held.groupBy(F.col("seller").alias("auctioner_id"), "bider_id").agg(
        F.count("*").alias("listings"),
        F.sum("raises").alias("raises"),
        F.sum("lifted").alias("lifted"),
        F.max("leads").alias("_leads"),
    )
    return pairs.where(~F.col("_leads") & (F.col("raises") >= min_raises)).drop("_leads")
