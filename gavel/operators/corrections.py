"""Corrections to what is stored: bids of disqualified bidders taken out, ids of bidders erased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parsing import parse_int
from gavel.operators.bidding import settle
from gavel.operators.versions import current_leaders, distinct_versions


def without_bidders(batched: DataFrame, stored: DataFrame, versions: DataFrame, bidders: list[int]) -> DataFrame:
    """All versions as they would be had ``bidders`` never bid.

    ``versions`` are those from settling the ``batched`` bids on top of
    ``stored``.  Taking out a bid that never led changes nothing, as it
    never raised a price.  So only auctions with a version of these bidders are settled
    again; the versions of all others are taken as they are.
    """
    theirs = F.col("bider_id").isin(bidders)
    affected = versions.where(theirs).select("bid_item").distinct()
    kept = distinct_versions(stored.where(~theirs).join(affected, "bid_item", "left_semi"))
    again = settle(batched.where(~theirs).join(affected, "bid_item", "left_semi"), kept)
    return versions.join(affected, "bid_item", "left_anti").unionByName(kept).unionByName(again)


def voided_leads(before: DataFrame, after: DataFrame, bidders: list[int]) -> DataFrame:
    """The auctions that ``bidders`` led ``before``, with who leads them ``after``; NULL if nobody does."""
    lost = current_leaders(before).where(F.col("bider_id").isin(bidders)).select(
        "bid_item", F.col("bider_id").alias("voided_bidder"), F.col("bid_price").alias("voided_price")
    )
    new = current_leaders(after.join(lost.select("bid_item"), "bid_item", "left_semi")).select(
        "bid_item",
        F.col("bider_id").alias("new_bidder"),
        F.col("bid_price").alias("new_price"),
        F.col("batch_id").alias("new_batch_id"),
    )
    return lost.join(new, "bid_item", "left")


def erase_in_messages(log: DataFrame, bidders: list[int], stand_in: int = -1) -> DataFrame:
    """A bid log with the ids of ``bidders`` replaced by ``stand_in`` in its message texts.

    The id is a message's third field.  All other text stays as it is, that of
    malformed messages included.
    """
    fields = F.split("value", ";", 4)
    # The fourth part is the rest of the text; concat_ws leaves it out where there is none.
    erased = F.concat_ws(";", F.get(fields, F.lit(0)), F.get(fields, F.lit(1)), F.lit(str(stand_in)), F.get(fields, F.lit(3)))
    theirs = parse_int(F.get(fields, F.lit(2))).isin(bidders)
    return log.withColumn("value", F.when(theirs, erased).otherwise(F.col("value")))


def erase_in_versions(versions: DataFrame, bidders: list[int], stand_in: int = -1) -> DataFrame:
    """A table of accepted bids with the ids of ``bidders`` replaced by ``stand_in``."""
    theirs = F.col("bider_id").isin(bidders)
    return versions.withColumn("bider_id", F.when(theirs, F.lit(stand_in)).otherwise(F.col("bider_id")))
