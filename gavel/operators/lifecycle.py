"""Auction lifecycle: deadlines, expiry at a point in time, eligibility of bids.

An auction's deadline is its listing time plus ``auction_type`` hours, on the
producers' UTC-5 wall clock.  Nothing in settlement closes auctions; these
operators derive the closed flag when a report asks for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.parsing import parse_wall_clock
from gavel.functions.time import (
    MICROS_PER_SECOND,
    floor_div,
    plus_hours,
    wall_clock_as_utc,
    wall_clock_literal,
    whole_seconds_between,
)
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS
from gavel.operators.skew import join_spread
from gavel.operators.versions import current_leaders
from gavel.schemas import AUCTION_COLUMNS

# Before any instant, in microseconds: the arrival of listings that were always there.
ALWAYS = -(2**62)

# Listing order used to pick one row when an id repeats.
FIRST_LISTING_ORDER = ["create_time"] + [c for c in AUCTION_COLUMNS if c != "create_time"]


def as_wall_clock(value) -> F.Column:
    """A TIMESTAMP_NTZ literal from text ``yyyy-MM-dd HH:mm:ss`` or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return wall_clock_literal(value)


def deadline(auction_type: str = "auction_type", create_time: str = "create_time") -> F.Column:
    return plus_hours(F.col(create_time), F.col(auction_type))


def expire_auctions(auctions: DataFrame, as_of) -> DataFrame:
    """Auction rows with ``expired`` derived at ``as_of``.

    True when stored true or the deadline is strictly before ``as_of``; else
    the stored flag (false, or NULL).  A closed auction never reopens; one
    ending exactly at ``as_of`` is still open.
    """
    past = deadline() < as_wall_clock(as_of)
    derived = F.when(F.col("expired") | past, F.lit(True)).otherwise(F.col("expired"))
    return auctions.withColumn("expired", derived)


def active_auctions(auctions: DataFrame, as_of) -> DataFrame:
    """Distinct ids with at least one row open (derived flag false) at ``as_of``."""
    return (
        expire_auctions(auctions, as_of)
        .where(F.col("expired") == F.lit(False))
        .select("auction_id")
        .distinct()
    )


def active_auction_count(auctions: DataFrame, as_of) -> DataFrame:
    """One row: the number of distinct open auction ids (0 when none)."""
    return active_auctions(auctions, as_of).agg(F.count("*").alias("n"))


def _first_listing(rows: DataFrame) -> DataFrame:
    """Per auction id, its first row by listing time, then the other columns."""
    first = rows.groupBy("auction_id").agg(
        F.min(F.struct(*FIRST_LISTING_ORDER)).alias("r")
    )
    return first.select(*[F.col(f"r.{c}").alias(c) for c in AUCTION_COLUMNS])


def current_prices(auctions: DataFrame, accepted: DataFrame, as_of) -> DataFrame:
    """Price to beat for each open auction id: its leader's price, else the
    starting price of its earliest open row."""
    open_rows = expire_auctions(auctions, as_of).where(F.col("expired") == F.lit(False))
    first_open = _first_listing(open_rows)
    leaders = current_leaders(accepted).select(
        F.col("bid_item").alias("auction_id"), F.col("bid_price").alias("_leader_price")
    )
    joined = first_open.join(leaders, "auction_id", "left")
    return joined.select(
        "auction_id", F.coalesce("_leader_price", "starting_price").alias("current_price")
    )


def closed_auction_results(auctions: DataFrame, accepted: DataFrame, as_of) -> DataFrame:
    """Winner and final price of every auction row closed at ``as_of``."""
    closed = expire_auctions(auctions, as_of).where(F.col("expired") == F.lit(True))
    leaders = current_leaders(accepted).select(
        F.col("bid_item").alias("auction_id"),
        F.col("bider_id").alias("winner"),
        F.col("bid_price").alias("final_price"),
    )
    return closed.join(leaders, "auction_id", "left").select(
        "auction_id", deadline().alias("deadline"), "winner", "final_price"
    )


def ending_soon(auctions: DataFrame, accepted: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Open auction rows whose deadline is at or before ``as_of + hours``."""
    horizon = plus_hours(as_wall_clock(as_of), F.lit(hours))
    soon = expire_auctions(auctions, as_of).where(
        (F.col("expired") == F.lit(False)) & (deadline() <= horizon)
    )
    leaders = current_leaders(accepted).select(
        F.col("bid_item").alias("auction_id"), F.col("bid_price").alias("_leader_price")
    )
    return soon.join(leaders, "auction_id", "left").select(
        "auction_id",
        "item",
        deadline().alias("deadline"),
        F.coalesce("_leader_price", "starting_price").alias("current_price"),
    )


def auction_by_id(auctions: DataFrame, auction_id: int) -> DataFrame:
    """The first listing of one id by time, then the other columns; none if absent."""
    rows = auctions.where(F.col("auction_id") == F.lit(auction_id))
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in FIRST_LISTING_ORDER]).limit(1)


def auction_status(auctions: DataFrame, ids: list[int]) -> DataFrame:
    """Stored closed flag and starting price of every row of the listed ids."""
    return auctions.where(F.col("auction_id").isin(list(ids))).select(
        "auction_id", "expired", "starting_price"
    )


def duplicate_auction_ids(auctions: DataFrame) -> DataFrame:
    """Ids naming two or more stored listings, as after a producer restart."""
    per_id = auctions.groupBy("auction_id").agg(
        F.count("*").alias("listings"),
        F.count_distinct("item").alias("distinct_items"),
        F.min("create_time").alias("first_create_time"),
        F.max("create_time").alias("last_create_time"),
    )
    return per_id.where(F.col("listings") >= 2)


def auction_windows(auctions: DataFrame) -> DataFrame:
    """Per auction id, how its lowest open starting price changes over time.

    ``listed_at`` is the instant a listing arrived; it was always there
    if that is NULL or ``auctions`` has no such column.  A sweep over the arrivals and deadlines of an id's open
    listings cuts time into steps; ``_steps`` holds each step's first
    microsecond and the lowest starting price open during it (NULL: none is open), in
    order of time.  ``_listed`` is when the id's first listing, open or not, arrived.
    Repeated listings collapse first.  One row an id, so joining
    bids to it never multiplies bids.
    """
    listed = F.lit(ALWAYS)
    if "listed_at" in auctions.columns:
        listed = F.coalesce(F.unix_micros("listed_at"), listed)
    first = auctions.groupBy("auction_id").agg(F.min(listed).alias("_listed"))
    # Deadlines are UTC-5 wall clock and still open; the next microsecond is closed.
    ends = F.timestamp_diff("MICROSECOND", wall_clock_literal("1970-01-01 00:00:00"), wall_clock_as_utc(deadline())) + 1
    periods = (
        auctions.where(F.col("expired") == F.lit(False))
        .select("auction_id", listed.alias("start"), ends.alias("end"), "starting_price")
        .where(F.col("start") < F.col("end"))
        .groupBy("auction_id", "end", "starting_price")
        .agg(F.min("start").alias("start"))
    )
    edges = periods.select("auction_id", F.explode(F.array("start", "end")).alias("at")).distinct()
    open_then = (F.col("p.start") <= F.col("e.at")) & (F.col("e.at") < F.col("p.end"))
    steps = (
        edges.alias("e")
        .join(periods.alias("p"), (F.col("e.auction_id") == F.col("p.auction_id")) & open_then, "left")
        .groupBy("e.auction_id", "e.at")
        .agg(F.min("p.starting_price").alias("lowest"))
    )
    steps = steps.groupBy("auction_id").agg(F.sort_array(F.collect_list(F.struct("at", "lowest"))).alias("_steps"))
    return first.join(steps, "auction_id", "left")


def classify_eligibility(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Valid bids plus ``reason`` (NULL when eligible).

    A listing counts for the bids that arrive at its ``listed_at`` or later.
    A bid is eligible when some such row of its auction id is not closed, its
    deadline is not before the bid's arrival (read as UTC-5 wall clock), and
    its starting price is strictly below the bid.  Otherwise the reason is
    ``no_auction`` (no row with the id has arrived), ``closed`` (none is open at arrival) or
    ``not_above_start``.  Each bid looks up the step of its auction that it arrives in.
    """
    windows = auction_windows(auctions)
    joined = join_spread(bids, windows, "bid_item", "auction_id", "left")
    arrival = F.unix_micros("arrival_time")
    reached = F.filter("_steps", lambda step: step["at"] <= arrival)
    lowest = F.get(reached, F.size(reached) - 1)["lowest"]
    reason = (
        F.when(F.col("_listed").isNull() | (F.col("_listed") > arrival), F.lit("no_auction"))
        .when(lowest.isNull(), F.lit("closed"))
        .when(lowest >= F.col("bid_price"), F.lit("not_above_start"))
    )
    return joined.select(*[bids[c] for c in bids.columns], reason.alias("reason"))


def eligible_bids(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Valid bids that target an existing auction, open at arrival, above its start."""
    classified = classify_eligibility(bids, auctions)
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected_bids(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Valid bids the eligibility rule turns away, each with one reason."""
    classified = classify_eligibility(bids, auctions)
    return classified.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "bid_item", "bid_price", "reason"
    )


def bids_after_deadline(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Valid bids whose own time is strictly after their auction's deadline.

    An id's deadline is the latest deadline among its rows.  Bids whose time
    text is not ``yyyy-MM-dd HH:mm:ss`` are skipped.
    """
    deadlines = auctions.groupBy("auction_id").agg(F.max(deadline()).alias("deadline"))
    sent = parse_wall_clock(F.col("bid_time"))
    timed = bids.withColumn("_sent", sent).where(F.col("_sent").isNotNull())
    joined = join_spread(timed, deadlines, "bid_item", "auction_id", "inner")
    late = joined.where(F.col("_sent") > F.col("deadline"))
    return late.select(
        "msg_partition",
        "msg_offset",
        "bid_item",
        "bid_time",
        "deadline",
        floor_div(whole_seconds_between(F.col("deadline"), F.col("_sent")), 60).alias(
            "minutes_late"
        ),
    )


def listings(auctions: DataFrame) -> DataFrame:
    """Each listing (auction_id, create_time) once, with the latest deadline that its rows give."""
    longest = auctions.groupBy("auction_id", "create_time").agg(F.max("auction_type").alias("auction_type"))
    return longest.select("auction_id", "create_time", deadline().alias("deadline"))


def awards(due: DataFrame, versions: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Who led each listing (auction_id, create_time, deadline) when it closed: winner and final_price.

    A version stands for the ``seconds`` of its batch.  It counts when these touch
    the time from listing to deadline, both ends included, so bids in batches that begin
    after the deadline change nothing.  Without a version that counts both are NULL.
    """
    epoch = wall_clock_literal("1970-01-01 00:00:00")
    opened, closed = (F.timestamp_diff("MICROSECOND", epoch, wall_clock_as_utc(F.col(c))) for c in ("create_time", "deadline"))
    width = seconds * MICROS_PER_SECOND
    due = due.withColumns({"_first": floor_div(opened, width), "_last": floor_div(closed, width)})
    counts = (F.col("auction_id") == F.col("bid_item")) & F.col("batch_id").between(F.col("_first"), F.col("_last"))
    version = F.struct("bider_id", "bid_price")
    led = due.join(versions, counts, "left").groupBy("auction_id", "create_time", "deadline").agg(
        F.max_by(version, "batch_id").alias("v")
    )
    return led.select(
        "auction_id", "create_time", "deadline", F.col("v.bider_id").alias("winner"), F.col("v.bid_price").alias("final_price")
    )
