"""Reports over bid traffic and over auctions with their leaders.

All are grouped aggregates with partial aggregation, so a heavily bid
auction or a very active bidder is reduced on the map side before any
shuffle.  Approximate sketches (HLL, percentile sketches) keep the state per
group bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.parsing import parse_wall_clock
from gavel.functions.time import (
    bucket_start,
    instant_as_utc_wall_clock,
    instant_as_wall_clock,
    utc_day,
    wall_clock_as_utc,
    whole_seconds_between,
)
from gavel.operators.lifecycle import FIRST_LISTING_ORDER, deadline
from gavel.operators.skew import join_spread
from gavel.operators.versions import current_leaders, distinct_versions

# Unicode white space at both ends of a text.
SURROUNDING_UNICODE_SPACE = r"(?U)^\s+|\s+\z"


def bid_counts(bids: DataFrame) -> DataFrame:
    """Per auction: bids, distinct bidders and top price.

    Two hash aggregates instead of a distinct aggregate: first per
    (auction, bidder), then per auction.  The second sees at most one row
    per bidder of an auction, however many bids a hot auction draws.
    """
    pairs = bids.groupBy("bid_item", "bider_id").agg(
        F.count("*").alias("n"), F.max("bid_price").alias("top")
    )
    return pairs.groupBy("bid_item").agg(
        F.sum("n").alias("bids"),
        F.count("bider_id").alias("distinct_bidders"),
        F.max("top").alias("max_price"),
    )


def hot_auctions(bids: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` auctions with the most bids (ties by id), ranked 1..k.

    The top-k is a bounded sort (``TakeOrderedAndProject``); the rank is
    numbered over those k rows only.
    """
    top = bid_counts(bids).orderBy(F.col("bids").desc(), F.col("bid_item").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("bids").desc(), F.col("bid_item").asc())),
    )
    return ranked.select("rank", "bid_item", "bids", "distinct_bidders", "max_price")


def late_bids(bids: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Bids delivered more than ``threshold_seconds`` after their own UTC-5 send time."""
    sent_utc = wall_clock_as_utc(parse_wall_clock(F.col("bid_time")))
    lag = whole_seconds_between(sent_utc, instant_as_utc_wall_clock(F.col("arrival_time")))
    timed = bids.withColumn("lag_seconds", lag)
    return timed.where(F.col("lag_seconds") > F.lit(threshold_seconds)).select(
        "msg_partition", "msg_offset", "bid_item", "bid_time", "arrival_time", "lag_seconds"
    )


def hourly_bid_volume(bids: DataFrame) -> DataFrame:
    """Per whole UTC hour of arrival: bids, bidders, auctions and top price."""
    return (
        bids.withColumn("hour_start", bucket_start(F.col("arrival_time"), 3600))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("bids"),
            F.count_distinct("bider_id").alias("bidders"),
            F.count_distinct("bid_item").alias("auctions"),
            F.max("bid_price").alias("max_price"),
        )
    )


def approx_distinct_bidders(bids: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per auction, an HLL sketch estimate of its distinct bidders.

    The DataSketches HLL sketch keeps a list of hashed coupons while a group
    is small (nearly exact, and as small as the group) and switches to
    ``2**lg_config_k`` registers when it grows (relative error about
    ``1.04 / 2**(lg_config_k / 2)``, 0.8% at 14).  Most auctions have few
    bidders, so a fixed-size sketch per auction (HyperLogLog++) would cost
    more memory and be less accurate on small counts.  Sketches merge, so
    partial aggregation reduces a heavily bid auction map-side.
    """
    return bids.groupBy("bid_item").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bider_id", lg_config_k))
        .cast("double")
        .alias("distinct_bidders")
    )


def approx_price_quantiles(bids: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: exact bid count and approximate price quartiles.

    Each quartile is a price of that day whose rank is within 1/accuracy of
    the day's count of the exact rank.
    """
    per_day = bids.groupBy(utc_day(F.col("arrival_time")).alias("day")).agg(
        F.count("*").alias("bids"),
        F.percentile_approx("bid_price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return per_day.select(
        "day", "bids", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def batch_activity(batched: DataFrame, appended: DataFrame) -> DataFrame:
    """Per settlement batch: bids, auctions, contested auctions, accepted versions, top price."""
    per_item = batched.groupBy("batch_id", "bid_item").agg(
        F.count("*").alias("n"), F.max("bid_price").alias("top")
    )
    per_batch = per_item.groupBy("batch_id").agg(
        F.sum("n").alias("bids"),
        F.count("*").alias("auctions"),
        F.count_if(F.col("n") >= 2).alias("contested"),
        F.max("top").alias("top_price"),
    )
    accepted = appended.groupBy("batch_id").agg(F.count("*").alias("accepted"))
    joined = per_batch.join(accepted, "batch_id", "left")
    return joined.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("bids").cast("bigint").alias("bids"),
        "auctions",
        "contested",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        "top_price",
    )


def bid_stats(bids: DataFrame) -> DataFrame:
    """Per auction: bids, highest price and first and last arrival."""
    return bids.groupBy("bid_item").agg(
        F.count("*").alias("bids"),
        F.max("bid_price").alias("max_price"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )


def _with_leader(auctions: DataFrame, accepted: DataFrame) -> DataFrame:
    leaders = current_leaders(accepted).select(
        F.col("bid_item").alias("auction_id"), F.col("bid_price").alias("leader_price")
    )
    return auctions.join(leaders, "auction_id", "left")


def seller_summary(auctions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per seller: listings, listings with a leader, total of those leading prices."""
    rows = _with_leader(auctions, accepted)
    return rows.groupBy("auctioner_id").agg(
        F.count("*").alias("listings"),
        F.count("leader_price").alias("with_leader"),
        F.coalesce(F.sum("leader_price"), F.lit(0.0)).alias("leading_total"),
    )


def item_key(item: F.Column) -> F.Column:
    """Product line of an item text: trimmed of white space, lower-cased."""
    return F.lower(F.regexp_replace(item, SURROUNDING_UNICODE_SPACE, ""))


def item_price_summary(auctions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per product line: listings, listings with a leader, mean and top leading price."""
    rows = _with_leader(auctions, accepted).withColumn("item_key", item_key(F.col("item")))
    return rows.groupBy("item_key").agg(
        F.count("*").alias("listings"),
        F.count("leader_price").alias("with_leader"),
        F.avg("leader_price").alias("avg_leading_price"),
        F.max("leader_price").alias("max_leading_price"),
    )


def wins_below_start(accepted: DataFrame, auctions: DataFrame) -> DataFrame:
    """Accepted versions at or below the starting price of their auction's first listing."""
    first = auctions.groupBy("auction_id").agg(F.min(F.struct(*FIRST_LISTING_ORDER)).alias("r"))
    first_listing = first.select(
        F.col("auction_id").alias("bid_item"), F.col("r.starting_price").alias("starting_price")
    )
    versions = distinct_versions(accepted)
    joined = versions.join(first_listing, "bid_item", "inner")
    return joined.where(F.col("bid_price") <= F.col("starting_price")).select(
        "bid_item", "batch_id", "bid_price", "starting_price"
    )



def bidder_activity(bids: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per bidder: valid bids sent, auctions bid on, accepted versions, auctions led now.

    One row per bidder found in the bids or in the versioned table; counts a
    bidder has none of are 0.  Bids are counted per (bidder, auction) first,
    so a very active bidder is reduced map-side.
    """
    pairs = bids.groupBy("bider_id", "bid_item").agg(F.count("*").alias("n"))
    sent = pairs.groupBy("bider_id").agg(
        F.sum("n").alias("bids"), F.count("*").alias("auctions_bid")
    )
    won = distinct_versions(accepted).groupBy("bider_id").agg(F.count("*").alias("versions_won"))
    leading = current_leaders(accepted).groupBy("bider_id").agg(
        F.count("*").alias("auctions_leading")
    )
    joined = sent.join(won, "bider_id", "full").join(leading, "bider_id", "full")
    return joined.select(
        "bider_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("bids", "auctions_bid", "versions_won", "auctions_leading")
        ],
    )


def snipe_success(batched: DataFrame, auctions: DataFrame, leaders: DataFrame, minutes: int = 5) -> DataFrame:
    """How often bids in the last ``minutes`` before the deadline led in the end: per auction, and over all.

    ``batched`` bids carry their ``batch_id``; ``leaders`` has each auction's final
    leader.  Deadlines as in :func:`sniping_bids`.  ``won`` is 1 for an auction whose
    leader is one of its snipes.  The row with ``bid_item`` NULL adds up all auctions; without
    any snipe it holds 0, 0 and NULL.
    """
    version = F.struct("bid_time", "bider_id", "bid_price", "batch_id")
    led = leaders.select(F.col("bid_item").alias("auction_id"), version.alias("_leader"))
    deadlines = auctions.groupBy("auction_id").agg(F.max(deadline()).alias("deadline")).join(led, "auction_id", "left")
    timed = batched.withColumn("_arrival", instant_as_wall_clock(F.col("arrival_time")))
    joined = join_spread(timed, deadlines, "bid_item", "auction_id", "inner")
    window_start = F.timestamp_add("MINUTE", F.lit(-minutes), F.col("deadline"))
    snipes = joined.where(F.col("_arrival").between(window_start, F.col("deadline")))
    leads = version.eqNullSafe(F.col("_leader")).cast("bigint")
    items = snipes.groupBy(F.col("bid_item").cast("bigint").alias("bid_item")).agg(
        F.count("*").alias("snipes"), F.max(leads).alias("won")
    )
    # Grouping an empty table gives no total; this row adds nothing to one.
    nothing = items.sparkSession.createDataFrame([(None, 0, 0)], items.schema)
    sums = items.union(nothing).groupingSets([("bid_item",), ()], "bid_item").agg(
        F.sum("snipes").alias("snipes"), F.sum("won").alias("won"), F.grouping("bid_item").alias("_total")
    )
    return sums.where((F.col("_total") == 1) | F.col("bid_item").isNotNull()).select(
        "bid_item", "snipes", "won", F.try_divide("won", "snipes").alias("success_rate")
    )


def sniping_bids(bids: DataFrame, auctions: DataFrame, minutes: int = 5) -> DataFrame:
    """Bids that arrive in the last ``minutes`` before their auction's deadline.

    An id's deadline is the latest deadline among its rows; arrival is read
    on the UTC-5 wall clock.  A bid arriving exactly at the deadline counts.
    """
    deadlines = auctions.groupBy("auction_id").agg(F.max(deadline()).alias("deadline"))
    arrival = instant_as_wall_clock(F.col("arrival_time"))
    timed = bids.withColumn("_arrival", arrival)
    joined = join_spread(timed, deadlines, "bid_item", "auction_id", "inner")
    window_start = F.timestamp_add("MINUTE", F.lit(-minutes), F.col("deadline"))
    snipes = joined.where((F.col("_arrival") >= window_start) & (F.col("_arrival") <= F.col("deadline")))
    return snipes.select(
        "msg_partition",
        "msg_offset",
        "bid_item",
        "bid_price",
        "deadline",
        whole_seconds_between(F.col("_arrival"), F.col("deadline")).alias("seconds_before_deadline"),
    )
