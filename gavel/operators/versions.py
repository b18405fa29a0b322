"""The versioned table of accepted bids and what is read from it.

One row is one version: the bid that became an auction's leader in one
settlement batch.  Whole-row copies can appear (a batch written again after a
retry); rows equal in (``bid_item``, ``batch_id``) are such copies.  Every
per-auction operator here aggregates with partial (map-side) aggregation or
works on one auction's versions, whose number is bounded by the number of
settlement batches, not by the number of bids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.parsing import parse_loose_wall_clock
from gavel.schemas import ACCEPTED_COLUMNS

VERSION_KEY = ["bid_item", "batch_id"]


def distinct_versions(accepted: DataFrame) -> DataFrame:
    """One row per (bid_item, batch_id): whole-row copies count once."""
    return accepted.dropDuplicates(VERSION_KEY)


def current_leaders(accepted: DataFrame) -> DataFrame:
    """The newest version (largest ``batch_id``) of every ``bid_item``.

    An aggregate with a partial step per map task, so a heavily bid
    auction is reduced before the shuffle.  Copies of a version are equal,
    so which copy wins does not matter.
    """
    newest = accepted.groupBy("bid_item").agg(
        F.max_by(F.struct(*ACCEPTED_COLUMNS[1:]), F.col("batch_id")).alias("v")
    )
    return newest.select("bid_item", *[F.col(f"v.{c}").alias(c) for c in ACCEPTED_COLUMNS[1:]])


def leaders_as_of(accepted: DataFrame, batch_id: int) -> DataFrame:
    """The table read as of ``batch_id``: each auction's newest version at or before it."""
    return current_leaders(accepted.where(F.col("batch_id") <= F.lit(batch_id)))


def leader_prices(accepted: DataFrame) -> DataFrame:
    """(bid_item, latest_price): the price of each auction's current leader.

    ``max_by`` over two primitive columns keeps a fixed-width buffer, so this
    runs as a hash aggregate rather than the sort-based one a struct needs.
    """
    return accepted.groupBy("bid_item").agg(
        F.max_by("bid_price", "batch_id").alias("latest_price")
    )


def retain_versions(accepted: DataFrame, n: int | None = 5) -> DataFrame:
    """The newest ``n`` distinct versions of each auction (all when ``n`` is None).

    ``row_number() <= n`` is planned with a per-partition group limit before
    the window's shuffle, so at most ``n`` rows per auction and map task move.
    """
    versions = distinct_versions(accepted)
    if n is None:
        return versions
    newest_first = Window.partitionBy("bid_item").orderBy(F.col("batch_id").desc())
    return (
        versions.withColumn("_version", F.row_number().over(newest_first))
        .where(F.col("_version") <= n)
        .drop("_version")
    )


def auction_history(retained: DataFrame) -> DataFrame:
    """Per auction, its retained versions as two aligned lists, newest first."""
    history = retained.groupBy("bid_item").agg(
        F.sort_array(
            F.collect_list(F.struct("batch_id", "bid_time", "bid_price")), asc=False
        ).alias("h")
    )
    return history.select(
        "bid_item",
        F.transform("h", lambda v: v["bid_time"]).alias("bid_time"),
        F.transform("h", lambda v: v["bid_price"]).alias("bid_prices"),
    )


def bid_timeline(retained: DataFrame, auction_id: int | None = None) -> DataFrame:
    """Retained versions as chartable (time, price) points; version 1 is the newest."""
    if auction_id is not None:
        retained = retained.where(F.col("bid_item") == F.lit(auction_id))
    newest_first = Window.partitionBy("bid_item").orderBy(F.col("batch_id").desc())
    return retained.select(
        "bid_item",
        F.row_number().over(newest_first).alias("version"),
        parse_loose_wall_clock(F.col("bid_time")).alias("bid_ts"),
        "bid_price",
    )


def versions_for_auctions(accepted: DataFrame, ids: list[int]) -> DataFrame:
    """All distinct stored versions of the listed auctions (a pushed-down IN filter)."""
    return distinct_versions(accepted.where(F.col("bid_item").isin(list(ids))))


def price_movement(accepted: DataFrame) -> DataFrame:
    """Per auction: number of versions, first and last price, total rise."""
    moves = distinct_versions(accepted).groupBy("bid_item").agg(
        F.count("*").alias("versions"),
        F.min_by("bid_price", "batch_id").alias("first_price"),
        F.max_by("bid_price", "batch_id").alias("last_price"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return moves.select(
        "bid_item",
        "versions",
        "first_price",
        "last_price",
        (F.col("last_price") - F.col("first_price")).alias("price_rise"),
        "first_batch_id",
        "last_batch_id",
    )


def leader_changes(accepted: DataFrame) -> DataFrame:
    """Per auction: distinct leaders, hand-overs of the lead, and self-raises."""
    in_order = Window.partitionBy("bid_item").orderBy("batch_id")
    steps = distinct_versions(accepted).select(
        "bid_item",
        "bider_id",
        F.lag("bider_id").over(in_order).alias("previous"),
        (F.row_number().over(in_order) > 1).alias("has_previous"),
    )
    return steps.groupBy("bid_item").agg(
        F.count_distinct("bider_id").alias("distinct_leaders"),
        F.count_if(F.col("has_previous") & ~F.col("previous").eqNullSafe(F.col("bider_id"))).alias(
            "changes"
        ),
        F.count_if(F.col("has_previous") & F.col("previous").eqNullSafe(F.col("bider_id"))).alias(
            "self_raises"
        ),
    )


def bidder_leaderboard(leaders: DataFrame) -> DataFrame:
    """Per bidder: auctions currently led and the total of those leading prices."""
    return leaders.groupBy("bider_id").agg(
        F.count("*").alias("auctions_leading"),
        F.sum("bid_price").alias("leading_total"),
    )


def orphan_leaders(leaders: DataFrame, auctions: DataFrame) -> DataFrame:
    """Leaders of auctions that have no auction row."""
    ids = auctions.select(F.col("auction_id").alias("bid_item"))
    return leaders.join(ids, "bid_item", "left_anti")


def price_increments(accepted: DataFrame) -> DataFrame:
    """Per auction with two or more versions: the raises between consecutive versions.

    ``raises`` counts consecutive pairs; ``min_raise``, ``avg_raise`` and
    ``max_raise`` describe the price steps between them.
    """
    in_order = Window.partitionBy("bid_item").orderBy("batch_id")
    steps = distinct_versions(accepted).select(
        "bid_item", (F.col("bid_price") - F.lag("bid_price").over(in_order)).alias("step")
    )
    return (
        steps.where(F.col("step").isNotNull())
        .groupBy("bid_item")
        .agg(
            F.count("*").alias("raises"),
            F.min("step").alias("min_raise"),
            F.avg("step").alias("avg_raise"),
            F.max("step").alias("max_raise"),
        )
    )
