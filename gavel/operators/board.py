"""The auction board: every auction with its current leader.

An auction without a leader shows its starting price as the winning price,
``-9999`` as the winner and ``'N/A'`` as the latest bid time.  Leaders of ids
that have no auction row are not shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.formatting import wall_clock_text
from gavel.operators.lifecycle import auction_by_id
from gavel.operators.versions import current_leaders, retain_versions
from gavel.schemas import BID_COLUMNS, BOARD_COLUMNS

NO_WINNER = -9999
NO_BID_TIME = "N/A"

# Board order: auction id, then listing time, then the remaining board columns
# that come from the auction row, in board order.  The leader columns that
# follow in the board depend on the auction id alone.
AUCTION_ORDER = [
    "auction_id",
    "create_time",
    "auctioner_id",
    "item",
    "starting_price",
    "auctioner_name",
    "expired",
]


def _leader_side(leaders: DataFrame, *more: str) -> DataFrame:
    return leaders.select(
        F.col("bid_item").alias("_leader_id"),
        F.col("bid_price").alias("_leader_price"),
        F.col("bider_id").alias("_leader_bidder"),
        F.col("bid_time").alias("_leader_time"),
        *more,
    )


def board_rows(auctions: DataFrame, leaders: DataFrame, *more: str) -> DataFrame:
    """Left-join auction rows to one leader per id and project the ten board fields.

    ``more`` names further columns of ``leaders`` to keep.
    """
    joined = auctions.join(
        _leader_side(leaders, *more), F.col("auction_id") == F.col("_leader_id"), "left"
    )
    has_leader = F.col("_leader_id").isNotNull()
    return joined.select(
        "auction_id",
        "auctioner_id",
        "item",
        wall_clock_text(F.col("create_time")).alias("create_time"),
        "starting_price",
        "auctioner_name",
        F.when(has_leader, F.col("_leader_price")).otherwise(F.col("starting_price")).alias(
            "winning_price"
        ),
        F.when(has_leader, F.col("_leader_bidder")).otherwise(F.lit(NO_WINNER)).alias("winner"),
        F.when(has_leader, F.col("_leader_time")).otherwise(F.lit(NO_BID_TIME)).alias(
            "latest_bid_time"
        ),
        F.col("expired").cast("int").alias("expired"),
        *more,
    )


def auction_board(auctions: DataFrame, accepted: DataFrame) -> DataFrame:
    """One board row per auction row, open and closed alike."""
    return board_rows(auctions, current_leaders(accepted))


def _leaders_of(auctions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Leaders of just the auctions given (a semi-join before the aggregate)."""
    ids = auctions.select(F.col("auction_id").alias("bid_item")).distinct()
    return current_leaders(accepted.join(ids, "bid_item", "left_semi"))


def list_auctions(auctions: DataFrame, accepted: DataFrame, limit: int = 200) -> DataFrame:
    """The board's first page: ``limit`` rows in auction id order.

    The limit applies to auction rows first (a top-k, no full sort), and
    leaders are computed only for the ids on the page.  Leader columns
    follow from the auction id, so limiting before the join keeps the order
    of the full board.
    """
    page = auctions.orderBy(*[F.col(c).asc_nulls_first() for c in AUCTION_ORDER]).limit(limit)
    board = board_rows(page, _leaders_of(page, accepted))
    return board.orderBy(
        *[F.col(c).asc_nulls_first() for c in ["auction_id", "create_time"] + BOARD_COLUMNS[1:]]
    )


def auction_detail(auctions: DataFrame, accepted: DataFrame, auction_id: int) -> DataFrame:
    """The board row of one auction: its first listing by time, then other columns."""
    listing = auction_by_id(auctions, auction_id)
    versions = accepted.where(F.col("bid_item") == F.lit(auction_id))
    return board_rows(listing, current_leaders(versions))


def auctions_by_seller(auctions: DataFrame, accepted: DataFrame, auctioner_name: str) -> DataFrame:
    """Board rows of the listings whose seller name equals ``auctioner_name`` exactly."""
    listings = auctions.where(F.col("auctioner_name") == F.lit(auctioner_name))
    return board_rows(listings, _leaders_of(listings, accepted))


def auction_pages(auctions: DataFrame, accepted: DataFrame, keep: int = 5) -> DataFrame:
    """Board rows with the auction's newest ``keep`` versions as two lists, newest first; empty without versions.

    Leaders and lists come from the same retained versions, so a row always agrees with itself.
    """
    retained = retain_versions(accepted, keep)
    newest = F.sort_array(F.collect_list(F.struct("batch_id", *BID_COLUMNS[1:])), asc=False)
    pages = retained.groupBy("bid_item").agg(newest.alias("h"))
    leaders = pages.select("bid_item", F.col("h")[0].alias("v"), "h").select("bid_item", "v.*", "h")
    rows = board_rows(auctions, leaders, "h")
    return rows.select(
        *BOARD_COLUMNS,
        F.coalesce("h.bid_time", F.array().cast("array<string>")).alias("bid_time"),
        F.coalesce("h.bid_price", F.array().cast("array<double>")).alias("bid_prices"),
    )


def board_report(board: DataFrame) -> DataFrame:
    """The board as displayed: seller id dropped, closed flag as a boolean."""
    return board.select(
        *[c for c in BOARD_COLUMNS if c not in ("auctioner_id", "expired")],
        F.col("expired").cast("boolean").alias("expired"),
    )


def board_json(board: DataFrame) -> DataFrame:
    """Each board row as one JSON object (NULL members omitted)."""
    return board.select(F.to_json(F.struct(*BOARD_COLUMNS)).alias("json"))
