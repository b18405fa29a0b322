"""Board queries: auctions with their current winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import board
from gavel.session import new_work_dir
from gavel.plans.inputs import LEADERS_SQL
from gavel.sources import tables

DEFAULT_SELLER = "K7PQ2"


def auction_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored auction with its winning price, winner and latest bid time."""
    return board.auction_board(tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir))


def list_auctions(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    """The first ``limit`` board rows in auction id order."""
    return board.list_auctions(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), limit
    )


def auction_detail(spark: SparkSession, tables_dir: str, auction_id: int = 1) -> DataFrame:
    """The board row of one auction."""
    return board.auction_detail(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), auction_id
    )


def board_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board as displayed: nine fields, closed flag as a boolean."""
    return board.board_report(auction_board(spark, tables_dir))


def auctions_by_seller(spark: SparkSession, tables_dir: str, auctioner_name: str = DEFAULT_SELLER) -> DataFrame:
    """Board rows of one seller, matched by exact name."""
    return board.auctions_by_seller(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), auctioner_name
    )


def export_board_json(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the board as JSON lines to ``target`` and return the lines as read back."""
    lines = board.board_json(auction_board(spark, tables_dir))
    target = target or new_work_dir(spark, "board-json")
    lines.write.mode("errorifexists").text(target)
    return spark.read.text(target).withColumnRenamed("value", "json")


# The same results stated in DuckDB SQL, for the tests.
AUCTION_BOARD_SQL = f"""
SELECT a.auction_id, a.auctioner_id, a.item, strftime(a.create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
       a.starting_price, a.auctioner_name,
       CASE WHEN l.bid_item IS NULL THEN a.starting_price ELSE l.bid_price END AS winning_price,
       CASE WHEN l.bid_item IS NULL THEN -9999 ELSE l.bider_id END AS winner,
       CASE WHEN l.bid_item IS NULL THEN 'N/A' ELSE l.bid_time END AS latest_bid_time,
       CAST(a.expired AS INTEGER) AS expired
FROM auction_items a LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = a.auction_id
"""
LIST_AUCTIONS_SQL = f"""
SELECT * FROM ({AUCTION_BOARD_SQL})
ORDER BY auction_id, create_time, auctioner_id NULLS FIRST, item NULLS FIRST, starting_price,
         auctioner_name NULLS FIRST, winning_price, winner, latest_bid_time, expired NULLS FIRST
LIMIT 200
"""
AUCTION_DETAIL_SQL = f"""
SELECT * FROM ({AUCTION_BOARD_SQL}) WHERE auction_id = 1
ORDER BY create_time, auctioner_id, item NULLS FIRST, starting_price, auctioner_name NULLS FIRST,
         expired NULLS FIRST
LIMIT 1
"""
BOARD_REPORT_SQL = f"""
SELECT auction_id, item, create_time, starting_price, auctioner_name, winning_price, winner,
       latest_bid_time, CAST(expired AS BOOLEAN) AS expired
FROM ({AUCTION_BOARD_SQL})
"""
AUCTIONS_BY_SELLER_SQL = f"""
SELECT * FROM ({AUCTION_BOARD_SQL}) WHERE auctioner_name = '{DEFAULT_SELLER}'
"""
