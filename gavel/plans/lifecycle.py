"""Lifecycle queries: what is open or closed at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import lifecycle
from gavel.plans.inputs import LEADERS_SQL
from gavel.sources import tables

# A UTC-5 wall-clock time inside the stored listings' week.
DEFAULT_AS_OF = "2024-03-09 12:00:00"
DEFAULT_IDS = (1, 101, 102, 103)


def expire_auctions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored auctions with the closed flag derived at ``as_of``."""
    return lifecycle.expire_auctions(tables.auctions(spark, tables_dir), as_of)


def active_auctions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ids of auctions open at ``as_of``."""
    return lifecycle.active_auctions(tables.auctions(spark, tables_dir), as_of)


def active_auction_count(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many auctions are open at ``as_of``."""
    return lifecycle.active_auction_count(tables.auctions(spark, tables_dir), as_of)


def current_prices(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The price to beat for every open auction."""
    return lifecycle.current_prices(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), as_of
    )


def closed_auction_results(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Winner and final price of each auction closed at ``as_of``."""
    return lifecycle.closed_auction_results(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), as_of
    )


def ending_soon(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 6
) -> DataFrame:
    """Open auctions ending within ``hours`` of ``as_of``, with the current price."""
    return lifecycle.ending_soon(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir), as_of, hours
    )


def auction_by_id(spark: SparkSession, tables_dir: str, auction_id: int = 1) -> DataFrame:
    """One stored auction by id (its first listing)."""
    return lifecycle.auction_by_id(tables.auctions(spark, tables_dir), auction_id)


def auction_status(spark: SparkSession, tables_dir: str, ids=DEFAULT_IDS) -> DataFrame:
    """Stored closed flag and starting price of a list of auction ids."""
    return lifecycle.auction_status(tables.auctions(spark, tables_dir), list(ids))


def duplicate_auction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction ids that name more than one stored listing."""
    return lifecycle.duplicate_auction_ids(tables.auctions(spark, tables_dir))


# The queries above stated in DuckDB SQL at the default parameters, for the tests.
_DEADLINE = "create_time + auction_type * INTERVAL 1 HOUR"
_AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"
EXPIRE_AUCTIONS_SQL = f"""
SELECT auction_id, create_time, auctioner_id, auction_type, starting_price, auctioner_name, item,
       CASE WHEN expired OR {_DEADLINE} < {_AS_OF} THEN true ELSE expired END AS expired
FROM auction_items
"""
ACTIVE_AUCTIONS_SQL = f"""
SELECT DISTINCT auction_id FROM ({EXPIRE_AUCTIONS_SQL}) WHERE expired = false
"""
ACTIVE_AUCTION_COUNT_SQL = f"SELECT count(*) AS n FROM ({ACTIVE_AUCTIONS_SQL})"
CURRENT_PRICES_SQL = f"""
WITH open_rows AS (
  SELECT * FROM ({EXPIRE_AUCTIONS_SQL}) WHERE expired = false
  QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY create_time, auctioner_id,
      auction_type, starting_price, auctioner_name NULLS FIRST, item NULLS FIRST) = 1
)
SELECT o.auction_id, coalesce(l.bid_price, o.starting_price) AS current_price
FROM open_rows o LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = o.auction_id
"""
CLOSED_AUCTION_RESULTS_SQL = f"""
SELECT e.auction_id, e.create_time + e.auction_type * INTERVAL 1 HOUR AS deadline,
       l.bider_id AS winner, l.bid_price AS final_price
FROM ({EXPIRE_AUCTIONS_SQL}) e LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = e.auction_id
WHERE e.expired = true
"""
ENDING_SOON_SQL = f"""
SELECT e.auction_id, e.item, e.create_time + e.auction_type * INTERVAL 1 HOUR AS deadline,
       coalesce(l.bid_price, e.starting_price) AS current_price
FROM ({EXPIRE_AUCTIONS_SQL}) e LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = e.auction_id
WHERE e.expired = false
  AND e.create_time + e.auction_type * INTERVAL 1 HOUR <= {_AS_OF} + INTERVAL 6 HOUR
"""
AUCTION_BY_ID_SQL = """
SELECT * FROM auction_items WHERE auction_id = 1
ORDER BY create_time, auctioner_id, auction_type, starting_price, auctioner_name NULLS FIRST,
         item NULLS FIRST, expired NULLS FIRST
LIMIT 1
"""
AUCTION_STATUS_SQL = f"""
SELECT auction_id, expired, starting_price FROM auction_items WHERE auction_id IN {tuple(DEFAULT_IDS)}
"""
DUPLICATE_AUCTION_IDS_SQL = """
SELECT auction_id, count(*) AS listings, count(DISTINCT item) AS distinct_items,
       min(create_time) AS first_create_time, max(create_time) AS last_create_time
FROM auction_items GROUP BY auction_id HAVING count(*) >= 2
"""
