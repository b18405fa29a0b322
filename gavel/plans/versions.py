"""Queries on the versioned table of accepted bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import activity, versions
from gavel.session import new_work_dir
from gavel.plans.inputs import DISTINCT_VERSIONS_SQL, LEADERS_SQL
from gavel.sources import tables

DEFAULT_IDS = (1, 101, 102, 103)
# The 10-second batch that starts 2024-03-08 00:00:00 UTC.
DEFAULT_AS_OF_BATCH = 170985600


def current_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current leading bid of every auction, orphans included."""
    return versions.current_leaders(tables.accepted_bids(spark, tables_dir))


def leaders_as_of(spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_AS_OF_BATCH) -> DataFrame:
    """Who led each auction at a past batch."""
    return versions.leaders_as_of(tables.accepted_bids(spark, tables_dir), batch_id)


def retain_versions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest ``n`` versions of each auction."""
    return versions.retain_versions(tables.accepted_bids(spark, tables_dir), n)


def compact_accepted_bids(
    spark: SparkSession, tables_dir: str, target: str | None = None, n: int = 5
) -> DataFrame:
    """Rewrite the versioned table into a new location with the newest ``n``
    versions per auction and no copies; return the compacted table as read back.

    The source is left unchanged.  Run it while settlement is stopped, then
    point settlement at the new location.
    """
    retained = versions.retain_versions(tables.accepted_bids(spark, tables_dir), n)
    target = target or new_work_dir(spark, "accepted-compacted")
    # Sorting by auction inside files lets later lookups by id skip row groups.
    retained.sortWithinPartitions("bid_item", "batch_id").write.mode("errorifexists").parquet(target)
    return tables.scan_accepted_bids(spark, target)


def auction_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each auction's recent prices and bid times as two aligned lists, newest first."""
    return versions.auction_history(versions.retain_versions(tables.accepted_bids(spark, tables_dir), n))


def bid_timeline(
    spark: SparkSession, tables_dir: str, auction_id: int | None = None, n: int = 5
) -> DataFrame:
    """Recent accepted bids as (time, price) points, one row per version."""
    retained = versions.retain_versions(tables.accepted_bids(spark, tables_dir), n)
    return versions.bid_timeline(retained, auction_id)


def accepted_bids_for_auctions(
    spark: SparkSession, tables_dir: str, ids=DEFAULT_IDS
) -> DataFrame:
    """All stored versions of a list of auctions."""
    return versions.versions_for_auctions(tables.accepted_bids(spark, tables_dir), list(ids))


def orphan_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading bids on auctions missing from the auction table."""
    leaders = versions.current_leaders(tables.accepted_bids(spark, tables_dir))
    return versions.orphan_leaders(leaders, tables.auctions(spark, tables_dir))


def price_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each auction's accepted price moved."""
    return versions.price_movement(tables.accepted_bids(spark, tables_dir))


def leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lead changed hands in each auction."""
    return versions.leader_changes(tables.accepted_bids(spark, tables_dir))


def bidder_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bidder: auctions currently led and their total price."""
    return versions.bidder_leaderboard(versions.current_leaders(tables.accepted_bids(spark, tables_dir)))


def wins_below_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bids at or below their auction's starting price."""
    return activity.wins_below_start(tables.accepted_bids(spark, tables_dir), tables.auctions(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests.
CURRENT_LEADERS_SQL = LEADERS_SQL
LEADERS_AS_OF_SQL = f"""
SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM accepted_bids
WHERE batch_id <= {DEFAULT_AS_OF_BATCH}
QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) = 1
"""
RETAIN_VERSIONS_SQL = f"""
SELECT * FROM ({DISTINCT_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) <= 5
"""
COMPACT_ACCEPTED_BIDS_SQL = RETAIN_VERSIONS_SQL
AUCTION_HISTORY_SQL = f"""
SELECT bid_item, list(bid_time ORDER BY batch_id DESC) AS bid_time,
       list(bid_price ORDER BY batch_id DESC) AS bid_prices
FROM ({RETAIN_VERSIONS_SQL}) GROUP BY bid_item
"""
BID_TIMELINE_SQL = f"""
SELECT bid_item,
       CAST(row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) AS INTEGER) AS version,
       CASE WHEN regexp_full_match(bid_time,
                 '\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?\\s*')
            THEN TRY_CAST(replace(trim(bid_time), 'T', ' ') AS TIMESTAMP) END AS bid_ts,
       bid_price
FROM ({RETAIN_VERSIONS_SQL})
"""
ACCEPTED_BIDS_FOR_AUCTIONS_SQL = f"""
SELECT * FROM ({DISTINCT_VERSIONS_SQL}) WHERE bid_item IN {tuple(DEFAULT_IDS)}
"""
ORPHAN_LEADERS_SQL = f"""
SELECT * FROM ({LEADERS_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM auction_items a WHERE a.auction_id = l.bid_item)
"""
PRICE_MOVEMENT_SQL = f"""
SELECT bid_item, count(*) AS versions, arg_min(bid_price, batch_id) AS first_price,
       arg_max(bid_price, batch_id) AS last_price,
       arg_max(bid_price, batch_id) - arg_min(bid_price, batch_id) AS price_rise,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM ({DISTINCT_VERSIONS_SQL}) GROUP BY bid_item
"""
LEADER_CHANGES_SQL = f"""
SELECT bid_item, count(DISTINCT bider_id) AS distinct_leaders,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> bider_id) AS changes,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev = bider_id) AS self_raises
FROM (SELECT *, lag(bider_id) OVER (PARTITION BY bid_item ORDER BY batch_id) AS prev
      FROM ({DISTINCT_VERSIONS_SQL}))
GROUP BY bid_item
"""
BIDDER_LEADERBOARD_SQL = f"""
SELECT bider_id, count(*) AS auctions_leading, sum(bid_price) AS leading_total
FROM ({LEADERS_SQL}) GROUP BY bider_id
"""
WINS_BELOW_START_SQL = f"""
WITH first_listing AS (
  SELECT auction_id, starting_price FROM auction_items
  QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY create_time, auction_id,
      auctioner_id, auction_type, starting_price, auctioner_name NULLS FIRST,
      item NULLS FIRST, expired NULLS FIRST) = 1
)
SELECT v.bid_item, v.batch_id, v.bid_price, r.starting_price
FROM ({DISTINCT_VERSIONS_SQL}) v JOIN first_listing r ON r.auction_id = v.bid_item
WHERE v.bid_price <= r.starting_price
"""


def price_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per auction, the raises between consecutive accepted versions."""
    return versions.price_increments(tables.accepted_bids(spark, tables_dir))


PRICE_INCREMENTS_SQL = f"""
SELECT bid_item, count(*) AS raises, min(step) AS min_raise, avg(step) AS avg_raise,
       max(step) AS max_raise
FROM (SELECT bid_item, bid_price - lag(bid_price) OVER (PARTITION BY bid_item ORDER BY batch_id) AS step
      FROM ({DISTINCT_VERSIONS_SQL}))
WHERE step IS NOT NULL GROUP BY bid_item
"""
