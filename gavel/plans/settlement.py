"""Settlement queries over stored logs (batch replays of the bid topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import activity, bidding, lifecycle
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS
from gavel.operators.versions import current_leaders
from gavel.plans.inputs import (
    all_auction_rows,
    batched_bids,
    batched_bids_with_copies,
    listed_auction_rows,
    valid_bids,
    valid_bids_with_copies,
)
from gavel.sources import tables
from gavel.plans.inputs import (
    ALL_AUCTION_ROWS_SQL,
    BATCHED_BIDS_SQL,
    LEADERS_SQL,
    LISTED_AUCTION_ROWS_SQL,
    VALID_BIDS_SQL,
)


def assign_batches(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Valid bids with the fixed-width arrival bucket they fall in."""
    return batched_bids(spark, tables_dir, seconds)


def batch_top_bids(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """The highest bid of each auction within each batch."""
    return bidding.batch_top_bids(batched_bids_with_copies(spark, tables_dir, seconds))


def replay_bid_feed(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Every bid batch settlement accepts when the bid log is replayed from empty state."""
    return bidding.replay_bids(valid_bids_with_copies(spark, tables_dir), seconds)


def settled_versions(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Versions that settling the bid log appends to the stored accepted-bid table."""
    return bidding.settle(
        batched_bids_with_copies(spark, tables_dir, seconds), tables.accepted_bids(spark, tables_dir)
    )


def prior_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each auction bid on, the stored price a new bid must beat."""
    return bidding.prior_prices(
        valid_bids_with_copies(spark, tables_dir), tables.accepted_bids(spark, tables_dir)
    )


def validate_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids that strictly beat their auction's stored price."""
    return bidding.validate_bids(valid_bids(spark, tables_dir), tables.accepted_bids(spark, tables_dir))


def batch_activity(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Per settlement batch: bids, auctions, contested auctions, accepted versions, top price."""
    batched = batched_bids(spark, tables_dir, seconds)
    appended = bidding.settle(batched, tables.accepted_bids(spark, tables_dir))
    return activity.batch_activity(batched, appended)


def eligible_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids on an existing auction that is open at arrival and starts below the bid."""
    return lifecycle.eligible_bids(valid_bids(spark, tables_dir), listed_auction_rows(spark, tables_dir))


def rejected_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bids the eligibility rule turns away, with the reason."""
    return lifecycle.rejected_bids(valid_bids(spark, tables_dir), listed_auction_rows(spark, tables_dir))


def bids_after_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids sent after their auction's deadline."""
    return lifecycle.bids_after_deadline(valid_bids(spark, tables_dir), all_auction_rows(spark, tables_dir))


def upserted_leaders(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """The one-row-per-auction leader table after settling the bid log."""
    stored = tables.accepted_bids(spark, tables_dir)
    appended = bidding.settle(batched_bids_with_copies(spark, tables_dir, seconds), stored)
    return current_leaders(stored.unionByName(appended))


# The same results stated in DuckDB SQL, for the tests.

ASSIGN_BATCHES_SQL = BATCHED_BIDS_SQL
BATCH_TOP_BIDS_SQL = f"""
SELECT CAST(bid_item AS BIGINT) AS bid_item, bid_time, bider_id, bid_price, batch_id
FROM ({BATCHED_BIDS_SQL})
QUALIFY row_number() OVER (PARTITION BY bid_item, batch_id
                           ORDER BY bid_price DESC, bid_time, bider_id) = 1
"""
REPLAY_BID_FEED_SQL = f"""
SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM (
  SELECT *, max(bid_price) OVER (PARTITION BY bid_item ORDER BY batch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ({BATCH_TOP_BIDS_SQL}))
WHERE bid_price > 0 AND bid_price > coalesce(earlier, 0)
"""
SETTLED_VERSIONS_SQL = f"""
SELECT t.bid_item, t.bid_time, t.bider_id, t.bid_price, t.batch_id FROM (
  SELECT *, max(bid_price) OVER (PARTITION BY bid_item ORDER BY batch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ({BATCH_TOP_BIDS_SQL})) t
LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = t.bid_item
WHERE t.bid_price > 0 AND t.bid_price > coalesce(t.earlier, 0)
  AND t.bid_price > coalesce(l.bid_price, 0)
"""
PRIOR_PRICES_SQL = f"""
SELECT b.bid_item, coalesce(l.bid_price, 0.0) AS latest_price
FROM (SELECT DISTINCT CAST(bid_item AS BIGINT) AS bid_item FROM ({VALID_BIDS_SQL})) b
LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = b.bid_item
"""
VALIDATE_BIDS_SQL = f"""
SELECT v.* FROM ({VALID_BIDS_SQL}) v LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = v.bid_item
WHERE v.bid_price > coalesce(l.bid_price, 0.0)
"""
BATCH_ACTIVITY_SQL = f"""
WITH per_item AS (
  SELECT batch_id, bid_item, count(*) AS n, max(bid_price) AS top
  FROM ({BATCHED_BIDS_SQL}) GROUP BY batch_id, bid_item
), accepted AS (
  SELECT batch_id, count(*) AS accepted FROM ({SETTLED_VERSIONS_SQL}) GROUP BY batch_id
)
SELECT p.batch_id, CAST(sum(n) AS BIGINT) AS bids, count(*) AS auctions,
       count(*) FILTER (WHERE n >= 2) AS contested,
       CAST(coalesce(any_value(a.accepted), 0) AS BIGINT) AS accepted, max(top) AS top_price
FROM per_item p LEFT JOIN accepted a USING (batch_id)
GROUP BY p.batch_id
"""
_ELIGIBILITY_SQL = f"""
SELECT b.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ({LISTED_AUCTION_ROWS_SQL}) a WHERE a.auction_id = b.bid_item
                          AND (a.listed_at IS NULL OR a.listed_at <= b.arrival_time))
         THEN 'no_auction'
       WHEN NOT EXISTS (SELECT 1 FROM ({LISTED_AUCTION_ROWS_SQL}) a
                        WHERE a.auction_id = b.bid_item
                          AND (a.listed_at IS NULL OR a.listed_at <= b.arrival_time) AND a.expired = false
                          AND a.create_time + a.auction_type * INTERVAL 1 HOUR
                              >= timezone('UTC', b.arrival_time) - INTERVAL 5 HOUR)
         THEN 'closed'
       WHEN NOT EXISTS (SELECT 1 FROM ({LISTED_AUCTION_ROWS_SQL}) a
                        WHERE a.auction_id = b.bid_item
                          AND (a.listed_at IS NULL OR a.listed_at <= b.arrival_time) AND a.expired = false
                          AND a.create_time + a.auction_type * INTERVAL 1 HOUR
                              >= timezone('UTC', b.arrival_time) - INTERVAL 5 HOUR
                          AND a.starting_price < b.bid_price)
         THEN 'not_above_start' END AS reason
FROM ({VALID_BIDS_SQL}) b
"""
ELIGIBLE_BIDS_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, bid_item, bid_time, bider_id, bid_price
FROM ({_ELIGIBILITY_SQL}) WHERE reason IS NULL
"""
REJECTED_BIDS_SQL = f"""
SELECT msg_partition, msg_offset, bid_item, bid_price, reason
FROM ({_ELIGIBILITY_SQL}) WHERE reason IS NOT NULL
"""
BIDS_AFTER_DEADLINE_SQL = f"""
WITH deadlines AS (
  SELECT auction_id, max(create_time + auction_type * INTERVAL 1 HOUR) AS deadline
  FROM ({ALL_AUCTION_ROWS_SQL}) GROUP BY auction_id
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(bid_time, '\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\s*')
                 THEN TRY_CAST(trim(bid_time) AS TIMESTAMP) END AS sent
  FROM ({VALID_BIDS_SQL})
)
SELECT msg_partition, msg_offset, bid_item, bid_time, d.deadline,
       CAST(floor(epoch(sent - d.deadline) / 60) AS BIGINT) AS minutes_late
FROM timed JOIN deadlines d ON d.auction_id = timed.bid_item
WHERE sent > d.deadline
"""
UPSERTED_LEADERS_SQL = f"""
SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM (
  SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM accepted_bids
  UNION ALL SELECT * FROM ({SETTLED_VERSIONS_SQL}))
QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) = 1
"""
