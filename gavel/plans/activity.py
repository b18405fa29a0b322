"""Traffic and summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import activity
from gavel.plans import settlement
from gavel.plans.inputs import batched_bids, valid_bids, valid_bids_with_copies
from gavel.plans.inputs import (
    ALL_AUCTION_ROWS_SQL,
    BATCHED_BIDS_SQL,
    DISTINCT_VERSIONS_SQL,
    LEADERS_SQL,
    VALID_BIDS_SQL,
    all_auction_rows,
)
from gavel.sources import tables


def hot_auctions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` auctions drawing the most bids."""
    return activity.hot_auctions(valid_bids(spark, tables_dir), k)


def late_bids(spark: SparkSession, tables_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Bids delivered more than ``threshold_seconds`` after they were sent."""
    return activity.late_bids(valid_bids(spark, tables_dir), threshold_seconds)


def hourly_bid_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid traffic per UTC hour of arrival."""
    return activity.hourly_bid_volume(valid_bids(spark, tables_dir))


def approx_distinct_bidders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct bidders per auction."""
    return activity.approx_distinct_bidders(valid_bids_with_copies(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate bid-price quartiles per UTC day of arrival."""
    return activity.approx_price_quantiles(valid_bids(spark, tables_dir))


def seller_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: listings, listings with a leader and their total price."""
    return activity.seller_summary(tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir))


def item_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product line: listings, listings with bids, mean and top leading price."""
    return activity.item_price_summary(
        tables.auctions(spark, tables_dir), tables.accepted_bids(spark, tables_dir)
    )


# The exact queries above stated in DuckDB SQL at the default parameters, for the tests.
HOT_AUCTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bids DESC, bid_item) AS INTEGER) AS rank, * FROM (
  SELECT bid_item, count(*) AS bids, count(DISTINCT bider_id) AS distinct_bidders,
         max(bid_price) AS max_price
  FROM ({VALID_BIDS_SQL}) GROUP BY bid_item ORDER BY bids DESC, bid_item LIMIT 10)
"""
LATE_BIDS_SQL = f"""
SELECT msg_partition, msg_offset, bid_item, bid_time, arrival_time, lag_seconds FROM (
  SELECT *, CAST(floor((epoch_us(timezone('UTC', arrival_time))
                        - epoch_us(sent + INTERVAL 5 HOUR)) / 1000000) AS BIGINT) AS lag_seconds
  FROM (SELECT *, CASE WHEN regexp_full_match(bid_time,
                        '\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\s*')
                       THEN TRY_CAST(trim(bid_time) AS TIMESTAMP) END AS sent
        FROM ({VALID_BIDS_SQL})))
WHERE lag_seconds > 60
"""
HOURLY_BID_VOLUME_SQL = f"""
SELECT to_timestamp((epoch_us(arrival_time) // 3600000000) * 3600) AS hour_start,
       count(*) AS bids, count(DISTINCT bider_id) AS bidders, count(DISTINCT bid_item) AS auctions,
       max(bid_price) AS max_price
FROM ({VALID_BIDS_SQL}) GROUP BY 1
"""
SELLER_SUMMARY_SQL = f"""
SELECT a.auctioner_id, count(*) AS listings, count(l.bid_price) AS with_leader,
       coalesce(sum(l.bid_price), 0.0) AS leading_total
FROM auction_items a LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = a.auction_id
GROUP BY a.auctioner_id
"""
ITEM_PRICE_SUMMARY_SQL = f"""
SELECT lower(regexp_replace(a.item, '^\\s+|\\s+$', '', 'g')) AS item_key, count(*) AS listings,
       count(l.bid_price) AS with_leader, avg(l.bid_price) AS avg_leading_price,
       max(l.bid_price) AS max_leading_price
FROM auction_items a LEFT JOIN ({LEADERS_SQL}) l ON l.bid_item = a.auction_id
GROUP BY 1
"""


def bidder_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bidder: bids sent, auctions bid on, versions won, auctions led now."""
    return activity.bidder_activity(valid_bids(spark, tables_dir), tables.accepted_bids(spark, tables_dir))


def sniping_bids(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Bids arriving in the last ``minutes`` before their auction's deadline."""
    return activity.sniping_bids(valid_bids(spark, tables_dir), all_auction_rows(spark, tables_dir), minutes)


def snipe_success(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """How often a bid in the last ``minutes`` before the deadline became the final leader, per auction and overall."""
    leaders = settlement.upserted_leaders(spark, tables_dir)
    return activity.snipe_success(batched_bids(spark, tables_dir), all_auction_rows(spark, tables_dir), leaders, minutes)


SNIPE_SUCCESS_SQL = f"""
WITH deadlines AS (
  SELECT auction_id, max(create_time + auction_type * INTERVAL 1 HOUR) AS deadline
  FROM ({ALL_AUCTION_ROWS_SQL}) GROUP BY auction_id
), snipes AS (
  SELECT b.* FROM ({BATCHED_BIDS_SQL}) b JOIN deadlines d ON d.auction_id = b.bid_item
  WHERE timezone('UTC', b.arrival_time) - INTERVAL 5 HOUR BETWEEN d.deadline - INTERVAL 5 MINUTE AND d.deadline
), items AS (
  SELECT CAST(s.bid_item AS BIGINT) AS bid_item, count(*) AS snipes,
         CAST(max(CASE WHEN s.bid_time = l.bid_time AND s.bider_id = l.bider_id AND s.bid_price = l.bid_price
                        AND s.batch_id = l.batch_id THEN 1 ELSE 0 END) AS BIGINT) AS won
  FROM snipes s LEFT JOIN ({settlement.UPSERTED_LEADERS_SQL}) l ON l.bid_item = s.bid_item
  GROUP BY s.bid_item
)
SELECT bid_item, snipes, won, won / snipes AS success_rate FROM items
UNION ALL
SELECT NULL, coalesce(sum(snipes), 0), coalesce(sum(won), 0), sum(won) / sum(snipes) FROM items
"""
BIDDER_ACTIVITY_SQL = f"""
WITH sent AS (
  SELECT bider_id, count(*) AS bids, count(DISTINCT bid_item) AS auctions_bid
  FROM ({VALID_BIDS_SQL}) GROUP BY bider_id
), won AS (
  SELECT bider_id, count(*) AS versions_won FROM ({DISTINCT_VERSIONS_SQL}) GROUP BY bider_id
), leaders AS (
  SELECT bider_id, count(*) AS auctions_leading FROM ({LEADERS_SQL}) GROUP BY bider_id
), ids AS (
  SELECT bider_id FROM sent UNION SELECT bider_id FROM won UNION SELECT bider_id FROM leaders
)
SELECT ids.bider_id, coalesce(bids, 0) AS bids, coalesce(auctions_bid, 0) AS auctions_bid,
       coalesce(versions_won, 0) AS versions_won, coalesce(auctions_leading, 0) AS auctions_leading
FROM ids LEFT JOIN sent USING (bider_id) LEFT JOIN won USING (bider_id)
     LEFT JOIN leaders USING (bider_id)
"""
SNIPING_BIDS_SQL = f"""
WITH deadlines AS (
  SELECT auction_id, max(create_time + auction_type * INTERVAL 1 HOUR) AS deadline
  FROM ({ALL_AUCTION_ROWS_SQL}) GROUP BY auction_id
), timed AS (
  SELECT *, timezone('UTC', arrival_time) - INTERVAL 5 HOUR AS arrival FROM ({VALID_BIDS_SQL})
)
SELECT msg_partition, msg_offset, bid_item, bid_price, d.deadline,
       CAST(floor((epoch_us(d.deadline) - epoch_us(arrival)) / 1000000) AS BIGINT)
         AS seconds_before_deadline
FROM timed JOIN deadlines d ON d.auction_id = timed.bid_item
WHERE arrival >= d.deadline - INTERVAL 5 MINUTE AND arrival <= d.deadline
"""
