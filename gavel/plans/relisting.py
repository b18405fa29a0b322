"""Queries over listings that share an auction id, told apart by their time of creation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.time import instant_literal
from gavel.operators import forecast, relisting
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS, settle
from gavel.operators.versions import distinct_versions
from gavel.plans.inputs import (
    ALL_AUCTION_ROWS_SQL,
    DISTINCT_VERSIONS_SQL,
    all_auction_rows,
    batched_bids_with_copies,
    listed_auction_rows,
)
from gavel.plans.settlement import BATCH_TOP_BIDS_SQL, SETTLED_VERSIONS_SQL, settled_versions
from gavel.session import new_work_dir
from gavel.sources import tables


def settle_per_listing(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Settle the bid log listing by listing, and write the versions with their listing to ``table``."""
    table = table or new_work_dir(spark, "listing-versions")
    appended = relisting.settle_listings(
        batched_bids_with_copies(spark, tables_dir),
        tables.accepted_bids(spark, tables_dir),
        all_auction_rows(spark, tables_dir),
    )
    appended.write.parquet(table)
    return spark.read.schema(appended.schema).parquet(table)


def shill_suspects(spark: SparkSession, tables_dir: str, min_raises: int = 2) -> DataFrame:
    """Bidders who keep raising the price of one seller's auctions without leading any in the end."""
    stored = distinct_versions(tables.accepted_bids(spark, tables_dir))
    versions = stored.unionByName(settled_versions(spark, tables_dir))
    return relisting.shill_suspects(versions, all_auction_rows(spark, tables_dir), min_raises)


def forecast_final_prices(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-15 00:00:00") -> DataFrame:
    """Forecast the final price of every auction open at ``as_of`` (a UTC instant, a multiple of ten seconds).

    Only what had arrived by then is read: messages from before it and versions of batches that had ended.
    """
    now = instant_literal(as_of)
    seconds = int(dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp())
    listed = listed_auction_rows(spark, tables_dir)
    auctions = listed.where(F.col("listed_at").isNull() | (F.col("listed_at") < now))
    ended = F.col("batch_id") < seconds // DEFAULT_BATCH_SECONDS
    stored = distinct_versions(tables.accepted_bids(spark, tables_dir).where(ended))
    appended = settle(batched_bids_with_copies(spark, tables_dir).where(F.col("arrival_time") < now), stored)
    # Stored once, as learning and forecasting both read them.
    versions = new_work_dir(spark, "known-versions")
    stored.unionByName(appended).write.parquet(versions)
    return forecast.forecast_final_prices(auctions, tables.scan_accepted_bids(spark, versions), seconds)


# The same results stated in DuckDB SQL, for the tests.

# Each listing with the batches that belong to it.
_PERIODS_SQL = f"""
SELECT auction_id, create_time, seller, lead(started) OVER w AS until_batch,
       CASE WHEN row_number() OVER w > 1 THEN started END AS from_batch
FROM (SELECT auction_id, create_time, min(auctioner_id) AS seller,
             CAST(floor(epoch(create_time + INTERVAL 5 HOUR) / 10) AS BIGINT) AS started
      FROM ({ALL_AUCTION_ROWS_SQL}) GROUP BY auction_id, create_time)
WINDOW w AS (PARTITION BY auction_id ORDER BY create_time)
"""


def _placed(versions: str) -> str:
    return f"""
SELECT v.*, p.create_time, p.seller FROM ({versions}) v LEFT JOIN ({_PERIODS_SQL}) p
  ON p.auction_id = v.bid_item AND (from_batch IS NULL OR v.batch_id >= from_batch)
 AND (until_batch IS NULL OR v.batch_id < until_batch)"""


SETTLE_PER_LISTING_SQL = f"""
SELECT t.bid_item, t.create_time, t.bid_time, t.bider_id, t.bid_price, t.batch_id FROM (
  SELECT *, max(bid_price) OVER (PARTITION BY bid_item, create_time ORDER BY batch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ({_placed(BATCH_TOP_BIDS_SQL)})) t
LEFT JOIN (SELECT bid_item, create_time, arg_max(bid_price, batch_id) AS latest
           FROM ({_placed(DISTINCT_VERSIONS_SQL)}) GROUP BY ALL) s
  ON s.bid_item = t.bid_item AND s.create_time IS NOT DISTINCT FROM t.create_time
WHERE t.bid_price > 0 AND t.bid_price > coalesce(t.earlier, 0) AND t.bid_price > coalesce(s.latest, 0)
"""
SHILL_SUSPECTS_SQL = f"""
WITH steps AS (
  SELECT *, bid_price - lag(bid_price) OVER w AS step, lead(batch_id) OVER w IS NULL AS leads
  FROM ({_placed(f"{DISTINCT_VERSIONS_SQL} UNION ALL SELECT * FROM ({SETTLED_VERSIONS_SQL})")})
  WHERE create_time IS NOT NULL
  WINDOW w AS (PARTITION BY bid_item, create_time ORDER BY batch_id)
)
SELECT seller AS auctioner_id, bider_id, count(DISTINCT (bid_item, create_time)) AS listings,
       count(*) AS raises, coalesce(sum(step), 0) AS lifted
FROM steps GROUP BY seller, bider_id HAVING count(*) >= 2 AND NOT bool_or(leads)
"""
