"""Queries that run the streaming jobs over a tables folder.

Each run uses fresh job tables below the session's checkpoint root; the
stored tables are read in place as the jobs' starting state (never copied),
the topic archives are read as streams to their end, and the DataFrame
returned reads what the jobs wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.time import instant_literal
from gavel.plans import live_tables, settlement
from gavel.plans.inputs import (
    ALL_AUCTION_ROWS_SQL,
    BATCHED_BIDS_SQL,
    CLASSIFIED_BIDS_SQL,
    DELIVERED_AUCTIONS_SQL,
    DELIVERED_BIDS_SQL,
    DISTINCT_VERSIONS_SQL,
    VALID_AUCTIONS_SQL,
    VALID_BIDS_SQL,
    valid_bids_with_copies,
)
from gavel.session import new_work_dir
from gavel.sources import tables
from gavel.streaming import closing, epochs, jobs, repair
from gavel.streaming.leaders import read_leaders
from gavel.streaming.retention import RetainedVersions


def _copy_records(spark: SparkSession, feed: str) -> DataFrame:
    sink = new_work_dir(spark, "records")
    jobs.run_to_end(jobs.start_record_copy(spark, feed, sink))
    return spark.read.schema(
        "msg_partition int, msg_offset bigint, arrival_time timestamp, value string"
    ).parquet(sink)


def read_auction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered auction record once, read from the topic as a stream."""
    return _copy_records(spark, tables.table_path(tables_dir, tables.AUCTION_FEED))


def read_bid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered bid record once, read from the topic as a stream."""
    return _copy_records(spark, tables.table_path(tables_dir, tables.BID_FEED))


def new_auction_table(spark: SparkSession) -> str:
    """A new job table for the auctions the ingest job appends."""
    return new_work_dir(spark, "auctions")


def new_version_table(spark: SparkSession) -> str:
    """A new job table for the versions settlement appends."""
    return new_work_dir(spark, "accepted")


def all_auctions(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stored auctions and the ones an ingest job appended."""
    return tables.auctions(spark, tables_dir).unionByName(
        epochs.read_epochs(spark, table, schemas.AUCTIONS)
    )


def all_versions(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stored versions and the ones a settlement job appended."""
    return tables.accepted_bids(spark, tables_dir).unionByName(
        epochs.read_epochs(spark, table, schemas.ACCEPTED)
    )


def stored_versions_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.ACCEPTED_BIDS)


def ingest_auction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the auction ingest job over the auction topic; the rows it appended."""
    table = new_auction_table(spark)
    feed = tables.table_path(tables_dir, tables.AUCTION_FEED)
    jobs.run_to_end(jobs.start_auction_ingest(spark, feed, table))
    return epochs.read_epochs(spark, table, schemas.AUCTIONS, since=0)


def settle_bid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bid settlement job over the bid topic; the versions it appended."""
    table = new_version_table(spark)
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    jobs.run_to_end(jobs.start_bid_settlement(spark, feed, table, base=stored_versions_path(tables_dir)))
    return epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)


def settle_live_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bid job as deployed: each 10-second processing-time micro-batch is one
    settlement batch.  Versions appended by a run over the bid topic."""
    table = new_version_table(spark)
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    query = jobs.start_bid_settlement(
        spark, feed, table, base=stored_versions_path(tables_dir), batching="trigger", trigger=jobs.LIVE
    )
    jobs.run_to_end(query, live=True)
    return epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)


def settle_eligible_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement where only bids on an existing, open auction above its start
    take part; the auction table holds the stored and the newly ingested rows."""
    auctions = new_auction_table(spark)
    jobs.run_to_end(
        jobs.start_auction_ingest(spark, tables.table_path(tables_dir, tables.AUCTION_FEED), auctions)
    )
    table = new_version_table(spark)
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    query = jobs.start_bid_settlement(
        spark,
        feed,
        table,
        base=stored_versions_path(tables_dir),
        auctions=auctions,
        auctions_base=tables.table_path(tables_dir, tables.AUCTION_ITEMS),
    )
    jobs.run_to_end(query)
    return epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)


def upsert_current_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the bid topic while upserting a one-row-per-auction leader table;
    the leader table at the end."""
    table = new_version_table(spark)
    leaders = new_work_dir(spark, "leaders")
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    query = jobs.start_bid_settlement(
        spark, feed, table, base=stored_versions_path(tables_dir), leaders=leaders
    )
    jobs.run_to_end(query)
    return read_leaders(spark, leaders)


def streaming_bid_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live bid ticker over the bid topic; its final per-auction values."""
    table = new_work_dir(spark, "ticker")
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    jobs.run_to_end(jobs.start_bid_ticker(spark, feed, table))
    return jobs.read_ticker(spark, table)


def _ingest_and_settle(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Run both jobs over their topics, side by side, to the end; their tables."""
    auctions = new_auction_table(spark)
    versions = new_version_table(spark)
    ingest = jobs.start_auction_ingest(
        spark, tables.table_path(tables_dir, tables.AUCTION_FEED), auctions
    )
    settle = jobs.start_bid_settlement(
        spark,
        tables.table_path(tables_dir, tables.BID_FEED),
        versions,
        base=stored_versions_path(tables_dir),
    )
    jobs.run_to_end(ingest)
    jobs.run_to_end(settle)
    return auctions, versions


def live_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: ingest the auction topic, settle the bid topic, and report the
    board over stored and new auctions and versions."""
    auctions, versions = _ingest_and_settle(spark, tables_dir)
    return live_tables.report(
        all_auctions(spark, tables_dir, auctions), all_versions(spark, tables_dir, versions)
    )


def live_auction_pages(spark: SparkSession, tables_dir: str, auction_id: int | None = None) -> DataFrame:
    """The auction page over the tables of both jobs: each board row with its recent
    price history; of one auction when ``auction_id`` is given."""
    auctions, versions = _ingest_and_settle(spark, tables_dir)
    return live_tables.pages(
        live_tables.job_auctions(spark, auctions, tables.table_path(tables_dir, tables.AUCTION_ITEMS)),
        live_tables.job_versions(spark, versions, stored_versions_path(tables_dir)),
        auction_id,
    )


def close_auctions(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-17 19:00:00") -> DataFrame:
    """Ingest and settle both topics, then close every auction past its deadline at ``as_of``
    and award it to whoever led at that moment; the awards."""
    auctions, versions = _ingest_and_settle(spark, tables_dir)
    awards = new_work_dir(spark, "awards")
    closing.close_auctions(
        spark,
        auctions,
        all_versions(spark, tables_dir, versions),
        new_work_dir(spark, "auction-book"),
        awards,
        as_of,
        auctions_base=tables.table_path(tables_dir, tables.AUCTION_ITEMS),
    )
    return closing.read_awards(spark, awards)


# Records in a file of a staged topic.
RECORDS_PER_FILE = 1_000_000


def _topic_in_parts(spark: SparkSession, tables_dir: str, parts: int = 4) -> tuple[str, int]:
    """The bid topic's archive in files, and how many of them a micro-batch takes to read it in ``parts``."""
    topic = new_work_dir(spark, "topic")
    feed = tables.bid_feed(spark, tables_dir)
    files = feed.count() // (parts * RECORDS_PER_FILE) + 1
    feed.repartition(parts * files, "msg_partition", "msg_offset").write.parquet(topic)
    return topic, files


def settle_with_retention(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Settle the bid topic into a table that keeps each auction's ``n`` newest versions
    while the job runs; that table at the end."""
    table = new_version_table(spark)
    topic, files = _topic_in_parts(spark, tables_dir)
    query = jobs.start_bid_settlement(
        spark, topic, table, base=stored_versions_path(tables_dir), retain=n, max_files_per_trigger=files
    )
    jobs.run_to_end(query)
    return RetainedVersions(spark, table, n).read()


def outbid_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the bid topic and tell bidders who lost a lead, to whose price; all notices."""
    table, notices = new_version_table(spark), new_work_dir(spark, "notices")
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    query = jobs.start_bid_settlement(spark, feed, table, base=stored_versions_path(tables_dir), notices=notices)
    jobs.run_to_end(query)
    return jobs.read_notices(spark, notices, table)


def bid_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the bid topic and tell bidders what became of each bid; the outcome of every record."""
    table, outcomes = new_version_table(spark), new_work_dir(spark, "outcomes")
    feed = tables.table_path(tables_dir, tables.BID_FEED)
    query = jobs.start_bid_settlement(spark, feed, table, base=stored_versions_path(tables_dir), outcomes=outcomes)
    jobs.run_to_end(query)
    return jobs.read_outcomes(spark, outcomes, table)


def backfill_outage(
    spark: SparkSession,
    tables_dir: str,
    outage_start: str = "2024-03-14 00:00:00",
    outage_end: str = "2024-03-15 00:00:00",
) -> DataFrame:
    """Repair a bid table that missed the bids of an outage (UTC instants); the changes that took."""
    bids, base = valid_bids_with_copies(spark, tables_dir), tables.accepted_bids(spark, tables_dir)
    arrival = F.col("arrival_time")
    missed = (arrival >= instant_literal(outage_start)) & (arrival < instant_literal(outage_end))
    table = repair.version_table(spark, new_version_table(spark))
    repair.settle_without(table, bids, missed, base)
    return repair.repair_versions(table, bids, missed, base, new_work_dir(spark, "version-changes"))


# The same results stated in DuckDB SQL, for the tests.
READ_BID_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, value FROM ({DELIVERED_BIDS_SQL})
"""
READ_AUCTION_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, value FROM ({DELIVERED_AUCTIONS_SQL})
"""
INGEST_AUCTION_FEED_SQL = f"""
SELECT CAST(auction_id AS BIGINT) AS auction_id, create_time, auctioner_id, auction_type,
       starting_price, auctioner_name, item, expired
FROM ({VALID_AUCTIONS_SQL})
"""
STREAMING_BID_STATS_SQL = f"""
SELECT bid_item, count(*) AS bids, max(bid_price) AS max_price, min(arrival_time) AS first_arrival,
       max(arrival_time) AS last_arrival
FROM ({VALID_BIDS_SQL}) GROUP BY bid_item
"""
SETTLE_ELIGIBLE_BIDS_SQL = (
    settlement.SETTLED_VERSIONS_SQL.replace(
        f"FROM ({settlement.BATCHED_BIDS_SQL})",
        f"FROM (SELECT *, CAST(epoch_us(arrival_time) // 10000000 AS BIGINT) AS batch_id "
        f"FROM ({settlement.ELIGIBLE_BIDS_SQL}))",
    )
)
LIVE_BOARD_SQL = f"""
SELECT a.auction_id, a.auctioner_id, a.item, strftime(a.create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
       a.starting_price, a.auctioner_name,
       CASE WHEN l.bid_item IS NULL THEN a.starting_price ELSE l.bid_price END AS winning_price,
       CASE WHEN l.bid_item IS NULL THEN -9999 ELSE l.bider_id END AS winner,
       CASE WHEN l.bid_item IS NULL THEN 'N/A' ELSE l.bid_time END AS latest_bid_time,
       CAST(a.expired AS INTEGER) AS expired
FROM ({ALL_AUCTION_ROWS_SQL}) a LEFT JOIN ({settlement.UPSERTED_LEADERS_SQL}) l
  ON l.bid_item = a.auction_id
"""
ALL_VERSIONS_SQL = f"""
SELECT * FROM ({DISTINCT_VERSIONS_SQL}) UNION ALL SELECT * FROM ({settlement.SETTLED_VERSIONS_SQL})
"""
SETTLE_WITH_RETENTION_SQL = f"""
SELECT * FROM ({ALL_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) <= 5
"""
OUTBID_NOTICES_SQL = f"""
SELECT bid_item, batch_id, outbid_bidder, lost_price, bid_price AS new_price FROM (
  SELECT *, lag(bider_id) OVER w AS outbid_bidder, lag(bid_price) OVER w AS lost_price
  FROM (SELECT *, false AS fresh FROM ({DISTINCT_VERSIONS_SQL})
        UNION ALL SELECT *, true FROM ({settlement.SETTLED_VERSIONS_SQL}))
  WINDOW w AS (PARTITION BY bid_item ORDER BY batch_id))
WHERE fresh AND outbid_bidder <> bider_id
"""
BID_OUTCOMES_SQL = f"""
SELECT b.msg_partition, b.msg_offset, b.bid_item, b.bider_id, b.bid_price, b.batch_id,
       coalesce(p.bid_price, 0) AS price_to_beat,
       CASE WHEN b.bid_price <= greatest(coalesce(p.bid_price, 0), 0) THEN 'too_low'
            WHEN (b.bid_time, b.bider_id, b.bid_price) = (v.bid_time, v.bider_id, v.bid_price) THEN 'accepted'
            ELSE 'outbid' END AS outcome
FROM ({BATCHED_BIDS_SQL}) b
ASOF LEFT JOIN ({ALL_VERSIONS_SQL}) p ON p.bid_item = b.bid_item AND p.batch_id < b.batch_id
LEFT JOIN ({settlement.SETTLED_VERSIONS_SQL}) v ON v.bid_item = b.bid_item AND v.batch_id = b.batch_id
UNION ALL
SELECT msg_partition, msg_offset, NULL, NULL, NULL, NULL, NULL, 'malformed'
FROM ({CLASSIFIED_BIDS_SQL}) WHERE reason IS NOT NULL
"""
CLOSE_AUCTIONS_SQL = f"""
WITH listings AS (
  SELECT auction_id, create_time, create_time + max(auction_type) * INTERVAL 1 HOUR AS deadline
  FROM ({ALL_AUCTION_ROWS_SQL}) GROUP BY auction_id, create_time
)
SELECT auction_id, create_time, deadline, arg_max(v.bider_id, v.batch_id) AS winner,
       arg_max(v.bid_price, v.batch_id) AS final_price
FROM listings l LEFT JOIN ({ALL_VERSIONS_SQL}) v
  ON v.bid_item = l.auction_id AND 10 * v.batch_id <= epoch(l.deadline + INTERVAL 5 HOUR)
 AND 10 * v.batch_id + 10 > epoch(l.create_time + INTERVAL 5 HOUR)
WHERE deadline < TIMESTAMP '2024-03-17 19:00:00'
GROUP BY auction_id, create_time, deadline
"""
_SETTLED_IN_OUTAGE_SQL = settlement.SETTLED_VERSIONS_SQL.replace(
    f"({settlement.BATCHED_BIDS_SQL})",
    f"""(SELECT * FROM ({settlement.BATCHED_BIDS_SQL})
         WHERE arrival_time < '2024-03-14 00:00:00+00' OR arrival_time >= '2024-03-15 00:00:00+00')""",
)
BACKFILL_OUTAGE_SQL = f"""
SELECT 'added' AS change, * FROM (({settlement.SETTLED_VERSIONS_SQL}) EXCEPT ({_SETTLED_IN_OUTAGE_SQL}))
UNION ALL
SELECT 'removed', * FROM (({_SETTLED_IN_OUTAGE_SQL}) EXCEPT ({settlement.SETTLED_VERSIONS_SQL}))
"""
LIVE_AUCTION_PAGES_SQL = f"""
SELECT b.*, coalesce(h.bid_time, []) AS bid_time, coalesce(h.bid_prices, []) AS bid_prices
FROM ({LIVE_BOARD_SQL}) b LEFT JOIN (
  SELECT bid_item, list(bid_time ORDER BY batch_id DESC) AS bid_time, list(bid_price ORDER BY batch_id DESC) AS bid_prices
  FROM ({SETTLE_WITH_RETENTION_SQL}) GROUP BY bid_item) h ON h.bid_item = b.auction_id
"""
