"""Queries on message records: parsing, quarantine, formatting, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import messages
from gavel.plans.inputs import auction_records, bid_records
from gavel.session import new_work_dir
from gavel.sources import tables, topics
from gavel.plans.inputs import (
    CLASSIFIED_AUCTIONS_SQL,
    CLASSIFIED_BIDS_SQL,
    VALID_AUCTIONS_SQL,
    VALID_BIDS_SQL,
)


def parse_bid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the well-formed bid messages."""
    return messages.parse_bid_messages(bid_records(spark, tables_dir))


def parse_auction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the well-formed auction messages."""
    return messages.parse_auction_messages(auction_records(spark, tables_dir))


def malformed_bid_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bid messages that do not parse, with the first reason, written to a quarantine folder."""
    bad = messages.malformed_bid_messages(bid_records(spark, tables_dir))
    quarantine = quarantine or new_work_dir(spark, "bid-quarantine")
    bad.write.mode("errorifexists").parquet(quarantine)
    return spark.read.schema(bad.schema).parquet(quarantine)


def malformed_auction_messages(
    spark: SparkSession, tables_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Auction messages that do not parse, with the first reason, written to a quarantine folder."""
    bad = messages.malformed_auction_messages(auction_records(spark, tables_dir))
    quarantine = quarantine or new_work_dir(spark, "auction-quarantine")
    bad.write.mode("errorifexists").parquet(quarantine)
    return spark.read.schema(bad.schema).parquet(quarantine)


def format_auction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored auctions rendered as auction message text."""
    return messages.format_auction_messages(tables.auctions(spark, tables_dir))


def format_bid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored accepted bids rendered as bid message text."""
    return messages.format_bid_messages(tables.accepted_bids(spark, tables_dir))


def publish_auction_messages(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Publish stored auctions as messages keyed by auction id; return them as read back."""
    keyed = messages.keyed_auction_messages(tables.auctions(spark, tables_dir))
    sink = sink or new_work_dir(spark, "auction-topic")
    topics.publish_messages(keyed, sink, fmt=fmt, options=options)
    return topics.read_messages(spark, sink, fmt=fmt, options=options)


# The same results stated in DuckDB SQL, for the tests.

PARSE_BID_MESSAGES_SQL = VALID_BIDS_SQL
PARSE_AUCTION_MESSAGES_SQL = VALID_AUCTIONS_SQL
MALFORMED_BID_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, value, reason FROM ({CLASSIFIED_BIDS_SQL}) WHERE reason IS NOT NULL
"""
MALFORMED_AUCTION_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, value, reason FROM ({CLASSIFIED_AUCTIONS_SQL}) WHERE reason IS NOT NULL
"""
FORMAT_AUCTION_MESSAGES_SQL = """
SELECT auction_id,
       concat_ws(';', CAST(auction_id AS VARCHAR), strftime(create_time, '%Y-%m-%d %H:%M:%S'),
                 CAST(auctioner_id AS VARCHAR), CAST(auction_type AS VARCHAR),
                 CAST(CAST(CAST(starting_price AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR),
                 auctioner_name, item) AS value
FROM auction_items
WHERE auction_id IS NOT NULL AND create_time IS NOT NULL AND auctioner_id IS NOT NULL
  AND auction_type IS NOT NULL AND starting_price IS NOT NULL AND auctioner_name IS NOT NULL
  AND item IS NOT NULL AND NOT contains(auctioner_name, ';') AND NOT contains(item, ';') AND item <> ''
"""
FORMAT_BID_MESSAGES_SQL = """
SELECT bid_item, batch_id,
       concat_ws(';', CAST(bid_item AS VARCHAR), bid_time, CAST(bider_id AS VARCHAR),
                 CAST(CAST(CAST(bid_price AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR)) AS value
FROM (SELECT DISTINCT * FROM accepted_bids)
WHERE NOT contains(bid_time, ';')
"""
PUBLISH_AUCTION_MESSAGES_SQL = f"""
SELECT CAST(auction_id AS VARCHAR) AS key, value FROM ({FORMAT_AUCTION_MESSAGES_SQL})
"""
