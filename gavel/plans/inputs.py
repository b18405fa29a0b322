"""Inputs shared by the queries: delivered records and valid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import messages
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS, assign_batches
from gavel.sources import tables


def bid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the bid topic archive once."""
    return messages.delivered_records(tables.bid_feed(spark, tables_dir))


def auction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the auction topic archive once."""
    return messages.delivered_records(tables.auction_feed(spark, tables_dir))


def valid_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bids of the well-formed bid messages."""
    return messages.parse_bid_messages(bid_records(spark, tables_dir))


def batched_bids(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Valid bids with their arrival batch."""
    return assign_batches(valid_bids(spark, tables_dir), seconds)


def valid_bids_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bids, where a record stored twice under one (partition, offset) may
    appear twice.

    Copies of a record are equal, so operators that keep a maximum, a top
    row or a distinct set give the same result with or without them.  Those
    operators read this input and skip the dedup, which would otherwise be a
    full shuffle of the bid topic before their own map-side aggregation.
    """
    return messages.parse_bid_messages(tables.bid_feed(spark, tables_dir))


def batched_bids_with_copies(
    spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS
) -> DataFrame:
    """:func:`valid_bids_with_copies` with their arrival batch."""
    return assign_batches(valid_bids_with_copies(spark, tables_dir), seconds)


def all_auction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored auction rows plus the rows the auction feed adds."""
    parsed = messages.parse_auction_messages(auction_records(spark, tables_dir))
    return tables.auctions(spark, tables_dir).unionByName(messages.as_auction_rows(parsed))


def listed_auction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`all_auction_rows` with ``listed_at``, the arrival of a feed's listing (NULL: stored before)."""
    listed = messages.valid_auctions(messages.classify_auction_messages(auction_records(spark, tables_dir)))
    stored = tables.auctions(spark, tables_dir).withColumn("listed_at", F.lit(None).cast("timestamp"))
    return stored.unionByName(messages.as_listed_rows(listed))


# The inputs above stated in DuckDB SQL (over views named after the tables);
# the tests compare each query with SQL built on these.

# Each delivered record once.
DELIVERED_BIDS_SQL = """
SELECT * FROM bid_feed
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY arrival_time) = 1
"""
DELIVERED_AUCTIONS_SQL = DELIVERED_BIDS_SQL.replace("bid_feed", "auction_feed")

# Text patterns of the message fields.
_INT = r"regexp_full_match({0}, '\s*[+-]?[0-9]+\s*')"
_NUM = r"regexp_full_match({0}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
_TIME = r"regexp_full_match({0}, '\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\s*')"
_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _int(field: str) -> str:
    return f"CASE WHEN {_INT.format(field)} THEN TRY_CAST({_STRIP.format(field)} AS INTEGER) END"


def _num(field: str) -> str:
    cast = f"TRY_CAST({_STRIP.format(field)} AS DOUBLE)"
    return f"CASE WHEN {_NUM.format(field)} AND isfinite({cast}) THEN {cast} END"


def _time(field: str) -> str:
    return f"CASE WHEN {_TIME.format(field)} THEN TRY_CAST({_STRIP.format(field)} AS TIMESTAMP) END"


_FIELDS = r"""CASE WHEN value IS NULL THEN NULL
       WHEN regexp_replace(value, ';+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(value, ';+$', ''), ';') END"""

# Bid records with typed fields and the first reason they fail (NULL: valid).
CLASSIFIED_BIDS_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, value, bid_item, bid_time, bider_id, bid_price,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN bid_item IS NULL THEN 'bad_bid_item'
            WHEN bider_id IS NULL THEN 'bad_bider_id'
            WHEN bid_price IS NULL THEN 'bad_bid_price' END AS reason
FROM (SELECT *, {_int('f[1]')} AS bid_item, f[2] AS bid_time, {_int('f[3]')} AS bider_id,
             {_num('f[4]')} AS bid_price
      FROM (SELECT *, {_FIELDS} AS f FROM ({DELIVERED_BIDS_SQL})))
"""

VALID_BIDS_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, bid_item, bid_time, bider_id, bid_price
FROM ({CLASSIFIED_BIDS_SQL}) WHERE reason IS NULL
"""

# Valid bids with their 10-second arrival batch.
BATCHED_BIDS_SQL = f"""
SELECT *, CAST(epoch_us(arrival_time) // 10000000 AS BIGINT) AS batch_id FROM ({VALID_BIDS_SQL})
"""

# Auction records with typed fields and the first reason they fail (NULL: valid).
CLASSIFIED_AUCTIONS_SQL = f"""
SELECT msg_partition, msg_offset, arrival_time, value, auction_id, create_time, auctioner_id, auction_type,
       starting_price, auctioner_name, item,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN len(f) < 7 THEN 'too_few_fields'
            WHEN auction_id IS NULL THEN 'bad_auction_id'
            WHEN create_time IS NULL THEN 'bad_create_time'
            WHEN auctioner_id IS NULL THEN 'bad_auctioner_id'
            WHEN auction_type IS NULL THEN 'bad_auction_type'
            WHEN starting_price IS NULL THEN 'bad_starting_price' END AS reason
FROM (SELECT *, {_int('f[1]')} AS auction_id, {_time('f[2]')} AS create_time,
             {_int('f[3]')} AS auctioner_id, {_int('f[4]')} AS auction_type,
             {_num('f[5]')} AS starting_price, f[6] AS auctioner_name, f[7] AS item
      FROM (SELECT *, {_FIELDS} AS f FROM ({DELIVERED_AUCTIONS_SQL})))
"""

VALID_AUCTIONS_SQL = f"""
SELECT msg_partition, msg_offset, auction_id, create_time, auctioner_id, auction_type,
       starting_price, auctioner_name, item, false AS expired
FROM ({CLASSIFIED_AUCTIONS_SQL}) WHERE reason IS NULL
"""

# Stored auction rows plus the rows the auction feed adds.
ALL_AUCTION_ROWS_SQL = f"""
SELECT * FROM auction_items
UNION ALL
SELECT CAST(auction_id AS BIGINT), create_time, auctioner_id, auction_type, starting_price,
       auctioner_name, item, expired FROM ({VALID_AUCTIONS_SQL})
"""

# The same rows with the arrival of each feed listing (NULL: stored before the feed).
LISTED_AUCTION_ROWS_SQL = f"""
SELECT *, NULL::TIMESTAMPTZ AS listed_at FROM auction_items
UNION ALL
SELECT CAST(auction_id AS BIGINT), create_time, auctioner_id, auction_type, starting_price,
       auctioner_name, item, false, arrival_time FROM ({CLASSIFIED_AUCTIONS_SQL}) WHERE reason IS NULL
"""

# Newest stored version of each auction.
LEADERS_SQL = """
SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM accepted_bids
QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) = 1
"""

# Whole-row copies of a version counted once.
DISTINCT_VERSIONS_SQL = """
SELECT DISTINCT bid_item, bid_time, bider_id, bid_price, batch_id FROM accepted_bids
"""
