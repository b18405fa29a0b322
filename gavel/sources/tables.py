"""Stored tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Readers always pass
the declared schema, so column pruning and filter pushdown reach the scan and
an empty or missing partition never changes the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas

AUCTION_ITEMS = "auction_items"
ACCEPTED_BIDS = "accepted_bids"
AUCTION_FEED = "auction_feed"
BID_FEED = "bid_feed"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a declared schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def scan_auctions(spark: SparkSession, path: str) -> DataFrame:
    """The stored auction table."""
    return read_parquet(spark, path, schemas.AUCTIONS)


def scan_accepted_bids(spark: SparkSession, path: str) -> DataFrame:
    """The versioned table of accepted bids."""
    return read_parquet(spark, path, schemas.ACCEPTED)


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic archive: offsets, partitions, arrival instants, keys and texts."""
    return read_parquet(spark, path, schemas.FEED)


def auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_auctions(spark, table_path(tables_dir, AUCTION_ITEMS))


def accepted_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_accepted_bids(spark, table_path(tables_dir, ACCEPTED_BIDS))


def auction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, table_path(tables_dir, AUCTION_FEED))


def bid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, table_path(tables_dir, BID_FEED))


def scan_auctions_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """The auction table read from a relational database, in parallel.

    Spark splits ``[lower_id, upper_id]`` of ``auction_id`` into
    ``partitions`` ranges and reads each with its own query; filters on the
    result are pushed into those queries.  Columns are cast to the declared
    auction schema, with a missing ``expired`` flag read as NULL.
    """
    rows = spark.read.jdbc(
        url,
        table,
        column="auction_id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )
    present = {c.lower(): c for c in rows.columns}
    return rows.select(
        *[
            (rows[present[f.name]] if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.AUCTIONS.fields
        ]
    )
