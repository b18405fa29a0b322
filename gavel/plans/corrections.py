"""Queries that correct the stored log and tables into new ones; the stored ones are never changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.operators import corrections
from gavel.operators.versions import distinct_versions
from gavel.plans.inputs import BATCHED_BIDS_SQL, DISTINCT_VERSIONS_SQL, batched_bids_with_copies
from gavel.plans.settlement import BATCH_TOP_BIDS_SQL, LEADERS_SQL, SETTLED_VERSIONS_SQL, settled_versions
from gavel.session import new_work_dir
from gavel.sources import tables

# The bidder these reports look at unless told otherwise.
BIDDERS = [77777]


def void_bidders(spark: SparkSession, tables_dir: str, bidders: list[int] = BIDDERS, table: str | None = None) -> DataFrame:
    """Take out all bids of ``bidders``, settle again and write all versions to ``table``; who leads what they led."""
    table = table or new_work_dir(spark, "versions-without-bidders")
    stored = tables.accepted_bids(spark, tables_dir)
    # Settled once and stored, as both the new table and the report read it.
    settled = new_work_dir(spark, "versions")
    distinct_versions(stored).unionByName(settled_versions(spark, tables_dir)).write.parquet(settled)
    before = tables.scan_accepted_bids(spark, settled)
    batched = batched_bids_with_copies(spark, tables_dir)
    corrections.without_bidders(batched, stored, before, bidders).write.parquet(table)
    return corrections.voided_leads(before, tables.scan_accepted_bids(spark, table), bidders)


def erase_bidders(
    spark: SparkSession,
    tables_dir: str,
    bidders: list[int] = BIDDERS,
    stand_in: int = -1,
    log: str | None = None,
    versions: str | None = None,
) -> DataFrame:
    """Write the bid log and the table of accepted bids with the ids of ``bidders`` replaced; the new log."""
    log, versions = log or new_work_dir(spark, "erased-log"), versions or new_work_dir(spark, "erased-versions")
    corrections.erase_in_versions(tables.accepted_bids(spark, tables_dir), bidders, stand_in).write.parquet(versions)
    corrections.erase_in_messages(tables.bid_feed(spark, tables_dir), bidders, stand_in).write.parquet(log)
    return tables.scan_feed(spark, log).select(*schemas.FEED.fieldNames())


# The same results stated in DuckDB SQL, for the tests.

_STORED_AFTER_SQL = "(SELECT * FROM accepted_bids WHERE bider_id <> 77777)"
_SETTLED_AFTER_SQL = SETTLED_VERSIONS_SQL.replace(
    BATCH_TOP_BIDS_SQL,
    BATCH_TOP_BIDS_SQL.replace(f"({BATCHED_BIDS_SQL})", f"(SELECT * FROM ({BATCHED_BIDS_SQL}) WHERE bider_id <> 77777)"),
).replace(LEADERS_SQL, LEADERS_SQL.replace("accepted_bids", _STORED_AFTER_SQL))
VOID_BIDDERS_SQL = f"""
WITH before AS (
  SELECT * FROM ({DISTINCT_VERSIONS_SQL} UNION ALL SELECT * FROM ({SETTLED_VERSIONS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) = 1
), after AS (
  SELECT * FROM (SELECT bid_item, bid_time, bider_id, bid_price, batch_id FROM {_STORED_AFTER_SQL}
                 UNION ALL SELECT * FROM ({_SETTLED_AFTER_SQL}))
  QUALIFY row_number() OVER (PARTITION BY bid_item ORDER BY batch_id DESC) = 1
)
SELECT b.bid_item, b.bider_id AS voided_bidder, b.bid_price AS voided_price, a.bider_id AS new_bidder,
       a.bid_price AS new_price, a.batch_id AS new_batch_id
FROM before b LEFT JOIN after a USING (bid_item) WHERE b.bider_id = 77777
"""
ERASE_BIDDERS_SQL = r"""
SELECT msg_offset, msg_partition, arrival_time, key,
       regexp_replace(value, '^([^;]*;[^;]*;)\s*\+?0*77777\s*(;|$)', '\1-1\2') AS value
FROM bid_feed
"""
