"""Small in-memory inputs for operator tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from gavel import schemas

FEED_DDL = "msg_partition int, msg_offset bigint, arrival_time timestamp, value string"
BATCH_DDL = (
    "msg_partition int, msg_offset bigint, arrival_time timestamp, bid_item int, bid_time string, "
    "bider_id int, bid_price double, batch_id bigint"
)
UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    """An instant ``seconds`` after 2024-01-01 15:00:00 UTC (10:00 on the UTC-5 clock)."""
    return dt.datetime(2024, 1, 1, 15, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def records(spark: SparkSession, values: list, start: float = 0.0):
    """Message records with increasing offsets, one second apart."""
    rows = [(0, i, at(start + i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_DDL)


def auctions(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.AUCTIONS)


def accepted(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.ACCEPTED)


def wall(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
