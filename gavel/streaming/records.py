"""Delivered records of a topic stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gavel.operators.messages import RECORD_KEY
from gavel.schemas import RECORD_COLUMNS


def delivered_stream(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Each (partition, offset) once, in whatever order and however late the records come.

    The state keeps every record's key, two numbers, in the state store on
    disk.  ``delay`` bounds it for feeds that arrive in order: it forgets keys
    older than that, and records that come later still are dropped.
    """
    records = records.select(*RECORD_COLUMNS)
    if delay is None:
        return records.dropDuplicates(RECORD_KEY)
    return records.withWatermark("arrival_time", delay).dropDuplicatesWithinWatermark(RECORD_KEY)
