"""Message records: delivery dedup, parsing, quarantine and formatting.

Parsing and quarantine come from one classification, so every record lands
in exactly one of the two results: a typed row, or its text with the first
reason it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.formatting import price_text, wall_clock_text
from gavel.functions.parsing import (
    message_fields,
    parse_int,
    parse_price,
    parse_wall_clock,
)
from gavel.schemas import AUCTION_MESSAGE_FIELDS, BID_COLUMNS, RECORD_COLUMNS

RECORD_KEY = ["msg_partition", "msg_offset"]

def delivered_records(records: DataFrame) -> DataFrame:
    """Each delivered record once, without its message key.

    A topic archive can hold the same (partition, offset) twice; such copies
    are equal, so keeping any one is exact.  Producer retries carry a new
    offset and stay separate records.  The key carries no meaning and is
    dropped before the shuffle.
    """
    return records.select(*RECORD_COLUMNS).dropDuplicates(RECORD_KEY)


def _first_reason(checks: list[tuple[str, object]]):
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def classify_bid_messages(records: DataFrame) -> DataFrame:
    """Records plus typed bid fields and ``reason`` (NULL when the message parses).

    Fields: 1 ``bid_item`` and 3 ``bider_id`` are 32-bit integers, 2
    ``bid_time`` is any text kept exactly, 4 ``bid_price`` is a finite number.
    Extra fields are ignored.
    """
    fields = message_fields(F.col("value"))
    typed = records.withColumn("_fields", fields).select(
        *records.columns,
        parse_int(F.get("_fields", 0)).alias("bid_item"),
        F.get("_fields", 1).alias("bid_time"),
        parse_int(F.get("_fields", 2)).alias("bider_id"),
        parse_price(F.get("_fields", 3)).alias("bid_price"),
        F.size("_fields").alias("_n"),
    )
    reason = _first_reason(
        [
            ("null_value", F.col("value").isNull()),
            ("too_few_fields", F.col("_n") < 4),
            ("bad_bid_item", F.col("bid_item").isNull()),
            ("bad_bider_id", F.col("bider_id").isNull()),
            ("bad_bid_price", F.col("bid_price").isNull()),
        ]
    )
    return typed.withColumn("reason", reason).drop("_n")


def classify_auction_messages(records: DataFrame) -> DataFrame:
    """Records plus typed auction fields and ``reason`` (NULL when the message parses).

    Fields: 1 ``auction_id``, 3 ``auctioner_id`` and 4 ``auction_type`` are
    32-bit integers, 2 ``create_time`` is ``yyyy-MM-dd HH:mm:ss`` wall clock,
    5 ``starting_price`` a finite number, 6 ``auctioner_name`` and 7 ``item``
    text kept exactly.  Extra fields are ignored.
    """
    fields = message_fields(F.col("value"))
    typed = records.withColumn("_fields", fields).select(
        *records.columns,
        parse_int(F.get("_fields", 0)).alias("auction_id"),
        parse_wall_clock(F.get("_fields", 1)).alias("create_time"),
        parse_int(F.get("_fields", 2)).alias("auctioner_id"),
        parse_int(F.get("_fields", 3)).alias("auction_type"),
        parse_price(F.get("_fields", 4)).alias("starting_price"),
        F.get("_fields", 5).alias("auctioner_name"),
        F.get("_fields", 6).alias("item"),
        F.size("_fields").alias("_n"),
    )
    reason = _first_reason(
        [
            ("null_value", F.col("value").isNull()),
            ("too_few_fields", F.col("_n") < 7),
            ("bad_auction_id", F.col("auction_id").isNull()),
            ("bad_create_time", F.col("create_time").isNull()),
            ("bad_auctioner_id", F.col("auctioner_id").isNull()),
            ("bad_auction_type", F.col("auction_type").isNull()),
            ("bad_starting_price", F.col("starting_price").isNull()),
        ]
    )
    return typed.withColumn("reason", reason).drop("_n")


def _rows_where(classified: DataFrame, condition, columns: list) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, through a generator.

    Each record yields zero or one rows from ``inline``.  A plain filter on
    the classification would be pushed below the projection that computes it
    and repeat the split and field parsing once per check; the generator
    evaluates the classification once per record.
    """
    picked = F.when(condition, F.array(F.struct(*columns)))
    return classified.select(F.inline(picked))


def valid_bids(classified: DataFrame) -> DataFrame:
    """Typed rows of the bid messages that parse."""
    return _rows_where(
        classified,
        F.col("reason").isNull(),
        ["msg_partition", "msg_offset", "arrival_time", *BID_COLUMNS],
    )


def valid_auctions(classified: DataFrame) -> DataFrame:
    """Typed rows of the auction messages that parse, with ``expired = false``."""
    return _rows_where(
        classified,
        F.col("reason").isNull(),
        ["msg_partition", "msg_offset", *AUCTION_MESSAGE_FIELDS, F.lit(False).alias("expired"), "arrival_time"],
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Records that do not parse: their text as stored and the first reason."""
    return _rows_where(
        classified,
        F.col("reason").isNotNull(),
        ["msg_partition", "msg_offset", "value", "reason"],
    )


def parse_bid_messages(records: DataFrame) -> DataFrame:
    """Valid bids of delivered records."""
    return valid_bids(classify_bid_messages(records))


def parse_auction_messages(records: DataFrame) -> DataFrame:
    """Valid auctions of delivered records."""
    return valid_auctions(classify_auction_messages(records)).drop("arrival_time")


def malformed_bid_messages(records: DataFrame) -> DataFrame:
    return quarantined(classify_bid_messages(records))


def malformed_auction_messages(records: DataFrame) -> DataFrame:
    return quarantined(classify_auction_messages(records))


def as_listed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed auction messages as auction-table rows with the instant ``listed_at`` of their arrival."""
    return parsed.select(
        F.col("auction_id").cast("bigint").alias("auction_id"),
        *AUCTION_MESSAGE_FIELDS[1:],
        F.lit(False).alias("expired"),
        F.col("arrival_time").alias("listed_at"),
    )


def as_auction_rows(parsed: DataFrame) -> DataFrame:
    """Parsed auction messages as auction-table rows (``auction_id`` widened)."""
    return parsed.select(
        F.col("auction_id").cast("bigint").alias("auction_id"),
        *AUCTION_MESSAGE_FIELDS[1:],
        F.lit(False).alias("expired"),
    )


def format_auction_messages(auctions: DataFrame) -> DataFrame:
    """Render auction rows as message text the parser reads back.

    Rows with a NULL field, a ``;`` inside the seller name or item, or an
    empty item cannot round-trip and are left out.  Prices print with two
    decimals (see :func:`gavel.functions.formatting.price_text`).
    """
    complete = F.lit(True)
    for c in AUCTION_MESSAGE_FIELDS:
        complete = complete & F.col(c).isNotNull()
    renderable = auctions.where(
        complete
        & price_text(F.col("starting_price")).isNotNull()
        & ~F.col("auctioner_name").contains(";")
        & ~F.col("item").contains(";")
        & (F.col("item") != "")
    )
    return renderable.select(
        "auction_id",
        F.concat_ws(
            ";",
            F.col("auction_id").cast("string"),
            wall_clock_text(F.col("create_time")),
            F.col("auctioner_id").cast("string"),
            F.col("auction_type").cast("string"),
            price_text(F.col("starting_price")),
            F.col("auctioner_name"),
            F.col("item"),
        ).alias("value"),
    )


def format_bid_messages(accepted: DataFrame) -> DataFrame:
    """Render distinct accepted-bid rows as bid message text.

    ``bid_time`` is kept exactly (even empty); rows whose ``bid_time`` holds
    ``;`` cannot round-trip and are left out.
    """
    versions = accepted.dropDuplicates(["bid_item", "batch_id"])
    renderable = versions.where(
        F.col("bid_item").isNotNull()
        & F.col("bider_id").isNotNull()
        & price_text(F.col("bid_price")).isNotNull()
        & F.col("bid_time").isNotNull()
        & ~F.col("bid_time").contains(";")
    )
    return renderable.select(
        "bid_item",
        "batch_id",
        F.concat_ws(
            ";",
            F.col("bid_item").cast("string"),
            F.col("bid_time"),
            F.col("bider_id").cast("string"),
            price_text(F.col("bid_price")),
        ).alias("value"),
    )


def keyed_auction_messages(auctions: DataFrame) -> DataFrame:
    """Auction messages keyed by auction id, so one auction's messages share a key."""
    return format_auction_messages(auctions).select(
        F.col("auction_id").cast("string").alias("key"), "value"
    )
