"""Message parsing, quarantine and formatting."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavel.operators import messages
from helpers import auctions, records, wall

BID_CASES = [
    ("1;2024-01-01 10:00:00;7;9.5", (1, "2024-01-01 10:00:00", 7, 9.5), None),
    ("1;2024-01-01 10:00:00;7;9.5;extra", (1, "2024-01-01 10:00:00", 7, 9.5), None),
    ("1;yesterday;7;9.5", (1, "yesterday", 7, 9.5), None),
    ("1;2024-01-01 10:00:00;7;1e2", (1, "2024-01-01 10:00:00", 7, 100.0), None),
    ("1;2024-01-01 10:00:00;7;1234e-2", (1, "2024-01-01 10:00:00", 7, 12.34), None),
    ("1;2024-01-01 10:00:00;-7;9.5", (1, "2024-01-01 10:00:00", -7, 9.5), None),
    (" 12 ;2024-01-01 10:00:00;+7;0", (12, "2024-01-01 10:00:00", 7, 0.0), None),
    ("1;;7;-3.25", (1, "", 7, -3.25), None),
    ("1; 2024-01-01 10:00:00 ;7;9.5;;", (1, " 2024-01-01 10:00:00 ", 7, 9.5), None),
    ("1;2024-01-01 10:00:00;7", None, "too_few_fields"),
    ("1;2024-01-01 10:00:00;7;", None, "too_few_fields"),
    ("", None, "too_few_fields"),
    (";;;", None, "too_few_fields"),
    (None, None, "null_value"),
    ("1.0;2024-01-01 10:00:00;7;9.5", None, "bad_bid_item"),
    ("2147483648;2024-01-01 10:00:00;7;9.5", None, "bad_bid_item"),
    ("x;2024-01-01 10:00:00;y;9.5", None, "bad_bid_item"),
    ("1;2024-01-01 10:00:00;7.5;9.5", None, "bad_bider_id"),
    ("1;2024-01-01 10:00:00;7;NaN", None, "bad_bid_price"),
    ("1;2024-01-01 10:00:00;7;Infinity", None, "bad_bid_price"),
    ("1;2024-01-01 10:00:00;7;-Infinity", None, "bad_bid_price"),
    ("1;2024-01-01 10:00:00;7;1e400", None, "bad_bid_price"),
    ("1;2024-01-01 10:00:00;7;12.5d", None, "bad_bid_price"),
    ("1;2024-01-01 10:00:00;7;0x10", None, "bad_bid_price"),
]


def test_bid_messages_parse_or_quarantine(spark):
    values = [v for v, _, _ in BID_CASES]
    classified = messages.classify_bid_messages(records(spark, values)).orderBy("msg_offset")
    rows = classified.collect()
    for (value, typed, reason), row in zip(BID_CASES, rows):
        assert row["reason"] == reason, value
        if typed is not None:
            assert (row["bid_item"], row["bid_time"], row["bider_id"], row["bid_price"]) == typed


def test_every_record_lands_in_exactly_one_result(spark):
    feed = records(spark, [v for v, _, _ in BID_CASES])
    good = messages.parse_bid_messages(feed).select("msg_offset")
    bad = messages.malformed_bid_messages(feed).select("msg_offset")
    assert good.count() + bad.count() == len(BID_CASES)
    assert good.intersect(bad).count() == 0


AUCTION_CASES = [
    ("1;2024-01-01 09:00:00;11;24;10.0;AB1;Desk lamp", None, "Desk lamp"),
    ("3;2024-01-01 07:00:00;13;2;20.0;Q7Q;Tea set® 1/2", None, "Tea set® 1/2"),
    ("4;2024-01-01 08:05:00;11;2;0.01;AB1;Kid's kite", None, "Kid's kite"),
    ("5;2024-01-01 09:00:00;1;2;1.0;ABC;Cup; blue", None, "Cup"),
    ("5;2024-01-01 09:00:00;1;2;1.0;ABC;Cup  ", None, "Cup  "),
    ("5;2024-01-01 09:00:00;1;2;1.0;;Cup", None, "Cup"),
    ("5;2024-01-01 09:00:00;1;2;1.0;ABC;", "too_few_fields", None),
    ("5;soon;1;2;1.0;ABC;Cup", "bad_create_time", None),
    ("5;2024-02-30 09:00:00;1;2;1.0;ABC;Cup", "bad_create_time", None),
    ("5;2024-1-1 09:00:00;1;2;1.0;ABC;Cup", "bad_create_time", None),
    ("5.5;2024-01-01 09:00:00;1;2;1.0;ABC;Cup", "bad_auction_id", None),
    ("5000000000;2024-01-01 09:00:00;1;2;1.0;ABC;Cup", "bad_auction_id", None),
    ("5;2024-01-01 09:00:00;x;2;1.0;ABC;Cup", "bad_auctioner_id", None),
    ("5;2024-01-01 09:00:00;1;two;1.0;ABC;Cup", "bad_auction_type", None),
    ("5;2024-01-01 09:00:00;1;2;NaN;ABC;Cup", "bad_starting_price", None),
    (None, "null_value", None),
]


def test_auction_messages_parse_or_quarantine(spark):
    values = [v for v, _, _ in AUCTION_CASES]
    rows = messages.classify_auction_messages(records(spark, values)).orderBy("msg_offset").collect()
    for (value, reason, item), row in zip(AUCTION_CASES, rows):
        assert row["reason"] == reason, value
        if reason is None:
            assert row["item"] == item
    first = rows[0]
    assert first["create_time"] == wall("2024-01-01 09:00:00")
    assert (first["auction_id"], first["auctioner_id"], first["auction_type"]) == (1, 11, 24)


def test_parsed_auctions_are_open(spark):
    parsed = messages.parse_auction_messages(records(spark, [AUCTION_CASES[0][0]]))
    assert parsed.first()["expired"] is False


def test_delivered_records_drop_archive_copies_only(spark):
    feed = records(spark, ["a", "b", "a"])
    copies = feed.unionByName(feed.where(F.col("msg_offset") == 0))
    assert messages.delivered_records(copies).count() == 3


def test_format_prices_round_half_up(spark):
    rows = [
        (1, wall("2024-01-01 09:00:00"), 11, 24, 15.0, "AB1", "Desk lamp", False),
        (2, wall("2024-01-01 09:30:00"), 12, 96, 2.675, "ZK42", "Trail bike 27.5", False),
        (3, wall("2024-01-01 07:00:00"), 13, 2, 0.01, "Q7Q", "Tea; set", False),
        (4, wall("2024-01-01 08:05:00"), 11, 2, 1.0, None, "kite", None),
        (5, wall("2024-01-01 08:05:00"), 11, 2, 1.0, "X", "", False),
    ]
    out = messages.format_auction_messages(auctions(spark, rows)).orderBy("auction_id").collect()
    assert [r["value"] for r in out] == [
        "1;2024-01-01 09:00:00;11;24;15.00;AB1;Desk lamp",
        "2;2024-01-01 09:30:00;12;96;2.68;ZK42;Trail bike 27.5",
    ]


text = st.text(alphabet=st.characters(blacklist_characters=";", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(0, 2**31 - 1),
            st.datetimes(min_value=wall("2000-01-01 00:00:00"), max_value=wall("2099-12-31 23:59:59")),
            st.integers(-(2**31), 2**31 - 1),
            st.integers(-(2**31), 2**31 - 1),
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            text,
            text.filter(lambda s: s != ""),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_formatted_auctions_parse_back(spark, rows):
    table = auctions(spark, [(*r[:1], r[1].replace(microsecond=0), *r[2:], False) for r in rows])
    text_rows = messages.format_auction_messages(table).select("value").collect()
    feed = records(spark, [r["value"] for r in text_rows])
    parsed = messages.parse_auction_messages(feed).orderBy("msg_offset").collect()
    assert len(parsed) == len(rows)
    for row, back in zip(rows, parsed):
        assert back["auction_id"] == row[0]
        assert back["create_time"] == row[1].replace(microsecond=0)
        assert math.isclose(back["starting_price"], round(row[4], 2), abs_tol=0.0051)
        assert back["auctioner_name"] == row[5]
        assert back["item"] == row[6]
