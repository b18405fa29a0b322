"""Listings under one id, disqualified and erased bidders, and bid outcomes, on rows written by hand."""

import datetime as dt

import helpers
import pytest

from gavel.operators import bidding, corrections, relisting

# Batch 0 of these tests begins at 10:00 on the UTC-5 clock.
ZERO = int(helpers.at(0).timestamp()) // 10


def bids(spark, *rows):
    """(auction, bidder, price, batch) bids, one offset each."""
    made = [(0, i, helpers.at(10 * b), item, f"t{i}", bidder, price, ZERO + b) for i, (item, bidder, price, b) in enumerate(rows)]
    return spark.createDataFrame(made, helpers.BATCH_DDL)


def versions(spark, *rows):
    return helpers.accepted(spark, [(item, "old", bidder, price, ZERO + b) for item, bidder, price, b in rows])


def listing(auction_id, created, seller=5):
    return (auction_id, helpers.wall(f"2024-01-01 {created}"), seller, 2, 1.0, "S", "thing", False)


def test_a_new_listing_under_a_used_id_starts_at_zero(spark):
    auctions = helpers.auctions(spark, [listing(1, "09:00:00"), listing(1, "10:00:25"), listing(1, "10:00:25"), listing(2, "11:00:00")])
    stored = versions(spark, (1, 9, 50.0, -5), (2, 9, 4.0, -5), (3, 9, 4.0, -5))
    # Batch 2 ends after the second listing was created, batch 1 before.
    feed = bids(spark, (1, 1, 40.0, 1), (1, 2, 60.0, 1), (1, 3, 7.0, 2), (1, 4, 6.0, 3), (1, 5, 8.0, 4), (2, 1, 4.0, 1), (3, 1, 5.0, 1))
    got = {(r.bid_item, r.create_time, r.bid_price) for r in relisting.settle_listings(feed, stored, auctions).collect()}
    first, second = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10, 0, 25)
    assert got == {(1, first, 60.0), (1, second, 7.0), (1, second, 8.0), (3, None, 5.0)}


def test_suspects_raise_but_never_lead(spark):
    auctions = helpers.auctions(spark, [listing(1, "09:00:00"), listing(2, "09:00:00"), listing(3, "09:00:00", seller=6)])
    held = versions(spark, (1, 7, 1.0, 0), (1, 8, 3.0, 1), (1, 7, 4.5, 2), (1, 8, 6.0, 3), (2, 7, 2.0, 0), (2, 8, 3.0, 1), (3, 7, 9.0, 0), (4, 7, 1.0, 0))
    assert [tuple(r) for r in relisting.shill_suspects(held, auctions).collect()] == [(5, 7, 2, 3, 1.5)]
    assert relisting.shill_suspects(held, auctions, min_raises=4).count() == 0


def test_voided_bids_make_way_for_those_they_had_beaten(spark):
    stored = versions(spark, (1, 66, 9.0, -3), (1, 2, 3.0, -4), (2, 66, 5.0, -3), (3, 2, 5.0, -3), (3, 2, 5.0, -3))
    feed = bids(spark, (1, 3, 4.0, 1), (1, 66, 12.0, 1), (1, 4, 11.0, 2), (3, 5, 6.0, 1), (3, 66, 5.5, 2))
    before = stored.distinct().unionByName(bidding.settle(feed, stored))
    after = corrections.without_bidders(feed, stored, before, [66])
    plain = stored.where("bider_id <> 66")
    want = plain.distinct().unionByName(bidding.settle(feed.where("bider_id <> 66"), plain))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, want.collect()))
    leads = {tuple(r) for r in corrections.voided_leads(before, after, [66]).collect()}
    assert leads == {(1, 66, 12.0, 4, 11.0, ZERO + 2), (2, 66, 5.0, None, None, None)}


# Made-up messages; 42 is the bidder to erase.
@pytest.mark.parametrize(
    "text,want",
    [
        ("42;t;42;42", "42;t;-1;42"),
        ("1; t ; +042 ;3;;x;", "1; t ;-1;3;;x;"),
        ("1;t;42", "1;t;-1"),
        ("1;t;42;", "1;t;-1;"),
        (";;42;;", ";;-1;;"),
        ("1;t;42.0;3", "1;t;42.0;3"),
        ("1;t;-42;3", "1;t;-42;3"),
        ("1;42", "1;42"),
        ("42", "42"),
        ("", ""),
        (None, None),
    ],
)
def test_only_the_bidder_field_is_erased(spark, text, want):
    log = helpers.records(spark, [text])
    assert corrections.erase_in_messages(log, [42]).head().value == want


def test_outcome_of_every_bid(spark):
    stored = versions(spark, (1, 9, 5.0, -3))
    feed = bids(spark, (1, 1, 5.0, 0), (1, 2, 6.0, 0), (1, 3, 7.0, 0), (1, 4, 7.0, 1), (1, 4, 9.0, 1), (2, 1, 0.0, 0), (2, 1, 2.0, 3))
    got = {r.msg_offset: (r.price_to_beat, r.outcome) for r in bidding.bid_outcomes(feed, stored).collect()}
    assert got == {
        0: (5.0, "too_low"),
        1: (5.0, "outbid"),
        2: (5.0, "accepted"),
        3: (7.0, "too_low"),
        4: (7.0, "accepted"),
        5: (0.0, "too_low"),
        6: (0.0, "accepted"),
    }
