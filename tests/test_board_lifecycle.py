"""Board, history and lifecycle on the golden auctions."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from gavel import schemas
from gavel.operators import board, lifecycle, versions
from helpers import BATCH_DDL, accepted, auctions, wall
from test_settlement import GOLDEN_BIDS

GOLDEN_AUCTIONS = [
    (1, wall("2024-01-01 09:00:00"), 11, 24, 10.0, "AB1", "Desk lamp", False),
    (2, wall("2024-01-01 09:30:00"), 12, 96, 50.0, "ZK42", "Trail bike 27.5", False),
    (3, wall("2024-01-01 07:00:00"), 13, 2, 20.0, "Q7Q", "Tea set® 1/2", False),
    (4, wall("2024-01-01 08:05:00"), 11, 2, 0.01, "AB1", "Kid's kite", False),
]
AS_OF = "2024-01-01 10:05:00"


def golden_versions(spark):
    from gavel.operators.bidding import replay_bids_batched

    rows = [
        (0, i, dt.datetime(2024, 1, 1, 15, 0, i, tzinfo=dt.timezone.utc), item, t, bidder, price, batch)
        for i, (batch, item, t, bidder, price) in enumerate(GOLDEN_BIDS)
    ]
    return replay_bids_batched(spark.createDataFrame(rows, BATCH_DDL))


def test_golden_board(spark):
    out = board.auction_board(auctions(spark, GOLDEN_AUCTIONS), golden_versions(spark))
    got = {r["auction_id"]: (r["winning_price"], r["winner"], r["latest_bid_time"]) for r in out.collect()}
    assert got == {
        1: (20.0, 114, "2024-01-01 10:01:01"),
        2: (6.0, 108, "2024-01-01 09:59:00"),
        3: (30.0, 109, "2024-01-01 10:00:12"),
        4: (0.01, -9999, "N/A"),
    }
    first = out.where("auction_id = 1").first()
    assert first["create_time"] == "2024-01-01 09:00:00" and first["expired"] == 0


def test_board_keeps_repeated_ids_and_null_flags(spark):
    rows = GOLDEN_AUCTIONS + [(1, wall("2024-01-02 09:00:00"), 9, 2, 1.0, None, None, None)]
    out = board.auction_board(auctions(spark, rows), golden_versions(spark))
    repeated = out.where("auction_id = 1").orderBy("create_time").collect()
    assert len(repeated) == 2
    assert repeated[1]["expired"] is None and repeated[1]["winner"] == 114
    detail = board.auction_detail(auctions(spark, rows), golden_versions(spark), 1).collect()
    assert [r["item"] for r in detail] == ["Desk lamp"]
    assert board.auction_detail(auctions(spark, rows), golden_versions(spark), 99).count() == 0


def test_board_reports_and_json(spark):
    listings = auctions(spark, [
        (1, wall("2024-01-01 10:00:00"), 3, 48, 2.0, "Ann", 'a "lamp"', True),
        (2, wall("2024-01-01 11:00:00"), 4, 48, 4.0, "ann", None, None),
    ])
    rows = board.auction_board(listings, accepted(spark, [(1, "t0", 9, 3.0, 5), (1, "t1", 8, 3.5, 6)]))
    lines = sorted((json.loads(r["json"]) for r in board.board_json(rows).collect()), key=lambda r: r["auction_id"])
    assert lines == [
        {"auction_id": 1, "auctioner_id": 3, "item": 'a "lamp"', "create_time": "2024-01-01 10:00:00", "starting_price": 2.0,
         "auctioner_name": "Ann", "winning_price": 3.5, "winner": 8, "latest_bid_time": "t1", "expired": 1},
        {"auction_id": 2, "auctioner_id": 4, "create_time": "2024-01-01 11:00:00", "starting_price": 4.0,
         "auctioner_name": "ann", "winning_price": 4.0, "winner": -9999, "latest_bid_time": "N/A"},
    ]
    shown = {r.auction_id: r.expired for r in board.board_report(rows).collect()}
    assert shown == {1: True, 2: None}
    assert [r.auction_id for r in board.auctions_by_seller(listings, accepted(spark, []), "ann").collect()] == [2]


def test_history_is_newest_first_and_capped(spark):
    history = versions.auction_history(versions.retain_versions(golden_versions(spark), 5))
    got = {r["bid_item"]: list(r["bid_prices"]) for r in history.collect()}
    assert got[1] == [20.0, 19.0, 18.0, 17.0, 16.0]
    assert got[2] == [6.0, 5.0]
    assert got[99] == [7.25]
    timeline = versions.bid_timeline(versions.retain_versions(golden_versions(spark), 5), 1)
    assert [r["version"] for r in timeline.orderBy("version").collect()] == [1, 2, 3, 4, 5]


def test_expiry_is_strict_and_never_reopens(spark):
    rows = GOLDEN_AUCTIONS + [(5, wall("2024-01-01 10:00:00"), 1, 90, 1.0, "X", "Y", True)]
    out = lifecycle.expire_auctions(auctions(spark, rows), AS_OF)
    flags = {r["auction_id"]: r["expired"] for r in out.collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: True}
    active = sorted(r["auction_id"] for r in lifecycle.active_auctions(auctions(spark, rows), AS_OF).collect())
    assert active == [1, 2, 4]
    assert lifecycle.active_auction_count(auctions(spark, rows), AS_OF).first()["n"] == 3


def test_current_prices(spark):
    out = lifecycle.current_prices(auctions(spark, GOLDEN_AUCTIONS), golden_versions(spark), AS_OF)
    assert {r["auction_id"]: r["current_price"] for r in out.collect()} == {1: 20.0, 2: 6.0, 4: 0.01}


def test_eligibility_reasons(spark):
    # Arrival is five hours after the UTC-5 bid time, so bids arrive when sent.
    rows = [
        (0, i, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=5), item, t, bidder, price)
        for i, (_, item, t, bidder, price) in enumerate(GOLDEN_BIDS)
    ]
    bids = spark.createDataFrame(rows, BATCH_DDL.rsplit(",", 1)[0])
    judged = lifecycle.classify_eligibility(bids, auctions(spark, GOLDEN_AUCTIONS)).collect()
    reasons = {}
    for r in judged:
        reasons.setdefault(r["reason"], []).append(r["bid_item"])
    assert sorted(reasons[None]) == [1] * 9
    assert sorted(reasons["not_above_start"]) == [2, 2, 2, 4]
    assert reasons["closed"] == [3] and reasons["no_auction"] == [99]


def test_leaders_as_of_and_orphans(spark):
    versions_df = golden_versions(spark)
    as_of = {r["bid_item"]: r["bid_price"] for r in versions.leaders_as_of(versions_df, 2).collect()}
    assert as_of == {1: 16.0, 2: 6.0, 3: 30.0, 99: 7.25}
    leaders = versions.current_leaders(versions_df)
    orphans = versions.orphan_leaders(leaders, auctions(spark, GOLDEN_AUCTIONS)).collect()
    assert [r["bid_item"] for r in orphans] == [99]


def test_leader_changes_and_movement(spark):
    stored = accepted(
        spark,
        [(1, "a", 5, 1.0, 1), (1, "a", 5, 1.0, 1), (1, "b", 5, 2.0, 2), (1, "c", 6, 4.0, 3), (2, "d", 7, 3.0, 1)],
    )
    changes = {r["bid_item"]: tuple(r)[1:] for r in versions.leader_changes(stored).collect()}
    assert changes == {1: (2, 1, 1), 2: (1, 0, 0)}
    moves = {r["bid_item"]: tuple(r)[1:] for r in versions.price_movement(stored).collect()}
    assert moves[1] == (3, 1.0, 4.0, 3.0, 1, 3)
    assert moves[2] == (1, 3.0, 3.0, 0.0, 1, 1)


def test_distinct_bidder_estimates_within_five_percent(spark, tables_dirs):
    from pyspark.sql import functions as F

    from gavel.operators import activity
    from gavel.plans.inputs import valid_bids

    for folder in tables_dirs.values():
        bids = valid_bids(spark, folder)
        exact = bids.groupBy("bid_item").agg(F.count_distinct("bider_id").alias("exact"))
        estimate = activity.approx_distinct_bidders(bids)
        joined = exact.join(estimate, "bid_item", "full")
        assert joined.count() == exact.count()
        worst = joined.agg(F.max(F.abs(F.col("distinct_bidders") - F.col("exact")) / F.col("exact"))).first()[0]
        assert worst <= 0.05


def test_price_quartiles_are_day_prices_near_the_exact_rank(spark, tables_dirs):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from gavel.functions.time import utc_day
    from gavel.operators import activity
    from gavel.plans.inputs import valid_bids

    bids = valid_bids(spark, tables_dirs["odd"]).withColumn("day", utc_day(F.col("arrival_time")))
    ranked = bids.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy("bid_price")))
    quartiles = activity.approx_price_quantiles(valid_bids(spark, tables_dirs["odd"]))
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        check = quartiles.join(ranked, "day").where(F.col("bid_price") == F.col(col)).groupBy("day", "bids").agg(
            F.min(F.abs(F.col("rank") - F.lit(q) * F.col("bids"))).alias("gap")
        )
        assert check.count() == quartiles.count()
        assert check.where(F.col("gap") > 0.01 * F.col("bids") + 1).count() == 0


def test_wall_clock_readings_ignore_the_session_zone(spark):
    from pyspark.sql import functions as F

    from gavel.functions.time import instant_as_wall_clock

    utc = dt.timezone.utc
    # Both instants fall in the hour New York repeats when summer time ends.
    instants = [dt.datetime(2024, 11, 3, 5, 30, tzinfo=utc), dt.datetime(2024, 11, 3, 6, 30, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(instant_as_wall_clock(F.col("t"))).collect()]
        expired = lifecycle.expire_auctions(
            auctions(spark, [(9, wall("2024-03-10 00:30:00"), 1, 2, 1.0, "N", "I", False)]),
            "2024-03-10 02:30:00",
        ).first()["expired"]
        # 02:30 does not exist on New York clocks that day; listing times are not New York's.
        listed = board.auction_board(
            auctions(spark, [(9, wall("2024-03-10 02:30:00"), 1, 2, 1.0, "N", "I", False)]),
            accepted(spark, []),
        ).first()["create_time"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [wall("2024-11-03 00:30:00"), wall("2024-11-03 01:30:00")]
    assert expired is False
    assert listed == "2024-03-10 02:30:00"



listing = st.tuples(
    st.integers(1, 3),
    st.integers(0, 6),
    st.integers(1, 4),
    st.sampled_from([1.0, 2.0, 3.0, 5.0]),
    st.sampled_from([False, False, True, None]),
    st.sampled_from([None, None, 2, 3, 5]),
)
bid_at = st.tuples(st.integers(1, 4), st.integers(0, 12), st.sampled_from([0.5, 2.0, 3.5, 6.0]))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(listing, max_size=10), bids=st.lists(bid_at, min_size=1, max_size=10))
def test_eligibility_equals_brute_force(spark, rows, bids):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)

    def instant(hour):
        return (base + dt.timedelta(hours=hour + 5)).replace(tzinfo=dt.timezone.utc)

    table = [
        (aid, base + dt.timedelta(hours=start), 1, hours, price, "n", "i", flag, came if came is None else instant(came))
        for aid, start, hours, price, flag, came in rows
    ]
    # Arrival instants are read on the UTC-5 wall clock, hence the 5 hours.
    bid_rows = [
        (0, i, instant(h), item, "t", 1, price)
        for i, (item, h, price) in enumerate(bids)
    ]
    bid_df = spark.createDataFrame(bid_rows, BATCH_DDL.rsplit(",", 1)[0])
    listed = spark.createDataFrame(table, schemas.LISTED_AUCTIONS)
    got = {r["msg_offset"]: r["reason"] for r in lifecycle.classify_eligibility(bid_df, listed).collect()}
    for i, (item, h, price) in enumerate(bids):
        mine = [r for r in rows if r[0] == item and (r[5] is None or r[5] <= h)]
        arrival = base + dt.timedelta(hours=h)
        open_rows = [r for r in mine if r[4] is False and base + dt.timedelta(hours=r[1] + r[2]) >= arrival]
        if not mine:
            want = "no_auction"
        elif not open_rows:
            want = "closed"
        elif not any(r[3] < price for r in open_rows):
            want = "not_above_start"
        else:
            want = None
        assert got[i] == want, (item, h, price, mine)
