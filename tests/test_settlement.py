"""Settlement: batch tops, acceptance against stored and earlier prices."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavel.operators import bidding
from helpers import BATCH_DDL, accepted, at

# (batch, bid_item, bid_time, bider_id, bid_price): the golden bid sequence.
GOLDEN_BIDS = [
    (0, 1, "2024-01-01 10:00:01", 101, 12.5),
    (0, 1, "2024-01-01 10:00:03", 102, 15.0),
    (0, 1, "2024-01-01 10:00:05", 103, 15.0),
    (0, 2, "2024-01-01 10:00:02", 104, 5.0),
    (0, 4, "2024-01-01 10:00:04", 105, 0.0),
    (0, 99, "2024-01-01 10:00:06", 106, 7.25),
    (1, 1, "2024-01-01 10:00:11", 107, 15.0),
    (1, 2, "2024-01-01 09:59:00", 108, 6.0),
    (1, 3, "2024-01-01 10:00:12", 109, 30.0),
    (2, 1, "2024-01-01 10:00:21", 110, 16.0),
    (2, 2, "2024-01-01 10:00:22", 111, 5.5),
    (3, 1, "2024-01-01 10:00:31", 112, 17.0),
    (4, 1, "2024-01-01 10:00:41", 113, 18.0),
    (5, 1, "2024-01-01 10:00:51", 114, 19.0),
    (6, 1, "2024-01-01 10:01:01", 114, 20.0),
]
GOLDEN_ACCEPTED = {
    (1, 0): (102, 15.0),
    (2, 0): (104, 5.0),
    (99, 0): (106, 7.25),
    (2, 1): (108, 6.0),
    (3, 1): (109, 30.0),
    (1, 2): (110, 16.0),
    (1, 3): (112, 17.0),
    (1, 4): (113, 18.0),
    (1, 5): (114, 19.0),
    (1, 6): (114, 20.0),
}


def batched(spark, bids):
    rows = [(0, i, at(i), item, t, bidder, price, batch) for i, (batch, item, t, bidder, price) in enumerate(bids)]
    return spark.createDataFrame(rows, BATCH_DDL)


def as_map(df):
    return {(r["bid_item"], r["batch_id"]): (r["bider_id"], r["bid_price"]) for r in df.collect()}


def sequential_settlement(bids, stored=None):
    """The job as a loop: per batch, bids above the stored price, then the top one."""
    prices = dict(stored or {})
    out = {}
    for batch in sorted({b[0] for b in bids}):
        tops = {}
        for _, item, t, bidder, price in [b for b in bids if b[0] == batch]:
            if price <= prices.get(item, 0.0):
                continue
            key = (-price, t, bidder)
            if item not in tops or key < tops[item][0]:
                tops[item] = (key, bidder, price)
        for item, (_, bidder, price) in tops.items():
            out[(item, batch)] = (bidder, price)
            prices[item] = price
    return out


def test_golden_replay(spark):
    assert as_map(bidding.replay_bids_batched(batched(spark, GOLDEN_BIDS))) == GOLDEN_ACCEPTED
    assert sequential_settlement(GOLDEN_BIDS) == GOLDEN_ACCEPTED


def test_ties_go_to_earliest_time_then_lowest_bidder(spark):
    bids = [
        (0, 7, "2024-01-01 10:00:05", 3, 9.0),
        (0, 7, "2024-01-01 10:00:05", 2, 9.0),
        (0, 7, "2024-01-01 10:00:09", 1, 9.0),
    ]
    top = bidding.batch_top_bids(batched(spark, bids)).collect()
    assert [(r["bider_id"], r["bid_time"]) for r in top] == [(2, "2024-01-01 10:00:05")]


def test_stored_price_must_be_beaten(spark):
    stored = accepted(spark, [(1, "t", 5, 16.5, -1), (1, "t", 5, 16.5, -1), (2, "t", 6, 1.0, -3)])
    result = as_map(bidding.settle(batched(spark, GOLDEN_BIDS), stored))
    expected = sequential_settlement(GOLDEN_BIDS, {1: 16.5, 2: 1.0})
    assert result == expected
    assert (1, 2) not in result and (1, 3) in result


def test_batch_tops_keep_non_positive_prices(spark):
    tops = bidding.batch_top_bids(batched(spark, [(0, 4, "t", 1, -2.0)])).collect()
    assert tops[0]["bid_price"] == -2.0


bid = st.tuples(
    st.integers(0, 6),
    st.integers(1, 4),
    st.sampled_from(["2024-01-01 10:00:00", "2024-01-01 10:00:01", "", "later"]),
    st.integers(0, 3),
    st.sampled_from([-1.0, 0.0, 0.5, 1.0, 2.0, 2.5, 3.0, 10.0]),
)


@settings(max_examples=30, deadline=None)
@given(bids=st.lists(bid, min_size=1, max_size=30), stored=st.dictionaries(st.integers(1, 4), st.sampled_from([0.5, 2.0, 9.0])))
def test_settlement_equals_sequential_job(spark, bids, stored):
    stored_rows = accepted(spark, [(item, "s", 1, price, -5) for item, price in stored.items()])
    got = as_map(bidding.settle(batched(spark, bids), stored_rows))
    assert got == sequential_settlement(bids, stored)


def test_arrival_buckets_floor_for_any_session_zone(spark):
    df = spark.createDataFrame([(at(9.999),), (at(10),), (at(-0.5),)], "arrival_time timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r["batch_id"] for r in bidding.assign_batches(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = int(at(0).timestamp()) // 10
    assert got == [base, base + 1, base - 1]


def test_validate_keeps_every_bid_above_stored(spark):
    bids = batched(spark, GOLDEN_BIDS).drop("batch_id")
    stored = accepted(spark, [(1, "t", 5, 16.0, 9)])
    kept = bidding.validate_bids(bids, stored)
    by_item = {r["bid_item"] for r in kept.collect()}
    prices_on_1 = sorted(r["bid_price"] for r in kept.where(F.col("bid_item") == 1).collect())
    assert prices_on_1 == [17.0, 18.0, 19.0, 20.0]
    assert 4 not in by_item


def test_replay_laws_on_stored_logs(spark, tables_dirs):
    from pyspark.sql import Window

    from gavel.plans.inputs import valid_bids

    for folder in tables_dirs.values():
        bids = valid_bids(spark, folder)
        accepted = bidding.replay_bids(bids).cache()
        # One version per auction and batch.
        assert accepted.count() == accepted.dropDuplicates(["bid_item", "batch_id"]).count()
        # Prices rise strictly with the batch.
        step = F.col("bid_price") - F.lag("bid_price").over(Window.partitionBy("bid_item").orderBy("batch_id"))
        assert accepted.select(step.alias("step")).where(F.col("step") <= 0).count() == 0
        # The final price is the highest positive bid, whatever the batch width.
        highest = bids.where(F.col("bid_price") > 0).groupBy("bid_item").agg(F.max("bid_price").alias("p"))
        for seconds in (10, 3600):
            final = bidding.replay_bids(bids, seconds).groupBy("bid_item").agg(F.max("bid_price").alias("p"))
            assert sorted(final.collect()) == sorted(highest.select(F.col("bid_item").cast("bigint"), "p").collect())
        accepted.unpersist()


def test_settling_is_dealt_over_tasks_by_the_number_of_tops(spark, monkeypatch):
    rows = [(item, f"t{batch}", 7, float(batch + item % 3), batch) for item in range(1, 41) for batch in range(5)]
    tops = accepted(spark, rows)
    stored = accepted(spark, [(item, "t", 1, 2.0, -1) for item in range(1, 41, 2)])
    monkeypatch.setattr(bidding, "TOPS_PER_TASK", 30)
    tasks = bidding.settling_tasks(tops)
    assert tasks == 7
    settled = bidding.settle_tops(tops, stored, tasks)
    assert settled.rdd.getNumPartitions() == tasks
    assert as_map(settled) == as_map(bidding.settle_tops(tops, stored))


def test_bids_are_reduced_to_tops_in_the_given_number_of_tasks(spark):
    rows = [(item, f"t{n}", n, float(n % 4), n // 10) for item in range(1, 21) for n in range(50)]
    bids = accepted(spark, rows).coalesce(1)
    tops = bidding.batch_top_bids(bids, 7)
    sizes = tops.rdd.glom().map(len).collect()
    assert len(sizes) == 7 and max(sizes) < 50
    assert as_map(tops) == as_map(bidding.batch_top_bids(bids))
