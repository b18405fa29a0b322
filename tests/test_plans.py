"""Plan shape: built-in operators only, pushed-down scans, no Cartesian products."""

import re

import helpers
import pytest
from pyspark.sql import functions as F

from gavel.operators import bidding
from gavel.operators import lifecycle as auction_rules
from gavel.plans import activity, board, lifecycle, messages, settlement, versions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    board.auction_board,
    settlement.replay_bid_feed,
    settlement.settled_versions,
    settlement.rejected_bids,
    versions.current_leaders,
    versions.retain_versions,
    lifecycle.current_prices,
    activity.hot_auctions,
    messages.parse_bid_messages,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_no_python_or_cartesian_operators(spark, tables_dirs, query):
    plan = _plan(query(spark, tables_dirs["sf0.001"]))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_board_scan_reads_only_needed_columns(spark, tables_dirs):
    df = board.auction_detail(spark, tables_dirs["sf0.001"], 1)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bid_item), EqualTo(bid_item,1)]" in text
    assert "PushedFilters: [IsNotNull(auction_id), EqualTo(auction_id,1)]" in text


def test_top_bid_aggregation_is_partial_before_the_shuffle(spark, tables_dirs):
    plan = _plan(settlement.batch_top_bids(spark, tables_dirs["sf0.001"]))
    assert "partial_min" in plan


def test_settlement_reads_the_bid_topic_once(spark, tables_dirs):
    plan = _plan(settlement.settled_versions(spark, tables_dirs["sf0.001"]))
    assert plan.count("bid_feed.parquet") == 1


def _hot_bids(spark):
    """Made-up bids from 16 tasks, a third of them on auction 1."""
    ids = spark.range(0, 30_000, 1, 16)
    item = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 900 + 2).cast("int")
    return ids.select(
        F.lit(0).alias("msg_partition"),
        F.col("id").alias("msg_offset"),
        F.timestamp_seconds(F.col("id") + 1_704_120_000).alias("arrival_time"),
        item.alias("bid_item"),
        F.lit("2024-01-02 10:00:00").alias("bid_time"),
        F.lit(5).alias("bider_id"),
        F.col("id").cast("double").alias("bid_price"),
    )


HOT = {
    "validate": lambda bids, auctions, stored: bidding.validate_bids(bids, stored),
    "eligibility": lambda bids, auctions, stored: auction_rules.classify_eligibility(bids, auctions),
    "deadlines": lambda bids, auctions, stored: auction_rules.bids_after_deadline(bids, auctions),
}


@pytest.mark.parametrize("operator", HOT)
def test_the_bids_of_a_hot_auction_are_split_by_size(spark, operator):
    """With Spark's size limits lowered to these small tables."""
    skew = "spark.sql.adaptive.skewJoin"
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        f"{skew}.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {name: spark.conf.get(name, None) for name in lowered}
    for name, value in lowered.items():
        spark.conf.set(name, value)
    try:
        day = helpers.wall("2024-01-01 00:00:00")
        auctions = helpers.auctions(spark, [(i, day, 1, 24, 1.0, "S", "x", False) for i in range(1, 900)])
        stored = helpers.accepted(spark, [(i, "t", 1, 1.0, 1) for i in range(1, 900)])
        df = HOT[operator](_hot_bids(spark), auctions, stored)
        df.collect()
        assert "SortMergeJoin(skew=true)" in _plan(df)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_first_page_is_a_bounded_top_k(spark, tables_dirs):
    plan = _plan(board.list_auctions(spark, tables_dirs["sf0.001"]))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan


def test_leader_prices_use_a_hash_aggregate(spark, tables_dirs):
    from gavel.operators.versions import leader_prices
    from gavel.sources import tables

    plan = _plan(leader_prices(tables.accepted_bids(spark, tables_dirs["sf0.001"])))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_leader_lookup_reads_only_touched_buckets(spark, tables_dirs, capsys):
    from pyspark.sql import functions as F

    from gavel.session import new_work_dir
    from gavel.sources import tables
    from gavel.streaming.epochs import EPOCH
    from gavel.streaming.leaders import build_leaders, stored_prices_before

    leaders = new_work_dir(spark, "test-plan-leaders")
    stored = tables.accepted_bids(spark, tables_dirs["sf0.001"])
    build_leaders(stored.withColumn(EPOCH, F.lit(-1).cast("bigint")), leaders)
    bids = spark.createDataFrame([(1,)], "bid_item int")
    known, _ = stored_prices_before(spark, leaders, bids, 0)
    known.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    # One bucket prints as an equality, several as IN.
    assert filters and all(re.search(r"bucket#\d+ (IN \(|= \d)", line) for line in filters)
