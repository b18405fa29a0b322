"""Streaming jobs: equal to the batch rules however the stream is cut, and safe to rerun."""

import datetime

import helpers
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from gavel import schemas
from gavel.operators import bidding, messages
from gavel.session import new_work_dir
from gavel.sources import tables
from gavel.streaming import epochs, jobs, leaders
from gavel.streaming.records import delivered_stream


def _stage(spark, feed, parts):
    """A topic folder delivering ``feed`` in ``parts`` files, oldest arrivals first."""
    topic = new_work_dir(spark, "test-topic")
    order = Window.orderBy("arrival_time", "msg_partition", "msg_offset")
    ranked = feed.withColumn("_part", F.ntile(parts).over(order))
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(topic)
    return topic


def _stage_by_partition(spark, feed):
    """A topic folder with one file for each topic partition, each over the whole time."""
    topic = new_work_dir(spark, "test-topic")
    for row in sorted(feed.select("msg_partition").distinct().collect(), reverse=True):
        part = feed.where(F.col("msg_partition") == row.msg_partition)
        part.coalesce(1).write.mode("append").parquet(topic)
    return topic


@pytest.mark.parametrize("stage", [lambda s, f: _stage(s, f, 4), _stage_by_partition], ids=["by time", "by partition"])
def test_settlement_is_independent_of_micro_batches(spark, tables_dirs, stage):
    folder = tables_dirs["sf0.001"]
    feed = tables.bid_feed(spark, folder)
    table = new_work_dir(spark, "test-accepted")
    epochs.seed_table(tables.accepted_bids(spark, folder), table)
    jobs.run_to_end(jobs.start_bid_settlement(spark, stage(spark, feed), table, max_files_per_trigger=1))
    assert len(epochs.written_epochs(spark, f"{table}_pending")) > 1
    streamed = epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)
    batch = bidding.settle(
        bidding.assign_batches(messages.parse_bid_messages(messages.delivered_records(feed))),
        tables.accepted_bids(spark, folder),
    )
    assert sorted(streamed.collect()) == sorted(batch.collect())


def _deliver(spark, topic, records):
    """Append made-up bid records, (seconds, message), to a topic folder as one file."""
    rows = [(i, 0, at, "0", value) for i, (at, value) in enumerate(records)]
    frame = spark.createDataFrame(rows, "msg_offset long, msg_partition int, arrival_time timestamp, key string, value string")
    frame.select(*schemas.FEED.fieldNames()).coalesce(1).write.mode("append").parquet(topic)


def test_replay_settles_bids_that_arrived_just_now(spark):
    now = datetime.datetime.now()
    topic, table = new_work_dir(spark, "fresh-topic"), new_work_dir(spark, "test-accepted")
    _deliver(spark, topic, [(now - datetime.timedelta(seconds=20 - 10 * i), f"1;t;{i};{i + 1}.0") for i in range(3)])
    jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table))
    rows = epochs.read_epochs(spark, table, schemas.ACCEPTED).orderBy("batch_id").collect()
    assert [r.bid_price for r in rows] == [1.0, 2.0, 3.0]


def test_bids_after_their_bucket_was_settled_compete_in_the_next(spark):
    topic, table = new_work_dir(spark, "late-topic"), new_work_dir(spark, "test-accepted")
    base = int(helpers.at(0).timestamp()) // 10
    deliveries = [
        [(helpers.at(3), "1;t;1;5.0"), (helpers.at(13), "2;t;1;5.0")],
        # The same bucket again: a higher bid, a lower one, and a copy.
        [(helpers.at(4), "1;t;2;7.0"), (helpers.at(4), "2;t;2;4.0"), (helpers.at(13), "2;t;1;5.0")],
    ]
    for records in deliveries:
        _deliver(spark, topic, records)
        jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table))
    # A run without new records changes nothing.
    jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table))
    rows = epochs.read_epochs(spark, table, schemas.ACCEPTED).collect()
    assert sorted((r.bid_item, r.batch_id, r.bid_price) for r in rows) == [
        (1, base, 5.0), (1, base + 1, 7.0), (2, base + 1, 5.0)
    ]


def test_failed_settlement_after_the_stream_is_repeated(spark):
    topic, table = new_work_dir(spark, "topic"), new_work_dir(spark, "test-accepted")
    _deliver(spark, topic, [(helpers.at(3), "1;t;1;5.0")])
    run = jobs.start_bid_settlement(spark, topic, table)
    run.stream.awaitTermination()
    assert epochs.read_epochs(spark, table, schemas.ACCEPTED).isEmpty()
    jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table))
    assert [r.bid_price for r in epochs.read_epochs(spark, table, schemas.ACCEPTED).collect()] == [5.0]


def test_retried_batch_replaces_only_its_rows(spark, tables_dirs):
    folder = tables_dirs["sf0.001"]
    topic = _stage(spark, tables.bid_feed(spark, folder), 2)
    table = new_work_dir(spark, "test-accepted")
    epochs.seed_table(tables.accepted_bids(spark, folder), table)
    calls = []

    def fail_second(epoch):
        calls.append(epoch)
        if epoch == 1 and calls.count(1) == 1:
            raise RuntimeError("made-up failure after the write")

    with pytest.raises(StreamingQueryException):
        jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table, max_files_per_trigger=1, on_batch_written=fail_second))
    jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table, max_files_per_trigger=1, on_batch_written=fail_second))
    assert calls[:3] == [0, 1, 1]
    rows = epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)
    assert rows.count() == rows.dropDuplicates(["bid_item", "batch_id"]).count()
    assert sorted(rows.collect()) == sorted(
        bidding.settle(
            bidding.assign_batches(messages.parse_bid_messages(messages.delivered_records(tables.bid_feed(spark, folder)))),
            tables.accepted_bids(spark, folder),
        ).collect()
    )


def test_fresh_checkpoint_on_written_table_is_refused(spark, tables_dirs):
    folder = tables_dirs["sf0.001"]
    topic = _stage(spark, tables.bid_feed(spark, folder), 1)
    table = new_work_dir(spark, "test-accepted")
    jobs.run_to_end(jobs.start_bid_settlement(spark, topic, table))
    import shutil

    shutil.rmtree(epochs.checkpoint_of(table).removeprefix("file:"))
    with pytest.raises(RuntimeError, match="new checkpoint"):
        jobs.start_bid_settlement(spark, topic, table)


def test_trigger_batching_numbers_after_stored_versions(spark, tables_dirs):
    folder = tables_dirs["sf0.001"]
    topic = _stage(spark, tables.bid_feed(spark, folder), 2)
    table = new_work_dir(spark, "test-accepted")
    epochs.seed_table(tables.accepted_bids(spark, folder), table)
    query = jobs.start_bid_settlement(spark, topic, table, batching="trigger", max_files_per_trigger=1)
    jobs.run_to_end(query)
    stored_max = tables.accepted_bids(spark, folder).agg(F.max("batch_id")).first()[0]
    ids = sorted(r[0] for r in epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0).select("batch_id").distinct().collect())
    assert ids == [stored_max + 1, stored_max + 2]


def test_open_bucket_waits_for_the_rest_of_its_bids(spark):
    from gavel.operators.messages import classify_bid_messages
    from gavel.streaming.jobs import BidSettlement
    from helpers import FEED_DDL, at

    def micros(ts):
        return int(ts.timestamp() * 1_000_000)

    table = new_work_dir(spark, "test-accepted")
    epochs.ensure_table(spark, table, schemas.ACCEPTED)
    body = BidSettlement(
        spark=spark,
        table=table,
        quarantine=new_work_dir(spark, "test-quarantine"),
        pending=new_work_dir(spark, "test-pending"),
        grace_seconds=0,
    )
    first = spark.createDataFrame(
        [(0, 0, at(3), "1;t;1;3.0"), (0, 1, at(12), "1;t;2;5.0")], FEED_DDL
    )
    second = spark.createDataFrame([(0, 2, at(15), "1;t;3;7.0")], FEED_DDL)
    # The first micro-batch is taken while the bucket [10 s, 20 s) is still open.
    body.settle(classify_bid_messages(first), 0, micros(at(14)))
    body.settle(classify_bid_messages(second), 1, micros(at(40)))
    rows = epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0, keep_epoch=True).collect()
    got = sorted((r["batch_id"], r["bider_id"], r["bid_price"], r[epochs.EPOCH]) for r in rows)
    base = int(at(0).timestamp()) // 10
    assert got == [(base, 1, 3.0, 0), (base + 1, 3, 7.0, 1)]


def test_preview_prints_each_batch(spark, capsys):
    from gavel.operators.messages import classify_bid_messages
    from gavel.streaming.jobs import BidSettlement
    from helpers import FEED_DDL, at

    table = new_work_dir(spark, "test-accepted")
    epochs.ensure_table(spark, table, schemas.ACCEPTED)
    body = BidSettlement(
        spark=spark,
        table=table,
        quarantine=new_work_dir(spark, "test-quarantine"),
        pending=new_work_dir(spark, "test-pending"),
        preview=True,
    )
    batch = spark.createDataFrame([(0, 0, at(3), "5;t;1;3.0")], FEED_DDL)
    body.settle(classify_bid_messages(batch), 0, int(at(100).timestamp() * 1_000_000))
    assert "settlement batch 0" in capsys.readouterr().out


def test_stored_base_is_reduced_once(spark, tables_dirs):
    import os

    from gavel.streaming.jobs import reduce_base

    base = tables.table_path(tables_dirs["odd"], tables.ACCEPTED_BIDS)
    folder = new_work_dir(spark, "test-base")
    first = reduce_base(spark, base, folder)
    marker = os.path.join(first.removeprefix("file:"), "_SUCCESS")
    stamp = os.path.getmtime(marker)
    assert reduce_base(spark, base, folder) == first
    assert os.path.getmtime(marker) == stamp
    reduced = spark.read.parquet(first)
    assert reduced.count() == tables.accepted_bids(spark, tables_dirs["odd"]).select("bid_item").distinct().count()


def test_retried_batch_with_a_leader_table(spark, tables_dirs):
    from gavel.operators.versions import current_leaders
    from gavel.streaming.leaders import read_leaders

    folder = tables_dirs["odd"]
    topic = _stage(spark, tables.bid_feed(spark, folder), 2)
    table = new_work_dir(spark, "test-accepted")
    leaders = new_work_dir(spark, "test-leaders")
    base = tables.table_path(folder, tables.ACCEPTED_BIDS)
    failed = []

    def fail_once(epoch):
        if epoch == 1 and not failed:
            failed.append(epoch)
            raise RuntimeError("made-up failure after the write")

    def start():
        return jobs.start_bid_settlement(
            spark, topic, table, base=base, leaders=leaders, max_files_per_trigger=1, on_batch_written=fail_once
        )

    with pytest.raises(StreamingQueryException):
        jobs.run_to_end(start())
    jobs.run_to_end(start())
    appended = epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0)
    stored = tables.accepted_bids(spark, folder)
    expected = bidding.settle(
        bidding.assign_batches(messages.parse_bid_messages(messages.delivered_records(tables.bid_feed(spark, folder)))),
        stored,
    )
    assert sorted(appended.collect()) == sorted(expected.collect())
    assert sorted(read_leaders(spark, leaders).collect()) == sorted(
        current_leaders(stored.unionByName(appended)).collect()
    )


def test_records_that_come_out_of_order_all_arrive_once(spark):
    """A day-late record and a copy of it, in later micro-batches than newer records."""
    folder = new_work_dir(spark, "late-topic")
    late = helpers.records(spark, ["1;t;2;3.0"], start=-86400.0)
    newer = helpers.records(spark, ["1;t;2;4.0", "1;t;2;5.0"]).withColumn("msg_partition", F.lit(1))
    for part in (newer, late, late):
        rows = part.withColumn("key", F.lit("0")).select(*schemas.FEED.fieldNames())
        rows.coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", 1).parquet(folder)
    query = delivered_stream(stream).writeStream.format("memory").queryName("late_records")
    query.option("checkpointLocation", new_work_dir(spark, "late-check")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.value for r in spark.table("late_records").collect()) == ["1;t;2;3.0", "1;t;2;4.0", "1;t;2;5.0"]


def test_leader_rebuild_with_fewer_buckets_keeps_one_row_an_auction(spark):
    rows = [(item, "t", 1, 2.0, 5) for item in range(40)]
    versions = helpers.accepted(spark, rows).withColumn("write_epoch", F.lit(0).cast("bigint"))
    table = new_work_dir(spark, "leaders")
    for buckets in (16, 8):
        leaders.build_leaders(versions, table, buckets)
    assert leaders.read_leaders(spark, table).count() == 40


def test_a_large_leader_bucket_is_written_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(bidding, "TOPS_PER_TASK", 10)
    rows = [(item, "t", 1, float(batch + 1), batch) for item in range(100) for batch in (5, 6)]
    versions = helpers.accepted(spark, rows).withColumn("write_epoch", F.lit(0).cast("bigint"))
    table = new_work_dir(spark, "leaders")
    leaders.build_leaders(versions, table, 2)
    newer = versions.where("batch_id = 6 and bid_item < 50").withColumns({"batch_id": F.lit(7).cast("bigint"), "bid_price": F.lit(9.0)})
    leaders.upsert_leaders(spark, newer, table, 2)
    files = spark.read.parquet(table).select("bucket", F.input_file_name().alias("file")).distinct()
    assert min(r["count"] for r in files.groupBy("bucket").count().collect()) > 1
    got = {r.bid_item: (r.batch_id, r.bid_price) for r in leaders.read_leaders(spark, table).collect()}
    assert got == {item: (7, 9.0) if item < 50 else (6, 7.0) for item in range(100)}
