"""Tables that jobs change in place: whole for every reader, and the same after a failure or a second run."""

import datetime as dt

import helpers
import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators import activity, bidding, board
from gavel.plans import live_tables, streams
from gavel.session import new_work_dir
from gavel.streaming import closing, epochs, jobs, repair
from gavel.streaming.retention import RetainedVersions
from gavel.streaming.snapshots import KEPT_COMMITS, SnapshotTable

NOON = dt.datetime(2024, 3, 5, 17, tzinfo=dt.timezone.utc)  # 12:00 on the UTC-5 clock
FIRST = int(NOON.timestamp()) // 10


def topic(spark, *files):
    """A topic folder with one file per list of made-up (seconds after noon, message) records."""
    path = new_work_dir(spark, "test-topic")
    for part, records in enumerate(files):
        rows = [(i, part, NOON + dt.timedelta(seconds=at), "0", value) for i, (at, value) in enumerate(records)]
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(path)
    return path


def stored(spark, rows):
    """A plain table of (auction, bidder, price, batch) versions."""
    path = new_work_dir(spark, "test-base")
    helpers.accepted(spark, [(item, f"t{batch}", bidder, price, batch) for item, bidder, price, batch in rows]).write.parquet(path)
    return path


def versions(rows):
    return sorted((r.bid_item, r.bider_id, r.bid_price, r.batch_id) for r in rows.collect())


BASE = [(1, 9, 1.0, 5), (1, 8, 2.0, 6), (1, 8, 2.0, 6), (2, 7, 3.0, 4), (2, 6, 4.0, 5), (2, 7, 5.0, 6)]
# Prices rise for auction 1; its bids come out of order, over two files, one batch in both.
EARLY = [(0, "1;t;1;3"), (31, "1;t;2;6"), (12, "3;t;3;1"), (44, "1;t;3;5")]
LATE = [(11, "1;t;4;4"), (35, "1;t;5;7"), (52, "1;t;1;9"), (59, "1;t;6;x")]


def retained_table(spark, *files, table=None, base=None, **options):
    table = table or new_work_dir(spark, "test-retained")
    run = jobs.start_bid_settlement(
        spark, topic(spark, *files) if files else options.pop("source"), table, base=base or stored(spark, BASE), retain=2,
        max_files_per_trigger=1, **options
    )
    jobs.run_to_end(run)
    return RetainedVersions(spark, table, 2)


def test_retention_keeps_the_newest_versions_however_the_feed_is_cut(spark):
    want = [(1, 1, 9.0, FIRST + 5), (1, 5, 7.0, FIRST + 3), (2, 6, 4.0, 5), (2, 7, 5.0, 6), (3, 3, 1.0, FIRST + 1)]
    for files in ([EARLY, LATE], [LATE, EARLY], [EARLY + LATE]):
        assert versions(retained_table(spark, *files).read()) == sorted(want)


def test_readers_find_every_leader_while_versions_are_dropped(spark, monkeypatch):
    """Look at the table just before and just after each commit."""
    seen, publish = [], SnapshotTable._publish

    def watched(table, snapshot):
        if table.current().number >= 0:
            seen.append({r.bid_item for r in table.read().collect()})
        publish(table, snapshot)
        seen.append({r.bid_item for r in table.read().collect()})

    monkeypatch.setattr(SnapshotTable, "_publish", watched)
    retained_table(spark, EARLY, LATE)
    assert len(seen) > 4
    assert all({1, 2} <= items for items in seen)
    assert 3 in seen[-1]


def test_retention_after_a_failure_between_steps(spark, monkeypatch):
    source, base, table = topic(spark, EARLY, LATE), stored(spark, BASE), new_work_dir(spark, "test-retained")
    settle, calls = RetainedVersions.settle, []

    def failing(self, tops, epoch):
        calls.append(epoch)
        if len(calls) == 3:
            raise RuntimeError("stopped between two steps")
        settle(self, tops, epoch)

    monkeypatch.setattr(RetainedVersions, "settle", failing)
    with pytest.raises(RuntimeError, match="between two steps"):
        retained_table(spark, source=source, base=base, table=table)
    again = versions(retained_table(spark, source=source, base=base, table=table).read())
    assert again == versions(retained_table(spark, EARLY, LATE).read())
    commits = RetainedVersions(spark, table, 2).table.current().number
    retained_table(spark, source=source, base=base, table=table)
    assert RetainedVersions(spark, table, 2).table.current().number == commits


def test_snapshot_table(spark):
    table = SnapshotTable(spark, new_work_dir(spark, "test-table"), schemas.ACCEPTED, "bid_item", buckets=4)
    assert table.read().count() == 0 and table.current().number == -1
    rows = helpers.accepted(spark, [(i, "t", 1, 1.0, 0) for i in range(20)])
    first = table.replace(rows, [0, 1, 2, 3], 0)
    own = table.buckets_of(rows.where("bid_item = 7").select("bid_item"))
    table.replace(table.read(own).where("bid_item != 7"), own, 1)
    assert {r.bid_item for r in table.read().collect()} == set(range(20)) - {7}
    assert table.read(snapshot=first).count() == 20, "replaced files stay for readers of the last commits"
    for _ in range(KEPT_COMMITS):
        table.replace(table.read(own), own, 2)
    assert table.read().count() == 19 and table.current().progress == 2
    other = SnapshotTable(spark, table.path, schemas.ACCEPTED, "bid_item", buckets=4)
    other.current = lambda: first
    with pytest.raises(RuntimeError, match="another writer"):
        other.replace(rows, [0, 1, 2, 3], 5)
    assert table.read().count() == 19


def test_notices_are_written_once(spark):
    source, base = topic(spark, EARLY, LATE), stored(spark, BASE)
    table, notices = new_work_dir(spark, "test-accepted"), new_work_dir(spark, "test-notices")

    def settle(hook=None):
        run = jobs.start_bid_settlement(spark, source, table, base=base, notices=notices, on_settled=hook)
        jobs.run_to_end(run)

    def read():
        return sorted(tuple(r) for r in jobs.read_notices(spark, notices, table).collect())

    def stop(epoch):
        raise RuntimeError("stopped after settling")

    with pytest.raises(RuntimeError, match="after settling"):
        settle(stop)
    want = [(1, FIRST, 8, 2.0, 3.0), (1, FIRST + 1, 1, 3.0, 4.0), (1, FIRST + 3, 4, 4.0, 7.0), (1, FIRST + 5, 5, 7.0, 9.0)]
    assert read() == want
    settle()
    assert read() == want


def test_own_raises_give_no_notice(spark):
    before = helpers.accepted(spark, [(1, "t", 5, 1.0, 1), (1, "t", 6, 2.0, 2)])
    new = helpers.accepted(spark, [(1, "t", 6, 3.0, 3), (1, "t", 5, 4.0, 4), (2, "t", 5, 1.0, 3), (2, "t", 5, 2.0, 4)])
    assert [tuple(r) for r in bidding.outbid_notices(new, before).collect()] == [(1, 4, 6, 3.0, 4.0)]


def listing(item, hours, created="2024-03-05 12:00:00", expired=False):
    return item, helpers.wall(created), 1, hours, 1.0, "N", "I", expired


def test_closing_awards_each_listing_once(spark):
    auctions, book, awards = (new_work_dir(spark, f"test-{name}") for name in ("auctions", "book", "awards"))
    rows = [listing(1, 1), listing(1, 2), listing(1, 9, "2024-03-06 12:00:00"), listing(2, 2), listing(3, 3), listing(4, 1, expired=True)]
    epochs.seed_table(helpers.auctions(spark, rows), auctions)
    hour = 360
    known = [
        (1, "t", 5, 1.0, FIRST - 1), (1, "t", 6, 2.0, FIRST), (1, "t", 7, 3.0, FIRST + 2 * hour), (1, "t", 8, 4.0, FIRST + 2 * hour + 1),
        (2, "t", 9, 1.0, FIRST - 1), (3, "t", 9, 5.0, FIRST + 1),
    ]

    def close(versions, as_of):
        closing.close_auctions(spark, auctions, helpers.accepted(spark, versions), book, awards, as_of)
        found = sorted((r.auction_id, r.winner, r.final_price) for r in closing.read_awards(spark, awards).collect())
        closed = sorted((r.auction_id, r.create_time.day) for r in closing.auction_book(spark, book).read().where("expired").collect())
        return found, closed

    # Auction 1 runs two hours by its longest row; a batch that begins at the deadline counts, the next one doesn't.
    first = [(1, 7, 3.0), (2, None, None), (4, None, None)], [(1, 5), (1, 5), (2, 5), (4, 5)]
    assert close(known, "2024-03-05 15:00:00") == first
    late = known + [(2, "t", 1, 9.0, FIRST + 1), (1, "t", 1, 9.0, FIRST + 3)]
    assert close(late, "2024-03-05 15:00:00") == first, "a rerun awards nothing again"
    assert close(late, "2024-03-05 12:00:00") == first, "nothing opens again"
    epochs.write_epoch(helpers.auctions(spark, [listing(2, 2), listing(5, 1)]), auctions, 0)
    awarded, closed = close(late, "2024-03-05 15:00:01")
    assert awarded == sorted(first[0] + [(3, 9, 5.0), (5, None, None)])
    assert closed == [(1, 5), (1, 5), (2, 5), (2, 5), (3, 5), (4, 5), (5, 5)], "a listing sent again stays closed"


def test_a_second_repair_changes_nothing(spark):
    rows = [
        (0, i, NOON + dt.timedelta(seconds=10 * at), item, "t", bidder, price)
        for i, (at, item, bidder, price) in enumerate([(0, 1, 1, 3.0), (1, 1, 2, 6.0), (2, 1, 3, 5.0), (3, 1, 4, 7.0), (2, 2, 5, 9.0), (1, 3, 5, 2.0)])
    ]
    bids = spark.createDataFrame(rows, helpers.BATCH_DDL.rsplit(",", 1)[0])
    base = spark.read.schema(schemas.ACCEPTED).parquet(stored(spark, BASE))
    missed = (bids.arrival_time >= NOON + dt.timedelta(seconds=10)) & (bids.arrival_time < NOON + dt.timedelta(seconds=20))
    table = repair.version_table(spark, new_work_dir(spark, "test-damaged"))
    repair.settle_without(table, bids, missed, base)
    damaged = versions(table.read())
    assert (1, 3, 5.0, FIRST + 2) in damaged
    changes = repair.repair_versions(table, bids, missed, base, new_work_dir(spark, "test-changes"))
    assert sorted((r.change, r.bid_item, r.bider_id, r.batch_id) for r in changes.collect()) == [
        ("added", 1, 2, FIRST + 1), ("added", 3, 5, FIRST + 1), ("removed", 1, 3, FIRST + 2),
    ]
    right = base.distinct().union(bidding.settle(bidding.assign_batches(bids), base))
    assert versions(table.read()) == versions(right)
    assert repair.repair_versions(table, bids, missed, base, new_work_dir(spark, "test-changes")).count() == 0
    assert versions(table.read()) == versions(right)


def test_pages_agree_with_themselves(spark):
    auctions = helpers.auctions(spark, [listing(1, 1), listing(1, 1, "2024-03-04 00:00:00"), listing(2, 1)])
    accepted = helpers.accepted(spark, [(1, f"t{i}", i, float(i), i) for i in range(7)] + [(1, "t6", 6, 6.0, 6)])
    rows = board.auction_pages(auctions, accepted).collect()
    bare = {r.bid_prices == [] and r.bid_time == [] for r in rows if r.auction_id == 2}
    assert len(rows) == 3 and bare == {True}
    for row in rows:
        if row.auction_id == 1:
            assert (row.bid_time, row.bid_prices) == ([f"t{i}" for i in (6, 5, 4, 3, 2)], [6.0, 5.0, 4.0, 3.0, 2.0])
            assert (row.winning_price, row.latest_bid_time, row.winner) == (6.0, "t6", 6)
    (one,) = live_tables.pages(auctions, accepted, 1).collect()
    assert one.create_time == "2024-03-04 00:00:00"
    assert live_tables.pages(auctions, accepted, 9).count() == 0


def test_snipes(spark):
    auctions = helpers.auctions(spark, [listing(1, 1), listing(2, 1), listing(3, 1)])
    ends = NOON + dt.timedelta(hours=1)
    seconds = [(1, -300, 1, 5.0), (1, 0, 2, 6.0), (1, 1, 3, 7.0), (2, -301, 1, 1.0), (3, -10, 4, 2.0), (3, -10, 4, 2.0)]
    rows = [(0, i, ends + dt.timedelta(seconds=at), item, "t", bidder, price) for i, (item, at, bidder, price) in enumerate(seconds)]
    bids = bidding.assign_batches(spark.createDataFrame(rows, helpers.BATCH_DDL.rsplit(",", 1)[0]))
    leaders = bidding.replay_bids_batched(bids)
    leaders = leaders.where("not (bid_item = 1 and bider_id < 3)")
    got = {r.bid_item: tuple(r)[1:] for r in activity.snipe_success(bids, auctions, leaders).collect()}
    assert got == {1: (2, 0, 0.0), 3: (2, 1, 0.5), None: (4, 1, 0.25)}
    none = activity.snipe_success(bids.where("bid_item = 2"), auctions, leaders).collect()
    assert [tuple(r) for r in none] == [(None, 0, 0, None)]


def test_outcomes_after_a_failure_and_a_second_delivery(spark):
    """Each record gets one outcome, also when its batch is settled twice or its file comes again."""
    base, table, outcomes = stored(spark, BASE), new_work_dir(spark, "test-versions"), new_work_dir(spark, "test-outcomes")
    source = topic(spark, EARLY, LATE)

    def run(**options):
        jobs.run_to_end(jobs.start_bid_settlement(spark, source, table, base=base, outcomes=outcomes, max_files_per_trigger=1, **options))
        return sorted((r.msg_partition, r.msg_offset, r.outcome) for r in jobs.read_outcomes(spark, outcomes, table).collect())

    def fail(epoch):
        raise RuntimeError("stopped after the versions were written")

    with pytest.raises(RuntimeError, match="versions were written"):
        run(on_settled=fail)
    first = run()
    accepted, too_low = "accepted", "too_low"
    assert [o for _, _, o in first] == [accepted, "outbid", accepted, too_low, accepted, accepted, accepted, "malformed"]
    spark.read.schema(schemas.FEED).parquet(source).write.mode("append").parquet(source)
    assert run() == first


def test_a_staged_topic_has_more_files_the_more_records_it_holds(spark, tmp_path, monkeypatch):
    arrival = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i % 2, arrival, None, "1;t;2;3") for i in range(2000)]
    spark.createDataFrame(rows, schemas.FEED).write.parquet(str(tmp_path / "bid_feed.parquet"))
    monkeypatch.setattr(streams, "RECORDS_PER_FILE", 100)
    topic, files = streams._topic_in_parts(spark, str(tmp_path))
    sizes = [row["count"] for row in spark.read.parquet(topic).groupBy(F.input_file_name()).count().collect()]
    assert (files, len(sizes), sum(sizes)) == (6, 24, 2000)
    assert max(sizes) < 200


def rows_by_task(rows):
    return len({row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()})


def many(spark, n=200):
    """Auctions with a version each, in one input split."""
    auctions = helpers.auctions(spark, [listing(i, 1) for i in range(n)]).coalesce(1)
    return auctions, helpers.accepted(spark, [(i, "t", 1, 2.0, FIRST) for i in range(n)]).coalesce(1)


def test_the_board_is_made_in_tasks_of_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(bidding, "TOPS_PER_TASK", 50)
    assert rows_by_task(live_tables.report(*many(spark))) == 9


def test_pages_are_made_in_tasks_of_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(bidding, "TOPS_PER_TASK", 50)
    assert rows_by_task(live_tables.pages(*many(spark))) == 9


def test_closing_works_in_tasks_of_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(closing, "TOPS_PER_TASK", 50, raising=False)
    monkeypatch.setattr("gavel.streaming.snapshots.ROWS_PER_SHARE", 4, raising=False)
    auctions, book, awards = (new_work_dir(spark, f"test-{name}") for name in ("auctions", "book", "awards"))
    rows, accepted = many(spark)
    epochs.seed_table(rows, auctions)
    closing.close_auctions(spark, auctions, accepted, book, awards, "2024-03-06 00:00:00")
    found = closing.read_awards(spark, awards)
    assert found.where("winner = 1").count() == 200
    assert found.select(F.input_file_name()).distinct().count() == 9
    closed = closing.auction_book(spark, book).read()
    assert closed.where("expired").count() == 200
    assert closed.select(F.input_file_name()).distinct().count() > 16
