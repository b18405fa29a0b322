"""The ledger of deliveries: each record once, whatever fails or comes again."""

import pytest
from pyspark.sql import functions as F

from gavel.session import new_work_dir
from gavel.streaming.ledger import BLOCK, DeliveryLedger, delivery_report


@pytest.fixture
def ledger(spark):
    return DeliveryLedger(spark, new_work_dir(spark, "test-ledger"))


def records(spark, *offsets, partition=0):
    return spark.createDataFrame([(partition, o, f"text {o}") for o in offsets], "msg_partition int, msg_offset bigint, value string")


def taker(ledger):
    taken = []
    return taken, ledger.once(lambda batch, epoch: taken.extend((r.msg_partition, r.msg_offset) for r in batch.collect()))


def test_records_are_taken_the_first_time_only(spark, ledger):
    taken, deliver = taker(ledger)
    deliver(records(spark, 0, 7, 7, 9), 0)
    deliver(records(spark, 7, 8, 0, BLOCK, BLOCK + 1), 1)
    deliver(records(spark, 7, partition=1), 2)
    deliver(records(spark, 0, 7, 8, 9, BLOCK, BLOCK + 1), 3)
    assert sorted(taken) == [(0, 0), (0, 7), (0, 8), (0, 9), (0, BLOCK), (0, BLOCK + 1), (1, 7)]
    quarantined = records(spark, 8, 9)
    got = {tuple(r) for r in delivery_report(ledger, "bids", quarantined).collect()}
    assert got == {("bids", 0, 15, 6, 2, 0, BLOCK + 1), ("bids", 1, 1, 1, 0, 7, 7)}


def test_every_bit_of_a_block_and_no_bits_once_it_is_complete(spark, ledger):
    block = spark.range(1, BLOCK + 1).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"))
    taken, deliver = taker(ledger)
    deliver(block.where("msg_offset % 3 = 0"), 0)
    assert {o for _, o in taken} == set(range(3, BLOCK + 1, 3))
    deliver(block, 1)
    assert len(taken) == BLOCK and len(set(taken)) == BLOCK
    assert [r.seen for r in ledger.table.read().collect()] == [None]
    deliver(block, 2)
    assert len(taken) == BLOCK
    assert ledger.read().head().records == BLOCK


def test_a_failed_batch_gets_the_same_records_again_and_a_complete_one_none(spark, ledger):
    def failing(batch, epoch):
        assert batch.count() == 2
        raise RuntimeError("stopped while writing")

    with pytest.raises(RuntimeError, match="while writing"):
        ledger.once(failing)(records(spark, 1, 2), 0)
    taken, deliver = taker(ledger)
    deliver(records(spark, 1, 2), 0)
    deliver(records(spark, 1, 2), 0)
    assert sorted(taken) == [(0, 1), (0, 2)]
    assert ledger.read().head().deliveries == 2


def test_empty_batches_leave_the_ledger_alone(spark, ledger):
    taken, deliver = taker(ledger)
    deliver(records(spark, 1).limit(0), 0)
    assert not taken and ledger.table.current().number == -1


def test_records_reach_the_job_in_tasks_by_their_number(spark, ledger, monkeypatch):
    monkeypatch.setattr("gavel.streaming.ledger.BIDS_PER_TASK", 20)
    sizes = []
    deliver = ledger.once(lambda batch, epoch: sizes.extend(batch.rdd.glom().map(len).collect()))
    deliver(records(spark, *range(100), *range(50)).coalesce(1), 0)
    assert sum(sizes) == 100 and len(sizes) == 8 and max(sizes) < 50
