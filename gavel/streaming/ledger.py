"""A ledger of deliveries: which records of a topic a job has taken, so that it takes each just once.

A record is known by its topic partition and offset.  The ledger keeps one bit
for each, in blocks of 32,768 offsets, and no bits for a block that is complete.
So it grows with the gaps in what was delivered and not with the number of
records, and a record is recognised however late it comes again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.bidding import BIDS_PER_TASK
from gavel.operators.messages import RECORD_KEY
from gavel.streaming.snapshots import SnapshotTable

# Offsets in a block, as Spark's bitmap functions divide them.
BLOCK = 32_768

LEDGER = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("block", T.LongType()),
        # The offsets seen; NULL once all of the block's are.
        T.StructField("seen", T.BinaryType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)
BLOCK_KEY = ["msg_partition", "block"]


def _has_bit(bits: Column, position: Column) -> Column:
    """Whether a bitmap holds a position; each byte holds eight, the lowest first."""
    byte = F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1


class DeliveryLedger:
    """The ledger of one job and topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, LEDGER, "block")

    def once(self, body: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` body that hands ``body`` each record the first time it is delivered.

        The ledger changes after ``body`` is done, in a single step.  A micro-batch
        that failed before finds the ledger as it was and takes the same
        records again; one that failed later is complete and is left alone.
        """

        def deliver(batch: DataFrame, epoch: int) -> None:
            if self.table.current().progress >= epoch:
                return
            arrived = self.blocks(batch).persist()
            try:
                buckets = self.table.buckets_of(arrived.select("block"))
                if buckets:
                    records = arrived.agg(F.sum("deliveries")).head()[0]
                    body(self.unseen(batch, buckets, records // BIDS_PER_TASK + 1), epoch)
                    self.table.replace(self.merged(arrived, buckets), buckets, epoch)
            finally:
                arrived.unpersist()

        return deliver

    def blocks(self, records: DataFrame) -> DataFrame:
        """Ledger rows of ``records`` alone."""
        offset = F.col("msg_offset")
        return records.groupBy("msg_partition", F.bitmap_bucket_number(offset).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("seen"),
            F.count("*").alias("deliveries"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )

    def unseen(self, records: DataFrame, buckets: list[int], tasks: int) -> DataFrame:
        """The records that the ledger lacks, each once.

        Finding copies sorts the records with their texts, so they are dealt over ``tasks`` tasks.
        """
        known = self.table.read(buckets).select(*BLOCK_KEY, "seen", F.lit(True).alias("_known"))
        offset = F.col("msg_offset")
        met = records.withColumn("block", F.bitmap_bucket_number(offset)).join(known, BLOCK_KEY, "left")
        is_new = F.col("_known").isNull() | ~F.coalesce(_has_bit(F.col("seen"), F.bitmap_bit_position(offset)), F.lit(True))
        return met.where(is_new).select(*records.columns).repartition(tasks, *RECORD_KEY).dropDuplicates(RECORD_KEY)

    def merged(self, arrived: DataFrame, buckets: list[int]) -> DataFrame:
        """The ledger's rows in ``buckets`` with those of new deliveries added."""
        both = self.table.read(buckets).unionByName(arrived)
        rows = both.groupBy(*BLOCK_KEY).agg(
            F.bitmap_or_agg("seen").alias("bits"),
            F.max(F.col("seen").isNull()).alias("full"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        full = F.col("full") | (F.bitmap_count("bits") == BLOCK)
        return rows.withColumn("seen", F.when(~full, F.col("bits"))).select(*LEDGER.fieldNames())

    def read(self) -> DataFrame:
        """Per topic partition: deliveries, distinct records, and the first and last offset."""
        records = F.when(F.col("seen").isNull(), F.lit(BLOCK)).otherwise(F.bitmap_count("seen"))
        return self.table.read().groupBy("msg_partition").agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(records).alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )


def delivery_report(ledger: DeliveryLedger, topic: str, quarantined: DataFrame) -> DataFrame:
    """The ledger per topic partition, with how many of its records are ``malformed``.

    ``quarantined`` is the quarantine table of the job that keeps the ledger; it holds each such record once.
    """
    malformed = quarantined.groupBy("msg_partition").agg(F.count("*").alias("malformed"))
    return ledger.read().join(malformed, "msg_partition", "left").select(
        F.lit(topic).alias("topic"),
        "msg_partition",
        "deliveries",
        "records",
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
        "first_offset",
        "last_offset",
    )
