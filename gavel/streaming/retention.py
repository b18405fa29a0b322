"""A table of accepted bids that keeps only each auction's newest versions while settlement goes on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators.bidding import settle_tops, settling_tasks
from gavel.operators.versions import retain_versions
from gavel.streaming.snapshots import SnapshotTable


class RetainedVersions:
    """The newest ``keep`` versions of every auction, changed in single steps.

    Settling needs only an auction's newest version, so dropping older ones
    never changes what is accepted.  Each step reads and rewrites the buckets
    of the auctions bid on: its cost follows the batch and not the history.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int) -> None:
        self.keep = keep
        self.table = SnapshotTable(spark, path, schemas.ACCEPTED, "bid_item")

    def start(self, base: DataFrame | None) -> None:
        """Begin a new table with the newest versions of ``base``; an existing one is left as it is."""
        if base is not None and self.table.current().number < 0:
            self.table.replace(retain_versions(base, self.keep), list(range(self.table.buckets)), -1)

    def read(self) -> DataFrame:
        """All retained versions as of the last step; every auction's leader is among them."""
        return self.table.read()

    def settled_epoch(self) -> int:
        """The last micro-batch that is settled in full."""
        return self.table.current().progress

    def settle(self, tops: DataFrame, epoch: int) -> None:
        """Settle batch tops, drop what they push out, and record ``epoch`` as settled, all in one step."""
        buckets = self.table.buckets_of(tops.select("bid_item"))
        stored = self.table.read(buckets)
        versions = stored.unionByName(settle_tops(tops, stored, settling_tasks(tops)))
        self.table.replace(retain_versions(versions, self.keep), buckets, epoch)

    def settle_in_steps(self, tops: DataFrame, epoch: int, steps: int) -> None:
        """Settle many batches in up to ``steps`` steps, oldest first, so that readers can follow.

        Settling tops again accepts none of them, so a replay that failed between
        two steps simply starts over.
        """
        shares = [i / steps for i in range(1, steps)]
        cuts = sorted(set(tops.approxQuantile("batch_id", shares, 0.01))) if steps > 1 else []
        batch, before = F.col("batch_id"), self.settled_epoch()
        for low, high in zip([None, *cuts], cuts):
            above = F.lit(True) if low is None else batch > low
            self.settle(tops.where(above & (batch <= high)), before)
        self.settle(tops.where(batch > cuts[-1]) if cuts else tops, epoch)
