"""The streaming jobs.

* :func:`start_auction_ingest` reads the auction topic, quarantines bad
  messages and appends parsed auctions to the auction table.
* :func:`start_bid_settlement` reads the bid topic and settles it batch by
  batch against the versioned accepted-bid table.
* :func:`start_bid_ticker` keeps per-auction running bid statistics.
* :func:`start_record_copy` copies each delivered record once to a folder.

Each job reads with a declared schema, checkpoints inside its output table,
and writes every micro-batch to its own ``write_epoch`` partition, so a
batch that is retried after a failure replaces its own rows and nothing
else.  ``foreachBatch`` bodies persist the micro-batch because they read it
more than once, and unpersist it at the end; the no-data batches Spark runs
to advance a watermark write nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gavel import schemas
from gavel.functions.time import MICROS_PER_SECOND
from gavel.operators import activity, bidding, lifecycle, messages
from gavel.operators.versions import current_leaders
from gavel.sources.tables import scan_accepted_bids, scan_auctions
from gavel.sources.topics import read_topic_stream
from gavel.streaming import epochs
from gavel.streaming.leaders import (
    DEFAULT_BUCKETS,
    build_leaders,
    stored_prices_before,
    upsert_leaders,
)
from gavel.streaming.ledger import DeliveryLedger
from gavel.streaming.records import delivered_stream
from gavel.streaming.retention import RetainedVersions

REPLAY = {"availableNow": True}
# Deduplicate delivered records for archive folders, not for Kafka.
AUTO = "auto"
# The deployed cadence: a micro-batch every 10 seconds.
LIVE = {"processingTime": "10 seconds"}

BatchHook = Callable[[int], None]


def _records(spark, source, fmt, source_options, max_files_per_trigger, dedup_delay):
    """Delivered records of the topic.

    A Kafka source never hands one query the same (partition, offset) twice,
    so records are deduplicated only for archive folders, which can hold
    copies; pass ``dedup_delay`` to bound what that remembers, or None to skip it.
    """
    stream = read_topic_stream(
        spark, source, fmt=fmt, options=source_options, max_files_per_trigger=max_files_per_trigger
    )
    if dedup_delay is None or (dedup_delay == AUTO and fmt == "kafka"):
        return stream.select(*schemas.RECORD_COLUMNS)
    return delivered_stream(stream, None if dedup_delay == AUTO else dedup_delay)


def _start(stream: DataFrame, body, checkpoint: str, trigger: dict, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


def _once(spark: SparkSession, ledger: str | None, checkpoint: str, body: Callable) -> Callable:
    """``body`` for records that the delivery ledger has not seen; for all of them without a ledger."""
    if ledger is None:
        return body
    deliveries = DeliveryLedger(spark, ledger)
    if epochs.is_fresh(spark, checkpoint) and deliveries.table.current().number >= 0:
        raise RuntimeError(f"{ledger} belongs to another checkpoint than {checkpoint}")
    return deliveries.once(body)


def start_auction_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    checkpoint: str | None = None,
    quarantine: str | None = None,
    fmt: str = "parquet",
    source_options: dict | None = None,
    trigger: dict = REPLAY,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = AUTO,
    on_batch_written: BatchHook | None = None,
    preview: bool = False,
    name: str | None = None,
    ledger: str | None = None,
) -> StreamingQuery:
    """Stream the auction topic into the auction table.

    Every well-formed message becomes one auction row (``expired`` written
    as false, ``listed_at`` as the message's arrival); nothing is deduplicated beyond delivery, so a listing sent
    again is appended again.  Bad messages go to ``quarantine`` with their
    first failing check.  The checkpoint defaults to the table's own.
    A ledger of deliveries (:mod:`gavel.streaming.ledger`) takes each record once, however
    late it comes again: for archive folders beside the table, elsewhere if ``ledger`` names a folder.
    ``preview`` prints a sample of each batch's new auctions on the driver.
    """
    checkpoint = checkpoint or epochs.checkpoint_of(table)
    quarantine = quarantine or f"{table.rstrip('/')}_quarantine"
    epochs.ensure_table(spark, table, schemas.LISTED_AUCTIONS)
    epochs.guard_checkpoint(spark, table, checkpoint)

    def ingest(batch: DataFrame, epoch: int) -> None:
        classified = messages.classify_auction_messages(batch).persist()
        if classified.isEmpty():
            classified.unpersist()
            return
        epochs.write_epoch(messages.quarantined(classified), quarantine, epoch)
        rows = messages.as_listed_rows(messages.valid_auctions(classified))
        if preview:
            print(f"auction batch {epoch}: new auctions")
            rows.show(truncate=False)
        epochs.write_epoch(rows, table, epoch)
        classified.unpersist()
        if on_batch_written:
            on_batch_written(epoch)

    if dedup_delay == AUTO:
        dedup_delay = None
        ledger = ledger or (None if fmt == "kafka" else f"{table.rstrip('/')}_ledger")
    stream = _records(spark, source, fmt, source_options, max_files_per_trigger, dedup_delay)
    return _start(stream, _once(spark, ledger, checkpoint, ingest), checkpoint, trigger, name)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The records that a job could not parse, with the first reason."""
    schema = "msg_partition int, msg_offset bigint, value string, reason string"
    folders = [epochs.epoch_path(quarantine, epoch) for epoch in epochs.complete_epochs(spark, quarantine)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# What settlement needs from the stored versions: each auction's newest one.
BASE_LEADER_COLUMNS = ["bid_item", "bider_id", "bid_price", "batch_id"]
BASE_LEADERS = T.StructType([f for f in schemas.ACCEPTED.fields if f.name in BASE_LEADER_COLUMNS])
BATCH_TIME = "_batch_time"
# A bid that waits for its outcome; of a message that does not parse only the first two are set.
PENDING_BIDS = T.StructType(
    [f for f in schemas.FEED.fields if f.name == "msg_partition"]
    + [f for f in schemas.FEED.fields if f.name == "msg_offset"]
    + schemas.ACCEPTED.fields
)
# How long after a 10-second bucket ends its last records may still arrive.
DEFAULT_GRACE_SECONDS = 30


@dataclass
class BidSettlement:
    """One micro-batch of bid settlement; the ``foreachBatch`` body.

    With arrival batching, each micro-batch reduces its bids to the top bid of
    each auction and bucket and keeps those in ``pending`` until their bucket
    is settled:

    * A ``finite`` run settles nothing until its stream has ended, because a
      log can hold any bucket in any file.  :meth:`settle_staged` then settles
      all buckets together.
    * A live run settles the buckets that ended at least ``grace_seconds``
      before the micro-batch's timestamp and carries the tops of newer ones
      to the next micro-batch.  The timestamp is recorded in the stream's
      offset log, so a retried batch makes the same cut.

    Bids that arrive after their bucket was settled compete in the auction's
    next one (:func:`gavel.operators.bidding.settle_tops`).
    """

    spark: SparkSession
    table: str
    quarantine: str
    pending: str
    # Newest stored version per auction, as written by ``reduce_base``.
    base: str | None = None
    auctions_base: str | None = None
    seconds: int = bidding.DEFAULT_BATCH_SECONDS
    batching: str = "arrival"
    # Where outcomes go, and the bids that wait for theirs.
    outcomes: str | None = None
    pending_bids: str | None = None
    finite: bool = False
    grace_seconds: int = DEFAULT_GRACE_SECONDS
    auctions: str | None = None
    rejected: str | None = None
    leaders: str | None = None
    leader_buckets: int = DEFAULT_BUCKETS
    first_trigger_batch: int | None = None
    on_batch_written: BatchHook | None = None
    # Called once a replay's versions are written.
    on_settled: BatchHook | None = None
    preview: bool = False
    # Keeps only the newest versions of each auction, in place of ``table``'s epochs.
    retained: RetainedVersions | None = None
    # Steps in which a replay settles what it staged, when versions are retained.
    steps: int = 4
    notices: str | None = None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        classified = messages.classify_bid_messages(batch).persist()
        stamp, records = classified.agg(F.max(F.unix_micros(BATCH_TIME)), F.count("*")).head()
        if stamp is None:
            classified.unpersist()
            return
        self.settle(classified, epoch, stamp, records // bidding.BIDS_PER_TASK + 1)
        classified.unpersist()

    def settle(self, classified: DataFrame, epoch: int, batch_time_micros: int, tasks: int | None = None) -> None:
        """Settle one classified micro-batch taken at ``batch_time_micros``; ``tasks`` share its bids."""
        spark = self.spark
        epochs.write_epoch(messages.quarantined(classified), self.quarantine, epoch)
        bids = messages.valid_bids(classified)
        judged = None
        if self.auctions:
            rows = epochs.read_epochs(spark, self.auctions, schemas.LISTED_AUCTIONS)
            if self.auctions_base:
                rows = rows.unionByName(scan_auctions(spark, self.auctions_base), allowMissingColumns=True)
            bid_on = bids.select(F.col("bid_item").cast("bigint").alias("auction_id")).distinct()
            rows = rows.join(bid_on, "auction_id", "left_semi")
            judged = lifecycle.classify_eligibility(bids, rows).persist()
            refused = judged.where(F.col("reason").isNotNull()).select(
                "msg_partition", "msg_offset", "bid_item", "bid_price", "reason"
            )
            epochs.write_epoch(refused, self.rejected, epoch)
            bids = judged.where(F.col("reason").isNull()).drop("reason")
        if self.batching == "trigger":
            batch_id = F.lit(self.first_trigger_batch + epoch).cast("bigint")
            # All bids of an auction are in one batch here, so they are dealt by record and reduced twice.
            bids = bids.repartition(tasks, *messages.RECORD_KEY) if tasks else bids
            self._append_versions(bidding.batch_top_bids(bids.withColumn("batch_id", batch_id)), epoch)
        else:
            batched = bidding.assign_batches(bids, self.seconds)
            tops = bidding.batch_top_bids(batched, tasks)
            waiting = None
            if self.outcomes:
                unread = messages.quarantined(classified).select("msg_partition", "msg_offset")
                waiting = batched.unionByName(unread, allowMissingColumns=True).select(*PENDING_BIDS.fieldNames())
            # A live attempt of this same micro-batch may have settled it already: repeat that.
            if self.finite and not self._is_settled(epoch):
                if waiting is not None:
                    epochs.write_epoch(waiting, self.pending_bids, epoch)
                epochs.write_epoch(tops, self.pending, epoch)
            else:
                tops = bidding.batch_top_bids(tops.unionByName(self._open_tops(epoch)))
                width = self.seconds * MICROS_PER_SECOND
                cutoff = (batch_time_micros - self.grace_seconds * MICROS_PER_SECOND) // width
                is_open = F.col("batch_id") >= cutoff
                if waiting is not None:
                    waiting = waiting.unionByName(self._open_bids(epoch))
                    epochs.write_epoch(waiting.where(is_open), self.pending_bids, epoch)
                    waiting = waiting.where(~is_open | F.col("batch_id").isNull())
                epochs.write_epoch(tops.where(is_open), self.pending, epoch)
                self._append_versions(tops.where(~is_open), epoch, waiting)
        if judged is not None:
            judged.unpersist()
        if self.on_batch_written:
            self.on_batch_written(epoch)

    def settle_staged(self) -> None:
        """Settle all that finite micro-batches staged, as versions of the last one's epoch.

        Run again after a failure, it replaces what the failed attempt wrote.
        """
        staged = epochs.written_epochs(self.spark, self.pending)
        if staged and not self._is_settled(staged[-1]):
            tops = self._open_tops(staged[-1] + 1)
            if self.retained:
                self.retained.settle_in_steps(tops, staged[-1], self.steps)
            else:
                bids = self._open_bids(staged[-1] + 1) if self.outcomes else None
                self._append_versions(tops, staged[-1], bids, bidding.settling_tasks(tops))
            if self.on_settled:
                self.on_settled(staged[-1])

    def _append_versions(
        self, tops: DataFrame, epoch: int, bids: DataFrame | None = None, tasks: int | None = None
    ) -> None:
        """Settle ``tops`` and write the accepted versions as those of ``epoch``.

        Notices and the outcomes of ``bids`` go out first: a batch that fails in
        between is settled again, finds them complete and leaves them alone.
        """
        if self.retained:
            self.retained.settle(tops, epoch)
            return
        stored = self._stored_versions(tops, epoch)
        accepted = bidding.settle_tops(tops, stored, tasks)
        if self.preview:
            print(f"settlement batch {epoch}: top bids, prior prices, accepted versions")
            tops.show(truncate=False)
            bidding.prior_prices(tops, stored).show(truncate=False)
            accepted.show(truncate=False)
        if self.notices and not epochs.is_complete(self.spark, epochs.epoch_path(self.notices, epoch)):
            epochs.write_epoch(bidding.outbid_notices(accepted, stored, tasks), self.notices, epoch)
        if bids is not None and not epochs.is_complete(self.spark, epochs.epoch_path(self.outcomes, epoch)):
            epochs.write_epoch(bidding.bid_outcomes(bids, stored, tasks), self.outcomes, epoch)
        # Sorted by auction, so lookups by id can skip row groups.
        epochs.write_epoch(accepted.sortWithinPartitions("bid_item"), self.table, epoch)
        if self.leaders:
            written = epochs.read_epochs(
                self.spark, self.table, schemas.ACCEPTED, since=epoch, before=epoch + 1, keep_epoch=True
            )
            upsert_leaders(self.spark, written, self.leaders, self.leader_buckets)

    def _is_settled(self, epoch: int) -> bool:
        if self.retained:
            return self.retained.settled_epoch() >= epoch
        return epochs.is_complete(self.spark, epochs.epoch_path(self.table, epoch))

    def _versions_before(self, epoch: int) -> DataFrame:
        """(bid_item, bid_price, batch_id) of every version stored before ``epoch``."""
        stored = epochs.read_epochs(self.spark, self.table, schemas.ACCEPTED, before=epoch)
        stored = stored.select(*BASE_LEADER_COLUMNS)
        if self.base:
            stored = stored.unionByName(self.spark.read.schema(BASE_LEADERS).parquet(self.base))
        return stored

    def _stored_versions(self, batched: DataFrame, epoch: int) -> DataFrame:
        """Versions whose newest per auction is the price a bid of ``epoch`` must beat.

        With a leader table only the buckets of the auctions bid on are read,
        so the cost follows the batch, not the history.  Leaders that an
        earlier attempt of this same epoch already replaced are priced from
        the versioned table instead.
        """
        if not self.leaders:
            return self._versions_before(epoch)
        known, rewritten = stored_prices_before(
            self.spark, self.leaders, batched, epoch, self.leader_buckets
        )
        if rewritten.isEmpty():
            return known
        redo = self._versions_before(epoch).join(rewritten, "bid_item", "left_semi")
        return known.unionByName(redo)

    def _open_tops(self, before: int) -> DataFrame:
        """Tops that no micro-batch before ``before`` has settled."""
        return self._kept(self.pending, schemas.ACCEPTED, before)

    def _open_bids(self, before: int) -> DataFrame:
        """Bids that no micro-batch before ``before`` has given an outcome."""
        return self._kept(self.pending_bids, PENDING_BIDS, before)

    def _kept(self, table: str, schema: T.StructType, before: int) -> DataFrame:
        """Rows of ``table`` that wait for a micro-batch from ``before`` on.

        They were kept by the last settled micro-batch and those after it, so
        the cost does not grow with the stream's life.
        """
        kept = []
        for epoch in range(before - 1, -1, -1):
            folder = epochs.epoch_path(table, epoch)
            if epochs.is_complete(self.spark, folder):
                kept.append(folder)
            if self._is_settled(epoch):
                break
        if not kept:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*kept)


@dataclass
class SettlementReplay:
    """A finite settlement run: its stream stages the bids, then all are settled together."""

    stream: StreamingQuery
    settlement: BidSettlement

    def awaitTermination(self) -> None:
        """Wait for the stream to end, then settle what it staged."""
        self.stream.awaitTermination()
        self.settlement.settle_staged()


def reduce_base(spark: SparkSession, base: str, folder: str) -> str:
    """The newest version of each auction in the stored table ``base``, written once.

    A base is a snapshot that does not change (point a job at a new path
    after compacting), so it is reduced to one row per auction the first
    time a job starts on it; restarts reuse the completed result.
    Micro-batches then read that instead of every stored version, and
    writing it cuts the lineage.
    """
    target = f"{folder}/{hashlib.sha1(base.encode()).hexdigest()[:16]}"
    if not epochs.is_complete(spark, target):
        versions = scan_accepted_bids(spark, base)
        versions = bidding.dealt(versions, bidding.settling_tasks(versions))
        newest = current_leaders(versions).select(*BASE_LEADER_COLUMNS)
        newest.write.mode("overwrite").parquet(target)
    return target


def start_bid_settlement(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    checkpoint: str | None = None,
    base: str | None = None,
    quarantine: str | None = None,
    pending: str | None = None,
    seconds: int = bidding.DEFAULT_BATCH_SECONDS,
    batching: str = "arrival",
    grace_seconds: int = DEFAULT_GRACE_SECONDS,
    auctions: str | None = None,
    auctions_base: str | None = None,
    rejected: str | None = None,
    leaders: str | None = None,
    leader_buckets: int = DEFAULT_BUCKETS,
    fmt: str = "parquet",
    source_options: dict | None = None,
    trigger: dict = REPLAY,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = None,
    on_batch_written: BatchHook | None = None,
    on_settled: BatchHook | None = None,
    preview: bool = False,
    name: str | None = None,
    retain: int | None = None,
    notices: str | None = None,
    outcomes: str | None = None,
    ledger: str | None = None,
) -> StreamingQuery | SettlementReplay:
    """Stream the bid topic and append accepted versions to the versioned table.

    ``batching="arrival"`` cuts settlement batches as ``seconds``-wide
    buckets of arrival time.  A finite run (an ``availableNow`` trigger) gives
    the same versions however the log is split into files and micro-batches;
    wait for it with ``awaitTermination``, which settles what was read.  A live
    run settles buckets as they end (see :class:`BidSettlement`).
    ``batching="trigger"`` makes each micro-batch one settlement batch,
    numbered after the stored versions, exactly as a processing-time trigger
    cuts a live stream.

    A record delivered twice cannot change a batch's top, so records are not
    deduplicated unless ``dedup_delay`` is given; the quarantine and rejected
    tables then hold a row for each copy.

    Micro-batch N reads only versions of earlier epochs, so a retry sees
    the same state and rewrites the same rows.  ``base`` names a stored
    versioned table (plain Parquet) whose versions are older than all of the
    job's own; it is reduced once per start to its newest version per
    auction (:func:`reduce_base`), never copied.  With ``auctions``
    (an auction job table, plus its stored ``auctions_base``) only eligible
    bids take part and the others are written to ``rejected`` with their
    reason.  With ``leaders`` a
    one-row-per-auction leader table is rebuilt at start, upserted after
    each batch, and used for stored prices.
    With ``retain`` the table keeps only that many of the newest versions of each
    auction, the stored ones of ``base`` included, and changes in single steps
    (see :class:`gavel.streaming.retention.RetainedVersions`).  With ``notices``
    each batch also writes whom its versions took the lead from;
    :func:`read_notices` gives them.
    With ``outcomes`` each batch also writes what became of every record it settled;
    :func:`read_outcomes` gives them.  Records are then taken once each, by a ledger of deliveries
    (:mod:`gavel.streaming.ledger`) in the folder ``ledger``, by default beside the table.
    ``preview`` prints a sample of each batch's bids, prior prices and
    accepted versions on the driver, for watching a job by hand.
    """
    if batching not in ("arrival", "trigger"):
        raise ValueError("batching must be 'arrival' or 'trigger'")
    if retain and (notices or leaders or batching == "trigger"):
        raise ValueError("a table that retains versions has no notices, leader table or trigger batches")
    if outcomes and (retain or auctions or batching == "trigger"):
        raise ValueError("outcomes need arrival batches of all bids and a table that keeps all versions")
    table_root = table.rstrip("/")
    checkpoint = checkpoint or epochs.checkpoint_of(table)
    if outcomes and dedup_delay is None and fmt != "kafka":
        ledger = ledger or f"{table_root}_ledger"
    retained = RetainedVersions(spark, table, retain) if retain else None
    epochs.ensure_table(spark, table, schemas.ACCEPTED)
    epochs.guard_checkpoint(spark, table, checkpoint)
    if retained:
        retained.start(scan_accepted_bids(spark, base) if base else None)
    base_leaders = reduce_base(spark, base, f"{table_root}_base_newest") if base and not retain else None
    if leaders:
        # Rebuilt from the versions on every start, which also repairs a
        # bucket replacement a crash left half done.
        versions = epochs.read_epochs(spark, table, schemas.ACCEPTED, keep_epoch=True)
        if base:
            stored = scan_accepted_bids(spark, base).withColumn(epochs.EPOCH, F.lit(-1).cast("bigint"))
            versions = versions.unionByName(stored)
        build_leaders(versions, leaders, leader_buckets)
    first_trigger_batch = None
    if batching == "trigger":
        seeded = epochs.read_epochs(spark, table, schemas.ACCEPTED, before=0)
        if base_leaders:
            seeded = seeded.select(*BASE_LEADER_COLUMNS).unionByName(
                spark.read.schema(BASE_LEADERS).parquet(base_leaders)
            )
        last = seeded.agg(F.max("batch_id")).head()[0]
        first_trigger_batch = 0 if last is None else last + 1
    finite = batching == "arrival" and "processingTime" not in trigger
    body = BidSettlement(
        spark=spark,
        table=table,
        quarantine=quarantine or f"{table_root}_quarantine",
        pending=pending or f"{table_root}_pending",
        seconds=seconds,
        batching=batching,
        finite=finite,
        grace_seconds=grace_seconds,
        auctions=auctions,
        rejected=(rejected or f"{table_root}_rejected") if auctions else None,
        base=base_leaders,
        auctions_base=auctions_base,
        leaders=leaders,
        leader_buckets=leader_buckets,
        first_trigger_batch=first_trigger_batch,
        on_batch_written=on_batch_written,
        on_settled=on_settled,
        preview=preview,
        retained=retained,
        notices=notices,
        outcomes=outcomes,
        pending_bids=f"{table_root}_pending_bids",
    )
    stream = _records(spark, source, fmt, source_options, max_files_per_trigger, dedup_delay)
    # In a stream, current_timestamp() is the micro-batch's logged timestamp.
    stream = stream.withColumn(BATCH_TIME, F.current_timestamp())
    query = _start(stream, _once(spark, ledger, checkpoint, body), checkpoint, trigger, name)
    return SettlementReplay(query, body) if finite else query


NOTICES = "bid_item bigint, batch_id bigint, outbid_bidder int, lost_price double, new_price double"


def _sent(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """What was sent with the batches whose versions are in the settlement ``table``, each row once."""
    settled = epochs.complete_epochs(spark, table)
    sent = [epochs.epoch_path(folder, epoch) for epoch in epochs.complete_epochs(spark, folder) if epoch in settled]
    return spark.read.schema(schema).parquet(*sent) if sent else spark.createDataFrame([], schema)


def read_notices(spark: SparkSession, notices: str, table: str) -> DataFrame:
    """Notices of the batches whose versions are in the settlement ``table``, each once."""
    return _sent(spark, notices, table, NOTICES)


OUTCOMES = (
    "msg_partition int, msg_offset bigint, bid_item int, bider_id int, bid_price double, batch_id bigint, "
    "price_to_beat double, outcome string"
)


def read_outcomes(spark: SparkSession, outcomes: str, table: str) -> DataFrame:
    """Outcomes of the records whose batches are settled in ``table``, one row a record."""
    return _sent(spark, outcomes, table, OUTCOMES)


def start_bid_ticker(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    source_options: dict | None = None,
    trigger: dict = REPLAY,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = AUTO,
    name: str | None = None,
) -> StreamingQuery:
    """Running per-auction bid statistics over the bid topic.

    A streaming aggregation in update mode: state holds one row per auction
    in the checkpoint, and each micro-batch writes only the auctions whose
    statistics changed.  :func:`read_ticker` gives the current values.
    """
    checkpoint = checkpoint or epochs.checkpoint_of(table)
    epochs.guard_checkpoint(spark, table, checkpoint)
    records = _records(spark, source, fmt, source_options, max_files_per_trigger, dedup_delay)
    stats = activity.bid_stats(messages.parse_bid_messages(records))

    def publish(changed: DataFrame, epoch: int) -> None:
        epochs.write_epoch(changed, table, epoch)

    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


TICKER_SCHEMA = (
    "bid_item int, bids bigint, max_price double, first_arrival timestamp, last_arrival timestamp"
)


def read_ticker(spark: SparkSession, table: str) -> DataFrame:
    """Current per-auction statistics: each auction's row from its latest epoch."""
    from pyspark.sql.types import StructType

    rows = epochs.read_epochs(spark, table, StructType.fromDDL(TICKER_SCHEMA), keep_epoch=True)
    latest = rows.groupBy("bid_item").agg(
        F.max_by(F.struct("bids", "max_price", "first_arrival", "last_arrival"), epochs.EPOCH).alias("s")
    )
    return latest.select("bid_item", "s.bids", "s.max_price", "s.first_arrival", "s.last_arrival")


def start_record_copy(
    spark: SparkSession,
    source: str,
    sink: str,
    *,
    fmt: str = "parquet",
    source_options: dict | None = None,
    trigger: dict = REPLAY,
    dedup_delay: str | None = AUTO,
    name: str | None = None,
) -> StreamingQuery:
    """Copy each delivered record once (key dropped) to a Parquet folder."""
    records = _records(spark, source, fmt, source_options, None, dedup_delay)
    writer = (
        records.select(*schemas.RECORD_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", epochs.checkpoint_of(sink))
    )
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


def run_to_end(query: StreamingQuery | SettlementReplay, *, live: bool = False) -> None:
    """Wait for a finite ``availableNow`` run; a live run is drained, then stopped."""
    if live:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
