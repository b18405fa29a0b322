"""Bid settlement.

The settlement rule: bids are cut into batches; in each batch an auction's
top bid (highest price, then earliest ``bid_time`` text, then lowest
``bider_id``) is accepted when it is strictly above 0, above the stored
price, and above every top of the same auction's earlier batches.  Only the
batch top can be accepted, and a rejected top never raises the price, so
the stored price after any batch is the maximum of the starting state and
all earlier tops.  That makes settlement a per-auction running maximum over
batch tops: no loop over batches, one window over the tops.

Cost: tops come from an aggregate by auction and batch, so the bids of a hot
auction spread over its batches; the window then sees one row per auction and
batch, bounded by the number of batches rather than by bids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.time import bucket_of
from gavel.operators.skew import join_spread
from gavel.operators.versions import leader_prices
from gavel.schemas import ACCEPTED_COLUMNS

DEFAULT_BATCH_SECONDS = 10
# Batch tops that a task settles at a time: it sorts them several times, which takes about 700 bytes for each.
TOPS_PER_TASK = 500_000
# Bids that a task reduces to tops at a time: it sorts them, which takes about 240 bytes for each.
BIDS_PER_TASK = 250_000


def assign_batches(bids: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Add ``batch_id``: the fixed-width arrival bucket, floor(epoch seconds / width)."""
    return bids.withColumn("batch_id", bucket_of(F.col("arrival_time"), seconds))


def batch_top_bids(batched: DataFrame, tasks: int | None = None) -> DataFrame:
    """The top bid of each (bid_item, batch_id).

    With ``tasks`` the bids are first dealt over that many tasks by auction and batch.
    Spark otherwise sorts all bids of an input split at once, however many it holds.

    ``min`` over (-price, bid_time, bider_id) orders by price descending, then
    time text and bidder ascending; equal keys mean equal output rows.
    """
    if tasks:
        batched = batched.repartition(tasks, "bid_item", "batch_id")
    tops = batched.groupBy("bid_item", "batch_id").agg(
        F.min(
            F.struct(
                (-F.col("bid_price")).alias("neg_price"),
                F.col("bid_time"),
                F.col("bider_id"),
                F.col("bid_price"),
            )
        ).alias("top")
    )
    return tops.select(
        F.col("bid_item").cast("bigint").alias("bid_item"),
        F.col("top.bid_time").alias("bid_time"),
        F.col("top.bider_id").alias("bider_id"),
        F.col("top.bid_price").alias("bid_price"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def with_price_to_beat(tops: DataFrame, stored_prices: DataFrame | None = None) -> DataFrame:
    """Batch tops with ``price_to_beat``: what their auction's newest version costs before the batch, at least 0.

    ``stored_prices`` (bid_item, latest_price) holds the price each auction
    must beat before the first of these batches; auctions without one start
    at 0.
    """
    earlier = (
        Window.partitionBy("bid_item")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # greatest() skips NULLs.
    floor = F.greatest(F.lit(0.0), F.max("bid_price").over(earlier))
    priced = tops.withColumn("price_to_beat", floor)
    if stored_prices is not None:
        priced = priced.join(stored_prices, "bid_item", "left").withColumn(
            "price_to_beat", F.greatest("price_to_beat", "latest_price")
        )
    return priced.select(*tops.columns, "price_to_beat")


def accept_rising_tops(tops: DataFrame, stored_prices: DataFrame | None = None) -> DataFrame:
    """Accepted versions among batch tops: those above their :func:`with_price_to_beat`."""
    priced = with_price_to_beat(tops, stored_prices)
    return priced.where(F.col("bid_price") > F.col("price_to_beat")).select(*ACCEPTED_COLUMNS)


def replay_bids(valid: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Every bid that batch settlement accepts, starting from empty state."""
    return replay_bids_batched(assign_batches(valid, seconds))


def replay_bids_batched(batched: DataFrame) -> DataFrame:
    """Every bid that settlement accepts from empty state, for bids with a ``batch_id``."""
    return accept_rising_tops(batch_top_bids(batched))


def settle(batched: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Versions that settling ``batched`` bids (with ``batch_id``) appends to a table."""
    return accept_rising_tops(batch_top_bids(batched), leader_prices(stored_versions))


def settling_tasks(tops: DataFrame) -> int:
    """Into how many tasks to deal stored batch tops, so that each holds about :data:`TOPS_PER_TASK`."""
    return tops.count() // TOPS_PER_TASK + 1


def dealt(rows: DataFrame, tasks: int | None, key: str = "bid_item") -> DataFrame:
    """``rows`` dealt by auction (``key``) over ``tasks`` tasks, as they are without a number.

    Spark otherwise packs auctions by their compressed size, and what
    settling them takes in memory is many times that.
    """
    return rows.repartition(tasks, key) if tasks else rows


def dealt_together(auctions: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored auction rows and versions, dealt alike so that a task joins about :data:`TOPS_PER_TASK` rows of both."""
    tasks = (auctions.count() + versions.count()) // TOPS_PER_TASK + 1
    return dealt(auctions, tasks, "auction_id"), dealt(versions, tasks)


def newest_versions(stored_versions: DataFrame, bids: DataFrame, tasks: int | None = None) -> DataFrame:
    """(bid_item, latest_price, latest_batch) of the auctions in ``bids``; other versions are left out before they are aggregated."""
    touched = dealt(bids.select(F.col("bid_item").cast("bigint").alias("bid_item")).distinct(), tasks)
    stored_versions = dealt(stored_versions, tasks)
    return stored_versions.join(touched, "bid_item", "left_semi").groupBy("bid_item").agg(
        F.max_by("bid_price", "batch_id").alias("latest_price"), F.max("batch_id").alias("latest_batch")
    )


def competing_batch() -> Column:
    """The batch a bid competes in: its own, or when late, the one after its auction's newest version."""
    late = F.col("batch_id") <= F.col("latest_batch")
    return F.when(late, F.col("latest_batch") + 1).otherwise(F.col("batch_id"))


def settle_tops(tops: DataFrame, stored_versions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Versions that batch tops append to a table which may already have settled their batches.

    A top that comes after its auction got a version for the same or a later
    batch is late.  It competes in the batch after that version, so a batch
    never gets a second version, prices still rise, and no bid is lost.
    Settling the same tops again accepts none of them.
    ``tasks`` sets how many tasks share the work (:func:`settling_tasks`).
    """
    newest = newest_versions(stored_versions, tops, tasks)
    moved = dealt(tops, tasks).join(newest, "bid_item", "left").withColumn("batch_id", competing_batch())
    return accept_rising_tops(batch_top_bids(moved), newest.select("bid_item", "latest_price"))


OUTCOME_COLUMNS = ["msg_partition", "msg_offset", "bid_item", "bider_id", "bid_price", "batch_id", "price_to_beat", "outcome"]


def bid_outcomes(batched: DataFrame, stored_versions: DataFrame, tasks: int | None = None) -> DataFrame:
    """What becomes of each bid when ``batched`` is settled on top of ``stored_versions``.

    ``price_to_beat`` is the price of the auction's newest version before the bid's
    batch, 0 without one.  ``outcome`` is 'too_low' for a bid not above it, 'accepted' for
    the version of the batch and its equal copies, else 'outbid'.  Late bids are
    judged in the batch they compete in (:func:`settle_tops`).  Rows without a ``batch_id`` are
    messages that did not parse: 'malformed'.

    Prices are found on batch tops, one row an auction and batch; the bids
    then meet them by auction and batch, so those of a hot auction spread over its batches.
    ``tasks`` is as in :func:`settle_tops`.
    """
    unread = batched.where(F.col("batch_id").isNull()).select("msg_partition", "msg_offset", F.lit("malformed").alias("outcome"))
    batched = batched.where(F.col("batch_id").isNotNull())
    newest = newest_versions(stored_versions, batched, tasks)
    tops = dealt(batch_top_bids(batched, tasks), tasks).join(newest, "bid_item", "left").withColumn("batch_id", competing_batch())
    priced = with_price_to_beat(batch_top_bids(tops), newest.select("bid_item", "latest_price"))
    best = F.struct("bid_time", "bider_id", "bid_price")
    judged = priced.select("bid_item", F.col("batch_id").alias("_batch"), "price_to_beat", best.alias("_top"))
    bids = batched.withColumn("bid_item", F.col("bid_item").cast("bigint"))
    bids = join_spread(bids, newest.select(F.col("bid_item").alias("_item"), "latest_batch"), "bid_item", "_item", "left")
    met = bids.withColumn("_batch", competing_batch()).join(judged, ["bid_item", "_batch"])
    outcome = (
        F.when(F.col("bid_price") <= F.col("price_to_beat"), "too_low")
        .when(best.eqNullSafe(F.col("_top")), "accepted")
        .otherwise("outbid")
    )
    judged = met.withColumns({"outcome": outcome, "bid_item": F.col("bid_item").cast("int")}).select(*OUTCOME_COLUMNS)
    return judged.unionByName(unread, allowMissingColumns=True)


def outbid_notices(appended: DataFrame, stored_versions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Whom each appended version took the lead from: bid_item, batch_id, outbid_bidder, lost_price, new_price.

    ``stored_versions`` are older than the appended ones; only the newest
    of each auction counts.  First versions and leaders who raise their own bid give no notice.
    ``tasks`` is as in :func:`settle_tops`.
    """
    touched = dealt(appended.select("bid_item").distinct(), tasks)
    version = ["bid_item", "bider_id", "bid_price", "batch_id"]
    newest = dealt(stored_versions, tasks).join(touched, "bid_item", "left_semi").groupBy("bid_item").agg(
        F.max_by(F.struct(*version[1:]), "batch_id").alias("v")
    )
    both = appended.select(*version, F.lit(True).alias("_new")).unionByName(
        newest.select("bid_item", "v.*", F.lit(False).alias("_new"))
    )
    before = Window.partitionBy("bid_item").orderBy("batch_id")
    both = dealt(both, tasks).withColumns(
        {"outbid_bidder": F.lag("bider_id").over(before), "lost_price": F.lag("bid_price").over(before)}
    )
    lost = both.where(F.col("_new") & (F.col("outbid_bidder") != F.col("bider_id")))
    return lost.select("bid_item", "batch_id", "outbid_bidder", "lost_price", F.col("bid_price").alias("new_price"))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns one set of versions into another: ``change`` ('removed' or 'added') and the version.

    Versions are compared on all columns; copies count once, and a hash aggregate
    finds both kinds without joining the two sets.
    """
    sides = before.select(*ACCEPTED_COLUMNS, F.lit("removed").alias("change")).unionByName(
        after.select(*ACCEPTED_COLUMNS, F.lit("added").alias("change"))
    )
    found = sides.groupBy(*ACCEPTED_COLUMNS).agg(F.min("change").alias("change"), F.max("change").alias("_other"))
    return found.where(F.col("change") == F.col("_other")).select("change", *ACCEPTED_COLUMNS)


def prior_prices(valid: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each auction bid on, the stored price a new bid must beat (0.0 if none)."""
    items = valid.select(F.col("bid_item").cast("bigint").alias("bid_item")).distinct()
    prices = items.join(leader_prices(accepted), "bid_item", "left")
    return prices.select("bid_item", F.coalesce("latest_price", F.lit(0.0)).alias("latest_price"))


def validate_bids(valid: DataFrame, accepted: DataFrame) -> DataFrame:
    """Bids strictly above their auction's stored price (0 when none is stored).

    Every such bid is kept, not only the highest.  The leader side has one
    row per auction, so the join never multiplies bids, and those of
    a heavily bid auction are spread over several tasks.
    """
    prices = leader_prices(accepted)
    joined = join_spread(valid, prices, "bid_item", "bid_item", "left")
    return joined.where(
        valid["bid_price"] > F.coalesce(prices["latest_price"], F.lit(0.0))
    ).select(*[valid[c] for c in valid.columns])
