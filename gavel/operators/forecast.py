"""Forecast at which price open auctions will end, learned from auctions that have ended.

Ended auctions are looked at as they stood at several moments of their time.
The *pace* of an auction is what its price would still gain if it rose on
average as it has so far.  Bids crowd near deadlines, and more so where there were many, so
what auctions really gained is learned as a multiple of the pace, for each phase of
their time and level of activity.  The multiple is a median weighted by pace, which
makes the mean absolute error smallest.

An auction is reduced to one row by a single aggregate over its versions, and
the medians come from histograms, so no step holds a group of unbounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_SECOND, wall_clock_as_utc, wall_clock_literal
from gavel.operators.bidding import DEFAULT_BATCH_SECONDS
from gavel.operators.lifecycle import listings

LISTING = ["auction_id", "create_time"]
# Parts an auction's time is divided into, and its highest level of activity.
PHASES = 6
TOP_LEVEL = 3
# Steps of the histogram of multiples, per unit of ln(1 + multiple).
STEPS = 50


def _instant(wall: str) -> Column:
    return F.timestamp_diff("MICROSECOND", wall_clock_literal("1970-01-01 00:00:00"), wall_clock_as_utc(F.col(wall)))


def timed_listings(auctions: DataFrame) -> DataFrame:
    """Each listing once with its lowest starting price, and its begin and end in seconds since 1970 (UTC)."""
    prices = auctions.groupBy(*LISTING).agg(F.min("starting_price").alias("start_price"))
    ends = listings(auctions).withColumns(
        {"opened": _instant("create_time") / MICROS_PER_SECOND, "closed": _instant("deadline") / MICROS_PER_SECOND}
    )
    return ends.join(prices, LISTING)


def states(timed: DataFrame, versions: DataFrame, moments: list[Column], seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """How each listing stood at each of ``moments`` (seconds since 1970, from the columns of ``timed``).

    Adds ``current_price`` (the starting price before the first version), ``final_price`` over all of
    ``versions``, ``pace``, ``phase`` and ``level``.  The versions that count are those whose batch touches the
    listing's time; at a moment, those whose batch has ended.
    """
    begins = F.col("batch_id") * seconds
    counts = (F.col("auction_id") == F.col("bid_item")) & (begins <= F.col("closed")) & (begins + seconds > F.col("opened"))
    keys = [*LISTING, "opened", "closed", "start_price"]
    seen = [F.when(begins + seconds <= moment, F.col("batch_id")) for moment in moments]
    at_moments = [
        F.struct(F.max_by("bid_price", batch).alias("price"), F.count(batch).alias("versions"), F.max(moment).alias("at"))
        for batch, moment in zip(seen, moments)
    ]
    reduced = timed.join(versions, counts, "left").groupBy(*keys).agg(
        F.array(*at_moments).alias("s"), F.min("bid_price").alias("first"), F.max_by("bid_price", "batch_id").alias("last")
    )
    current = F.coalesce("s.price", "start_price")
    gained = F.when(F.col("s.versions") > 0, current - F.least("first", "start_price")).otherwise(0.0)
    spent, left = F.col("s.at") - F.col("opened"), F.col("closed") - F.col("s.at")
    return reduced.withColumn("s", F.explode("s")).select(
        *LISTING,
        current.alias("current_price"),
        F.coalesce("last", "start_price").alias("final_price"),
        F.when(spent > 0, gained * left / spent).otherwise(0.0).alias("pace"),
        F.least(F.floor(PHASES * left / (spent + left)), F.lit(PHASES - 1)).alias("phase"),
        F.least(F.floor(F.log2(F.col("s.versions") + 1.0)), F.lit(TOP_LEVEL)).alias("level"),
    )


def learn_multiples(ended: DataFrame, versions: DataFrame) -> DataFrame:
    """(phase, level, multiple) from auctions that have ended, at the middle of each phase."""
    middles = [F.col("opened") + (F.col("closed") - F.col("opened")) * (i + 0.5) / PHASES for i in range(PHASES)]
    moving = states(ended, versions, middles).where("pace > 0")
    multiple = F.greatest((F.col("final_price") - F.col("current_price")) / F.col("pace"), F.lit(0.0))
    steps = moving.groupBy("phase", "level", F.round(F.log1p(multiple) * STEPS).alias("step")).agg(F.sum("pace").alias("weight"))
    cell = Window.partitionBy("phase", "level")
    below = F.sum("weight").over(cell.orderBy("step"))
    middle = steps.withColumn("_half", below * 2 >= F.sum("weight").over(cell)).where("_half")
    return middle.groupBy("phase", "level").agg(F.expm1(F.min("step") / STEPS).alias("multiple"))


def forecast_final_prices(auctions: DataFrame, versions: DataFrame, as_of: int) -> DataFrame:
    """The current and the predicted final price of every listing open at ``as_of`` (seconds since 1970).

    ``auctions`` and ``versions`` hold what is known at that time.  A listing without a
    version, or like none that has ended, is predicted to stay at its price.
    """
    timed = timed_listings(auctions)
    multiples = learn_multiples(timed.where(F.col("closed") < as_of), versions)
    is_open = (F.col("opened") < as_of) & (F.col("closed") >= as_of)
    now = states(timed.where(is_open), versions, [F.lit(float(as_of))]).join(multiples, ["phase", "level"], "left")
    gain = F.coalesce(F.col("multiple") * F.col("pace"), F.lit(0.0))
    return now.select(*LISTING, "current_price", (F.col("current_price") + F.greatest(gain, F.lit(0.0))).alias("predicted_price"))
