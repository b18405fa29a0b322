"""Forecasts of final prices: their error on auctions that ended later, and what they may know."""

import helpers
import oracle
import pytest

from gavel.operators import forecast
from gavel.plans import relisting, streams
from gavel.plans.inputs import LISTED_AUCTION_ROWS_SQL
from gavel.schemas import ACCEPTED, AUCTIONS

# Every listing open at 2024-03-15 00:00 UTC with its price at that time.
OPEN_SQL = f"""
WITH known AS (
  SELECT auction_id, create_time, max(auction_type) AS hours, min(starting_price) AS start_price
  FROM ({LISTED_AUCTION_ROWS_SQL}) WHERE listed_at IS NULL OR listed_at < '2024-03-15 00:00:00+00'
  GROUP BY ALL
)
SELECT auction_id, create_time, coalesce(arg_max(v.bid_price, v.batch_id), any_value(start_price)) AS current_price
FROM known k LEFT JOIN ({streams.ALL_VERSIONS_SQL}) v
  ON v.bid_item = k.auction_id AND 10 * v.batch_id + 10 > epoch(k.create_time + INTERVAL 5 HOUR)
 AND 10 * v.batch_id + 10 <= epoch(TIMESTAMP '2024-03-15 00:00:00')
WHERE create_time < TIMESTAMP '2024-03-14 19:00:00'
  AND create_time + hours * INTERVAL 1 HOUR >= TIMESTAMP '2024-03-14 19:00:00'
GROUP BY auction_id, create_time
"""


def test_forecasts_beat_the_current_price(spark):
    folder = oracle.data_dir("sf0.01")
    con = oracle.duck(folder)
    rows = relisting.forecast_final_prices(spark, folder).toPandas()
    con.register("forecasts", rows)
    wrong = con.execute(f"(SELECT auction_id, create_time, current_price FROM forecasts) EXCEPT ALL ({OPEN_SQL})").fetchall()
    assert not wrong and len(rows) == con.execute(f"SELECT count(*) FROM ({OPEN_SQL})").fetchone()[0]
    assert (rows.predicted_price >= rows.current_price).all()
    n, error, plain = con.execute(f"""
        SELECT count(*), avg(abs(predicted_price - truth)), avg(abs(current_price - truth))
        FROM (SELECT f.*, coalesce(c.final_price, f.current_price) AS truth
              FROM forecasts f JOIN ({streams.CLOSE_AUCTIONS_SQL}) c USING (auction_id, create_time))""").fetchone()
    assert n >= 200 and error <= 0.8 * plain


def test_prices_that_doubled_in_the_second_half_are_expected_to_double_again(spark):
    day = "2024-01-0{} 00:00:00"
    auctions = helpers.auctions(spark, [(i, helpers.wall(day.format(d)), 1, 24, 10.0, "S", "x", False) for i, d in ((1, 1), (2, 1), (3, 3), (4, 3))])
    begin = {d: (int(helpers.at(0).timestamp()) - 10 * 3600) // 10 + (d - 1) * 8640 for d in (1, 3)}
    # One bid of 20 early in the first half; ended auctions got one of 40 shortly before their end.
    bids = [(i, "t", 5, 20.0, begin[1] + 60) for i in (1, 2)] + [(i, "t", 6, 40.0, begin[1] + 8600) for i in (1, 2)]
    versions = helpers.accepted(spark, bids + [(3, "t", 5, 20.0, begin[3] + 60)])
    noon = (begin[3] + 4320 + 720) * 10
    got = {r.auction_id: (r.current_price, r.predicted_price) for r in forecast.forecast_final_prices(auctions, versions, noon).collect()}
    assert got[4] == (10.0, 10.0)
    assert got[3][0] == 20.0 and got[3][1] == pytest.approx(40.0, rel=0.1)


def test_empty_tables_give_no_forecast(spark):
    assert forecast.forecast_final_prices(spark.createDataFrame([], AUCTIONS), spark.createDataFrame([], ACCEPTED), 0).count() == 0
