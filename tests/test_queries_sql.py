"""Every query stated in DuckDB SQL equals that SQL on the small and the odd tables."""

import pytest

import oracle
from gavel.plans import activity, board, corrections, lifecycle, messages, relisting, restarts, settlement, streams, versions

BATCH_MODULES = [messages, settlement, versions, board, lifecycle, activity, corrections, relisting]


def _pairs():
    for module in BATCH_MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if fn is not None and fn.__module__ == module.__name__:
                    yield pytest.param(fn, getattr(module, name), id=f"{module.__name__.split('.')[-1]}.{fn.__name__}")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_matches_sql(spark, tables_dirs, tables, query, sql):
    folder = tables_dirs[tables]
    problems = oracle.compare(query(spark, folder), oracle.duck(folder), sql)
    assert not problems, "\n".join(problems)


STREAM_QUERIES = [
    (streams.read_bid_messages, streams.READ_BID_MESSAGES_SQL),
    (streams.ingest_auction_feed, streams.INGEST_AUCTION_FEED_SQL),
    (streams.settle_bid_feed, settlement.SETTLED_VERSIONS_SQL),
    (restarts.restart_bid_settlement, settlement.SETTLED_VERSIONS_SQL),
    (streams.settle_eligible_bids, streams.SETTLE_ELIGIBLE_BIDS_SQL),
    (streams.upsert_current_leaders, settlement.UPSERTED_LEADERS_SQL),
    (streams.streaming_bid_stats, streams.STREAMING_BID_STATS_SQL),
    (streams.live_board, streams.LIVE_BOARD_SQL),
    (streams.settle_with_retention, streams.SETTLE_WITH_RETENTION_SQL),
    (streams.close_auctions, streams.CLOSE_AUCTIONS_SQL),
    (streams.backfill_outage, streams.BACKFILL_OUTAGE_SQL),
    (streams.outbid_notices, streams.OUTBID_NOTICES_SQL),
    (streams.bid_outcomes, streams.BID_OUTCOMES_SQL),
    (streams.live_auction_pages, streams.LIVE_AUCTION_PAGES_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_QUERIES, ids=[q.__name__ for q, _ in STREAM_QUERIES])
def test_stream_query_matches_sql(spark, tables_dirs, query, sql):
    folder = tables_dirs["odd"]
    problems = oracle.compare(query(spark, folder), oracle.duck(folder), sql)
    assert not problems, "\n".join(problems)
