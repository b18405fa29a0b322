"""The command line runs queries and jobs in the current session."""

from gavel.__main__ import main
from gavel.session import new_work_dir
from gavel.sources import tables


def test_query_command_writes_the_result(spark, tables_dirs):
    out = new_work_dir(spark, "test-cli-board")
    main(["query", "board.auction_board", "--tables", tables_dirs["sf0.001"], "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == tables.auctions(spark, tables_dirs["sf0.001"]).count()


def test_compact_command_keeps_five_versions(spark, tables_dirs):
    from pyspark.sql import functions as F

    out = new_work_dir(spark, "test-cli-compact")
    source = tables.table_path(tables_dirs["odd"], tables.ACCEPTED_BIDS)
    main(["compact", "--versions", source, "--target", out])
    kept = spark.read.parquet(out)
    assert kept.groupBy("bid_item").count().agg(F.max("count")).first()[0] <= 5
    assert kept.count() == kept.dropDuplicates(["bid_item", "batch_id"]).count()


def test_settle_command_replays_a_topic(spark, tables_dirs):
    from gavel import schemas
    from gavel.streaming import epochs

    table = new_work_dir(spark, "test-cli-accepted")
    feed = tables.table_path(tables_dirs["sf0.001"], tables.BID_FEED)
    main(["settle-bids", "--source", feed, "--table", table])
    assert epochs.read_epochs(spark, table, schemas.ACCEPTED, since=0).count() > 0


def test_ingest_and_ticker_commands(spark, tables_dirs):
    from gavel import schemas
    from gavel.operators import messages
    from gavel.streaming import epochs
    from gavel.streaming.jobs import read_ticker

    folder = tables_dirs["sf0.001"]
    auctions = new_work_dir(spark, "test-cli-auctions")
    main(["ingest-auctions", "--source", tables.table_path(folder, tables.AUCTION_FEED), "--table", auctions])
    parsed = messages.parse_auction_messages(messages.delivered_records(tables.auction_feed(spark, folder)))
    assert epochs.read_epochs(spark, auctions, schemas.AUCTIONS, since=0).count() == parsed.count()

    ticker = new_work_dir(spark, "test-cli-ticker")
    main(["bid-ticker", "--source", tables.table_path(folder, tables.BID_FEED), "--table", ticker])
    valid = messages.parse_bid_messages(messages.delivered_records(tables.bid_feed(spark, folder)))
    stats = read_ticker(spark, ticker)
    assert stats.count() == valid.select("bid_item").distinct().count()
    assert stats.agg({"bids": "sum"}).first()[0] == valid.count()


def test_reports_over_the_tables_of_running_jobs(spark):
    import helpers

    # Made-up messages, delivered as two small topics.
    topics = {
        "ingest-auctions": ["7;2024-01-01 10:00:00;3;48;2.0;Ann;lamp", "8;2024-01-01 10:00:00;3;48;4.0;Ann;desk"],
        "settle-bids": ["7;t0;1;3.0", "7;t1;2;5.0"],
    }
    made = {}
    for job, values in topics.items():
        source, made[job] = new_work_dir(spark, "test-cli-topic"), new_work_dir(spark, "test-cli-table")
        for i, value in enumerate(values):
            row = [(i, 0, helpers.at(20 * i), "0", value)]
            schema = "msg_offset long, msg_partition int, arrival_time timestamp, key string, value string"
            spark.createDataFrame(row, schema).write.mode("append").parquet(source)
        main([job, "--source", source, "--table", made[job], "--max-files", "1"])

    auctions, versions = ["--auctions", made["ingest-auctions"]], ["--versions", made["settle-bids"]]
    outs = [new_work_dir(spark, "test-cli-report") for _ in range(3)]
    main(["board", *auctions, *versions, "--out", outs[0]])
    main(["board", *auctions, *versions, "--auction-id", "8", "--out", outs[1]])
    main(["history", *versions, "--auction-id", "7", "--out", outs[2]])
    board, detail, history = (spark.read.parquet(out).collect() for out in outs)
    assert sorted((r.auction_id, r.winning_price, r.winner) for r in board) == [(7, 5.0, 2), (8, 4.0, -9999)]
    assert [(r.auction_id, r.latest_bid_time) for r in detail] == [(8, "N/A")]
    assert [(r.bid_item, r.bid_time, r.bid_prices) for r in history] == [(7, ["t1", "t0"], [5.0, 3.0])]
