"""Command line: run gavel's jobs standalone.

    python -m gavel ingest-auctions --source DIR --table DIR [--checkpoint DIR]
    python -m gavel settle-bids --source DIR --table DIR [--base DIR] [--auctions DIR] [--leaders DIR]
    python -m gavel bid-ticker --source DIR --table DIR
    python -m gavel compact --versions DIR --target DIR [--keep 5]
    python -m gavel close --auctions DIR --versions DIR --book DIR --awards DIR --as-of "2024-03-17 19:00:00"
    python -m gavel board --auctions DIR --versions DIR [--auction-id N] --out DIR
    python -m gavel pages --auctions DIR --versions DIR [--auction-id N] --out DIR
    python -m gavel history --versions DIR [--auction-id N] --out DIR
    python -m gavel query board.auction_board --tables DIR --out DIR

Streaming jobs replay what the source holds and stop (``availableNow``)
unless ``--live`` is given, which runs micro-batches every 10 seconds until
interrupted.  ``--format kafka`` with ``--option kafka.bootstrap.servers=...``
reads a Kafka topic instead of a folder.
"""

from __future__ import annotations

import argparse
import importlib

from gavel.session import build_session


def _options(pairs: list[str]) -> dict:
    return dict(pair.split("=", 1) for pair in pairs or [])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gavel")
    jobs = parser.add_subparsers(dest="job", required=True)

    def stream_job(name: str, help_text: str):
        cmd = jobs.add_parser(name, help=help_text)
        cmd.add_argument("--source", required=True, help="topic folder, or topics for kafka")
        cmd.add_argument("--table", required=True)
        cmd.add_argument("--checkpoint", help="defaults to the table's own _checkpoint")
        cmd.add_argument("--format", default="parquet")
        cmd.add_argument("--option", action="append", help="source option key=value")
        cmd.add_argument("--max-files", type=int, help="most files of a topic folder in one micro-batch")
        cmd.add_argument("--live", action="store_true", help="run every 10 seconds until stopped")
        cmd.add_argument("--preview", action="store_true", help="print a sample of each batch")
        return cmd

    stream_job("ingest-auctions", "append parsed auction messages to the auction table")
    settle = stream_job("settle-bids", "settle bid messages into the accepted-bid table")
    settle.add_argument("--base", help="stored versioned table read in place as older versions")
    settle.add_argument("--auctions", help="auction job table; enables the eligibility rule")
    settle.add_argument("--auctions-base", help="stored auction table read with --auctions")
    settle.add_argument("--leaders", help="leader table to upsert after each batch")
    settle.add_argument("--retain", type=int, help="keep only this many of each auction's newest versions")
    settle.add_argument("--notices", help="folder for notices to bidders who lost a lead")
    settle.add_argument("--outcomes", help="folder for what became of each bid")
    settle.add_argument("--batching", default="arrival", choices=["arrival", "trigger"])
    stream_job("bid-ticker", "running per-auction bid statistics")

    compact = jobs.add_parser("compact", help="keep the newest versions per auction")
    compact.add_argument("--versions", required=True, help="versioned table (Parquet)")
    compact.add_argument("--target", required=True, help="new location")
    compact.add_argument("--keep", type=int, default=5)

    board = jobs.add_parser("board", help="report the auctions of running jobs with their leaders")
    pages = jobs.add_parser("pages", help="report the auctions of running jobs with their leaders and newest prices")
    close = jobs.add_parser("close", help="award auctions past their deadline and mark them closed")
    close.add_argument("--book", required=True, help="auction table with closed flags that the job keeps")
    close.add_argument("--awards", required=True)
    close.add_argument("--as-of", required=True, help="UTC-5 wall clock, yyyy-MM-dd HH:mm:ss")
    for cmd in (board, pages, close):
        cmd.add_argument("--auctions", required=True, help="table of ingest-auctions")
        cmd.add_argument("--auctions-base", help="stored auctions from before the job")
    history = jobs.add_parser("history", help="report the newest prices of each auction of a running job")
    for cmd in (board, pages, close, history):
        cmd.add_argument("--versions", required=True, help="table of settle-bids")
        cmd.add_argument("--base", help="stored versions from before the job")
    for cmd in (board, pages, history):
        cmd.add_argument("--auction-id", type=int, help="report this auction only")
        cmd.add_argument("--out", required=True)

    query = jobs.add_parser("query", help="run a named query over a tables folder")
    query.add_argument("name", help="module.function inside gavel.plans, e.g. board.auction_board")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"gavel-{args.job}")

    if args.job in ("ingest-auctions", "settle-bids", "bid-ticker"):
        from gavel.streaming import jobs as streaming

        common = dict(
            checkpoint=args.checkpoint,
            fmt=args.format,
            source_options=_options(args.option),
            max_files_per_trigger=args.max_files,
            trigger=streaming.LIVE if args.live else streaming.REPLAY,
        )
        if args.job == "ingest-auctions":
            run = streaming.start_auction_ingest(
                spark, args.source, args.table, preview=args.preview, **common
            )
        elif args.job == "settle-bids":
            run = streaming.start_bid_settlement(
                spark,
                args.source,
                args.table,
                base=args.base,
                auctions=args.auctions,
                auctions_base=args.auctions_base,
                leaders=args.leaders,
                batching=args.batching,
                retain=args.retain,
                notices=args.notices,
                outcomes=args.outcomes,
                preview=args.preview,
                **common,
            )
        else:
            run = streaming.start_bid_ticker(spark, args.source, args.table, **common)
        run.awaitTermination()
    elif args.job == "compact":
        from gavel.operators.versions import retain_versions
        from gavel.sources.tables import scan_accepted_bids

        kept = retain_versions(scan_accepted_bids(spark, args.versions), args.keep)
        kept.sortWithinPartitions("bid_item", "batch_id").write.mode("errorifexists").parquet(args.target)
    elif args.job == "close":
        from gavel.plans.live_tables import job_versions
        from gavel.streaming.closing import close_auctions

        versions = job_versions(spark, args.versions, args.base)
        close_auctions(
            spark, args.auctions, versions, args.book, args.awards, args.as_of, auctions_base=args.auctions_base
        )
    elif args.job in ("board", "pages", "history"):
        from gavel.plans import live_tables

        versions = live_tables.job_versions(spark, args.versions, args.base)
        if args.job != "history":
            auctions = live_tables.job_auctions(spark, args.auctions, args.auctions_base)
            report = live_tables.pages if args.job == "pages" else live_tables.report
            rows = report(auctions, versions, args.auction_id)
        else:
            rows = live_tables.history(versions, args.auction_id)
        rows.write.mode("errorifexists").parquet(args.out)
    else:
        module_name, function_name = args.name.rsplit(".", 1)
        module = importlib.import_module(f"gavel.plans.{module_name}")
        getattr(module, function_name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
