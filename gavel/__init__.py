"""gavel: a PySpark engine for online auctions.

Sellers list auctions and bidders send bids as ``;``-delimited messages on two
topics.  gavel ingests both streams, settles bids in 10-second batches against
a versioned table of accepted bids, and reports which auctions are open, who
is winning and how prices moved.  The same DataFrame operators serve the live
Structured Streaming jobs and replays of stored logs.

Layout:

* ``gavel.schemas``    declared schemas of every table and message record
* ``gavel.functions``  column expressions: strict parsing, formatting, time
* ``gavel.sources``    table and topic readers, sinks
* ``gavel.operators``  DataFrame -> DataFrame operators (parse, settle, report)
* ``gavel.plans``      named queries over a folder of tables, ``(spark, tables_dir)``
* ``gavel.streaming``  the ingest, settlement and ticker streaming jobs
"""

__version__ = "0.1.0"
