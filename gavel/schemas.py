"""Declared schemas.  Every read names its schema; nothing is inferred."""

from pyspark.sql import types as T

# Stored auction table: one row per listing.  ``auction_id`` repeats when a
# producer restarts its counter, so it is not a key.
AUCTIONS = T.StructType(
    [
        T.StructField("auction_id", T.LongType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("auctioner_id", T.IntegerType()),
        T.StructField("auction_type", T.IntegerType()),
        T.StructField("starting_price", T.DoubleType()),
        T.StructField("auctioner_name", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("expired", T.BooleanType()),
    ]
)
AUCTION_COLUMNS = [f.name for f in AUCTIONS.fields]

# An auction in a job's own table, with the instant its listing arrived (NULL: before the job).
LISTED_AUCTIONS = T.StructType(AUCTIONS.fields + [T.StructField("listed_at", T.TimestampType())])

# Versioned table of accepted bids: one row is the bid that became an
# auction's leader in one settlement batch.
ACCEPTED = T.StructType(
    [
        T.StructField("bid_item", T.LongType()),
        T.StructField("bid_time", T.StringType()),
        T.StructField("bider_id", T.IntegerType()),
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ACCEPTED_COLUMNS = [f.name for f in ACCEPTED.fields]
BID_COLUMNS = ["bid_item", "bid_time", "bider_id", "bid_price"]

# A record delivered by a topic (or an archive of one).
FEED = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
RECORD_COLUMNS = ["msg_partition", "msg_offset", "arrival_time", "value"]

# Keyed message written to a topic or a folder.
MESSAGE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

# Board row: an auction with its current leader, as the listing page shows it.
BOARD_COLUMNS = [
    "auction_id",
    "auctioner_id",
    "item",
    "create_time",
    "starting_price",
    "auctioner_name",
    "winning_price",
    "winner",
    "latest_bid_time",
    "expired",
]

# Fields of an auction message, in message order.
AUCTION_MESSAGE_FIELDS = AUCTION_COLUMNS[:7]
# Fields of a bid message, in message order.
BID_MESSAGE_FIELDS = BID_COLUMNS
