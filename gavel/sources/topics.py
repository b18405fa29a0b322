"""Topics: read message records as a stream or a batch, publish keyed messages.

In production the source is Kafka (``format="kafka"``); offline it is a
folder of Parquet files with the archive layout of :data:`gavel.schemas.FEED`.
Both give the same record columns, so the operators do not care which one
they read.  The Kafka connector jar must be on the classpath for the Kafka
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any file system that Spark reads; patterns are not."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isFile()


def stream_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """(glob, base path) that makes a file stream source read ``path``.

    The file stream source watches a folder.  A single archive file is read
    through a glob that matches only that file, with its folder as base path.
    """
    if _is_file(spark, path):
        folder, _, name = (path if "/" in path else f"./{path}").rpartition("/")
        return f"{folder}/[{name[0]}]{name[1:]}", folder or "/"
    return path, path


def kafka_records(reader) -> DataFrame:
    """Kafka's record columns renamed to the archive layout."""
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a streaming DataFrame of records with the declared schema.

    For ``fmt="kafka"`` ``source`` is the comma-separated topic list and
    ``options`` carries ``kafka.bootstrap.servers`` and friends.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source)
        for key, value in options.items():
            reader = reader.option(key, value)
        return kafka_records(reader)
    glob, base = stream_path(spark, source)
    reader = spark.readStream.schema(schemas.FEED).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(glob)


def publish_messages(
    messages: DataFrame,
    sink: str,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Write keyed messages (``key``, ``value``) to a topic or a folder.

    With ``fmt="kafka"`` ``sink`` is the topic; Kafka's partitioner sends all
    messages of one key to one partition.  Otherwise the messages are
    appended to the folder ``sink``.
    """
    writer = messages.select("key", "value").write
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.format("kafka").option("topic", sink).save()
    else:
        writer.mode("append").format(fmt).save(sink)


def read_messages(spark: SparkSession, sink: str, *, fmt: str = "parquet", options=None) -> DataFrame:
    """Read keyed messages back from a folder (or, with ``fmt="kafka"``, a topic)."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", sink)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
        )
    return spark.read.schema(schemas.MESSAGE).format(fmt).load(sink)
