"""Tables written one micro-batch at a time.

A job table is a Parquet folder partitioned by ``write_epoch``: micro-batch N
of the job writes exactly the folder ``write_epoch=N`` (overwriting it when
the batch is retried), so a rerun replaces that batch's rows and nothing
else.  Rows present before the job started (a snapshot of an existing table)
sit in ``write_epoch=-1``.  The stream's checkpoint lives inside the table
folder as ``_checkpoint`` (Spark ignores ``_``-prefixed folders when
reading), so offsets and data move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "write_epoch"
SEED_EPOCH = -1
CHECKPOINT = "_checkpoint"


def epoch_path(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/{EPOCH}={epoch}"


def checkpoint_of(table: str) -> str:
    """Where a job keeps its checkpoint: inside its table."""
    return f"{table.rstrip('/')}/{CHECKPOINT}"


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])


def write_epoch(rows: DataFrame, table: str, epoch: int) -> None:
    """Write (or rewrite, on retry) the rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(epoch_path(table, epoch))


def seed_table(rows: DataFrame, table: str) -> None:
    """Start a job table from a snapshot of existing rows (an error if it exists)."""
    rows.write.mode("errorifexists").parquet(epoch_path(table, SEED_EPOCH))


def read_epochs(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    *,
    before: int | None = None,
    since: int | None = None,
    keep_epoch: bool = False,
) -> DataFrame:
    """Rows of a job table; ``before``/``since`` prune by epoch partition."""
    rows = spark.read.schema(with_epoch(schema)).parquet(table)
    if before is not None:
        rows = rows.where(F.col(EPOCH) < F.lit(before))
    if since is not None:
        rows = rows.where(F.col(EPOCH) >= F.lit(since))
    return rows if keep_epoch else rows.drop(EPOCH)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(jpath))


def written_epochs(spark: SparkSession, table: str) -> list[int]:
    """Micro-batch epochs that have a folder in the table (the seed excluded)."""
    epochs = []
    for name in _children(spark, table):
        if name.startswith(f"{EPOCH}="):
            value = int(name.split("=", 1)[1])
            if value != SEED_EPOCH:
                epochs.append(value)
    return sorted(epochs)


def complete_epochs(spark: SparkSession, table: str) -> list[int]:
    """Micro-batch epochs whose write has committed."""
    return [epoch for epoch in written_epochs(spark, table) if is_complete(spark, epoch_path(table, epoch))]


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty seed partition when the table folder does not exist yet."""
    fs, jpath = _fs(spark, table)
    if not fs.exists(jpath):
        seed_table(spark.createDataFrame([], schema), table)


def is_fresh(spark: SparkSession, checkpoint: str) -> bool:
    """Whether no micro-batch has begun under this checkpoint."""
    folder = checkpoint.rstrip("/")
    return not _children(spark, f"{folder}/commits") and not _children(spark, f"{folder}/offsets")


def guard_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Refuse to start a fresh checkpoint on a table that a stream already wrote.

    Micro-batch ids restart at 0 under a new checkpoint; on a table holding
    epochs they would overwrite earlier batches.
    """
    if is_fresh(spark, checkpoint) and written_epochs(spark, table):
        raise RuntimeError(
            f"{table} already holds streamed batches but {checkpoint} is a new checkpoint; "
            "resume with the table's own checkpoint or write to a new table"
        )
