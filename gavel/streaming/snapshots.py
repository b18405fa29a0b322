"""Tables that change in one step, for readers that must never see half a change.

A table's rows lie in buckets by a key.  A commit writes the new files of the
buckets it changes beside the old ones, then adds a small file that lists
every bucket's live folder.  Renaming that file into place is the whole
commit: readers follow the newest list, and find either all of a change or
nothing of it.  A commit also records how far its writer got, so a writer
that starts again knows what is done.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.streaming.epochs import _children, _fs
from gavel.streaming.leaders import BUCKET, bucket_of

# Replaced files stay for this many further commits, for readers that still use them.
KEPT_COMMITS = 3
# Rows of a bucket that one task sorts and writes, where their number is known.
ROWS_PER_SHARE = 500_000


@dataclass(frozen=True)
class Snapshot:
    """One commit: its number, its writer's progress, and each bucket's folder below the table."""

    number: int = -1
    progress: int = -1
    folders: dict[int, str] = field(default_factory=dict)


class SnapshotTable:
    """A bucketed Parquet table with atomic commits by one writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 16) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.buckets = key, buckets
        self.replaced: list[tuple[int, str]] = []
        self.written: set[str] = set()

    def current(self) -> Snapshot:
        """The newest commit; number -1 for a table without any."""
        names = [name for name in _children(self.spark, f"{self.path}/commits") if name.endswith(".json")]
        if not names:
            return Snapshot()
        text = self.spark.read.text(f"{self.path}/commits/{max(names)}", wholetext=True).head()[0]
        listed = json.loads(text)
        folders = {int(bucket): folder for bucket, folder in listed["folders"].items()}
        return Snapshot(int(max(names).partition(".")[0]), listed["progress"], folders)

    def read(self, buckets: list[int] | None = None, snapshot: Snapshot | None = None) -> DataFrame:
        """The rows of a commit, by default the newest; ``buckets`` limits what is read."""
        folders = (snapshot or self.current()).folders
        live = [f"{self.path}/{folder}" for bucket, folder in sorted(folders.items()) if buckets is None or bucket in buckets]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*live)

    def buckets_of(self, *keys: DataFrame) -> list[int]:
        """The buckets of the keys in one-column tables: at most ``buckets`` small numbers."""
        found = set()
        for rows in keys:
            numbers = rows.select(bucket_of(F.col(rows.columns[0]), self.buckets).alias(BUCKET)).distinct()
            found |= {row[BUCKET] for row in numbers.collect()}
        return sorted(found)

    def replace(self, rows: DataFrame, buckets: list[int], progress: int, size: int = 0) -> Snapshot:
        """Commit ``rows`` as the new content of ``buckets``; the others stay as they are.

        ``rows`` may read the table itself, as no file is overwritten.  Given their
        number, or a larger one, as ``size``, a bucket of many rows is sorted and written in shares.
        """
        before = self.current()
        folder = f"data/{uuid.uuid4().hex}"
        named = rows.select(*self.schema.fieldNames(), bucket_of(F.col(self.key), self.buckets).alias(BUCKET))
        shares = size // (len(buckets) * ROWS_PER_SHARE) + 1
        if shares > 1:
            # Buckets go by another hash, so every bucket has keys of every share.
            share = F.pmod(F.hash(self.key), F.lit(shares))
            dealt = named.repartitionById(self.buckets * shares, (F.col(BUCKET) * shares + share).cast("int"))
        else:
            dealt = named.repartition(BUCKET)
        dealt = dealt.sortWithinPartitions(BUCKET, self.key)
        dealt.write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        names = [name for name in _children(self.spark, f"{self.path}/{folder}") if name.startswith(f"{BUCKET}=")]
        fresh = {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}
        kept = {bucket: old for bucket, old in before.folders.items() if bucket not in buckets}
        after = Snapshot(before.number + 1, progress, kept | fresh)
        self._publish(after)
        self.written |= set(fresh.values())
        self.replaced += [(after.number, old) for bucket, old in before.folders.items() if bucket in buckets]
        self._drop_old(after.number)
        return after

    def _publish(self, snapshot: Snapshot) -> None:
        text = json.dumps({"progress": snapshot.progress, "folders": snapshot.folders})
        fs, draft = _fs(self.spark, f"{self.path}/commits/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        _, target = _fs(self.spark, f"{self.path}/commits/{snapshot.number:012d}.json")
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another writer committed to {self.path}")

    def _drop_old(self, number: int) -> None:
        """Delete files that this writer wrote and has since replaced, some commits later."""
        for at, folder in self.replaced:
            if at + KEPT_COMMITS <= number and folder in self.written:
                fs, path = _fs(self.spark, f"{self.path}/{folder}")
                fs.delete(path, True)
        self.replaced = [(at, folder) for at, folder in self.replaced if at + KEPT_COMMITS > number]
