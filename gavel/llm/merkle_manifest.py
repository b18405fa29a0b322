"""A Merkle tree over a dataset, and what its root becomes when records change.

Records are the leaves of one tree per group (such as a source), and the
groups' roots are the leaves of a last tree.  Trees are built in aligned blocks
of leaves, then blocks of block roots, and so on, so no task holds a whole
tree.  The tree is persistent: a record whose content differs from the listed one
gives a version that copies only the ancestors of its leaf, first inside its
block, then above it, and shares every other node.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.common import stored

# Children of a node.
FAN_OUT = 3
# Levels that one task builds: blocks of 3^7 = 2,187 leaves.
BLOCK_LEVELS = 7


def hashed(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def record_hash(*fields: Column) -> Column:
    """The digest of a record: each field as its size in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return hashed(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def height(n: int) -> int:
    """Levels above ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def _grow_block(levels: int):
    """Build the tree over one block of nodes, and copy the path above each one that has a new digest."""

    def join(nodes: list[str]) -> str:
        return sha256("".join(nodes).encode()).hexdigest()

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        layers = [table["digest"].to_pylist()]
        for _ in range(min(levels, height(table["n"][0].as_py()))):
            layers.append([join(layers[-1][i : i + FAN_OUT]) for i in range(0, len(layers[-1]), FAN_OUT)])
        paths, copies = [], []
        for at, new in enumerate(table["new"].to_pylist()):
            path, copied = [], []
            for layer in layers[:-1]:
                first = at - at % FAN_OUT
                before, after = layer[first:at], layer[at + 1 : first + FAN_OUT]
                path.append({"before": "".join(before), "after": "".join(after)})
                if new is not None:
                    new = join([*before, new, *after])
                    copied.append(new)
                at //= FAN_OUT
            paths.append(path)
            copies.append(copied)
        table = table.append_column("path", pa.array(paths, _PATH)).append_column("copies", pa.array(copies, pa.list_(pa.string())))
        return table.append_column("top", pa.array(layers[-1] * table.num_rows, pa.string()))

    return grow


_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_GROWN = "tree string, index bigint, n bigint, digest string, new string"
_PATHS = "path array<struct<before:string,after:string>>, copies array<string>, top string"


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves (tree, order, digest, ...) of each tree by ``order``: index, and n for all of them.

    Rows are sorted over many tasks and counted per task, so a tree of any size is spread out.
    """
    order = ["tree", "order", "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "tree-leaves")
    rows = rows.withColumn("_task", F.shiftright("_at", 33))
    runs = rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    runs = runs.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("n"))
    numbered = rows.join(stored(runs, "tree-runs"), ["tree", "_task"])
    return numbered.withColumn("index", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift", "order")


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes (tree, index, n, digest, new, key) with their path, copies and top inside their block."""
    size = FAN_OUT**levels
    blocks = nodes.select("tree", "index", "n", "digest", "new", "key").groupBy("tree", F.floor(F.col("index") / size))
    grown = blocks.applyInArrow(_grow_block(levels), f"{_GROWN}, key bigint, {_PATHS}")
    return stored(grown.withColumn("block", F.floor(F.col("index") / size)), "tree-blocks")


def _above(grown: DataFrame, levels: int) -> DataFrame:
    """For each block of ``grown`` (tree, block): the path from its top to the tree's root, and that root."""
    size = FAN_OUT**levels
    tops = grown.where(F.col("index") % size == 0).select(
        "tree", F.col("block").alias("index"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"),
        F.lit(None).cast("string").alias("new"), F.lit(None).cast("bigint").alias("key"),
    )
    nodes = _grown(tops, levels)
    if nodes.where(F.col("n") > size).isEmpty():
        return nodes.select("tree", F.col("index").alias("block"), F.col("path").alias("above"), F.col("top").alias("root"))
    higher = _above(nodes, levels)
    joined = nodes.join(higher, ["tree", "block"])
    path = F.concat("path", "above").alias("above")
    return stored(joined.select("tree", F.col("index").alias("block"), path, "root"), "tree-above")


def _continued(version: Column, path: Column) -> Column:
    """The copied ancestors of a new node along a path above it."""

    def copy(nodes: Column, step: Column) -> Column:
        return F.concat(nodes, F.array(hashed(step["before"], F.element_at(nodes, -1), step["after"])))

    return F.slice(F.aggregate(path, F.array(version), copy), F.lit(2), F.size(path))


def manifest(
    records: DataFrame, key: str, group: str, digest: str = "digest", found: str = "found", levels: int = BLOCK_LEVELS
) -> DataFrame:
    """The tree over ``records``, and the version that each record's present content makes of it.

    ``digest`` is a record's listed digest, ``found`` that of its content now;
    NULL stands for the listed one.  Leaves are ordered by ``key``, a
    long, and by digest where keys repeat; groups by their text in UTF-8, NULL first.

    One row per record: ``key``, leaf, path (the siblings before and after each
    ancestor's child, leaf upwards), group_root, root, and copies: the new
    nodes of the record's own version, from its leaf to its root.  The
    record is as listed exactly when the last of them equals ``root``.  A single
    record or group is its own root.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(
        tree.alias("tree"), F.col(key).cast("bigint").alias("key"), F.col(digest).alias("digest"), F.col(found).alias("new")
    )
    leaves = stored(leaves, "tree-digests").withColumns({"order": F.col("key"), "new": F.coalesce("new", "digest")})
    grown = _grown(_numbered(leaves), levels)
    above = stored(_above(grown, levels), "tree-tops")

    groups = above.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"), F.col("tree").alias("name")
    )
    # The last tree has a leaf per group; its nodes carry no key, so they are found again by their number.
    groups = stored(_numbered(groups), "tree-groups")
    nodes = groups.drop("name").withColumns({"new": F.lit(None).cast("string"), "key": F.lit(None).cast("bigint")})
    last = _grown(nodes, levels)
    last = last.join(_above(last, levels).withColumnRenamed("root", "all"), ["tree", "block"])
    last = last.select("index", F.concat("path", "above").alias("last"), "all")
    last = groups.join(last, "index").select(F.col("name").alias("tree"), "last", "all")
    above = above.join(last, "tree").select("tree", "block", "root", "all", F.concat("above", "last").alias("above"))

    rows = grown.join(stored(above, "tree-paths"), ["tree", "block"])
    inside = F.concat(F.array("new"), F.col("copies"))
    return rows.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        F.concat("path", "above").alias("path"),
        F.col("root").alias("group_root"),
        F.col("all").alias("root"),
        F.concat(inside, _continued(F.element_at(inside, -1), F.col("above"))).alias("copies"),
    )


def siblings(path: str = "path") -> Column:
    """The digests of a path in one text, leaf upwards, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
