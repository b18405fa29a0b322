"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import flag_listed, key_filter, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def mark_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: tuple[str, ...] = (),
    prefix_chars: int = 128,
) -> DataFrame:
    """One row per input row: ``key``, the columns ``keep``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when they are identical without ASCII white space.  Of a
    group of equal texts the row with the most code points stays, then the
    one with the smallest ``key``; ``keep_id`` names it.

    Rows are first grouped by text length, those of repeated lengths by a hash
    of their first ``prefix_chars`` characters as well.  Only documents whose
    length and prefix both repeat have their full text hashed.  The groups
    that survive reach the second scan as a bitmap of fixed size, so no text
    is ever shuffled.

    NULL texts equal empty ones.  Rows that repeat a ``key`` count one by one
    and are kept or dropped together if their texts are equal.  An empty table
    gives an empty result.  Other columns of ``docs`` play no part, whatever
    their names.
    """
    bare = docs.select(
        F.col(key).alias("_key"),
        *[F.col(name).alias(f"_keep_{i}") for i, name in enumerate(keep)],
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"),
        without_white_space(F.col(text)).alias("_bare"),
    )
    sized = bare.withColumns(
        {"_length": F.octet_length("_bare"), "_prefix": F.xxhash64(F.left("_bare", F.lit(prefix_chars)))}
    )
    by_prefix = stored(sized.groupBy("_length", "_prefix").agg(F.count("*").alias("_rows")), "dedup-prefixes")
    repeated_lengths = by_prefix.groupBy("_length").agg(F.sum("_rows").alias("_rows")).where("_rows > 1")
    repeated = by_prefix.where("_rows > 1").join(repeated_lengths.select("_length"), "_length", "left_semi")

    group = F.struct("_length", "_prefix")
    flagged = flag_listed(sized, group, key_filter(repeated, group), "_repeated")
    columns = ["_key", *[f"_keep_{i}" for i in range(len(keep))]]
    rows = stored(
        flagged.select(*columns, "_chars", F.when(F.col("_repeated"), F.sha2("_bare", 256)).alias("_digest")),
        "dedup-digests",
    )

    hashed = rows.where(F.col("_digest").isNotNull())
    first = F.min(F.struct((-F.col("_chars")).alias("order"), F.col("_key").alias("key")))
    groups = stored(
        hashed.groupBy("_digest").agg(first["key"].alias("keep_id"), F.count("*").alias("group_size")), "dedup-groups"
    )
    copies = hashed.join(groups, "_digest").select(*columns, "keep_id", "group_size")
    single = rows.where(F.col("_digest").isNull()).select(
        *columns, F.col("_key").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    return copies.unionByName(single).select(
        F.col("_key").alias(key),
        *[F.col(f"_keep_{i}").alias(name) for i, name in enumerate(keep)],
        "keep_id",
        "group_size",
        F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
