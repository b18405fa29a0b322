"""Token counts for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.common import stored

# Lengths per block of the suffix sums: one task adds up one block.
BLOCK = 4096


def length_histogram(docs: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """Documents per encoded length: (length, documents).  NULL lengths count as 0."""
    length = F.coalesce(F.col(n_tokens), F.lit(0)).cast("bigint")
    return docs.groupBy(length.alias("length")).agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit means for the corpus; one row per length that occurs.

    * ``documents``, ``tokens``: those of exactly this length
    * ``documents_from``, ``tokens_from``: those of this length or longer
    * ``truncated_tokens``: what remains when every document is cut to ``length``
    * ``total_tokens``: the whole corpus
    * ``quantile``: the share of documents of at most this length

    Between two lengths a < limit < b that occur, the truncated total is that
    of b less ``(b - limit) * documents_from`` of b.  An empty histogram gives
    an empty result.  Suffix sums run within blocks of lengths and then over
    the blocks' totals, so that no task reads the whole histogram.
    """
    counts = stored(
        histogram.select(
            "length",
            "documents",
            (F.col("length") * F.col("documents")).alias("tokens"),
            F.floor(F.col("length") / BLOCK).alias("block"),
        ),
        "length-histogram",
    )
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(whole).alias("total_documents"),
        F.sum("t").over(whole).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.join(blocks, "block").withColumns(
        {
            "documents_from": F.sum("documents").over(inside) + F.col("documents_after"),
            "tokens_from": F.sum("tokens").over(inside) + F.col("tokens_after"),
        }
    )
    shorter = F.col("total_tokens") - F.col("tokens_from")
    longer = F.col("documents_from") - F.col("documents")
    return sums.select(
        "length",
        "documents",
        "tokens",
        "documents_from",
        "tokens_from",
        (shorter + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
        "total_tokens",
        (1 - longer / F.col("total_documents")).alias("quantile"),
    )
