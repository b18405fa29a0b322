"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import byte_bpe, exact_dedup, ngram_join, quality, source_mixing
from gavel.llm.common import stored, without_keys
from gavel.llm.queries import rank_file, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from ``labels`` scores below its threshold."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score()("text") >= model.threshold)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space."""
    marked = exact_dedup.mark_duplicates(docs)
    return without_keys(docs, "doc_id", stored(marked.where("not kept"), "pipeline-copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word sequences with a neighbour."""
    groups = ngram_join.similar_documents(docs, words=5, percent=80)
    return without_keys(docs, "doc_id", stored(groups.where("doc_id != component_id"), "pipeline-near-copies"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the mix; a row is the part of a document that one block takes."""
    sized = stored(docs.select("doc_id", "source", source_mixing.n_words(F.col("text")).alias("size")), "mix-words")
    sizes = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    parts = stored(source_mixing.mix_sources(sized, source_mixing.source_targets(sizes)), "mix-parts")
    texts = source_mixing.mixed_texts(docs, parts).drop("_shard")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    both = byte_bpe.round_trip(spark, rank_file())("text").alias("both")
    digest = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))
    ids = docs.select("doc_id", "lang", "source", digest.alias("digest"), both).select("*", "both.*")
    exact = (F.xxhash64("decoded") == F.col("digest")).alias("exact")
    return ids.select("doc_id", "lang", "source", byte_bpe.n_tokens("ids").alias("n_tokens"), "ids", exact)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
