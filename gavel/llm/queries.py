"""The corpus operators applied to whole tables of a folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import byte_bpe, exact_dedup, html_text, merkle_manifest, ngram_join, quality, source_mixing
from gavel.llm import token_alignment, token_counts, url_filters, vector_search, web_archive
from gavel.llm.common import stored
from gavel.session import new_work_dir
from gavel.sources.tables import table_path

RULES = [
    url_filters.Rule("allow", "com"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
]


def rank_file(folder: str | None = None) -> str:
    """The byte-level rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by integer inner product."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", source_mixing.n_words(F.col("text")).alias("size")), "mix-words")
    sizes = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_mixing.source_targets(sizes)
    mix = source_mixing.mix_sources(sized, targets)
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    known = [(name, sizes[name], float(target)) for name, target in targets.items()]
    sources = spark.createDataFrame(known, "name string, source_size bigint, target double")
    return (
        sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences with a neighbour."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its host links to."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), RULES)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again: counts and digests of both."""
    both = byte_bpe.round_trip(spark, rank_file())("text").alias("both")
    ids = read_table(spark, tables_dir, "documents").select("doc_id", both).select("doc_id", "both.*")
    return ids.select(
        "doc_id",
        byte_bpe.n_tokens("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out), threshold=0.3)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"), url_filters.url_host(F.col("url")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "text_sha256", F.sha2(exact_dedup.without_white_space(F.col("text")), 256)
    )
    marked = exact_dedup.mark_duplicates(docs, keep=("text_sha256",))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def tokens_by_context_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, remaining and truncated tokens of the documents for every context limit."""
    ids = byte_bpe.encoder(spark, rank_file())("text")
    lengths = read_table(spark, tables_dir, "documents").select(ids.alias("ids"))
    return token_counts.context_limits(
        token_counts.length_histogram(lengths.select(byte_bpe.n_tokens("ids").alias("n_tokens")))
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC bundles and read back: size and digest of its payload, and which page holds it."""
    folder = new_work_dir(spark, "web-archive")
    index = web_archive.write_archives(read_table(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    records = web_archive.resolved(
        web_archive.read_records(index, folder),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle tree over the documents by source, and which of them still match it once half have lost their line ends."""
    docs = read_table(spark, tables_dir, "documents")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    joined = F.replace("text", F.lit("\n"), F.lit(""))
    hashes = docs.select(
        "doc_id",
        "source",
        merkle_manifest.record_hash(*fields, F.col("text")).alias("digest"),
        F.when(altered, merkle_manifest.record_hash(*fields, joined)).alias("found"),
    )
    proofs = merkle_manifest.manifest(hashes, "doc_id", "source").withColumn("folded_root", F.element_at("copies", -1))
    return proofs.select(
        "doc_id",
        "leaf",
        F.col("group_root").alias("subroot"),
        "root",
        F.sha2(merkle_manifest.siblings("path"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def token_links(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level BPE and a piece model cut every text, and how common the links between their tokens are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs, bitmaps = token_alignment.align(read_table(spark, tables_dir, "documents"), *files, groups=digest)
    scores = token_alignment.document_scores(bitmaps, token_alignment.pair_counts(bitmaps))
    # One link ends each group.
    return docs.join(scores, ["block", "slot"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
