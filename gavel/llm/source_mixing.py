"""Mix sources to target weights, in blocks of words dealt to output shards.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words.  A source's share of the mix is a number of slots; a
multinomial draw spreads them over the output shards.  The k-th slot of a
source takes the k-th block of a pseudorandom permutation of its blocks, so a
source is used up before any block of it repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.common import limit_batches, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_SLOTS = 4096
# Documents per run of the running word count.
RUN_DOCS = 2_000


def n_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    most_repeats: float = 2.0,
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, None last, get ``weights`` in turn and share
    ``total_share`` of all words.  No target exceeds ``most_repeats`` times
    its source; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, open_, targets = total_share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if weight[name] * unit >= most_repeats * sizes[name]}
        for name in full or open_:
            targets[name] = most_repeats * sizes[name] if full else weight[name] * unit
        left -= sum(targets[name] for name in full)
        open_ = open_ - full if full else set()
    return targets


def mix_sources(
    docs: DataFrame,
    targets: dict[str | None, float],
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 11,
) -> DataFrame:
    """The mix, as parts of documents: shard, slot, ``key``, first_word, n_words.

    ``docs`` has each document's words in ``size``; ``targets`` the words to
    take per source (one entry a source, so small enough for the driver).
    Each source's parts add up to its target, rounded down to a word: its last
    slot may be shorter than a block.  Results depend on ``seed`` and the rows
    only.  Documents of size 0 and sources without a target are left out.
    Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    names = list(targets)
    ids = F.create_map(*[part for i, name in enumerate(names) if name is not None for part in (F.lit(name), F.lit(i))])
    number = F.when(F.col(source).isNull(), F.lit(names.index(None) if None in names else None))
    number = number.otherwise(ids[F.col(source)]) if any(name is not None for name in names) else number
    rows = docs.select(F.col(key).alias("_key"), number.cast("int").alias("_source"), F.col(size).alias("_size"))
    laid = lay_out(rows.where("_source is not null and _size > 0"))
    block = F.explode(F.sequence(F.floor(F.col("_start") / block_words), F.floor((F.col("_end") - 1) / block_words)))
    blocks = laid.select("_source", "_key", "_start", "_end", block.alias("_block"))

    words = {row._source: row.words for row in laid.groupBy("_source").agg(F.max("_end").alias("words")).collect()}
    plans = [
        (i, words[i], min(int(targets[name]), 2**62), zlib.crc32(repr((seed, name)).encode()))
        for i, name in enumerate(names)
        if i in words and targets[name] >= 1
    ]
    total = sum(target for _, _, target, _ in plans)
    n_shards = max(1, round(total / block_words / shard_slots))
    drawn = spark.createDataFrame(plans, "source int, words bigint, target bigint, seed bigint")
    shards = drawn.mapInArrow(_shard_counts(n_shards, block_words), RUNS).repartition("source", "shard")
    slots = stored(shards.mapInArrow(_slot_blocks(block_words), SLOTS), "mix-slots")

    first = F.greatest(F.col("_start"), F.col("_block") * block_words)
    last = F.least(F.col("_end"), F.col("_block") * block_words + F.col("words"))
    return (
        slots.join(blocks, (slots["source"] == blocks["_source"]) & (slots["block"] == blocks["_block"]))
        .where(last > first)
        .select(
            "shard",
            "slot",
            F.col("_key").alias(key),
            (first - F.col("_start")).alias("first_word"),
            (last - first).alias("n_words"),
        )
    )


def lay_out(rows: DataFrame) -> DataFrame:
    """Give each document the range [_start, _end) of its source's words.

    Documents are put in pseudorandom order in runs of about ``RUN_DOCS``;
    words are counted within the runs and then over them, so one large source
    is spread over many tasks.
    """
    rows = stored(rows, "mix-sizes")
    n_runs = max(1, rows.count() // RUN_DOCS)
    hashed = F.xxhash64("_key", "_size")
    rows = rows.withColumns({"_hash": hashed, "_run": F.pmod(hashed, F.lit(n_runs))})
    runs = rows.groupBy("_source", "_run").agg(F.sum("_size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_source", "_run", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_source", "_run").orderBy("_hash", "_key", "_size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    end = F.sum("_size").over(inside) + F.col("_before")
    laid = rows.join(runs, ["_source", "_run"]).withColumn("_end", end)
    return stored(laid.select("_source", "_key", (F.col("_end") - F.col("_size")).alias("_start"), "_end"), "mix-layout")


RUNS = "source int, words bigint, target bigint, seed bigint, shard int, first bigint, n bigint"
SLOTS = "shard int, slot bigint, source int, block bigint, words bigint"


def _shard_counts(n_shards: int, block_words: int):
    """Draw how many of each source's slots go to each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for plan in batch.to_pylist():
                n = slots_for(plan["target"], plan["words"], block_words)
                counts = np.random.default_rng(plan["seed"]).multinomial(n, np.full(n_shards, 1 / n_shards))
                shard = np.flatnonzero(counts)
                columns = {name: np.full(len(shard), value) for name, value in plan.items()}
                columns |= {"shard": shard, "first": (np.cumsum(counts) - counts)[shard], "n": counts[shard]}
                columns |= {name: columns[name].astype(np.int32) for name in ("source", "shard")}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def slots_for(target: int, words: int, block_words: int) -> int:
    """Slots that hold ``target`` words when every pass over a source ends with its short block."""
    passes, rest = divmod(target, words)
    return passes * -(-words // block_words) + -(-rest // block_words)


def _slot_blocks(block_words: int):
    """Give each slot its block, and the words it takes from the block's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                words, slot = part["words"], np.arange(part["first"], part["first"] + part["n"])
                a_pass, at = np.divmod(slot, -(-words // block_words))
                full = words // block_words
                block = np.where(at < full, permute(np.minimum(at, full - 1), a_pass, full, part["seed"]), full)
                taken = a_pass * words + at * block_words
                size = np.minimum(np.where(at < full, block_words, words - full * block_words), part["target"] - taken)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": np.full(len(slot), part["shard"], np.int32),
                        "slot": slot,
                        "source": np.full(len(slot), part["source"], np.int32),
                        "block": block,
                        "words": size,
                    }
                )

    return run


def permute(index: np.ndarray, a_pass: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 per pass: a Feistel network, walked until it lands below n."""
    if n < 2:
        return np.zeros_like(index)
    half = max(1, -(-int(n - 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    key = a_pass.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def cut_words(text: str | None, parts: list[dict]) -> list[str]:
    """For each part, its ``n_words`` words from number ``first_word`` on, with the white space between them."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    space = np.concatenate([[True], np.isin(np.frombuffer(raw, np.uint8), list(b" \t\n\x0b\x0c\r")), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    cuts = (raw[starts[p["first_word"]] : ends[p["first_word"] + p["n_words"] - 1]] for p in parts)
    return [cut.decode("utf-8", "surrogatepass") for cut in cuts]


def mixed_texts(docs: DataFrame, parts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' parts as rows of ``docs``, with the text that each part takes, shard by shard.

    ``parts`` comes from ``mix_sources``.  A document's parts are joined to it
    together, so its text is shuffled once; a document has about two parts a
    block, however often its source repeats.
    """

    limit_batches(docs.sparkSession)

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, taken: pa.Array) -> pa.Array:
        rows = (cut_words(text.as_py(), parts.as_py()) for text, parts in zip(texts, taken))
        return pa.array(rows, pa.list_(pa.string()))

    own = parts.groupBy(key).agg(F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("_parts"))
    # The texts are named once only, or Spark would cut them twice, in two Python workers a task.
    others = [name for name in docs.columns if name != text]
    rows = docs.join(own, key).select(*others, "_parts", F.posexplode(cut(text, "_parts")).alias("_at", text))
    return rows.select(F.col("_parts")[F.col("_at")]["shard"].alias("_shard"), *docs.columns)
