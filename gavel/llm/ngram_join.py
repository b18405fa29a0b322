"""Documents whose word n-grams overlap: an exact Jaccard join by adaptive prefixes.

Every document's distinct n-grams are sorted by how common they are, rare
ones first.  Two documents that reach the threshold must share an n-gram
among the first few of each, and must share l of them when both prefixes are
l - 1 longer.  Documents whose prefixes meet many others take longer prefixes
and so ask for more shared n-grams before a pair is looked at.  What remains
is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import FILTER_BITS, flag_listed, key_filter, limit_batches, release_memory, stored, stored_meanwhile
from gavel.llm.components import connected_components

WORDS = 4
PERCENT = 85
# Longest extension of a prefix: at most this many shared n-grams are asked for.
MOST_MATCHES = 4
# An n-gram in more prefixes than this joins its documents as one family instead of pair by pair.
COMMON = 16
# Documents of a family that a task compares with each other at a time: at most BLOCK, and
# fewer where they have more than BLOCK_GRAMS n-grams (4 MB), down to SMALLEST_BLOCK.
BLOCK, SMALLEST_BLOCK = 1024, 128
BLOCK_GRAMS = 1 << 19
# A bitmap of shared n-grams has about 8 slots for each, up to 2^27 (16 MB).
SLOTS_PER_TOKEN, MOST_FILTER_BITS = 8, 27
# Buckets of the table that tells common n-grams from rare ones: 4 MB a task, 1 MB broadcast.
TABLE_BITS = 20
SLICE = 1 << 12
# Slots of the bitmap that marks n-grams found in many prefixes (2 MB), and those in one row of it.
MARK_BITS, MARK_SLICE = 24, 1 << 15

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[_SPACE] = 0


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _MULTIPLIER)]))


_POWERS = _powers(256)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-grams of a text in UTF-8, with A-Z in lower case.

    A text of fewer words is one n-gram as a whole; without words it has none.
    """
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    longest = int((ends - starts).max())
    powers = _POWERS if longest < len(_POWERS) else _powers(longest)
    raw = raw[starts[0] :]
    place = np.arange(len(raw)) - np.repeat(starts - starts[0], np.diff(np.append(starts - starts[0], len(raw))))
    hashes = np.add.reduceat(_CODES[raw] * powers[np.minimum(place, longest)], starts - starts[0])
    hashes = _mixed(hashes + (ends - starts).astype(np.uint64))
    width = min(words, len(hashes))
    grams = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        grams = _mixed(grams * _MULTIPLIER + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(grams)


def _set_id(grams: np.ndarray) -> int:
    """One number for a whole set of n-grams."""
    return int(_mixed(grams * _MULTIPLIER + np.uint64(len(grams))).sum().view(np.int64))


def _each_set(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            yield key, shingles(text.as_py() or b"", words)


def _signatures(words: int):
    """Rows of (key, n, set_id) per document; then how often each bucket of n-grams occurs, in slices."""

    def batch(keys: list, sizes: list, ids: list, slices: list, counts: list) -> pa.RecordBatch:
        columns = [(keys, pa.int64()), (sizes, pa.int32()), (ids, pa.int64()), (slices, pa.int32()), (counts, pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(*column) for column in columns], ["key", "n", "set_id", "slice", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, waiting, size = np.zeros(1 << TABLE_BITS, dtype=np.int64), [], [], 0
        for key, grams in _each_set(batches, words):
            rows.append((key, len(grams), _set_id(grams)))
            waiting.append(grams >> np.uint64(64 - TABLE_BITS))
            size += len(grams)
            if size > 1 << 20:
                table += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(table))
                waiting, size = [], 0
            if len(rows) == 10_000:
                yield batch(*map(list, zip(*rows)), *[[None] * len(rows)] * 2)
                rows = []
        if rows:
            yield batch(*map(list, zip(*rows)), *[[None] * len(rows)] * 2)
        if waiting:
            table += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(table))
        used = [i for i in range(len(table) // SLICE) if table[i * SLICE : (i + 1) * SLICE].any()]
        parts = [table[i * SLICE : (i + 1) * SLICE].astype(np.uint32).tobytes() for i in used]
        yield batch(*[[None] * len(used)] * 3, used, parts)
        release_memory()

    return run


def _add_slices(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLICE, dtype=np.int64)
    for part in parts:
        for counts in part["counts"]:
            total += np.frombuffer(counts.as_py(), dtype=np.uint32)
    level = np.minimum(np.log2(total + 1) * 4, 255).astype(np.uint8)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()])], ["slice", "level"])


def required(n: int, percent: int) -> int:
    """The n-grams that a set of ``n`` must share with any set it is similar to."""
    return -(-percent * n // 100)


def _prefixes(shared, marked, words: int, percent: int):
    """Rows (token, set_id, n, level): ``level`` is the smallest number of matches whose prefix holds the token.

    N-grams in the bitmap ``marked`` come after all others.  Without it prefixes are a quarter
    longer, so that they also hold what comes in once some of their n-grams are marked.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, marks, tokens, rows = shared.value, marked and marked.value, [], []

        def batch() -> pa.RecordBatch:
            lengths = [len(part) for part in tokens]
            ids, sizes, bases = (np.repeat(np.array(column, np.int64), lengths) for column in zip(*rows))
            place = np.arange(sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            level = np.maximum(place - bases + 1, 1)
            columns = [np.concatenate(tokens).view(np.int64), ids, sizes.astype(np.int32), level.astype(np.int32)]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["token", "set_id", "n", "level"])

        for _, grams in _each_set(batches, words):
            if not len(grams):
                continue
            need = required(len(grams), percent)
            base = len(grams) - need
            common = table[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.int16)
            if marks is not None:
                slot = (grams >> np.uint64(64 - MARK_BITS)).astype(np.int64)
                common += ((marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(np.int16) << 8
            length = base + min(MOST_MATCHES, need)
            length += 0 if marked else length // 4
            tokens.append(grams[np.argsort(common, kind="stable")[:length]])
            rows.append((_set_id(grams), len(grams), base))
            if len(tokens) == 1000:
                yield batch()
                tokens, rows = [], []
        if tokens:
            yield batch()
        release_memory()

    return run


def _often_met(prefixes: DataFrame) -> np.ndarray:
    """A bitmap, by their first bits, of the n-grams found in more than ``COMMON`` prefixes."""
    often = prefixes.groupBy("token").count().where(F.col("count") > COMMON)
    slot = F.shiftrightunsigned("token", 64 - MARK_BITS)
    slices = often.groupBy(F.floor(slot / MARK_SLICE).alias("slice")).agg(F.bitmap_construct_agg(slot % MARK_SLICE).alias("bits"))
    marks = np.zeros(((1 << MARK_BITS) // MARK_SLICE, MARK_SLICE // 8), dtype=np.uint8)
    for part in slices.collect():
        marks[part.slice] = np.frombuffer(part.bits, dtype=np.uint8)
    return marks.ravel()


def rare_prefixes(source: DataFrame, table: np.ndarray, words: int, percent: int) -> DataFrame:
    """The prefixes of all documents (key, text), with n-grams last that would be in many of them.

    ``table`` counts n-grams by bucket.  The larger the corpus, the more of them
    share a bucket, and the less it tells those apart that some dozens of documents have.
    Each would join its documents as a family, and families that overlap
    would become one.  So a first pass finds these n-grams by their exact counts.
    """
    context, schema = source.sparkSession.sparkContext, "token bigint, set_id bigint, n int, level int"
    common = context.broadcast(table)
    marked = context.broadcast(_often_met(source.mapInArrow(_prefixes(common, None, words, percent), schema)))
    return source.mapInArrow(_prefixes(common, marked, words, percent), schema)


def _grams(words: int):
    """A column function: the packed n-gram hashes of a text column."""

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text.as_py() or b"", words).tobytes() for text in texts.cast(pa.binary())], pa.binary())

    return grams


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set it is linked to, directly or through others of the list."""
    sizes = np.array([len(grams) for grams in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    met = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[met], number[column[met]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _links(percent: int):
    """Compare the sets of one family block, or of two, and link each to the first of its group."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        grams = table["grams"].to_pylist()
        first = similar_groups([np.frombuffer(grams[i], dtype=np.uint64) for i in order], percent)
        ids = ids[order]
        linked = ids != ids[first]
        return pa.table({"a": ids[linked], "b": ids[first][linked]})

    return run


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per input row: ``key``, n_shingles, component_id.

    Documents link when their sets of distinct ``words``-grams share at least
    ``percent`` % of their union; ``component_id`` is the smallest ``key``
    that links lead to, the document's own included.  ``key`` is a long.

    A document of fewer words is one n-gram as a whole.  Documents without
    words, NULL texts among them, link with nothing.  Rows with equal sets,
    repeated rows too, form one group however many they are, and are compared
    with others only once.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    signed = source.mapInArrow(_signatures(words), "key bigint, n int, set_id bigint, slice int, counts binary")
    signed = stored(signed, "ngram-sets")
    sets = signed.where("key is not null").select("key", "n", "set_id")
    slices = signed.where("slice is not null").select("slice", "counts").groupBy("slice")
    table = np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    for part in slices.applyInArrow(_add_slices, "slice int, level binary").collect():
        table[part.slice * SLICE : (part.slice + 1) * SLICE] = np.frombuffer(part.level, dtype=np.uint8)

    edges = _candidates(rare_prefixes(source, table, words, percent), percent)
    families = stored(connected_components(edges), "ngram-families")
    links = connected_components(_compare(source, sets, families, words, percent))

    empty = F.col("n") == 0
    group = F.when(empty, F.col("key")).otherwise(F.coalesce("component", "set_id"))
    root = F.struct(empty.alias("empty"), group.alias("group"))
    grouped = sets.join(stored(links, "ngram-links"), F.col("set_id") == F.col("node"), "left")
    grouped = stored(grouped.select("key", "n", root.alias("root")), "ngram-groups")
    least = stored(grouped.groupBy("root").agg(F.min("key").alias("component_id")), "ngram-components")
    return grouped.join(least, "root").select(
        F.col("key").alias(key), F.col("n").cast("bigint").alias("n_shingles"), "component_id"
    )


def filter_bits(tokens: int) -> int:
    """The size of a bitmap that few others than the given number of tokens pass."""
    return min(max((SLOTS_PER_TOKEN * tokens).bit_length(), FILTER_BITS), MOST_FILTER_BITS)


def _candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets that may be similar: every similar pair is joined by some path of them."""
    token = F.col("token")
    with stored_meanwhile(prefixes, "ngram-prefixes") as prefixes:
        met = stored(prefixes.groupBy(token).count().where("count > 1").select(token), "ngram-met")
        bits = filter_bits(met.count())
        some = flag_listed(prefixes, token, key_filter(met, token, bits), "met", bits).where("met").drop("met").distinct()
        some = stored(some, "ngram-shared")
    tokens = some.groupBy("token").agg(F.count("*").alias("sets"), F.min("set_id").alias("first")).where("sets > 1")
    shared = some.join(stored(tokens, "ngram-tokens"), "token")
    families = shared.where((F.col("sets") > COMMON) & (F.col("set_id") != F.col("first")))

    rare = stored(shared.where(F.col("sets") <= COMMON), "ngram-rare")
    # Of the documents met in a prefix that asks for l matches, at most the l-th part can pass;
    # comparing one in full costs as much as its n n-grams.
    partners = [F.sum(F.when(F.col("level") <= level, F.col("sets") - 1)) for level in range(1, MOST_MATCHES + 1)]
    costs = [
        F.when(level <= F.ceil(F.col("n") * percent / 100), F.struct((met * F.col("n") / level + level).alias("cost"), F.lit(level).alias("matches")))
        for level, met in enumerate(partners, 1)
    ]
    chosen = rare.groupBy("set_id", "n").agg(F.array_min(F.array(*costs))["matches"].alias("matches"))
    side = rare.join(chosen.drop("n"), "set_id").where("level <= matches").select("token", "set_id", "n", "matches")
    side = stored(side, "ngram-chosen")
    left, right = side.alias("l"), side.alias("r")
    alike = F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent
    pairs = left.join(right, (F.col("l.token") == F.col("r.token")) & (F.col("l.set_id") > F.col("r.set_id")) & alike)
    pairs = pairs.groupBy(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"))
    passed = pairs.agg(F.count("*").alias("shared"), F.min(F.least("l.matches", "r.matches")).alias("asked"))
    return passed.where("shared >= asked").select("a", "b").union(families.select("set_id", "first"))


def _compare(source: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets of each family.

    A family is cut into blocks, and every two blocks meet in one task, so
    that no task holds a whole family.  Each set is sent once for every block,
    so blocks are as large as a task's memory allows.
    """
    first = sets.groupBy("set_id").agg(F.min("key").alias("key"), F.first("n").alias("n"))
    members = stored(families.join(first, F.col("node") == F.col("set_id")).drop("node"), "ngram-members")
    size = F.least(F.greatest(BLOCK_GRAMS / F.avg("n"), F.lit(SMALLEST_BLOCK)), F.lit(BLOCK))
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    members = members.drop("n").join(stored(blocks, "ngram-blocks"), "component")

    key = F.col("key")
    needed = flag_listed(source, key, key_filter(members, key), "needed").where("needed").drop("needed")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = needed.join(members, "key").select("component", "set_id", "blocks", own.alias("own"), _grams(words)("text").alias("grams"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = rows.groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return tasks.applyInArrow(_links(percent), "a bigint, b bigint")
