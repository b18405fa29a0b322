"""Byte-level BPE: encode texts to token ids and decode them, over padded numpy matrices.

Texts are cut by the vocabulary's split pattern.  Distinct pieces are encoded
once per task: pieces of similar length share a padded matrix of token ids in
which every row merges its leftmost pair of minimum rank per round, pairs are
looked up in a hash table, and finished rows leave the matrix.  Token ids
travel as binary, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import limit_batches, release_memory

# The split pattern that belongs to the published byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ID = np.dtype("<u4")
NO_PAIR = np.iinfo(np.int32).max
NO_IDS = b""
# Widths of the padded matrices; longer pieces are merged one by one with a heap.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
MATRIX_CELLS = 1 << 20
CACHED_WORDS = 300_000
BETWEEN_SPACES = re.compile(r"\s (?:\s|\Z)").search
# Texts whose words are held as Python strings at a time.
CHUNK_BYTES = 1 << 20


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` lines) by rank, read through Spark.

    The file holds one line per token of a vocabulary, some 50,000 to 200,000.
    """
    rows = spark.read.text(path).where("value != ''").collect()
    pairs = [row.value.split() for row in rows]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} are not 0..n-1")
    return [tokens[rank] for rank in range(len(tokens))]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged token's id."""

    def __init__(self, tokens: list[bytes], ranks: dict[bytes, int]) -> None:
        found = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 3)
        keys, merged = (pairs[:, 0] << 32) | pairs[:, 1], pairs[:, 2].astype(np.int32)
        self.bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 4))))
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        self.probes = 1
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots[left]] == keys[left]
            self.merged[slots[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
            self.probes += bool(len(left))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, ``NO_PAIR`` where the pair isn't in the vocabulary."""
        keys = ((left.astype(np.int64) << 32) | right.astype(np.int64)).ravel()
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.merged[slots], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)


class Vocabulary:
    """Encodes pieces of text; keeps the ids of up to ``CACHED_WORDS`` distinct words."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.rank_of = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pairs = PairTable(tokens, self.rank_of)
        self.byte_ids = np.array([self.rank_of[bytes([value])] for value in range(256)], dtype=np.int32)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; words not seen before are encoded together.

        A space only ever begins a piece, so a text can be cut into words
        before its spaces, save where one stands between white space, or
        between white space and the end.
        """
        words = [[text] if BETWEEN_SPACES(text) else text.split(" ") for text in texts]
        first = [self.split(own[0]) for own in words]
        new = set().union(*(own[1:] for own in words)).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {}
            new = set().union(*(own[1:] for own in words))
        # A word of letters is one piece with the space before it.
        whole = [word for word in new if word.isalpha()]
        mixed = {word: self.split(f" {word}") for word in new if not word.isalpha()}
        self.words.update(zip(whole, self._encode_pieces([f" {word}" for word in whole])))
        pieces = list(set().union(*mixed.values(), *first))
        known = dict(zip(pieces, self._encode_pieces(pieces)))
        self.words.update((word, b"".join(map(known.__getitem__, own))) for word, own in mixed.items())
        return [
            b"".join(chain(map(known.__getitem__, start), map(self.words.__getitem__, islice(own, 1, None))))
            for start, own in zip(first, words)
        ]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        out = [NO_IDS if rank is None else rank.to_bytes(4, "little") for rank in map(self.rank_of.get, raw)]
        todo = [i for i, ids in enumerate(out) if ids is NO_IDS]
        width = np.searchsorted(WIDTHS, [len(raw[i]) for i in todo])
        for k, cells in enumerate(WIDTHS):
            rows = np.flatnonzero(width == k)
            for part in np.array_split(rows, -(-len(rows) * cells // MATRIX_CELLS) or 1):
                own = [todo[i] for i in part.tolist()]
                for i, ids in zip(own, self._merge_rows([raw[i] for i in own], cells)):
                    out[i] = ids
        for i in np.flatnonzero(width == len(WIDTHS)).tolist():
            out[todo[i]] = np.array(self._merge_long(raw[todo[i]]), dtype=ID).tobytes()
        return out

    def _merge_rows(self, rows: list[bytes], width: int) -> Iterator[bytes]:
        """Merge all rows side by side, one pair a row and round."""
        lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        columns = np.arange(width)
        ids = np.full((len(rows), width), -1, dtype=np.int32)
        ids[columns < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(rows), dtype=np.uint8)]
        ranks = np.full((len(rows), width), NO_PAIR, dtype=np.int32)
        ranks[:, :-1] = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        active, merged, sizes = np.arange(len(rows)), np.zeros(ids.shape, dtype=ID), lengths.copy()
        while len(active):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(active)), at]
            done = best == NO_PAIR
            if done.any():
                merged[active[done]], sizes[active[done]] = ids[done], lengths[done]
                going = ~done
                active, ids, ranks, lengths = active[going], ids[going], ranks[going], lengths[going]
                at, best = at[going], best[going]
            every = np.arange(len(active))
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            lengths = lengths - 1
            ids[every, at] = best
            ids[every, lengths] = -1
            ranks[every, np.maximum(lengths - 1, 0)] = NO_PAIR
            after = np.minimum(at + 1, width - 1)
            ranks[every, at] = np.where(after < lengths, self.pairs.ranks(ids[every, at], ids[every, after]), NO_PAIR)
            has_left = np.flatnonzero(at > 0)
            before = at[has_left] - 1
            ranks[has_left, before] = self.pairs.ranks(ids[has_left, before], ids[has_left, at[has_left]])
        packed = merged[columns < sizes[:, None]].tobytes()
        ends = (np.cumsum(sizes) * ID.itemsize).tolist()
        return (packed[start:end] for start, end in zip([0, *ends], ends))

    def _merge_long(self, raw: bytes) -> list[int]:
        """The same merges for one long piece, in n log n steps instead of n rounds over it."""
        ids: list[int] = self.byte_ids[np.frombuffer(raw, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.pairs.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, at, ids[at], ids[at + 1]) for at, rank in enumerate(ranks) if rank != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if ids[at] != left or gone >= len(ids) or ids[gone] != right:
                continue
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for start in (before[at], at):
                end = after[start] if start >= 0 else len(ids)
                if end < len(ids):
                    merged = self.rank_of.get(self.tokens[ids[start]] + self.tokens[ids[end]])
                    if merged is not None:
                        heapq.heappush(heap, (merged, start, ids[start], ids[end]))
        return [token for token in ids if token >= 0]


_loaded: dict[str, Vocabulary] = {}


def vocabulary(shared: Broadcast, path: str) -> Vocabulary:
    """The vocabulary of ``path`` from its broadcast tokens, built once per Python worker."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = Vocabulary(shared.value)
    return _loaded[path]


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array, NULL as empty, in lists of about ``CHUNK_BYTES``."""
    start = size = 0
    for end, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 1):
        size += length
        if size >= CHUNK_BYTES or end == len(texts):
            yield [text or "" for text in texts.slice(start, end - start).to_pylist()]
            start, size = end, 0


class TokenBytes:
    """Decodes packed token ids by array lookups."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: bytes | None) -> bytes | None:
        if ids is None:
            return None
        tokens = np.frombuffer(ids, dtype=ID)
        size = self.sizes[tokens]
        shift = self.starts[tokens] - (np.cumsum(size) - size)
        return self.bytes[np.arange(size.sum()) + np.repeat(shift, size)].tobytes()


def _encoded(batches: Iterator[pa.Array], shared: Broadcast, path: str) -> Iterator[list[bytes]]:
    words = vocabulary(shared, path)
    for texts in batches:
        yield [ids for chunk in chunks(texts) for ids in words.encode(chunk)]
    # Workers outlive their tasks; what this one has learned would take memory from other stages.
    words.words = {}
    release_memory()


def encoder(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A column function: the token ids of a text column, as packed binary.

    ``path`` names a rank file that goes with ``SPLIT_PATTERN``.  A NULL or
    empty text has no ids.  Special tokens are not recognised: their strings
    are ordinary text.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(read_ranks(spark, path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(batches, shared, path):
            yield pa.array(ids, pa.binary())

    return encode


def decoder(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A column function: the bytes that packed token ids stand for; NULL stays NULL."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(read_ranks(spark, path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = TokenBytes(shared.value)
        for packed in batches:
            yield pa.array((known.decode(ids.as_py()) for ids in packed), pa.binary())

    return decode


def round_trip(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A column function: struct (ids, decoded) of a text column, both ways in one Python worker.

    ``ids`` is what ``encoder`` gives, ``decoded`` the bytes those ids stand for.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(read_ranks(spark, path))

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = TokenBytes(shared.value)
        for ids in _encoded(batches, shared, path):
            decoded = pa.array(map(known.decode, ids), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    return both


def n_tokens(ids: str) -> Column:
    """The number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / ID.itemsize).cast("bigint")
