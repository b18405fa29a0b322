"""How two tokenizers cut the same texts, and which of their token ids end together.

Both tokenizers cut a text into bytes.  Where a token of each ends, a group of
tokens ends too, and the two tokens that end there are linked.  Every block of
documents keeps an inverted list: for each linked pair of ids, a compressed
bitmap of the documents that link it, and further bitmaps, the planes, for the
binary digits of how often they do.  Counted bits give each pair's documents
and links in the whole corpus; sent back along the bitmaps, those counts
become the scores of the documents.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gavel.llm.common import limit_batches, release_memory, stored

SPACE_MARK = "▁"
# A block ends with this many documents, or entries of its bitmaps.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_ENTRIES = 1 << 21
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1000
CACHED_BYTES = 1 << 26
# Pieces that go through the tokenizers as one text.
RUN_PIECES = 100

ROWS = (
    "key bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, block bigint, slot int, "
    "a int, b int, plane int, dense boolean, size bigint, bitmap binary"
)


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for those from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Words:
    """Aligns pieces of text, and keeps what it found for those that come again.

    Texts are cut before every space that follows something else than white
    space.  No token of either tokenizer reaches over such a place, so a piece
    has the same tokens alone as in its text.
    """

    CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
    UNEVEN = re.compile(r" (?:(?<=\A )|(?<=\s )|\Z)")

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet, added = byte_alphabet(), set(self.a.get_added_tokens_decoder())
        known = {i: token for token, i in self.a.get_vocab().items() if i not in added}
        self.a_bytes = {i: bytes(map(alphabet.__getitem__, token)) for i, token in known.items()} | dict.fromkeys(added, b"")
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        if any(self.CUT.search(token.decode("utf-8", "replace") + ".") for token in [*self.a_bytes.values(), *self.b_bytes]):
            raise ValueError("a token reaches over a space between words")
        self.a_sizes = np.array([len(self.a_bytes[i]) for i in range(self.a.get_vocab_size())])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        # Every id as written inside a group, then at the end of its side of the group.
        a_ids, b_ids = range(len(self.a_sizes)), range(len(self.b_sizes))
        ends = [(a_ids, ","), (a_ids, "|"), (b_ids, ","), (b_ids, ";")]
        self.labels = [f"{i}{end}" for ids, end in ends for i in ids]
        self.label_sizes = np.array(list(map(len, self.labels)))
        self.forget()

    def forget(self) -> None:
        """Start again without what was found in earlier texts."""
        self.found: dict[str, tuple | None] = {}
        self.again: set[str] = set()
        self.size = 0

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; a space belongs before each, the first included."""
        return self.CUT.split(text) if self.UNEVEN.search(text) else text.split(" ")

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """For each text: its tokens in A and B, its groups, their text, and its packed links."""
        pieces = [self.cut(text) if text else [] for text in texts]
        if self.size > CACHED_BYTES:
            # Most pieces of a text are rare: keep those that came again.
            self.found, self.again = {piece: self.found[piece] for piece in self.again}, set()
            self.size = self._size(self.found)
        distinct = set().union(*pieces)
        new = distinct.difference(self.found)
        self.again |= distinct - new
        self._align_pieces(new)
        self.size += self._size(new)
        return [self._joined(list(map(self.found.__getitem__, own))) for own in pieces]

    @staticmethod
    def _size(pieces: Collection[str]) -> int:
        """About the bytes that these pieces and what is known of them take."""
        return 300 * len(pieces) + 12 * sum(map(len, pieces))

    @staticmethod
    def _joined(pieces: list[tuple | None]) -> tuple[int, int, int, str, bytes]:
        if not (pieces and all(pieces)):
            return 0, 0, 0, "", b""
        n_a, n_b, groups, links = zip(*pieces)
        packed = b"".join(links)
        return sum(n_a), sum(n_b), len(packed) // 8, ";".join(groups), packed

    def _align_pieces(self, pieces: set[str]) -> None:
        """Find the tokens of new pieces; None for those that a tokenizer doesn't give back.

        Many short texts cost a tokenizer more than a few long ones, so pieces
        are put together again, in runs.  White space at the end of a piece
        could become one token with the space before the next: such a piece
        stays alone.
        """
        alone = [piece for piece in pieces if piece[-1].isspace()]
        others = list(pieces.difference(alone))
        runs = [others[start : start + RUN_PIECES] for start in range(0, len(others), RUN_PIECES)]
        changed = self._align_runs([*runs, *([piece] for piece in alone)])
        lost = self._align_runs([[piece] for run in changed for piece in run])
        self.found.update(dict.fromkeys(chain.from_iterable(lost)))

    def _align_runs(self, runs: list[list[str]]) -> list[list[str]]:
        """Align the pieces of all runs side by side; returns the runs that a tokenizer doesn't give back."""
        texts = [f" {' '.join(run)}" for run in runs]
        a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([text[1:] for text in texts], num_threads=1) if texts else []
        whole = [
            b"".join(map(self.a_bytes.__getitem__, own_a))
            == text.encode("utf-8", "surrogatepass")
            == b"".join(map(self.b_bytes.__getitem__, own_b))
            for own_a, own_b, text in zip(a, b, texts)
        ]
        changed = list(compress(runs, map(operator.not_, whole)))
        pieces = list(chain.from_iterable(compress(runs, whole)))
        if not pieces:
            return changed
        a_ids, b_ids = (np.fromiter(chain.from_iterable(compress(own, whole)), np.int64) for own in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        # The last token of A and of B in every group.
        b_last = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[b_last] == a_ends)
        b_last = b_last[a_last]
        links = (a_ids[a_last] * len(self.b_sizes) + b_ids[b_last]).tobytes()
        a_ids[a_last] += len(self.a_sizes)
        b_ids[b_last] += len(self.b_sizes)
        # A group's tokens of A stand after the earlier groups' tokens of B, its tokens of B after its own of A.
        labels = np.empty(len(a_ids) + len(b_ids), np.int64)
        labels[np.arange(len(a_ids)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))] = a_ids
        labels[np.arange(len(b_ids)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))] = b_ids + 2 * len(self.a_sizes)
        text = "".join(map(self.labels.__getitem__, labels.tolist()))
        n_bytes = [1 + len(piece.encode("utf-8", "surrogatepass")) for piece in pieces]
        groups = np.searchsorted(a_ends[a_last], np.cumsum(n_bytes), side="right")
        to_a, to_b = a_last[groups - 1] + 1, b_last[groups - 1] + 1
        text_ends = np.cumsum(self.label_sizes[labels])[to_a + to_b - 1].tolist()
        n_a, n_b, link_ends = np.diff(to_a, prepend=0).tolist(), np.diff(to_b, prepend=0).tolist(), (8 * groups).tolist()
        texts = [text[start : end - 1] for start, end in zip([0, *text_ends], text_ends)]
        packed = [links[start:end] for start, end in zip([0, *link_ends], link_ends)]
        self.found.update(zip(pieces, zip(n_a, n_b, texts, packed)))
        return changed


_loaded: dict[tuple[bytes, bytes], Words] = {}


def loaded_words(files: tuple[bytes, bytes]) -> Words:
    """The tokenizers of ``files``, made once per Python worker: one for every task would leave memory behind each time."""
    if files not in _loaded:
        _loaded.clear()
        _loaded[files] = Words(*files)
    return _loaded[files]


class Block:
    """The links of up to ``BLOCK_DOCUMENTS`` documents, inverted: documents by pair of ids."""

    def __init__(self, number: int) -> None:
        self.number, self.documents, self.entries = number, 0, 0
        self.keys: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, links: list[bytes]) -> np.ndarray:
        """Take in the packed links of some documents; the slots that these get."""
        slots = np.arange(self.documents, self.documents + len(links))
        pairs = np.frombuffer(b"".join(links), dtype=np.int64)
        own = np.repeat(slots, [len(packed) // 8 for packed in links])
        keys, times = np.unique((pairs << 16) | own, return_counts=True)
        self.keys.append(keys)
        self.times.append(times)
        self.documents += len(links)
        self.entries += len(keys)
        return slots

    def bitmaps(self, n_b: int) -> Iterator[pa.RecordBatch]:
        """Plane 0 holds a pair's documents; plane i > 0 those whose further links have the binary digit i - 1."""
        keys, further = np.concatenate(self.keys), np.concatenate(self.times) - 1
        order = np.argsort(keys)
        keys, further = keys[order], further[order]
        planes = int(further.max(initial=0)).bit_length() + 1
        for plane in range(planes):
            chosen = keys if plane == 0 else keys[(further >> (plane - 1)) & 1 == 1]
            if len(chosen):
                yield self._plane(chosen, plane, n_b)

    def _plane(self, keys: np.ndarray, plane: int, n_b: int) -> pa.RecordBatch:
        pairs, slots = keys >> 16, (keys & 0xFFFF).astype("<u2")
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        sizes, width = ends - starts, -(-self.documents // 8)
        packed = slots.tobytes()
        bitmaps = [packed[2 * start : 2 * end] for start, end in zip(starts.tolist(), ends.tolist())]
        dense = 2 * sizes > width
        for i in np.flatnonzero(dense):
            bits = np.zeros(self.documents, dtype=bool)
            bits[slots[starts[i] : ends[i]]] = True
            bitmaps[i] = np.packbits(bits).tobytes()
        a, b = np.divmod(pairs[starts], n_b)
        return _rows(
            len(starts),
            block=np.full(len(starts), self.number),
            a=a.astype(np.int32),
            b=b.astype(np.int32),
            plane=np.full(len(starts), plane, np.int32),
            dense=dense,
            size=sizes,
            bitmap=bitmaps,
        )


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
_FIELDS = {name: _TYPES[kind] for name, kind in (field.split() for field in ROWS.split(", "))}


def _rows(n: int, **columns) -> pa.RecordBatch:
    """A batch of ``ROWS``; columns that are not given are NULL."""
    arrays = [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in _FIELDS.items()]
    return pa.RecordBatch.from_arrays(arrays, list(_FIELDS))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts, NULL as empty, of about ``CHUNK_BYTES`` at a time, ``CHUNK_ROWS`` at most."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
            size += length
            if size >= CHUNK_BYTES or end - start == CHUNK_ROWS or end == batch.num_rows:
                part = batch.slice(start, end - start)
                yield part["key"], [text or "" for text in part["text"].to_pylist()]
                start, size = end, 0


def _aligned(files):
    """Rows of documents, and after each block the rows of its bitmaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded_words(files.value)
        n_b, first = len(words.b_bytes), TaskContext.get().partitionId() << 32
        block = Block(first)
        for keys, texts in _chunks(batches):
            n_a, n_pieces, n_groups, groups, links = zip(*words.align(texts))
            slots = block.add(links)
            yield _rows(
                len(texts), key=keys, n_a=n_a, n_b=n_pieces, n_groups=n_groups, groups=groups,
                block=np.full(len(texts), block.number), slot=slots.astype(np.int32),
            )
            if block.entries >= BLOCK_ENTRIES or block.documents > BLOCK_DOCUMENTS - CHUNK_ROWS:
                yield from block.bitmaps(n_b)
                block = Block(block.number + 1)
        if block.documents:
            yield from block.bitmaps(n_b)
        words.forget()
        release_memory()

    return run


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file, of some megabytes, read through Spark."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def align(
    docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", groups: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text; returns the documents and the bitmaps of their links.

    ``byte_level`` names a byte-level BPE in the JSON format of ``tokenizers``
    (A), ``pieces`` a ``sentencepiece`` model with byte fallback (B), which
    puts a space before the text; A gets the text with the same space.  Strings
    of special tokens are ordinary text.

    Documents, one row per input row: ``key``, n_a, n_b (tokens), n_groups,
    groups, block, slot.  ``groups`` is text such as ``12,7|9;55|3,4``: the ids of A
    and of B of one group, then the next group.  Pass the column ``groups`` to
    keep something smaller made from it.  Texts that are NULL or empty,
    or that a tokenizer doesn't give back byte by byte, have no tokens.
    Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    files = spark.sparkContext.broadcast((read_file(spark, byte_level), read_file(spark, pieces)))
    source = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    rows = source.mapInArrow(_aligned(files), ROWS)
    if groups is not None:
        rows = rows.withColumn("groups", groups)
    rows = stored(rows, "aligned")
    documents = rows.where("slot is not null").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "groups", "block", "slot"
    )
    return documents, rows.where("slot is null").select("block", "a", "b", "plane", "dense", "size", "bitmap")


def weight(plane: str = "plane") -> Column:
    """The links that a bit of a plane stands for."""
    return F.when(F.col(plane) == 0, 1).otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(plane) - 1))


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """Per linked pair of ids (a, b): ``documents`` that link it, ``links``, and whether b has none with more (``best``)."""
    documents = F.sum(F.when(F.col("plane") == 0, F.col("size")))
    counts = bitmaps.groupBy("a", "b").agg(documents.alias("documents"), F.sum(F.col("size") * weight()).alias("links"))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def slots_of(bitmap: bytes, dense: bool) -> np.ndarray:
    """The documents of a bitmap: its set bits, or the list that stands for a sparse one."""
    if dense:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8)))
    return np.frombuffer(bitmap, dtype="<u2")


def _sum_scores(table: pa.Table) -> pa.Table:
    slots = np.concatenate(list(map(slots_of, table["bitmap"].to_pylist(), table["dense"].to_pylist()))).astype(np.int64)
    sizes, used = table["size"].to_numpy(), np.unique(slots)
    totals = {}
    for name in ("n_best", "count_sum"):
        total = np.zeros(used[-1] + 1, dtype=np.int64)
        np.add.at(total, slots, np.repeat(table[name].to_numpy(), sizes))
        totals[name] = total[used]
    block = np.full(len(used), table["block"][0].as_py())
    return pa.table({"block": block, "slot": used.astype(np.int32), **totals})


def document_scores(bitmaps: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document with links (block, slot): ``count_sum``, the links of the corpus that its links' pairs have, summed,
    and ``n_best``, its links whose pair is the best of its id of B."""
    known = bitmaps.join(stored(counts, "pair-scores"), ["a", "b"])
    known = known.select(
        "block", "dense", "size", "bitmap",
        (weight() * F.col("best").cast("bigint")).alias("n_best"),
        (weight() * F.col("links")).alias("count_sum"),
    )
    return known.groupBy("block").applyInArrow(_sum_scores, "block bigint, slot int, n_best bigint, count_sum bigint")
