"""Web archives, Merkle manifests and token links against plain versions, on odd rows and whole tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
import zstandard

from gavel.llm import merkle_manifest, queries, token_alignment, web_archive
from gavel.session import new_work_dir


def digest(data) -> str:
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


# Web archives


def plain_records(pages):
    """page -> (bytes, digest, type, page it refers to)."""
    payloads = {page: (html or "").encode() for page, html in pages}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    out = {}
    for page, payload in payloads.items():
        again = len(payload) >= 100 and first[payload] != page
        out[page] = len(payload), digest(payload), "revisit" if again else "response", first[payload] if again else None
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archived_pages(spark, tables_dirs, name):
    rows = queries.archived_pages(spark, tables_dirs[name]).collect()
    want = plain_records([(row["page_id"], row["html"]) for row in table(tables_dirs[name], "pages")])
    assert {row.page_id: tuple(row[1:]) for row in rows} == want
    assert len(rows) == len(want)


def test_archives_of_odd_pages(spark):
    # Made up: copies, one of them just long enough to be shared, an address with a line end, NULLs, a repeated row.
    long, short = "<p>é</p>" * 5000, "x" * 99
    rows = [(5, "a", long), (3, "b\r\nX: y", long), (9, None, long), (9, None, long), (1, "c", short), (2, "c", short),
            (7, "d", short + "x"), (8, "d", short + "x"), (4, "e", None), (None, "f", long), (6, "g", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'clash' as id", "1 as first")
    folder = new_work_dir(spark, "test-archive")
    index = web_archive.write_archives(pages.repartition(2), folder, "2024-05-01T00:00:00Z")
    got = web_archive.read_records(index, folder).collect()
    assert len(got) == len(rows)
    want = plain_records([(page, html) for page, _, html in rows if page is not None])
    for row in got:
        if row.id is not None:
            _, sha, kind, refers_to = want[row.id]
            assert (row.payload_digest, row.record_type, row.refers_to) == (sha, kind, refers_to)
            assert (row.payload is None) == (kind == "revisit")
            assert kind == "revisit" or digest(bytes(row.payload)) == sha
    assert {row.url for row in got} == {"a", "b%0D%0AX:%20y", None, "c", "d", "e", "f", "g"}
    some = web_archive.read_records(index.where("id = 3"), folder).collect()
    assert [bytes(row.payload).decode() for row in some] == [long]
    assert web_archive.read_records(index.limit(0), folder).count() == 0


def test_bundles_are_plain_zstandard(tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FRAME_BYTES", 1000)
    filesystem, path = pa.fs.LocalFileSystem(), str(tmp_path / "a.warc.zst")
    records = [bytes([65 + i]) * size for i, size in enumerate((10, 985, 10, 5000, 1, 999))]
    writer = web_archive.BundleWriter(filesystem, path)
    places = [writer.add(record) for record in records]
    writer.close()
    reader = web_archive.BundleReader(filesystem, path)
    assert [reader.frame(frame)[at : at + len(record)] for (frame, at), record in zip(places, records)] == records
    assert len(reader.frames) == len({frame for frame, _ in places}) > 3
    with open(path, "rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as stream:
        assert stream.read() == b"".join(records)


# Merkle manifests


def plain_tree(leaves):
    """The root, and each leaf's path as (node numbers' siblings before, siblings after)."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 3
            paths[leaf].append((nodes[run:place], nodes[place + 1 : run + 3]))
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def plain_manifest(records):
    """records: (key, group, digest, found) -> key: (leaf, group root, root, joined siblings, root of its own version)."""
    groups = {}
    for row in sorted(records, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0])):
        groups.setdefault(row[1], []).append(row)
    trees = {name: plain_tree([row[2] for row in rows]) for name, rows in groups.items()}
    root, above = plain_tree([tree[0] for tree in trees.values()])
    out = {}
    for (name, rows), upper in zip(groups.items(), above):
        for row, lower in zip(rows, trees[name][1]):
            node = row[3] or row[2]
            for before, after in lower + upper:
                node = digest("".join([*before, node, *after]))
            joined = "".join("".join(before + after) for before, after in lower + upper)
            out[row[0]] = row[2], trees[name][0], root, joined, node
    return out


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest(spark, levels):
    # Made up: a group of 83 records, some changed, beside small ones and one without a name.
    sizes = {"b": 83, "B": 3, None: 4, "é": 1, "": 10, "z": 27}
    names = [name for name, size in sizes.items() for _ in range(size)]
    records = [(key * 7 % 1009, name, digest(str(key)), digest(f"new{key}") if key % 5 == 0 else None) for key, name in enumerate(names)]
    frame = spark.createDataFrame(records, "id bigint, part string, digest string, found string")
    got = merkle_manifest.manifest(frame.selectExpr("*", "'clash' as tree", "1 as n"), "id", "part", levels=levels)
    got = got.withColumn("siblings", merkle_manifest.siblings()).collect()
    want = plain_manifest(records)
    assert {row.id: (row.leaf, row.group_root, row.root, row.siblings, row.copies[-1]) for row in got} == want
    assert all(len(row.copies) == len(row.path) + 1 for row in got)
    assert all((row.copies[-1] == row.root) == (found is None) for row in got for key, _, _, found in records if key == row.id)


def test_manifests_of_few_records(spark):
    frame = spark.createDataFrame([(1, None, digest("a"), None)], "id bigint, part string, digest string, found string")
    (row,) = merkle_manifest.manifest(frame, "id", "part").collect()
    assert (row.leaf, row.group_root, row.root, row.path, row.copies) == (*[digest("a")] * 3, [], [digest("a")])
    assert merkle_manifest.manifest(frame.limit(0), "id", "part").count() == 0
    twice = merkle_manifest.manifest(frame.union(frame), "id", "part").collect()
    assert [row.root for row in twice] == [digest(digest("a") * 2)] * 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_manifest_proofs(spark, tables_dirs, name):
    def leaf(row, text):
        fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))

    records = []
    for row in table(tables_dirs[name], "documents"):
        text = row["text"]
        changed = text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0
        records.append((row["doc_id"], row["source"], leaf(row, text), leaf(row, text.replace("\n", "")) if changed else None))
    want = {
        key: (leaf, subroot, root, digest(joined), folded, folded == root)
        for key, (leaf, subroot, root, joined, folded) in plain_manifest(records).items()
    }
    got = queries.manifest_proofs(spark, tables_dirs[name]).collect()
    assert {row.doc_id: tuple(row[1:]) for row in got} == want


# Token links


def plain_links(texts):
    """For each text: n_a, n_b, groups and links, from whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    out = []
    for text in texts:
        a = a_model.encode(f" {text or ''}", add_special_tokens=False)
        a_ids, b = a.ids, b_model.encode(text or "")
        a_bytes = [bytes(map(alphabet.__getitem__, token)) for token in a.tokens]
        b_bytes = []
        for i in b:
            piece = b_model.id_to_piece(i)
            b_bytes.append(bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode())
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            out.append((0, 0, [], []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a_ids[i:to_i], b[j:to_j]))
            links.append((a_ids[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        out.append((len(a_ids), len(b), groups, links))
    return out


def plain_scores(found):
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    rows = []
    for n_a, n_b, groups, links in found:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        n_best = sum(counts[link] == best[link[1]] for link in links)
        rows.append((n_a, n_b, len(groups), len(links), n_best, sum(map(counts.__getitem__, links)), text))
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_token_links(spark, tables_dirs, name):
    docs = table(tables_dirs[name], "documents")
    want = {
        row["doc_id"]: (*numbers, text and digest(text))
        for row, (*numbers, text) in zip(docs, plain_scores(plain_links([row["text"] for row in docs])))
    }
    assert {row.doc_id: tuple(row[1:]) for row in queries.token_links(spark, tables_dirs[name]).collect()} == want


def test_links_of_odd_texts(spark):
    # Made up: white space in odd places, strings of special tokens, text that a tokenizer changes, and many repeats.
    texts = [None, "", " ", "  a  b \n c\t ", "</s><|endoftext|> <s>", "a▁b", "naïve 漢字 😀  x", "a\x1c b", "the " * 3000, "x" * 5000,
             "don't\r\n  stop", "the the", "the the", "﻿ 　 . ", "a\x00b c"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'clash' as key", "1 as a")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs, bitmaps = token_alignment.align(frame.coalesce(1), *files)
    found = plain_links(texts)
    want = plain_scores(found)
    got = {row.doc_id: row for row in docs.collect()}
    assert [(got[i].n_a, got[i].n_b, got[i].n_groups, got[i].groups) for i in range(len(texts))] == [(*row[:3], row[6]) for row in want]
    counts = token_alignment.pair_counts(bitmaps)
    links, documents = Counter(), Counter()
    for *_, own in found:
        links.update(own)
        documents.update(set(own))
    assert {(row.a, row.b): (row.links, row.documents) for row in counts.collect()} == {pair: (links[pair], documents[pair]) for pair in links}
    scores = {row.slot: (row.n_best, row.count_sum) for row in token_alignment.document_scores(bitmaps, counts).collect()}
    assert [scores.get(got[i].slot, (0, 0)) for i in range(len(texts))] == [row[4:6] for row in want]
    empty, none = token_alignment.align(frame.limit(0), *files)
    assert empty.count() == none.count() == 0


class Recorded:
    """A tokenizer that keeps the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_are_encoded_together_and_once(monkeypatch):
    """New words share the texts that a tokenizer gets; one that keeps coming is encoded once, though others are forgotten."""
    monkeypatch.setattr(token_alignment, "CACHED_BYTES", 1 << 18)
    folder = os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    assert token_alignment.loaded_words(tuple(files)) is token_alignment.loaded_words(tuple(files))
    words = token_alignment.Words(*files)
    words.a = Recorded(words.a)
    # Made up: every text has words of its own, one that all share, and a line end.
    texts = [f"recurring {' '.join(f'word{500 * i + j}' for j in range(500))} end{i}\n" for i in range(12)]
    got = [words.align([text])[0] for text in texts]
    assert len(words.found) < 3000
    assert sum(text.split().count("recurring") for text in words.a.texts) == 1
    assert len(words.a.texts) < 12 * 10
    assert [row[:4] for row in got] == [(*row[:3], row[6]) for row in plain_scores(plain_links(texts))]


def test_blocks_of_links():
    """Dense and sparse bitmaps give back the documents of each pair, and how often each has it."""
    block = token_alignment.Block(3)
    own = [[(1, 2)] * (i % 4) + [(5, i % 7)] * (i % 3 == 0) for i in range(500)]
    packed = [b"".join((a * 10 + b).to_bytes(8, "little") for a, b in links) for links in own]
    block.add(packed[:200])
    block.add(packed[200:])
    got, kinds = Counter(), set()
    for batch in block.bitmaps(10):
        for row in batch.to_pylist():
            slots = token_alignment.slots_of(row["bitmap"], row["dense"])
            assert len(slots) == row["size"]
            kinds.add(row["dense"])
            for slot in slots.tolist():
                got[slot, row["a"], row["b"]] += 1 if row["plane"] == 0 else 1 << (row["plane"] - 1)
    assert got == Counter((i, a, b) for i, links in enumerate(own) for a, b in links)
    assert kinds == {True, False}
