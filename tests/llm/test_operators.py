"""Each corpus operator against a plain version of itself, on small rows that include odd ones."""

import base64
import time
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavel.llm import byte_bpe, chat_format, exact_dedup, html_text, ngram_join, quality, source_mixing, token_counts
from gavel.llm import url_filters, vector_search
from gavel.llm.components import connected_components


def bare(text):
    return (text or "").encode().translate(None, b" \t\n\x0b\x0c\r")


def test_exact_duplicates(spark, documents):
    rows = documents.collect()
    got = sorted(tuple(r) for r in exact_dedup.mark_duplicates(documents).collect())
    want = []
    for row in rows:
        equal = [r for r in rows if bare(r.text) == bare(row.text)]
        keep = min(equal, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        want.append((row.doc_id, keep, len(equal), keep == row.doc_id))
    assert got == sorted(want)
    assert exact_dedup.mark_duplicates(documents.limit(0)).count() == 0


def grams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates(spark, documents):
    sets = {r.doc_id: grams(r.text, 4) for r in documents.collect()}
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents).collect()}
    assert got == {key: (len(sets[key]), group[key]) for key in sets}
    assert ngram_join.similar_documents(documents.limit(0)).count() == 0


def test_large_family_of_near_copies_is_one_group(spark):
    """More near copies than one task compares at a time, each with a word of its own."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words, f"own{i}"])) for i in range(2 * ngram_join.BLOCK + 5)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_a_family_of_short_texts_is_sent_once(spark, monkeypatch):
    """The blocks of a family are as large as its texts allow, as each text is sent to every block."""
    kept, store = {}, ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, purpose: kept.setdefault(purpose, store(df, purpose)))
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"own{i}"])) for i in range(300)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}
    assert [r.blocks for r in kept["ngram-blocks"].collect()] == [1]


def test_the_bitmap_of_shared_ngrams_grows_with_their_number():
    assert ngram_join.filter_bits(1000) == 24
    assert 1 << ngram_join.filter_bits(10_000_000) >= 80_000_000
    assert ngram_join.filter_bits(10**9) == 27


def test_a_passage_that_many_texts_share_makes_no_family_of_them(spark):
    """As in a large corpus, the table of buckets tells no n-gram from another here."""
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(200))) for i in range(60)]
    table = np.zeros(1 << ngram_join.TABLE_BITS, dtype=np.uint8)
    source = spark.createDataFrame(rows, "key bigint, text string")
    prefixes = ngram_join.rare_prefixes(source, table, 4, 85)
    assert prefixes.select("set_id").distinct().count() == 60
    assert prefixes.groupBy("token").count().where(F.col("count") > ngram_join.COMMON).count() == 0


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(31, 30), (30, 30), (30, 32)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(21)] + [(i, 30) for i in (30, 31, 32)]


def test_bpe_equals_the_reference_encoder(spark, documents, ranks):
    lines = (line.split() for line in open(ranks, "rb"))
    table = {base64.b64decode(token): int(rank) for token, rank in lines}
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(spark, ranks)
    for row in documents.select("text", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")


def test_white_space_at_the_end_is_one_piece():
    """With tokens for runs of white space, which the published rank files lack."""
    tokens = [bytes([value]) for value in range(256)] + [b"  ", b"\n ", b"   ", b" a"]
    table = {token: rank for rank, token in enumerate(tokens)}
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = ["  ", "a  ", "\n ", "a b\n ", "a   ", " ", "a ", "", "  a", "a  a", "a a "]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in byte_bpe.Vocabulary(tokens).encode(texts)]
    assert got == [known.encode_ordinary(text) for text in texts]


def test_token_counts_answer_every_limit(spark):
    lengths = [0, 3, 3, 5, 9000, None]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int"))
    real = [n or 0 for n in lengths]
    for row in token_counts.context_limits(histogram).collect():
        assert row.truncated_tokens == sum(min(n, row.length) for n in real)
        assert row.tokens_from == sum(n for n in real if n >= row.length)
        assert row.total_tokens == sum(real)
        assert abs(row["quantile"] - sum(n <= row.length for n in real) / len(real)) < 1e-9
    assert token_counts.context_limits(histogram.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, documents):
    sized = documents.select("doc_id", "source", source_mixing.n_words(F.col("text")).alias("size")).where("doc_id != 12")
    sizes = Counter()
    for row in sized.collect():
        sizes[row.source] += row["size"]
    targets = source_mixing.source_targets(dict(sizes))
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    parts = source_mixing.mix_sources(sized, targets, block_words=7, shard_slots=50)
    rows = parts.collect()
    assert sorted(rows) == sorted(source_mixing.mix_sources(sized, targets, block_words=7, shard_slots=50).collect())
    taken, source, size = Counter(), {}, {}
    for row in sized.collect():
        source[row.doc_id], size[row.doc_id] = row.source, row["size"]
    for row in rows:
        taken[row.doc_id] += row.n_words
    assert all(taken[key] <= 2 * size[key] for key in taken)
    for name, target in targets.items():
        assert sum(n for key, n in taken.items() if source[key] == name) == int(target)
    texts = source_mixing.mixed_texts(documents.where("doc_id != 12"), parts)
    assert sum(len(row.text.encode().split()) for row in texts.collect()) == sum(taken.values())


def test_permutation_visits_each_block_once():
    for n in (1, 2, 5, 100, 1025):
        index = np.arange(n)
        assert sorted(source_mixing.permute(index, np.ones(n, int), n, 3)) == index.tolist()


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 6).tolist()) for i in range(150)] + [(500, None), (501, [1]), (502, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.top_k(table, table.where("vec_id % 50 = 0"), k=7).collect()
    full = {i: np.array((v + [0] * 6)[:6]) for i, v in rows if v is not None}
    want = set()
    for query in (0, 50, 100):
        best = sorted((-int(full[query] @ v), i) for i, v in full.items() if i != query)[:7]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, got)) == want


def test_scaled_vectors_leave_out_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>").select(vector_search.scaled(F.col("v")).alias("v"))
    assert [row.v for row in table.collect()] == [[32, -1], None, None, None, None]


def test_url_verdicts_follow_rules_then_links(spark):
    rules = [url_filters.Rule("allow", "com"), url_filters.Rule("block", "bad.com", "/x/"), url_filters.Rule("block", "evil.org")]
    links = '<a href="https://evil.org/1">a</a> <a href=//EVIL.org/2>b</a>'
    rows = [
        (1, "http://Good.com/a?b", ""), (2, "http://sub.bad.com/x/y#z", None), (3, "https://evil.org/", ""),
        (4, "http://farm.net/p", links), (5, "http://quiet.net", ""), (6, None, ""), (7, "no address", ""),
    ]
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("sub.bad.com", "/x/y", "bad.com/x/", "block"),
        3: ("evil.org", "/", "evil.org/", "block"), 4: ("farm.net", "/p", None, "block"),
        5: ("quiet.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
    }


def test_distrust_spreads_alike_in_small_and_large_tables(spark):
    """A chain of links to a blocked host, a pair that link to each other, and any number of allowed pages without links."""
    rules = [url_filters.Rule("allow", "com"), url_filters.Rule("block", "evil.org")]
    chain = ["evil.org", "a.net", "b.net", "c.net", "d.net", "e.net", "f.net"]
    rows = [(i, f"http://{host}/", f'<a href="http://{chain[i - 1]}/">') for i, host in enumerate(chain) if i]
    rows += [(0, "http://evil.org/", ""), (7, "http://x.net", "<a href=//y.com>"), (8, "http://y.com", "<a href=//x.net>")]
    linked = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    quiet = spark.range(100, 3100).selectExpr("id as page_id", "concat('http://h', id, '.com/') as url", "'' as html")
    for pages in (linked, linked.union(quiet)):
        judged = url_filters.judge_urls(pages, rules).where("verdict = 'block'")
        # 0.85 ** 4 of a page reaches d.net, which is more than half of its one page; e.net gets less.
        assert {r.host for r in judged.collect()} == set(chain[:5])


def test_main_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
        "<div class='post-12'><h1>Head &amp; all</h1><p>One <b>two</b><br>three\n four<p>Five<script>x('</p>')</script>"
        "<div class='share'>share</div></div><div id='comments'><p>First!</p></div><footer>(c)"
    )
    short = "<body><div class='post-7'>Short</div><div class='more'><p>A longer list of other things to read</p></div>"
    rows = [(1, "a", page), (2, "a", page), (3, "a", short), (4, "a", None), (5, "b", "plain  text"), (6, "b", "<p")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(table, F.col("url")).collect()}
    article = "Head & all\n\nOne two three four\n\nFive"
    whole = "Short\n\nA longer list of other things to read"
    assert got == {1: article, 2: article, 3: whole, 4: "", 5: "plain text", 6: ""}


def test_main_text_keeps_the_whole_article(spark):
    """Headings, small sections and what surrounds a table stay, also where other pages of the host have less."""
    long, short = "many words " * 20, "few words"
    pages = [
        (f"<article><h1>Head</h1><div class=body><p>{long}</p></div></article><p>{short}</p>", ["Head", long]),
        (f"<main><section class=a>{long}</section><section class=b>{short}</section></main>", [long, short]),
        (f"<p>{short}</p><table><tr><td>{long}</td></tr></table><p>{short}</p>", [short, long, short]),
        (f"<div class=text>{long}</div>", [long]), (f"<div class=text>{short}</div><div class=more>{long}</div>", [short, long]),
        (f"<div class=text>{long}</div><article>{short}</article>", [long, short]),
        (f"<article class=a>{long}</article><article class=b>{short}</article>", [long, short]),
    ]
    rows = [(i, url, html) for i, (html, _) in enumerate(pages) for url in (f"host {i}", "shared")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    for row in html_text.extract_text(table, F.col("url")).collect():
        want, got = [" ".join(block.split()) for block in pages[row.page_id][1]], row.text.split("\n\n")
        assert got == want if row.url != "shared" else set(got) >= set(want)


def test_main_text_survives_wrappers_named_like_boilerplate():
    """Around a page, a sidebar's name or a form is no reason to drop it; the sidebar and the comments inside still go."""
    text, side = "<h1>Head</h1><p>Some <b>words</b> of text</p>", "<div class=sidebar><p>Side</p></div>"
    comments = "<div id=comments><ol><li class=comment><article>First, and longer than all of the text!</article></ol></div>"
    for start, end in (
        ("<div class='layout has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form id=aspnetForm>", "</form>"),
        ("<form><div class='widget page'><span class=search-on>", "</span></div></form>"), ("", ""),
    ):
        for page in (
            f"{start}<article>{text}</article>{side}{comments}{end}", f"{start}<main>{text}</main>{side}{comments}{end}",
            f"<main><p></p>{start}<article>{text}</article>{side}{end}</main>", f"{start}<div>{text}</div>{side}{end}",
            f"{start}<article>{text}<span class=share>Share <span>it</span> now</span></article>{end}<div class=ad>{'Buy ' * 50}</div>",
        ):
            assert html_text.main_text(page, []) == "Head\n\nSome words of text", page


def test_quality_model_ranks_held_out_texts(spark):
    good = [(i, " ".join(f"w{(i * j) % 97}" for j in range(40)), 1) for i in range(2, 80)]
    bad = [(i, f"spam{i} " * 40, 0) for i in range(100, 150)]
    table = spark.createDataFrame([*good, *bad, (999, None, None)], "doc_id int, text string, quality int")
    model = quality.fit_quality(table.where("doc_id % 2 = 0"), table.select("doc_id", "quality"))
    scored = table.select("doc_id", "quality", model.score()("text").alias("s")).collect()
    assert all((row.s >= model.threshold) == (row.quality == 1) for row in scored if row.quality is not None)
    assert all(0 <= row.s <= 1 for row in scored)
    assert quality.fit_quality(table.limit(0), table.select("doc_id", "quality")).threshold == 0.3


def test_conversations_read_back(spark):
    # Made-up turns that try to break out of their place.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\. \\ <s> [[INST]"), (2, 0, "assistant", None),
        (2, None, None, "x"), (2, 0, "tool[SAYS]", "[/TURN]"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    segments = chat_format.format_conversations(table)
    formatted = {(r.conv_id, r.turn_index): "" for r in segments.collect()}
    for row in segments.collect():
        formatted[row.conv_id, row.turn_index] += row.text
    read = [chat_format.INSTRUCTION_TEMPLATE.read_turn(formatted[key]) for key in sorted(formatted)]
    assert read == [("user", turns[0][3]), ("assistant", turns[1][3]), ("", "x"), ("assistant", ""), ("tool[SAYS]", "[/TURN]")]
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.in_order) for r in chat_format.conversation_digests(segments).collect()}
    assert got == {1: (2, len(turns[1][3]), True), 2: (3, 0, False)}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="[]</>INSTYays\\. ", max_size=30))
def test_escapes_are_reversible_and_hide_control_strings(text):
    template = chat_format.INSTRUCTION_TEMPLATE
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not template.controls.search(escaped)


def test_sections_of_an_article_stay_whatever_their_names():
    # Made up: names that hold a word for boilerplate beside their subject, and names that are nothing else.
    kept = ["<section id='search-methods'>{}</section>", "<p class='notice'>{}</p>", "<div class='related-work'>{}</div>",
            "<table class='widget-prices'><tr><td>{}</table>", "<div class='menu-of-the-day'>{}</div>"]
    dropped = ["<div class='ad-box'>{}</div>", "<div id='comments'>{}</div>", "<div class='relatedPosts x1'>{}</div>", "<form>{}</form>"]
    page = "".join(f"<p>text {i}</p>{part.format(f'part {i}')}" for i, part in enumerate(kept + dropped))
    found = html_text.main_text(f"<body><nav>menu</nav><article>{page}</article></body>", []).split("\n\n")
    assert [block for block in found if block.startswith("part")] == [f"part {i}" for i in range(len(kept))]
    assert len(found) == 2 * len(kept) + len(dropped)


def test_deeply_nested_pages_take_time_in_step_with_their_length():
    """Made-up page whose elements are never closed, with end tags that match nothing."""
    page = "<article>" + "<div><p>a" * 16_000 + "</ul>" * 16_000
    begun = time.process_time()
    assert html_text.main_text(page, []) == "\n\n".join("a" * 16_000)
    assert time.process_time() - begun < 5
