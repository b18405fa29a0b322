"""Main text of web pages, by paths to it that the pages of a host agree on.

Each page votes for the container that holds its text; the path to it, tags
and classes without numbers, is what pages of one host share.  The paths that
win on a host then say where its pages keep their text, as far as a page's own
article lies in there: only boilerplate and what surrounds the article go.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gavel.llm.common import limit_batches, stored

# Comments, elements whose content isn't markup, tags, and other declarations.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|textarea|title|svg|math|iframe|noscript|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td center".split())
# What a start tag ends where it was left open; other blocks end a paragraph.
ENDS = {
    "li": ("p", "li"),
    "tr": ("p", "tr"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
}
BOILERPLATE_TAGS = frozenset("nav footer aside button select dialog menu head".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu".split())
# Words of class and id attributes that name what is not the article, or what a wrapper of the whole page has inside.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice notices notification popup modal overlay subscribe subscription newsletter signup login social share"
    " sharing related recommended menu nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets footer"
    " masthead topbar toolbar comment comments commentlist reply replies disqus respond pagination pager search skip"
    .split()
)
# Words that go with those without naming anything: `ad-box` is an advert, `menu-of-the-day` is not a menu.
PLAIN_NAMES = frozenset(
    "area article articles bar block bottom box button buttons col column container content entry form group icons inline"
    " inner item items js left link links list main module outer panel post posts right row section site slot stories"
    " story text thread title top unit wrap wrapper".split()
)
# Elements that hold an article's own text, whatever they are called.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NUMBER = re.compile(r"\d+")
BODY = "body"


class Container:
    """The containers of a page with one path: ``name`` is a digest of the path, of the same length at any depth."""

    __slots__ = ("above", "depth", "name", "parts")

    def __init__(self, above: Container | None, step: str) -> None:
        self.above, self.depth = above, above.depth + 1 if above else 0
        self.name = xxhash.xxh3_128_hexdigest(f"{above.name}>{step}") if above else step
        self.parts: dict[str, Container] = {}

    def part(self, step: str) -> Container:
        """The containers right below with this tag and these classes."""
        if step not in self.parts:
            self.parts[step] = Container(self, step)
        return self.parts[step]


class Block(NamedTuple):
    """A run of text, its container, and its outermost article or main element, None outside one."""

    container: Container
    article: Container | None
    text: str


class Place(NamedTuple):
    """Where a text lies: as in ``Block``, whether in boilerplate, and the doubtful elements around it.

    ``by_main`` and ``by_article`` are the doubtful elements around its main
    and its outermost article element, None outside one.
    """

    container: Container
    article: Container | None = None
    skipped: bool = False
    doubts: tuple[int, ...] = ()
    by_main: tuple[int, ...] | None = None
    by_article: tuple[int, ...] | None = None


def is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is something other than the article, by its tag or role, or hidden."""
    if tag in BOILERPLATE_TAGS or attributes.get("role", "").lower() in BOILERPLATE_ROLES:
        return True
    return attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")


def is_doubtful(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is boilerplate unless it wraps the article: a form, a header, or so named by class or id."""
    if tag in ("html", "body", "main", "article"):
        return False
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    named = [{name.lower() for name in NAME.findall(label)} for label in labels]
    if tag == "form":
        return True
    if in_article:
        # Here a name must say nothing else, as sections are named for their subjects.
        pure = (words for words in named if words <= BOILERPLATE_NAMES | PLAIN_NAMES)
        return tag not in TEXT_TAGS and any(not words.isdisjoint(BOILERPLATE_NAMES) for words in pure)
    names = set().union(*named)
    return not names.isdisjoint(BOILERPLATE_NAMES) or tag == "header" or "header" in names


def blocks(html: str) -> list[Block]:
    """The text blocks of a page without boilerplate."""
    stack = [("", Place(Container(None, BODY)))]
    # How many elements of each tag are open, so that stray end tags need no search.
    opened: Counter[str] = Counter()
    runs: list[list[tuple[str, Place]]] = [[]]
    at = doubtful = 0

    for token in TOKEN.finditer(html):
        if at < token.start() and not stack[-1][1].skipped:
            runs[-1].append((html[at : token.start()], stack[-1][1]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            runs[-1].append((" ", stack[-1][1]))
        elif tag not in INLINE and runs[-1]:
            runs.append([])
        if tag in VOID:
            continue
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0) if opened[tag] else 0
            if depth and (tag not in INLINE or depth == len(stack) - 1):
                opened.subtract(name for name, _ in stack[depth:])
                del stack[depth:]
            continue
        if tag not in INLINE and stack[-1][0] in ENDS.get(tag, ("p",)):
            opened[stack.pop()[0]] -= 1
        above, place = stack[-1]
        attributes = _attributes(token["attributes"]) if token["attributes"] else {}
        if not place.skipped:
            if is_boilerplate(tag, attributes):
                place = place._replace(skipped=True)
            elif is_doubtful(tag, attributes, place.article is not None):
                doubtful += 1
                place = place._replace(doubts=(*place.doubts, doubtful))
            elif tag in INLINE and above not in INLINE:
                continue
        if tag in CONTAINERS and tag not in ("html", BODY):
            classes = ".".join(sorted(NUMBER.sub("#", attributes.get("class", "")).split()))
            place = place._replace(container=place.container.part(f"{tag}.{classes}" if classes else tag))
        if tag in ("article", "main"):
            place = place._replace(article=place.article or place.container)
            if getattr(place, f"by_{tag}") is None:
                place = place._replace(**{f"by_{tag}": place.doubts})
        stack.append((tag, place))
        opened[tag] += 1
    if not stack[-1][1].skipped:
        runs[-1].append((html[at:], stack[-1][1]))

    kept = _wrappers([text for run in runs for text in run]) if doubtful else set()
    found = []
    for run in runs:
        joined = "".join([text for text, place in run if not place.doubts or kept.issuperset(place.doubts)])
        if words := (unescape(joined) if "&" in joined else joined).split():
            found.append(Block(run[0][1].container, run[0][1].article, " ".join(words)))
    return found


def _wrappers(texts: list[tuple[str, Place]]) -> set[int]:
    """The doubtful elements that wrap an article or main element, or most of the text of a page without these.

    Sidebars and comments can hold article elements too, so those with the
    fewest doubtful elements around them count, and on pages with a main
    element only those inside it.
    """
    places = {id(place): place for text, place in texts if not text.isspace()}.values()
    mains = [place for place in places if place.by_main is not None]
    articles = [place.by_article for place in mains or places if place.by_article is not None]
    kept: set[int] = set()
    for around in ([place.by_main for place in mains], articles):
        fewest = min(map(len, around), default=0)
        kept.update(*[doubts for doubts in around if len(doubts) == fewest])
    if mains or articles:
        return kept
    sizes: Counter[int] = Counter()
    for text, place in texts:
        size = sum(map(len, text.split()))
        for doubt in (0, *place.doubts):
            sizes[doubt] += size
    return {doubt for doubt, size in sizes.items() if 2 * size > sizes[0]}


def _attributes(source: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(source)}


def _all_above(containers: set[Container]) -> list[Container]:
    """The containers and all around them, innermost first."""
    found = set()
    for container in containers:
        while container is not None and container not in found:
            found.add(container)
            container = container.above
    return sorted(found, key=lambda container: -container.depth)


def _around(containers: set[Container]) -> Container:
    """The smallest container that holds all of ``containers``."""
    held: Counter[Container] = Counter(containers)
    for container in _all_above(containers):
        if held[container] == len(containers):
            return container
        held[container.above] += held[container]
    raise ValueError("no containers")


def best_container(found: list[Block]) -> Container:
    """The outermost article or main element, or the smallest container that holds all blocks.

    Several such elements count as what holds them all.  They don't count where
    they have less than half of the page's text, as teasers beside it do.
    """
    in_articles = sum(len(block.text) for block in found if block.article)
    if 2 * in_articles < sum(len(block.text) for block in found):
        return _around({block.container for block in found})
    return _around({block.article for block in found if block.article})


def _below(found: list[Block], top: Container) -> list[Block]:
    """The blocks inside ``top``."""
    inside = {top}
    for container in reversed(_all_above({block.container for block in found})):
        if container.above in inside:
            inside.add(container)
    return [block for block in found if block.container in inside]


def main_text(html: str, winners: list[str]) -> str:
    """The page's blocks below its own best container, or below the first of ``winners`` that has all of those."""
    found = blocks(html)
    if not found:
        return ""
    chosen = best_container(found)
    if chosen.name not in winners:
        around = {container.name: container for container in _all_above({chosen})}
        chosen = next((around[winner] for winner in winners if winner in around), chosen)
    return "\n\n".join(block.text for block in _below(found, chosen))


def extract_text(
    pages: DataFrame, host: Column, key: str = "page_id", html: str = "html", keep: tuple[str, ...] = ("url",)
) -> DataFrame:
    """The main text of every page: ``key``, the columns ``keep``, text, n_chars.

    Two line breaks part the blocks of a text, such as headings and paragraphs.
    ``host`` groups the pages that share a layout.  A host's winning paths
    are those with a tenth or more of its pages' votes, each weighted by the
    length of the text it found.  NULL and empty pages have the empty text, as
    have pages that consist of boilerplate.  Repeated rows are pages of their
    own.  Votes are summed up before they are shuffled, and pages meet the
    winners of their host in a join that is broadcast while they are few.
    """
    limit_batches(pages.sparkSession)
    vote = StructType([StructField("path", StringType()), StructField("chars", LongType())])

    def page_vote(source: str) -> dict[str, str | int] | None:
        if not (found := blocks(source)):
            return None
        best = best_container(found)
        return {"path": best.name, "chars": sum(len(block.text) for block in _below(found, best))}

    @F.arrow_udf(vote)
    def votes(sources: pa.Array) -> pa.Array:
        rows = [page_vote(source.as_py() or "") for source in sources]
        return pa.array(rows, pa.struct([("path", pa.string()), ("chars", pa.int64())]))

    @F.arrow_udf(StringType())
    def texts(sources: pa.Array, winners: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py() or "", w.as_py() or []) for s, w in zip(sources, winners)], pa.string())

    cast = pages.select(host.alias("host"), votes(html).alias("vote")).where("vote.path is not null")
    counts = stored(cast.groupBy("host", "vote.path").agg(F.sum("vote.chars").alias("chars")), "path-votes")
    whole = counts.groupBy("host").agg(F.sum("chars").alias("all"))
    strong = counts.join(whole, "host").where("chars * 10 >= all")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("chars")).alias("order"), "path")))["path"]
    winners = stored(strong.groupBy("host").agg(ranked.alias("winners")), "path-winners")

    columns = [F.col(name) for name in (key, *keep)]
    joined = pages.select(*columns, F.col(html).alias("_html"), host.alias("_host"))
    joined = joined.join(winners, F.col("_host") == winners["host"], "left")
    extracted = joined.select(key, *keep, texts("_html", "winners").alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))
