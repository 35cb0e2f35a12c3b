"""Main text of web pages by consensus paths per host.

Every page is parsed into text blocks with the containers around them, without menus, notices,
marked adverts, reader comments and lists of links.  A container scores by what it holds of the
text in article elements, else of that from the main heading on, else of all text; the smallest
one that holds everything is the article.  Containers are named by their generalised path: tag
and class names from the body down, digits folded.  Each page votes for its article's path,
Spark counts the votes per host, and the pages are read again with the paths that their host's
pages share, one for each template.  So a page with little text of its own still yields its
article and not a longer advert.  A section whose text repeats on the host's other pages is
no part of an article either, whatever its class says.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
_CLASSES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split())
RAW = frozenset("script style textarea title xmp iframe noframes noembed".split())
# Elements that never hold article text.
SKIPPED_TAGS = RAW | frozenset(
    "head nav header footer aside noscript template button select option svg math canvas object audio video dialog menu".split())
# Elements of an article that may have a header of their own, which holds its title.
ARTICLE_TAGS = frozenset("article main".split())
# Words in class, id or role that mark menus, notices, adverts, reader comments and the like.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices outbrain pager pagination popup promo promoted promotion recommended related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe taboola toolbar".split())
# Words that may stand beside them in an id; any other makes it the anchor of a heading (related-work).
PART_WORDS = frozenset("area bar block bottom box button buttons container content form left link links list main panel right section top widget wrap wrapper".split())
# A start tag in the first set ends an open element named in the second, as HTML allows leaving out end tags.
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
# Words before a skipped word that make it something the element has or lacks: has-sidebar, with-comments.
MODIFIERS = frozenset("has have with no not without hide hides".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p blockquote pre li".split())
# A path that fewer of a host's pages share is no template of its own.
LEAST_SHARE = 0.001
LISTS = frozenset("ul ol dl table tbody thead tfoot select".split())


@dataclass
class Container:
    """An open or closed element; ``outer`` names the inline elements open around it."""

    tag: str
    path: str
    parent: int
    skipped: bool
    marked: bool = False
    outer: list[str] = field(default_factory=list)
    in_article: bool = False


@dataclass
class Page:
    """Containers of a page and its text as (container, text, length of its links, block).

    A block that a skipped inline element interrupts comes in several pieces.
    """

    containers: list[Container] = field(default_factory=lambda: [Container("", "body", 0, False)])
    pieces: list[tuple[int, str, int, int]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page, however broken, into containers and the text that is not skipped."""
    page = Page()
    open_at, inline, parts, linked, block = 0, [], [], 0, 0
    position = 0

    def end_piece() -> None:
        nonlocal linked
        text = html.unescape("".join(parts))
        words = " ".join(text.split())
        if (words or (text and page.pieces and page.pieces[-1][3] == block)) and not page.containers[open_at].skipped:
            edges = [" " if edge.isspace() else "" for edge in (text[0], text[-1])]
            page.pieces.append((open_at, words.join(edges), min(linked, len(words)), block))
        parts.clear()
        linked = 0

    while position < len(source):
        found = _MARKUP.search(source, position)
        text = source[position : found.start() if found else len(source)]
        if text:
            parts.append(text)
            linked += len(text) if "a" in inline else 0
        if found is None:
            break
        position = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or (tag in INLINE and tag in VOID):
            continue
        if tag in INLINE and found["close"] and tag in inline:
            del inline[len(inline) - 1 - inline[::-1].index(tag) :]
            continue
        if tag in INLINE and not found["close"] and not _is_marked(found["attributes"]):
            inline.append(tag)
            continue
        end_piece()
        block += tag not in INLINE
        if found["close"]:
            at = open_at
            while at and page.containers[at].tag != tag:
                at = page.containers[at].parent
            if at:
                open_at, inline = page.containers[at].parent, page.containers[at].outer
        elif tag not in VOID:
            if tag not in INLINE:
                above = _after_implied_ends(page, open_at, tag)
                while open_at != above:
                    open_at, inline = page.containers[open_at].parent, page.containers[open_at].outer
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, position)
                position = end.end() if end else len(source)
            else:
                page.containers.append(_container(page.containers[open_at], open_at, tag, found["attributes"], inline))
                open_at, inline = len(page.containers) - 1, []
    end_piece()
    _drop_marked(page)
    return page


def _is_marked(attributes: str) -> bool:
    """Whether class, id or role say that the element is, not has, something without article text."""
    if "=" not in attributes:
        return False
    for kind, value in _CLASSES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [word.lower() for word in _WORDS.findall(name)]
            if kind.lower() == "id" and not SKIPPED_WORDS | PART_WORDS >= set(words):
                continue
            for word in words:
                if word in MODIFIERS:
                    break
                if word in SKIPPED_WORDS:
                    return True
    return False


def _container(parent: Container, parent_at: int, tag: str, attributes: str, inline: list[str]) -> Container:
    classes = [value.strip("\"'").split() for name, value in _CLASSES.findall(attributes) if name.lower() == "class"]
    name = ".".join([tag, *sorted({re.sub(r"\d+", "0", c) for group in classes for c in group})])
    whole = tag in ("html", "body")
    path = parent.path if whole else f"{parent.path}>{name}"
    skipped = tag in SKIPPED_TAGS and not (tag == "header" and parent.in_article)
    marked = not whole and tag not in HEADINGS and (tag == "form" or _is_marked(attributes))
    return Container(tag, path, parent_at, parent.skipped or skipped, marked, inline, parent.in_article or tag in ARTICLE_TAGS)


def _drop_marked(page: Page) -> None:
    """Skip the marked containers and forms with their text, but not a layout wrapper named after one of its parts.

    A wrapper holds most of the page's paragraph text, and the article's heading or element
    with it; without these it must hold nearly all of that text.
    """
    containers = page.containers
    if not any(c.marked for c in containers):
        return
    held, article, paragraph = [0] * len(containers), [False] * len(containers), [False] * len(containers)
    for i, c in enumerate(containers):
        paragraph[i] = c.tag in PARAGRAPHS or (c.tag in INLINE and paragraph[c.parent])
        article[i] = c.tag == "main" or (c.tag in ("h1", "article") and not c.marked)
    for at, text, linked, _ in page.pieces:
        held[at] += max(0, len(text) - 2 * linked) if paragraph[at] else 0
    total = sum(held)
    for i in range(len(containers) - 1, 0, -1):
        c = containers[i]
        if c.marked and 2 * held[i] > total and (article[i] or 10 * held[i] >= 9 * total):
            c.marked = False
        held[c.parent] += held[i]
        article[c.parent] |= article[i] and not c.marked and not c.skipped
    for c in containers[1:]:
        c.skipped = c.skipped or c.marked or containers[c.parent].skipped
    page.pieces = [piece for piece in page.pieces if not containers[piece[0]].skipped]


def _after_implied_ends(page: Page, at: int, tag: str) -> int:
    """The open container once a start tag has closed what it implies: a paragraph, a list item, a cell."""
    above = at
    while page.containers[above].tag in INLINE:
        above = page.containers[above].parent
    if page.containers[above].tag == "p":
        at = page.containers[above].parent
    ends = IMPLIED_ENDS.get(tag)
    above = at
    while ends and above and page.containers[above].tag not in LISTS:
        if page.containers[above].tag in ends:
            at = page.containers[above].parent
        above = page.containers[above].parent
    return at


def _block_container(page: Page, at: int) -> int:
    """The container that a paragraph or heading speaks for: the one around it."""
    while page.containers[at].tag in INLINE or (page.containers[at].tag in PARAGRAPHS and at):
        at = page.containers[at].parent
    return at


def _shared_container(page: Page) -> int | None:
    """The smallest container around all article text of a page; None when the page has no text.

    Blocks that are mostly links count only if there are no others, a main heading even as a link.
    """
    containers = page.containers
    pieces = [at for at, text, linked, _ in page.pieces if text.strip() and (len(text) > 2 * linked or containers[at].tag == "h1")]
    pieces = pieces or [at for at, *_ in page.pieces]
    title = next((i for i, at in enumerate(pieces) if containers[at].tag == "h1"), 0)
    shared: int | None = None
    for at in {_block_container(page, at) for at in [at for at in pieces if containers[at].in_article] or pieces[title:]}:
        shared = at if shared is None else shared
        while shared != at:
            # A container comes after the ones around it.
            shared, at = (containers[shared].parent, at) if shared > at else (shared, containers[at].parent)
    return shared


def article_path(page: Page) -> str | None:
    """Path of a page's own article."""
    shared = _shared_container(page)
    return None if shared is None else page.containers[shared].path


def sections(page: Page) -> list[dict]:
    """Path and text hash of each container, lists aside, directly under the one around a page's article text.

    What stands in an article element is the author's own and is not listed.
    """
    shared, texts = _shared_container(page), {}
    for at, text, *_ in page.pieces:
        at = _block_container(page, at)
        while at and page.containers[at].parent != shared:
            at = page.containers[at].parent
        if at and page.containers[at].tag not in LISTS and not page.containers[at].in_article:
            texts[at] = f"{texts.get(at, '')} {text}"
    return [{"path": page.containers[at].path, "text": _digest(text)} for at, text in texts.items()]


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def without_repeated(page: Page, repeated: list[str]) -> None:
    """Drop the sections whose text other pages of the host repeat, unless they hold most of the page."""
    foreign = [False] * len(page.containers)
    for i, container in enumerate(page.containers):
        foreign[i] = container.path in repeated or (i > 0 and foreign[container.parent])
    kept = [piece for piece in page.pieces if not foreign[piece[0]]]
    if 2 * sum(len(text) for _, text, *_ in kept) > sum(len(text) for _, text, *_ in page.pieces):
        page.pieces = kept


def main_text(page: Page, paths: list[str] | None) -> str:
    """Text of a page's article, given the paths its host's pages share, the most common first.

    A page whose own path is not among them yields what stands at the first of them that holds
    text, or its own article where none does.
    """
    path = article_path(page)
    if paths and path not in paths:
        holding = set()
        for at in {at for at, *_ in page.pieces}:
            while at:
                holding.add(page.containers[at].path)
                at = page.containers[at].parent
        path = next((p for p in paths if p in holding), path)
    inside = [False] * len(page.containers)
    for i, container in enumerate(page.containers):
        inside[i] = container.path == path or (i > 0 and inside[container.parent])
    texts, last = [], None
    for at, text, _, block in page.pieces:
        if inside[at]:
            texts.append(text if block == last else f" {text}")
            last = block
    return " ".join("".join(texts).split())


def _pages(column: pa.Array) -> Iterator[Page]:
    for value in column.cast(pa.binary()):
        yield parse(value.as_buffer().to_pybytes().decode("utf-8", "replace") if value.is_valid else "")


def host(url_col: str):
    """Lower-case host of a URL, with or without a scheme; null when there is none."""
    name = F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """What the pages of a host agree on: ``host``, its article ``paths``, the most common first, and ``repeated`` ones.

    A path counts when two pages and a thousandth of the host's pages have it, or when no
    path of the host has more.  A section's path is ``repeated`` when different pages have it
    with at most half as many different texts; copies of a page count as one.
    """

    @F.arrow_udf("struct<path: string, page: long, sections: array<struct<path: string, text: long>>>")
    def vote(sources: pa.Array) -> pa.Array:
        return pa.array(
            [{"path": article_path(p), "page": _digest("".join(text for _, text, *_ in p.pieces)), "sections": sections(p)} for p in _pages(sources)],
            pa.struct([("path", pa.string()), ("page", pa.int64()), ("sections", pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64())])))]))

    cast = pages.select(host(url_col).alias("host"), vote(html_col).alias("v")).select("host", "v.*").filter("host is not null and path is not null").checkpoint()
    counts = cast.groupBy("host", "path").agg(F.count("*").alias("n")).checkpoint()
    hosts = counts.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "path")).alias("top"))
    common = (F.col("n") >= F.least(F.lit(2), "top.n")) & (F.col("n") >= LEAST_SHARE * F.col("pages"))
    shared = counts.join(hosts, "host").filter(common | (F.col("path") == F.col("top.path")))
    ranked = F.sort_array(F.collect_list(F.struct("n", "path")), asc=False)
    repeated = (
        cast.filter(F.size("sections") > 0).dropDuplicates(["host", "page"]).select("host", F.explode("sections").alias("s"))
        .groupBy("host", "s.path", "s.text").agg(F.count("*").alias("n"))
        .groupBy("host", "path").agg(F.sum("n").alias("n"), F.count("*").alias("texts"))
        .filter(F.col("n") >= 2 * F.col("texts")).groupBy("host").agg(F.collect_list("path").alias("repeated"))
    )
    return shared.groupBy("host").agg(ranked.alias("ranked")).join(repeated, "host", "left").select("host", F.col("ranked.path").alias("paths"), "repeated")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``, ``n_chars``.

    White space inside a block becomes one space and blocks are joined by one space.  A null,
    empty or textless page gives the empty text.  Pages without a host, and pages that lack
    their host's paths, use their own article.  Repeated rows come back repeated; other
    columns are ignored.  An empty table gives an empty result.
    """
    shared_dir(pages.sparkSession)
    winners = host_paths(pages, url_col, html_col).checkpoint()
    winners = winners.withColumnRenamed("host", "of_host")

    @F.arrow_udf("string")
    def text(sources: pa.Array, paths: pa.Array, repeated: pa.Array) -> pa.Array:
        texts = []
        for page, known, foreign in zip(_pages(sources), paths.to_pylist(), repeated.to_pylist()):
            if foreign:
                without_repeated(page, foreign)
            texts.append(main_text(page, known))
        return pa.array(texts, pa.string())

    located = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html")).join(
        bounded_broadcast(winners), host(url_col) == F.col("of_host"), "left")
    return located.select(id_col, url_col, text("_html", "paths", "repeated").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored web pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
