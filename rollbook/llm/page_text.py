"""Main text of web pages, from page templates deduced for each host.

Elements, told apart by their path from the root, and text blocks are tokens. Tokens that share their
occurrence vector over the host's pages form an equivalence class. Text in the class of the element
around it is a label and belongs to the template, as does text that stands once on nearly every page.
Other text fills slots. Classes nest as their elements do, so pages of one host may have layouts of their
own. A page's main slots are those below the innermost element that its layout has once and that holds
most of the text outside links on the pages that have it.

Article and main elements are evidence for where the main slots end: if the template's element lies in
one, all of that belongs to the main text, and if it holds some, only they do. Pages without a template,
such as the only page of a host, have nothing but this evidence.

Pages with the same text, links aside, are copies and count as one page, so no text gets into
the template by being copied.

No task gathers a host's pages. A vector is a checksum over (page, occurrences), which Spark aggregates
before the shuffle. A template holds only tokens that a fixed share of the pages have, so it is at most
a few times as large as a page, whatever the size of the host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.words import text_groups

#: Tokens are in the template if so large a share of a host's pages has them.
TEMPLATE_SHARE = 0.2
#: Text is in the template if it stands once on so large a share of at least so many different pages ...
FIXED_SHARE, FIXED_PAGES = 0.9, 5
#: ... but stays on pages of whose text this would take more than so much.
MOST_FIXED = 0.5
#: Share of the text outside links that an element must hold to be the main element.
MAIN_SHARE = 0.6
#: Elements that may be it. Others, such as a long quotation, are part of a text.
CONTAINERS = frozenset("article body center div form main section td".split())
MENU_LINKS = 0.6

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe title textarea svg".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind closes, and where the search for one stops.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENCLOSING = frozenset("body article main section div ul ol dl table blockquote aside nav header footer form".split())
#: Elements nested deeper count as the one around them, as in browsers.
DEEPEST = 512
ASIDE = frozenset("nav aside footer button select label legend dialog menu head".split())
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|"
    r"notice|alert|popup|modal|newsletter|subscribe|signup|login|search|shar(?:e|ing)|social|related|recommend\w*|comments?|"
    r"disqus|repl(?:y|ies)|complementary|navigation|contentinfo)(?:$|[\s_-])", re.I
)
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?:(?:page|site|top)[_-]?)?header(?:$|[\s_-])|^banner$", re.I)
HIDDEN = re.compile(r"display\s*:\s*none", re.I)


@dataclass(slots=True, eq=False)
class Element:
    """An open element: its path as a hash, and what holds for the text in it.

    `article` is the outermost article or main element around the text, `doubtful` are the elements around
    it that only their names make asides, forms included. Both may be the element itself.
    """

    name: str
    path: int
    aside: bool = False
    link: bool = False
    article: Element | None = None
    doubtful: tuple[Element, ...] = ()


@dataclass(slots=True)
class Block:
    """A piece of text between block elements, the elements around it, and how much of it is link text."""

    text: str
    around: tuple[Element, ...]
    links: int

    @property
    def main(self) -> bool:
        return self.around[-1].article is not None

    @property
    def plain(self) -> int:
        return max(len(self.text) - self.links, 0)

    @property
    def paths(self) -> list[int]:
        return [e.path for e in self.around]


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


def _opened(above: Element, name: str, rest: str) -> Element:
    """The element that a tag opens within another."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)} if rest else {}
    names = " ".join(found[k] for k in ("class", "id", "role") if k in found)
    aside = above.aside or name in ASIDE or "hidden" in found or bool(HIDDEN.search(found.get("style", "")))
    shape = re.sub(r"\d+", "0", found.get("class", ""))
    path = above.path if name in INLINE else _hash(above.path, name, shape)
    element = Element(name, path, aside, above.link or name == "a", above.article, above.doubtful)
    if not above.article and (name in ("article", "main") or found.get("role") == "main" or found.get("itemprop") == "articleBody"):
        element.article = element
    if name not in ("html", "body") and not aside and (
        name == "form" or ASIDE_NAME.search(names) or (not above.article and (name == "header" or HEADER_NAME.search(names)))
    ):
        element.doubtful += (element,)
    return element


def _outside_asides(blocks: list[Block]) -> list[Block]:
    """Leave out the text of elements that their names make asides.

    A name such as "has-sidebar" may also stand on what surrounds the sidebar, and a form may surround the whole page. So an element is no aside if
    it is an article or main element, holds the page's largest one, or holds most of the text outside links.
    """
    if not any(b.around[-1].doubtful for b in blocks):
        return blocks
    held: Counter[Element] = Counter()
    articles: Counter[Element] = Counter()
    for block in blocks:
        inner = block.around[-1]
        held.update(dict.fromkeys(inner.doubtful, block.plain))
        if inner.article:
            articles[inner.article] += block.plain
    # A main element comes before articles, which may also be comments.
    largest = max(articles, key=lambda e: (e.name != "article" and articles[e] > 0, articles[e]), default=None)
    most = sum(b.plain for b in blocks) / 2
    asides = {e for e in held if e.article is not e and held[e] <= most} - set(largest.doubtful if largest else ())
    return [b for b in blocks if asides.isdisjoint(b.around[-1].doubtful)]


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page outside menus and the like, in page order.

    Unclosed and wrongly nested tags are taken as browsers do in the common cases.
    """
    stack = [Element("", 0)]
    blocks: list[Block] = []
    parts: list[str] = []
    links = at = 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, tuple(stack), links))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1].aside:
            parts.append(text)
            links += len(text) if stack[-1].link else 0

    while found := TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name not in INLINE:
            close_block()
        if found["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
                if name in INLINE and stack[i].name not in INLINE:
                    break
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in SIBLINGS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in SIBLINGS[name]:
                    del stack[i:]
                    break
                if stack[i].name in ENCLOSING:
                    break
        if name not in VOID and len(stack) < DEEPEST:
            stack.append(_opened(stack[-1], name, found["rest"]))
    add(html[at:])
    close_block()
    return _outside_asides(blocks)


def _content(blocks: list[Block]) -> int:
    """A hash of a page's text that leaves out what is mostly links; copies have the same."""
    return _hash(*(b.text for b in blocks if b.links < MENU_LINKS * len(b.text)))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, named by its content, its tokens with their occurrences and text lengths.

    Token 0 is the page itself. `around` is the element that holds a text.
    """
    for group in text_groups(batches):
        rows: dict[str, list] = {n: [] for n in TOKEN_SCHEMA.names}
        for host, html in zip(*(group.column(n).to_pylist() for n in ("host", "text")), strict=True):
            blocks = page_blocks(html or "")
            page, page_plain = _content(blocks), sum(block.plain for block in blocks)
            tokens: dict[tuple, list] = {(0, False): [0, 0, 1, 0, 0, False]}
            seen = {id(block.around[0]) for block in blocks}
            for block in blocks:
                for depth, element in enumerate(block.around):
                    if element.name in INLINE:
                        continue
                    known = tokens.setdefault((element.path, False), [0, depth, 0, 0, 0, element.name in CONTAINERS])
                    known[2] += id(element) not in seen
                    seen.add(id(element))
                    known[3] += block.plain
                    known[4] += block.links
                inner = block.paths[-1]
                tokens.setdefault((_hash(inner, block.text), True), [inner, 0, 0, len(block.text), 0, False])[2] += 1
            for (token, is_text), values in tokens.items():
                for column, value in zip(rows.values(), (host, page, page_plain, token, *values, is_text), strict=True):
                    column.append(value)
        yield pa.RecordBatch.from_pydict(rows, TOKEN_SCHEMA)


TOKEN_SCHEMA = pa.schema([
    ("host", pa.string()), ("page", pa.int64()), ("page_plain", pa.int64()), ("token", pa.int64()), ("around", pa.int64()),
    ("depth", pa.int32()), ("times", pa.int32()), ("plain", pa.int64()), ("links", pa.int64()), ("container", pa.bool_()),
    ("is_text", pa.bool_()),
])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """A row for each `host` of the rows (host, text).

    `mains` are paths of main elements, `menus` are paths of elements that mostly hold links, and `fixed`
    are the hashes of text that belongs to the template.
    """
    tokens = pages.mapInArrow(
        _tokens, "host string, page long, page_plain long, token long, around long, depth int, times int, plain long, links long, "
        "container boolean, is_text boolean")
    longest = (F.max(n).alias(n) for n in ("page_plain", "around", "depth", "times", "plain", "links", "container"))
    tokens = tokens.groupBy("host", "page", "token", "is_text").agg(*longest)  # copies become one page
    vectors = stored(
        tokens.groupBy("host", "token", "is_text").agg(
            F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("times").alias("times"),
            F.max("around").alias("around"), F.max("depth").alias("depth"), F.sum("plain").alias("plain"), F.sum("links").alias("links"),
            F.sum("page_plain").alias("page_plain"), F.max("container").alias("container"),
        ), "page_tokens")
    hosts = vectors.where("token = 0 and not is_text").select("host", F.col("pages").alias("all_pages"))
    # Most texts stand on a single page; they are in no template and need not meet at their host.
    repeated = ~F.col("is_text") | (F.col("pages") >= FIXED_PAGES)
    known = vectors.where((F.col("token") != 0) & repeated).join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    everywhere = F.col("pages") >= FIXED_SHARE * F.col("all_pages")
    once = F.col("times") == F.col("pages")

    elements = known.where("not is_text")
    # A single page shows no template, and a layout of its own takes as many pages as fixed text does.
    shown = (F.col("pages") > 1) & (everywhere | (F.col("pages") >= FIXED_PAGES))
    holds_most = F.col("container") & once & shown & (F.col("plain") >= MAIN_SHARE * F.col("page_plain"))
    chosen = elements.groupBy("host").agg(
        F.collect_set(F.when(holds_most, F.col("token"))).alias("mains"),
        F.collect_set(F.when(F.col("links") >= MENU_LINKS * (F.col("plain") + F.col("links")), F.col("token"))).alias("menus"))
    holders = elements.select("host", F.col("token").alias("around"), F.col("vector").alias("holder"))
    label = F.coalesce(F.col("vector") == F.col("holder"), F.lit(False))
    fixed = known.where("is_text").join(holders, ["host", "around"], "left").where(label | (once & everywhere)).groupBy("host").agg(
        F.collect_set("token").alias("fixed"))
    return hosts.select("host").join(chosen, "host", "left").join(fixed, "host", "left")


def main_text(html: str, mains: set[int] | None, menus: set[int], fixed: set[int]) -> str:
    """Join the blocks of a page that fill the main slots of its host's template."""
    blocks = page_blocks(html)
    held: Counter[tuple[int, int]] = Counter()
    for block in blocks if mains else ():
        held.update({(n, path): block.plain for n, path in enumerate(block.paths) if path in mains})
    _, main = max(held, key=lambda place: (place[0], held[place]), default=(0, blocks[0].paths[0] if blocks else 0))
    own = [b for b in blocks if main in b.paths]
    articles = {e.article for b in own for e in b.around if e.path == main and e.article}
    named = [b for b in blocks if b.around[-1].article in articles] if articles else [b for b in own if b.main]
    if named:
        own = named
    else:
        own = [b for b in own if not menus.intersection(b.paths)]
        left = [b for b in own if _hash(b.paths[-1], b.text) not in fixed] if fixed else own
        if sum(len(b.text) for b in left) >= (1 - MOST_FIXED) * sum(len(b.text) for b in own):
            own = left
    return "\n\n".join(b.text for b in own)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        columns = (group.column(n).to_pylist() for n in ("text", "mains", "menus", "fixed"))
        texts = [main_text(h or "", set(mains or ()), set(menus or ()), set(fixed or ())) for h, mains, menus, fixed in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [group.column("page"), group.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """`id`, `url` and main `text` of every page.

    Blocks of text are joined by an empty line; white space within a block becomes one space. A null or
    empty page has an empty text. Pages whose URL is null or names no host share one template. Rows
    with the same id are pages of their own.
    """
    bound_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    given = pages.select(
        F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("text"))
    templates = stored(deduce_templates(given.select("host", "text")), "page_templates")
    return given.join(templates, "host", "left").select("page", "url", "text", "mains", "menus", "fixed").mapInArrow(
        _extract, "id long, url string, text string")
