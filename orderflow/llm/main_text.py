"""The main text of web pages: score the containers of a page's tree by the paragraphs they hold."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderflow.sources.tables import read_table

# As in browsers, a quote mark opens a value only right after the equals sign.
VALUE = r"""=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>"'][^\s>]*+))?+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|" + re.sub(r"\((?=\[)", "(?:", VALUE) + r")*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(rf"([^\s=/>]++)(?:\s*+{VALUE})?+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag, none of it part of an article.
RAW = frozenset("script style textarea title noscript iframe template svg math object select".split())
LEFT_OUT = frozenset("nav footer aside button dialog menu fieldset label audio video canvas head".split()) | RAW
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre blockquote td dd li h1 h2 h3 h4 h5 h6".split())
# An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])", re.I)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None = None
    wanted: bool = True
    named: bool = False  # by its name no part of an article
    parts: list[str | Element] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    commas: int = 0
    score: float = 0.0


def attributes(text: str) -> dict[str, str]:
    """The attributes inside a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_hidden(given: dict[str, str]) -> bool:
    return "hidden" in given or given.get("aria-hidden", "").lower() == "true" or bool(NO_DISPLAY.search(given.get("style", "")))


def parse(html: str) -> Element:
    """The page's elements as a tree; elements left open end with their parents."""
    root = at = Element("html")
    end = 0
    while found := MARKUP.search(html, end):
        if found.start() > end:
            at.parts.append(html[end : found.start()])
        end = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found[1]:
            holder = at
            while holder.parent and holder.tag != tag:
                holder = holder.parent
            if holder.parent:
                at = holder.parent
            continue
        if tag in BLOCKS and tag != "br":
            open_paragraph = at
            while open_paragraph.parent and open_paragraph.tag not in BLOCKS:
                open_paragraph = open_paragraph.parent
            if open_paragraph.tag == "p" or open_paragraph.tag in ENDS.get(tag, ()):
                at = open_paragraph.parent
        given = attributes(found[3])
        names = " ".join(given[name] for name in ("class", "id", "role") if name in given)
        inside_article = at.tag in ("article", "main") or at.tag == "section"
        wanted = (tag not in LEFT_OUT and not (tag == "header" and not inside_article)
                  and not _is_hidden(given))
        # Some sites wrap the whole page in a form, so forms are judged by what they hold.
        child = Element(tag, at, wanted, tag == "form" or tag not in ("article", "main") and bool(UNWANTED.search(names)))
        at.parts.append(child)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, end)
            end = close.end() if close else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            at = child
    at.parts.append(html[end:])
    return root


def _measure(root: Element) -> list[Element]:
    """Count characters, linked characters and commas upwards; the wanted elements, parents first."""
    order = [root]
    for element in order:
        order.extend(part for part in element.parts if isinstance(part, Element) and part.wanted)
    for element in reversed(order):
        element.chars = element.linked = element.commas = 0
        for part in element.parts:
            if isinstance(part, str):
                element.chars += len(part) - part.count(" ") + len(part.split()) - 1 if part.strip() else 0
                element.commas += part.count(",") + part.count("،") + part.count("、") + part.count("，")
            elif part.wanted:
                element.chars += part.chars
                element.linked += part.linked
                element.commas += part.commas
        if element.tag == "a":
            element.linked = element.chars
    return order


def _is_loose(element: Element) -> bool:
    """Does the element hold text outside paragraphs?"""
    return element.tag not in PARAGRAPHS and any(isinstance(p, str) and len(p.strip()) > 25 for p in element.parts)


def _points(element: Element) -> float:
    """What a paragraph, or text outside one, is worth."""
    if element.chars and (element.tag in PARAGRAPHS or _is_loose(element)):
        return 1 + element.commas + element.chars / 100
    return 0.0


def leave_out_named(root: Element) -> list[Element]:
    """Leave out forms and the elements with an unwanted name, and return them.

    Names also tell of a page's layout ("content with-sidebar"), so an element that holds
    most of the page's points stays, unless an article of some length stands elsewhere.
    Inner elements are judged first, and what is left out of them no longer counts for those
    around: many small comments go even if they outweigh the article together.
    """
    order = _measure(root)
    held = {id(x): _points(x) for x in order}
    gone = dict.fromkeys(held, 0.0)
    page = sum(held.values())
    articles = [x for x in order if x.tag in ("article", "main")]

    def apart(x: Element, y: Element) -> bool:
        return x not in _line_up(y) and y not in _line_up(x)

    left_out = []
    for x in reversed(order):
        points = held[id(x)]
        if x.named and (2 * points <= page - gone[id(x)] or any(5 * a.chars >= x.chars and apart(a, x) for a in articles)):
            x.wanted = False
            left_out.append(x)
            gone[id(x)] += points
        elif x.parent:
            held[id(x.parent)] += points
        if x.parent:
            gone[id(x.parent)] += gone[id(x)]
    return left_out


def _line_up(element: Element | None) -> Iterator[Element]:
    """The element and all that hold it."""
    while element:
        yield element
        element = element.parent


def best_container(root: Element) -> list[Element]:
    """The highest-scoring container and the siblings that belong to it, in page order.

    Every paragraph gives its parent a point, one for each comma and one for each
    hundred characters, and half of them to its grandparent, less to those above.
    A container's points are reduced by the share of its text inside links.
    """
    order = _measure(root)
    for element in order:
        if points := _points(element):
            holder, share = (element.parent if element.tag in PARAGRAPHS else element), 1.0
            while holder and share > 0.1:
                holder.score += points * share
                holder, share = holder.parent, share / 2
    containers = [x for x in order if x.score and x.tag in BLOCKS and x.tag not in PARAGRAPHS]
    if not containers:
        return [root]
    worth = {id(x): x.score * (1 - x.linked / max(1, x.chars)) * (1.5 if x.tag in ("article", "main") else 1)
             for x in containers}
    best = max(containers, key=lambda x: worth[id(x)])
    above = best
    while above.parent:  # part of an article: the article as a whole
        above = above.parent
        if above.tag in ("article", "main"):
            best = above
    if not best.parent:
        return [best]
    least = worth.get(id(best), 0) / 5
    marked = best.tag in ("article", "main")  # the page itself says where its article ends

    def belongs(x: str | Element) -> bool:
        if x is best:
            return True
        if not marked:
            if isinstance(x, str):
                return any(map(str.isalnum, x))
            return x.wanted and x.linked <= x.chars / 4 and (x.tag in PARAGRAPHS or x.tag not in BLOCKS or x.score > 0)
        if isinstance(x, str) or not x.wanted or x.linked > x.chars / 4:
            return False
        return worth.get(id(x), 0) >= least if x.tag not in PARAGRAPHS else x.chars > 80 or x.tag in ("h1", "h2")

    return [x for x in best.parent.parts if belongs(x)]


def text_blocks(elements: list[Element]) -> list[str]:
    """Texts of the wanted blocks in page order, white space made single."""
    pieces: list[str] = []
    stack: list[str | Element] = list(reversed(elements))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif part.wanted:
            if part.tag in BLOCKS:
                pieces.append("\0")
                stack.append("\0")
            stack.extend(reversed(part.parts))
    blocks = (" ".join(unescape(block).split()) for block in "".join(pieces).split("\0"))
    return [block for block in blocks if block]


def main_text(html: str) -> str:
    """The text of the page's article; if names leave nothing of the page, they do not count."""
    root = parse(html.replace("\0", ""))
    left_out = leave_out_named(root)
    text = " ".join(text_blocks(best_container(root)))
    if text or not left_out:
        return text
    for element in left_out:
        element.wanted = element.tag != "form"
    return " ".join(text_blocks(best_container(root)))


@F.arrow_udf(StringType())
def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([main_text(page.as_py()) for page in batch], pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``; no text for a null or empty page."""
    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the table ``pages``."""
    return main_texts(read_table(spark, folder, "pages"))
