"""Main text of web pages by a site style tree.

The element trees of all pages of a host are merged: elements with the same path of tags
and classes are one node. A node is important if what it holds varies over the host's pages:
the entropy of its texts (content) and that of the order of elements around them
(presentation). Menus and notices repeat and score low; articles differ. What an element's
tag and class tell of its purpose sets how important its node must be to stay: little in an
``article`` or ``main``, more outside of one, most in a form or where a class names a part of
the layout. Comments and adverts differ from page to page too, so no importance speaks for them.

Pages that are equal count once. A node that fewer than ``MIN_PAGES`` pages hold has a middling
importance: on a host of one or two pages the tags and classes decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import pieces, strings, stored

# Least importance of a block by what is known of its purpose.
IN_MAIN, PLAIN, BESIDE_MAIN, LAYOUT, NEVER = 0.1, 0.3, 0.6, 0.9, 2.0
UNKNOWN = 0.5  # importance of a node that too few pages have
MIN_PAGES = 3
SALTS = 16  # parts that the pages of one node are dealt into

_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
_DROPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select", "textarea",
            "iframe", "svg", "canvas", "object", "dialog", "menu", "title"}
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
_LAYOUT = re.compile(r"(banner|breadcrumbs?|consent|cookies?|disclaimer|footer|header|login|masthead|menu|modal|nav|navbar|navigation|notices?|"
                     r"pagination|popup|search|share|sharing|sidebar|social|toolbar|widget)")
_OTHER_TEXT = re.compile(r"(ad|ads|advert|adverts|advertisement|comments?|disqus|newsletter|promo|promoted|related|respond|sponsor|sponsored|subscribe)")
# In names like "comments-open" and "no-ads" a word tells of a state, not of a purpose.
_STATE = {"no", "non", "not", "has", "have", "with", "without", "is", "open", "closed", "enabled", "disabled", "on", "off", "hide", "hidden"}
_MAIN = {"article", "main"}


def _purposes(names: list[str]) -> Iterator[str]:
    """The words of class names and the like, but for names that tell of a state."""
    for name in names:
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
        if _STATE.isdisjoint(words):
            yield from words


def _need(tag: str, attributes: dict[str, str | None], around: float) -> float | None:
    """Least importance of the element's blocks, given that of the element around it; None: it has no main text."""
    if tag in _DROPPED or tag == "header" and around != IN_MAIN or "hidden" in attributes:
        return None
    if tag in ("html", "body"):
        return around
    names = " ".join(filter(None, (attributes.get("class"), attributes.get("id"), attributes.get("role")))).split()
    main = tag in _MAIN or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
    # An article's further classes tell of its topic and settings; the first one tells whether it is a comment.
    words = list(_purposes(names[:1] if main else names))
    if around == NEVER or any(_OTHER_TEXT.fullmatch(x) for x in words):
        return NEVER
    if main:
        return IN_MAIN
    return max(around, LAYOUT) if tag == "form" or any(_LAYOUT.fullmatch(x) for x in words) else around


class _Page(HTMLParser):
    """Collects ``(path, order, need, text)`` of the blocks that no element's tag rules out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, float | None]] = [("", 0, PLAIN)]  # tag, hash of the path, least importance
        self.open: Counter = Counter()  # tags on the stack
        self.blocks: list[tuple[int, str, float, str]] = []
        self.before = ""
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        tag, path, need = next(x for x in reversed(self.stack) if x[0] not in _INLINE)
        if text and need is not None:
            self.blocks.append((path, self.before, need, text))
        self.before = tag

    def leave(self, at: int) -> None:
        self.open.subtract(x[0] for x in self.stack[at:])
        del self.stack[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append("\n")
        if tag in _EMPTY and tag != "hr":
            return
        if tag not in _INLINE:
            self.flush()
            closed = _CLOSED_BY.get(tag, set()) | {"p"}
            for i in range(len(self.stack) - 1, 0, -1) if any(self.open[x] for x in closed) else ():
                if self.stack[i][0] in closed:
                    self.leave(i)
                elif self.stack[i][0] not in _INLINE and (tag not in _CLOSED_BY or self.stack[i][0] in _SCOPES.get(tag, set())):
                    break
        if tag == "hr":
            return
        attributes = dict(attrs)
        need = self.stack[-1][2]
        if need is not None:
            need = _need(tag, attributes, need)
        path = self.stack[-1][1]
        self.stack.append((tag, path if tag in _INLINE else _hash(f"{path}/{tag}.{attributes.get('class') or ''}"), need))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, 0, -1) if self.open[tag] else ():
            if self.stack[i][0] == tag:
                self.leave(i)
                break
            if tag in _INLINE and self.stack[i][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1][2] is not None:
            self.parts.append(data)


def host_of(url: str | None) -> str:
    found = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[int], list[list[dict]]]]:
    """Pages in pieces, with a hash of each row, one of its host and page, and its blocks."""
    for batch in pieces(batches, "html"):
        rows, pages, found = [], [], []
        for page_id, url, html in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), strings(batch, "html"), strict=True):
            host, blocks = host_of(url), _Page(html).blocks
            plain = BESIDE_MAIN if any(need == IN_MAIN for _, _, need, _ in blocks) else PLAIN
            pages.append(_hash(f"{host} {html}"))
            rows.append(_hash(f"{page_id!r} {url!r} {pages[-1]}"))
            found.append([{"node": _hash(f"{host} {path}"), "style": before, "need": plain if need == PLAIN else need, "text": text}
                          for path, before, need, text in blocks])
        yield batch, rows, pages, found


_HASHES = pa.list_(pa.struct([(x, pa.int64()) for x in ("node", "style", "text")]))
_TEXTS = pa.list_(pa.struct([("node", pa.int64()), ("need", pa.float64()), ("text", pa.string())]))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows, pages, found in _blocks(batches):
        hashes = [[{"node": x["node"], "style": _hash(x["style"]), "text": _hash(x["text"])} for x in blocks] for blocks in found]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(pages), pa.array(hashes, _HASHES)], ["row", "page", "blocks"])


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, rows, _, found in _blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(rows), batch["page_id"], batch["url"], pa.array(found, _TEXTS)],
                                         ["row", "page_id", "url", "blocks"])


def node_importance(pages: DataFrame) -> DataFrame:
    """``(node, importance)`` from 0 to 1 for every node of ``pages (page, blocks)``: the greater of
    the entropies of its texts and of its styles, by the most that so many blocks can have."""
    values = (pages.dropDuplicates(["page"]).select(F.inline("blocks"))
              .select("node", F.inline(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(x).alias("value"))
                                                 for i, x in enumerate(("text", "style"))])))
              .groupBy("node", "kind", "value").agg(F.count("*").alias("n")))
    total = F.sum("n")
    spread = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    return (values.groupBy("node", "kind").agg(F.when(total >= MIN_PAGES, spread).otherwise(UNKNOWN).alias("spread"))
            .groupBy("node").agg(F.max("spread").alias("importance")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    Blocks are joined by an empty line, with white space inside a block turned into single
    blanks and character references decoded. If no block is important enough, those of the article
    stay, or on a page without one those that nothing speaks against. ``text`` is empty for a null or
    empty page and for one without main text. A null url belongs to a host without a name.

    Pages are parsed twice, first for hashes of their blocks and then for the texts, which so
    are neither stored nor shuffled more than once.
    """
    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    hashed = stored(rows.mapInArrow(_hashed, "row bigint, page bigint, blocks array<struct<node bigint, style bigint, text bigint>>"),
                    "page-styles")
    # A host's template nodes are on all of its pages, so their pages are dealt into several parts.
    low = (node_importance(hashed).where(F.col("importance") < LAYOUT)
           .withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)]))))
    low = (hashed.select("row", F.pmod("row", F.lit(SALTS)).cast("int").alias("salt"),
                         F.explode(F.array_distinct(F.transform("blocks", lambda x: x["node"]))).alias("node"))
           .join(low, ["node", "salt"])
           .groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct("node", "importance"))).alias("low")))
    texts = rows.mapInArrow(_readable, f"row bigint, page_id {kinds['page_id']}, url string, "
                                       "blocks array<struct<node bigint, need double, text string>>").join(low, "row", "left")
    kept = F.filter("blocks", lambda x: F.coalesce(F.try_element_at("low", x["node"]), F.lit(1.0)) >= x["need"])
    least = F.array_min(F.transform("blocks", lambda x: x["need"]))
    likely = F.filter("blocks", lambda x: (x["need"] == least) & (least <= PLAIN))
    return texts.select("page_id", "url", F.array_join(F.transform(
        F.when(F.size(kept) > 0, kept).otherwise(likely), lambda x: x["text"]), "\n\n").alias("text"))
