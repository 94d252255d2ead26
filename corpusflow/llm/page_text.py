"""Main text of web pages by wrapper induction over all pages of a host.

Every page is parsed to a DOM tree and read as slots: the text of one element, found by the
labels on the way to it; wrappers without class and text of their own are no part of that way,
so a page with one more of them still matches.  For each host, path and text the different pages
that agree are counted.  A text that most pages with its path share is the host's template and
left out; slots that vary hold content.  A subheading that articles share stays where varying text
follows in its section.  Also left out are elements that by tag, class or role are menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments.

Cases: null and empty pages give an empty text and count for no template; unclosed and misnested
tags are repaired as browsers do; pages with the same long texts are copies of one article and count
once, so that copies do not make an article look constant; a host with fewer than three different
pages has no template, so all its text outside such elements stays; pages without a host in their
address share one group; repeated page ids are extracted row by row; pages are read whole, whatever
their length; without pages there are no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored
from corpusflow.session import ship_package

# A text is template if at least so many different pages, and this share of those with its path, have it.
LEAST_PAGES, TEMPLATE_SHARE = 3, 0.5

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th "
                    "thead tr ul".split())
_NOT_TEXT = frozenset("head title nav footer aside form script style noscript template iframe object svg button select "
                      "textarea".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comments cookie cookies disclaimer "
                         "footer menu nav navbar navigation newsletter notice popup promo related share sidebar "
                         "social sponsored subscribe widget".split())
# An opening tag that ends an open element of these kinds (up to the element that holds it).
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_HOLDERS = frozenset("ul ol dl table select article section div body html".split())
_WRAPPERS = frozenset("div section span center".split())
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_NO_DIGITS = dict.fromkeys(map(ord, "0123456789"))


class Node:
    """An element; ``parts`` holds its texts and child elements in page order."""

    __slots__ = ("tag", "label", "aside", "parts")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]] = ()):
        named = {k: v or "" for k, v in attributes if k in ("class", "id", "role", "hidden")}
        words = set(re.split(r"[^a-z]+", " ".join(named.values()).lower()))
        # Numbers in class names tell pages apart, not layouts; so do all classes of the outermost elements.
        self.tag, self.label = tag, tag if tag in ("html", "body") else tag + named.get("class", "").translate(_NO_DIGITS)
        self.aside = tag in _NOT_TEXT or "hidden" in named or tag not in ("html", "body", "article", "main") and (
            bool(words & _ASIDE_WORDS))
        self.parts: list[Node | str] = []

    def has_text(self) -> bool:
        return any(isinstance(p, str) and p and not p.isspace() for p in self.parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]

    def _close(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._close({"p"}, _HOLDERS)
        if tag in _ENDS:
            self._close(_ENDS[tag], _HOLDERS)
        node = Node(tag, attrs)
        self.open[-1].parts.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


class Slot(NamedTuple):
    """Text of one element; ``value`` hashes path and text.

    ``words`` starts with a line feed where a block starts, and keeps a space at its ends.
    ``section`` is the number of slots that follow below a subheading (other slots: 0).
    """

    path: int
    value: int
    words: str
    section: int


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed)


def slots(html: str | None) -> list[Slot]:
    """The texts of a page in page order, without elements that are asides by their marks.

    An element with text of its own is one slot together with the inline elements in its
    sentences; in other elements each child is a slot.
    """
    found: list[tuple[Node, int, bool, list[str]]] = []
    sections: dict[int, int] = {}
    headings: list[tuple[Node, int, int]] = []  # open sections: subheading, blocks around it, first slot
    new_line, depth = True, 0

    def end_sections(ended) -> None:
        while headings and ended(headings[-1]):
            first = headings.pop()[2]
            sections[first] = len(found) - first - 1

    # ``marked``: within <article> or <main>, where a <header> belongs to the text.
    todo: list[tuple[Node | str | None, int, Node | None, int, bool]] = [(parse(html), 0, None, 0, False)]
    while todo:
        part, path, owner, owner_path, marked = todo.pop()
        if part is None:  # the end of the block ``owner``
            new_line, depth = True, depth - 1
            if headings and headings[-1][0] is owner and headings[-1][2] == len(found):
                headings.pop()  # without text
            end_sections(lambda heading: heading[1] > depth)
        elif isinstance(part, str):
            blank = not part or part.isspace()
            if not new_line and (blank or found[-1][0] is owner):
                found[-1][3].append(part)
            elif not blank:
                found.append((owner, owner_path, new_line, [part]))
                new_line = False
        elif part.tag == "br":
            todo.append((" ", path, owner, owner_path, marked))
        elif not part.aside and (part.tag != "header" or marked):
            if part.label not in _WRAPPERS or part.has_text():
                path = _hash(part.label, path)
            marked = marked or part.tag in ("article", "main")
            if part.tag in _BLOCKS:
                if part.tag in _SUBHEADINGS:
                    end_sections(lambda heading: heading[0].tag >= part.tag)
                    headings.append((part, depth, len(found)))
                new_line, owner, depth = True, None, depth + 1
                todo.append((None, 0, part, 0, False))
            if owner is None and part.has_text():
                owner, owner_path = part, path
            todo += [(p, path, owner, owner_path, marked) for p in reversed(part.parts)]
    end_sections(lambda heading: True)
    result = []
    for k, (_, path, starts, parts) in enumerate(found):
        text = "".join(parts)
        words = " ".join(text.split())
        before = "\n" if starts else " " if text[0].isspace() else ""
        result.append(Slot(path, _hash(words, path), before + words + (" " if text[-1].isspace() else ""),
                           sections.get(k, 0)))
    return result


def _article(page: list[Slot]) -> int:
    """Equal for copies: a hash of the texts that are at least half as long as the longest."""
    texts = [s.words.strip() for s in page]
    longest = max(map(len, texts), default=0)
    return _hash("\n".join(t for t in texts if 2 * len(t) >= longest))


def _parsed(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, article, slots``; copies have one ``article``."""
    ship_package(pages.sparkSession)
    signed = lambda h: h - (1 << 63)
    slot = pa.struct([("path", pa.int64()), ("value", pa.int64()), ("words", pa.string()), ("section", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slots(html) for html in batch["html"].to_pylist()]
            article = [signed(_article(page)) for page in found]
            flat = [s for page in found for s in page]
            ends = [0]
            for page in found:
                ends.append(ends[-1] + len(page))
            columns = [pa.array([signed(s.path) for s in flat], pa.int64()),
                       pa.array([signed(s.value) for s in flat], pa.int64()),
                       pa.array([s.words for s in flat], pa.string()), pa.array([s.section for s in flat], pa.int32())]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.StructArray.from_arrays(columns, fields=list(slot)))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(article, pa.int64()), lists],
                ["page_id", "url", "host", "article", "slots"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    return stored(pages.select("page_id", "url", F.xxhash64(host).alias("host"), "html").mapInArrow(
        run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host long, article long, "
             "slots array<struct<path:bigint,value:bigint,words:string,section:int>>"), "page_slots")


def induce(parsed: DataFrame) -> DataFrame:
    """``host, template``: the values that are the same in most pages of the host with their path."""
    # Rows without a value count the pages with a path.
    seen = lambda path, value: F.struct(path.alias("path"), value.cast("long").alias("value"))
    rows = parsed.select("host", "article", F.explode(F.array_distinct(F.concat(
        F.transform("slots", lambda s: seen(s["path"], s["value"])),
        F.transform("slots", lambda s: seen(s["path"], F.lit(None)))))).alias("s"))
    counted = stored(rows.select("host", "s.path", "s.value", "article").distinct()
                     .groupBy("host", "path", "value").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= LEAST_PAGES), "page_slot_counts")
    with_path = counted.where("value is null").select("host", "path", F.col("n").alias("pages"))
    constant = (counted.where("value is not null").join(with_path, ["host", "path"])
                .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
    return stored(constant.groupBy("host").agg(F.collect_set("value").alias("template")), "page_templates")


def _joined(slots_left: Column) -> Column:
    """One line per block, white space within a block as one space."""
    lines = F.regexp_replace(F.array_join(slots_left, ""), " *\n[\n ]*", "\n")
    return F.btrim(F.regexp_replace(lines, "  +", " "), F.lit(" \n"))


def extract(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with the column ``text`` in place of ``html``."""
    parsed = _parsed(pages)
    # Templates are joined by host and not slot by slot: that would shuffle all texts once more.
    common = F.coalesce(F.array_intersect("slots.value", "template"), F.array().cast("array<bigint>"))
    varies = lambda s: ~F.array_contains("constant", s["value"])
    # A subheading stays if any slot of its section varies.
    heads_text = lambda s, at: F.exists(F.slice("slots", at + 2, s["section"]), varies)
    left = F.transform("slots", lambda s, at: F.when(varies(s) | heads_text(s, at), s["words"]).when(
        s["words"].startswith("\n"), "\n").otherwise(" "))
    return (parsed.join(induce(parsed), "host", "left").select("page_id", "url", "slots", common.alias("constant"))
            .select("page_id", "url", _joined(left).alias("text")))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
