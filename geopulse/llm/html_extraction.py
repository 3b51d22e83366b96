"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  Pages with the same outline, the
kinds of blocks in each block, share a layout, and its most frequent block
structure serves as reference; pages with a rare outline join the layout most
like them.  Simple tree matching aligns every page with its reference, so that
corresponding nodes get the same slot.  A slot that holds the same text on most
pages of a layout belongs to the template; varying slots are content, and so is
all that an article element holds.  Elements that say themselves what they are,
such as menus, forms, footers or adverts, are left out on any page, also where a
host has only one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import checkpointed, materialise
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import ship_package, table_path

# A text is constant when it fills its slot on this share of a layout's different pages, and on so many.
CONSTANT_SHARE = 0.5
CONSTANT_PAGES = 4
# Page structures and layouts up to which their tables (a few hundred bytes a row) are broadcast.
BROADCAST_LAYOUTS = 50_000
# Deeper elements count as part of the one at this depth.
MAX_DEPTH = 60

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
DROPPED_TAGS = frozenset("""aside button dialog footer form head iframe input menu nav noscript object script select style svg
template textarea title""".split())
DROPPED_ROLES = frozenset("""ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
comment comments complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation
newsletter notice notices pagination popup promo promoted related reply replies search share sharing sidebar social sponsor
sponsored subscribe toolbar widget""".split())
# Words that turn a class name into a statement about the page, as in has-sidebar or comments-open.
STATE_WORDS = frozenset("active closed disabled enabled has hide is no not open results show single with without".split())
# Elements that hold the article or the whole page, whatever they are called.
KEPT_TAGS = frozenset("article body html main".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds, as in p, li or table cells without an end tag.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*$")


class Element:
    """A block of the page, or an element that is left out."""

    __slots__ = ("tag", "children", "dropped", "main", "slot")

    def __init__(self, tag: str, dropped: bool, main: bool):
        self.tag, self.dropped, self.main = tag, dropped, main
        self.children: list[Element] = []
        self.slot = -1


class PageParser(HTMLParser):
    """Builds the tree of blocks and lists the texts in page order, each with its block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("page", False, False)
        self.open = [self.root]
        self.names = ["page"]
        self.texts: list[tuple[Element, str]] = []
        self.held: list[str] = []

    def _close_text(self) -> None:
        text = " ".join("".join(self.held).split())
        if text and not self.open[-1].dropped:
            self.texts.append((self.open[-1], text))
        self.held.clear()

    def _pop_to(self, at: int) -> None:
        self._close_text()
        del self.open[at:], self.names[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.held.append(" ")
            return
        named: set[str] = set()
        for name in (x for key, value in attrs if key in ("class", "id", "role") and value for x in value.lower().split()):
            words = set(re.split(r"[^a-z]+", name))
            if words.isdisjoint(STATE_WORDS):
                named |= words
        parent = self.open[-1]
        dropped = tag in DROPPED_TAGS or (tag == "header" and not parent.main) or (
            tag not in KEPT_TAGS and not named.isdisjoint(DROPPED_ROLES))
        if any(key == "hidden" for key, _ in attrs):
            dropped = True
        if tag not in BLOCK_TAGS and not dropped:
            return
        if tag in BLOCK_TAGS and "p" in self.names:
            self._pop_to(len(self.names) - 1 - self.names[::-1].index("p"))
        for i in range(len(self.names) - 1, 0, -1):
            if self.names[i] in _ENDS.get(tag, ()):
                self._pop_to(i)
                break
            if self.names[i] in ("ul", "ol", "dl", "table"):
                break
        self._close_text()
        parent = self.open[-1]
        element = Element(tag, dropped or parent.dropped, parent.main or tag in ("article", "main") or "main" in named)
        if len(self.open) < MAX_DEPTH:
            parent.children.append(element)
        self.open.append(element)
        self.names.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.names[1:]:
            self._pop_to(len(self.names) - 1 - self.names[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.held.append(data)


def parse(html: str | None) -> PageParser:
    """The blocks of a page; unclosed elements and a tag cut off at the end do no harm."""
    parser = PageParser()
    parser.feed(_UNFINISHED_TAG.sub("", html or ""))
    parser.close()
    parser._close_text()
    return parser


Shape = tuple  # (tag, shapes of the children); equal neighbours stand for one repeated node


def shape_of(element: Element) -> tuple[Shape, list[list[Element]]]:
    """The element's shape and its children, grouped as the shape has them."""
    shapes: list[Shape] = []
    groups: list[list[Element]] = []
    for child in element.children:
        shape = shape_of(child)[0]
        if shapes and shapes[-1] == shape:
            groups[-1].append(child)
        else:
            shapes.append(shape)
            groups.append([child])
    return (element.tag, tuple(shapes)), groups


def number_slots(elements: list[Element], next_slot: int = 0) -> int:
    """Number the nodes of a shape from the top; repeated elements share their numbers."""
    for e in elements:
        e.slot = next_slot
    next_slot += 1
    for same in zip(*(shape_of(e)[1] for e in elements)):
        next_slot = number_slots([e for group in same for e in group], next_slot)
    return next_slot


def _size(shape: Shape) -> int:
    return 1 + sum(map(_size, shape[1]))


def _match_in_order(weights: np.ndarray, a: list[int], b: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest matching of two lists that keeps order, and its pairs from last to first.

    ``weights[a[i], b[j]]`` is what a pair adds.  Of a large table of best sums
    only some rows are kept; those between are computed again on the way back.
    """
    def following(row: np.ndarray, i: int) -> np.ndarray:
        out = np.zeros_like(row)
        np.add(row[:-1], weights[a[i]].take(b), out=out[1:])
        np.maximum(out, row, out=out)
        return np.maximum.accumulate(out, out=out)

    step = max(isqrt(len(a)) + 1, 1_000_000 // len(b))
    kept, rows = [], [np.zeros(len(b) + 1, dtype=np.int32)]
    for i in range(len(a)):
        if i % step == 0:
            rows = rows[-1:]
            kept += rows
        rows.append(following(rows[-1], i))
    total, pairs, i, j = int(rows[-1][-1]), [], len(a), len(b)
    while i and j:
        start = (i - 1) // step * step
        if i < len(a):
            rows = [kept[start // step]]
            for x in range(start, i):
                rows.append(following(rows[-1], x))
        while i > start and j:
            here = rows[i - start]
            if here[j] == rows[i - start - 1][j]:
                i -= 1
            elif here[j] == here[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
    return total, pairs


def match_trees(a: Shape, b: Shape) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the largest top-down matching that keeps order, and its pairs of node numbers.

    Roots match if their tags are equal; the children's best matching in order
    is found like a longest common subsequence, weighted by their own matchings.
    Equal parts of a page are compared once.
    """
    numbers: dict[tuple, int] = {}  # of every different shape, children first

    def number(shape: Shape) -> int:
        key = (shape[0], tuple(map(number, shape[1])))
        return numbers.setdefault(key, len(numbers))

    top = number(a), number(b)
    shapes, sizes = list(numbers), []
    for _, children in shapes:
        sizes.append(1 + sum(sizes[c] for c in children))

    @cache
    def children_matched(x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        one, two = shapes[x][1], shapes[y][1]
        # Equal first children always belong together.
        same = next((i for i, (c, d) in enumerate(zip(one, two)) if c != d), min(len(one), len(two)))
        total, pairs = sum(sizes[c] for c in one[:same]), []
        if same < min(len(one), len(two)):
            kinds, others = ({c: i for i, c in enumerate(dict.fromkeys(rest))} for rest in (one[same:], two[same:]))
            weights = np.array([[score(c, d) for d in others] for c in kinds], dtype=np.int32)
            more, pairs = _match_in_order(weights, [kinds[c] for c in one[same:]], np.array([others[d] for d in two[same:]]))
            total += more
        return total, [(i + same, j + same) for i, j in pairs] + [(i, i) for i in reversed(range(same))]

    @cache
    def score(x: int, y: int) -> int:
        if x == y:
            return sizes[x]
        return 1 + children_matched(x, y)[0] if shapes[x][0] == shapes[y][0] else 0

    def paired(x: int, y: int, at: int, other: int) -> Iterator[tuple[int, int]]:
        if x == y:
            yield from zip(range(at, at + sizes[x]), range(other, other + sizes[x]))
            return
        yield at, other
        first, second = (list(accumulate((sizes[c] for c in shapes[z][1]), initial=start + 1)) for z, start in ((x, at), (y, other)))
        for i, j in children_matched(x, y)[1]:
            yield from paired(shapes[x][1][i], shapes[y][1][j], first[i], second[j])

    found = score(*top)
    return found, list(paired(*top, 0, 0)) if found else []


@lru_cache(maxsize=4_096)
def _aligned(reference: str, page: str) -> tuple[float, list[int]]:
    """How alike two shapes (as JSON) are, from 0 to 1, and the reference's slot, or -1, for each slot of the page."""
    a, b = json.loads(reference), json.loads(page)
    score, pairs = match_trees(a, b)
    slots = [-1] * _size(b)
    for i, j in pairs:
        slots[j] = i
    return 2 * score / (_size(a) + len(slots)), slots


def _outline(shape: Shape) -> Shape:
    """The shape without order and repetition: which kinds of blocks stand in each block."""
    return shape[0], tuple(sorted(set(map(_outline, shape[1]))))


def _json(shape: Shape) -> str:
    return json.dumps(shape, separators=(",", ":"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, outline, shape, blocks`` with each block's ``slot`` in the page's own shape and its ``text``."""
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())]))
        for b in batches:
            outlines, shapes, found = [], [], []
            for html in b.column("html"):
                page = parse(html.as_py())
                number_slots([page.root])
                shape = shape_of(page.root)[0]
                outlines.append(_json(_outline(shape)))
                shapes.append(_json(shape))
                inside = any(e.main for e, _ in page.texts)
                # What stands in the article is content, also where it recurs, as a heading does.
                found.append([{"slot": -1 if e.main else e.slot, "text": text} for e, text in page.texts if e.main or not inside])
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("page_id", "url", "host")), pa.array(outlines, pa.string()),
                                              pa.array(shapes, pa.string()), pa.array(found, kind)],
                                             names=["page_id", "url", "host", "outline", "shape", "blocks"])

    return pages.select(pages["page_id"].cast("long"), "url", host.alias("host"), "html").mapInArrow(
        parts, "page_id long, url string, host string, outline string, shape string, blocks array<struct<slot: int, text: string>>")


def page_layouts(parsed: DataFrame) -> DataFrame:
    """``host, shape, layout, slots``: the layout of each shape, and the layout's slot for each of the shape's.

    An outline makes a layout if enough different pages have it to tell a
    template; a host without such an outline has one layout.  Pages without
    text have none and don't count.
    """
    shapes = checkpointed(parsed.where(F.size("blocks") > 0).groupBy("host", "outline", "shape", F.xxhash64("blocks").alias("page"))
                          .agg(F.lit(1).alias("one")).groupBy("host", "outline", "shape").agg(F.count("*").alias("n")))
    outlines = shapes.groupBy("host", "outline").agg(F.sum("n").alias("n"), F.max_by("shape", F.struct("n", "shape")).alias("reference"))
    known = F.struct("outline", "reference")
    frequent = outlines.groupBy("host").agg(F.max_by(known, F.struct("n", "outline")).alias("first"), F.sort_array(
        F.collect_list(F.when(F.col("n") >= CONSTANT_PAGES, known))).alias("frequent"))
    layouts = checkpointed(frequent.select("host", F.when(F.size("frequent") > 0, F.col("frequent")).otherwise(F.array("first")).alias("layouts")))
    own = F.filter("layouts", lambda x: x["outline"] == F.col("outline"))
    choices = shapes.join(bounded_broadcast(layouts, BROADCAST_LAYOUTS), "host").select(
        "host", "shape", F.when(F.size(own) > 0, own).otherwise(F.col("layouts"))["reference"].alias("references"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            layout, slots = [], []
            for shape, references in zip(b.column("shape").to_pylist(), b.column("references")):
                nearest = max(references.as_py(), key=lambda reference: _aligned(reference, shape)[0])
                layout.append(nearest)
                slots.append(_aligned(nearest, shape)[1])
            yield pa.RecordBatch.from_arrays([b.column("host"), b.column("shape"), pa.array(layout, pa.string()), pa.array(slots, pa.list_(pa.int32()))],
                                             names=["host", "shape", "layout", "slots"])

    found = choices.mapInArrow(align, "host string, shape string, layout string, slots array<int>")
    return checkpointed(found.withColumn("layout", F.xxhash64("layout")))


def page_blocks(parsed: DataFrame) -> DataFrame:
    """``page_id, url, host, layout, blocks`` with each block's ``slot`` in the layout's reference and its ``text``."""
    slot = lambda b: F.coalesce(F.get("slots", b["slot"]), F.lit(-1)).alias("slot")
    return parsed.join(bounded_broadcast(page_layouts(parsed), BROADCAST_LAYOUTS), ["host", "shape"], "left").select(
        "page_id", "url", "host", "layout", F.transform("blocks", lambda b: F.struct(slot(b), b["text"].alias("text"))).alias("blocks"))


def template_texts(blocks: DataFrame) -> DataFrame:
    """``host, layout, constant``: hashes of the slots and texts that make up each layout's template.

    Pages with the same text count once, so that copies of an article don't
    turn it into a template.  A template text needs a share of the pages, so a
    layout has few.
    """
    pages = blocks.where("layout is not null").select("host", "layout", F.xxhash64("blocks").alias("page"), "blocks")
    seen = (pages.select("host", "layout", "page", F.explode("blocks").alias("b")).where("b.slot >= 0")
            .groupBy("host", "layout", F.xxhash64("b.slot", "b.text").alias("block"), "page").agg(F.lit(1).alias("one"))
            .groupBy("host", "layout", "block").agg(F.count("*").alias("n")).where(F.col("n") >= CONSTANT_PAGES))
    layouts = pages.groupBy("host", "layout", "page").agg(F.lit(1).alias("one")).groupBy("host", "layout").agg(F.count("*").alias("pages"))
    return (seen.join(layouts, ["host", "layout"]).where(F.col("n") >= CONSTANT_SHARE * F.col("pages"))
            .groupBy("host", "layout").agg(F.collect_list("block").alias("constant")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page.

    Blocks are joined by one space, white space within them is collapsed.  A
    null or empty page, and one without content, gives an empty text.  Rows are
    treated alike, also where ids repeat; a page without a url belongs to the
    host without a name.  Other columns aren't read.
    """
    blocks = page_blocks(materialise(parsed_pages(pages), "page-blocks"))
    templates = checkpointed(template_texts(blocks))
    kept = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("constant", F.array().cast("array<long>")), F.xxhash64(b["slot"], b["text"])))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return (blocks.join(bounded_broadcast(templates, BROADCAST_LAYOUTS), ["host", "layout"], "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(spark.read.parquet(table_path(root, "pages")))
