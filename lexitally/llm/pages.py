"""Main text of web pages.

A page is cut into flat text blocks at every tag that breaks a line. A block is described
by its number of words and its link density (the share of its words inside links), by the
same of the blocks before and after it, and by whether it lies in an element that marks the
article or in one that marks page furniture. A decision tree, trained on the small table
of labelled blocks below, says which blocks are main text.

Some marks are loose: pages stand in a form as a whole, or in an element with a class like
`sidebar-layout`. Such a mark does not count if its element holds most of the page's words,
nor for an article inside it, unless the page has its article elsewhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("furniture", "article", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks: the features in the order above, then 1 for main text.
LABELLED_BLOCKS = [
    # paragraphs and headings of a marked article, long and short
    (0, 1, 80, 0.0, 60, 0.0, 40, 0.0, 1),
    (0, 1, 12, 0.0, 1, 1.0, 90, 0.0, 1),
    (0, 1, 1, 0.0, 70, 0.0, 85, 0.0, 1),
    (0, 1, 2, 0.0, 2, 0.0, 9, 0.0, 1),
    (0, 1, 45, 0.2, 30, 0.0, 15, 0.0, 1),
    (0, 1, 9, 1.0, 50, 0.0, 60, 0.0, 1),
    (0, 1, 30, 0.0, 20, 0.0, 6, 1.0, 1),
    (0, 1, 3, 0.0, 1, 1.0, 1, 0.0, 1),
    # furniture inside or outside an article: menus, adverts, notices, comments
    (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 0, 8, 0.0, 1, 1.0, 12, 0.0, 0),
    (1, 0, 60, 0.0, 40, 0.0, 30, 0.0, 0),
    (1, 0, 14, 0.1, 70, 0.0, 0, 0.0, 0),
    (1, 1, 25, 0.0, 80, 0.0, 60, 0.0, 0),
    (1, 1, 4, 1.0, 60, 0.0, 3, 1.0, 0),
    (1, 1, 90, 0.0, 50, 0.0, 45, 0.0, 0),
    (1, 1, 2, 0.0, 3, 0.0, 30, 0.0, 0),
    # pages that mark neither: full sentences with few links are text, link lists are not
    (0, 0, 70, 0.0, 50, 0.0, 60, 0.0, 1),
    (0, 0, 40, 0.1, 8, 0.0, 55, 0.1, 1),
    (0, 0, 25, 0.0, 2, 1.0, 35, 0.0, 1),
    (0, 0, 6, 0.0, 45, 0.0, 60, 0.0, 1),
    (0, 0, 18, 0.0, 30, 0.0, 0, 0.0, 1),
    (0, 0, 2, 1.0, 2, 1.0, 3, 1.0, 0),
    (0, 0, 5, 0.8, 1, 1.0, 4, 1.0, 0),
    (0, 0, 20, 0.9, 6, 0.7, 9, 1.0, 0),
    (0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 30, 0.7, 50, 0.0, 4, 1.0, 0),
]

#: Elements whose content is never shown as text. All that a head may hold is here or empty,
#: so a head without an end tag ends at the first element of the body.
UNSEEN = "script style noscript template svg iframe object canvas title select option button textarea"
#: Elements that hold page furniture, and words that name it in class, id and role.
FURNITURE = set("nav header footer aside form menu dialog".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup privacy promo "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo alert".split()
)
#: Names that stay furniture however much text they hold, articles inside them included.
COMMENT_NAMES = set("comment comments disqus replies respond".split())
#: What a class in an article may start with to mark furniture; other names must be whole there.
ADDED_NAMES = COMMENT_NAMES | set("ad ads advert newsletter share".split())
ARTICLE = {"article", "main"}
HEADINGS = {f"h{i}" for i in range(1, 7)}
#: Elements inside a line of text; every other tag ends a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(UNSEEN.split())})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")
#: `no-comments` and `with-sidebar` tell of the page, not of what the element holds.
_TOLD = re.compile(r"(?<![^\s])(?:no|non|not|with|without|has|have|hide)[-_]+[a-z]+")


def _furniture_mark(tag: str, attributes: str, in_article: bool) -> str:
    """How an element marks furniture: "firm", "loose" or not at all ("")."""
    if tag in FURNITURE:
        if tag == "header" and in_article:
            return ""  # an article's own header holds its title
        if tag != "form":
            return "firm"
    elif tag in ("html", "head", "body", "article", "main") or tag in HEADINGS:
        return ""  # the id of a heading tells its subject
    named = _NAMING.findall(attributes) if attributes else []
    if in_article:
        # Ids name sections by their subject there, and so do parts of a class.
        classes = " ".join("".join(m[1:]) for m in named if m[0].lower() != "id").lower().split()
        parts = [c if c in FURNITURE_NAMES else p for c in classes for p in _NAME_PART.findall(c)[:1] if c in FURNITURE_NAMES or p in ADDED_NAMES]
    else:
        parts = _NAME_PART.findall(_TOLD.sub(" ", " ".join("".join(m[1:]) for m in named).lower())) if named else []
    if not COMMENT_NAMES.isdisjoint(parts):
        return "firm"
    return "loose" if tag == "form" or not FURNITURE_NAMES.isdisjoint(parts) else ""


class _Place(NamedTuple):
    """Where a block lies: in firm furniture, in an article, in which loosely marked elements.

    The first `outside` of these marks stand around the article, not in it.
    """

    firm: bool = False
    article: bool = False
    marks: tuple[int, ...] = ()
    outside: int = 0


def _in_furniture(places: list[_Place], words: list[int], forms: set[int]) -> list[bool]:
    """Whether each block is in furniture, once it is known how much text each marked element holds."""
    held: Counter[int] = Counter()
    for place, n in zip(places, words, strict=True):
        for mark in place.marks:
            held[mark] += n
    # an article that no mark surrounds or covers is the page's own; what lies beside it is no wrapper
    own = any(p.article and not p.firm and not p.marks for p in places)
    beside = {m for p in places for m in (p.marks[: p.outside] if p.article else p.marks)} if own else set()
    inside = {m for p in places if p.article for m in p.marks[p.outside :]}
    wrappers = {m for m, n in held.items() if 2 * n > sum(words) and (m in inside or m not in beside)}

    def furniture(place: _Place) -> bool:
        around, within = place.marks[: place.outside], place.marks[place.outside :]
        return place.firm or not wrappers.issuperset(within) or (own and not (wrappers | forms).issuperset(around))

    return [furniture(p) for p in places]


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Blocks of a page in order: text, words, link density, in furniture, in an article."""
    blocks: list[tuple[str, int, float]] = []
    places: list[_Place] = []
    elements: list[tuple[str, _Place]] = [("", _Place())]  # open elements
    forms: set[int] = set()
    parts: list[str] = []
    linked = links = at = marks = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            words = text.count(" ") + 1
            blocks.append((text, words, min(1.0, linked / words)))
            places.append(elements[-1][1])
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text.split())

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            read(page[at : m.start()])
        at = m.end()
        unseen, ending, tag, attributes = m.groups()
        if not tag:
            if unseen:
                close()
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if ending:
            depth = next((i for i in range(len(elements) - 1, 0, -1) if elements[i][0] == tag), 0)
            if depth:
                if tag in INLINE and elements[-1][1] != elements[depth - 1][1]:
                    close()
                del elements[depth:]
                links = sum(e[0] == "a" for e in elements)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in ("p", "li", "td", "tr", "option") and elements[-1][0] == tag:
                elements.pop()  # these end where the next one begins
            place = elements[-1][1]
            if tag in ARTICLE and not place.article:
                # a main element is never part of furniture: what seems to hold it was not closed
                place = _Place(place.firm and tag != "main", True, () if tag == "main" else place.marks, len(place.marks) * (tag != "main"))
            mark = _furniture_mark(tag, attributes, place.article)
            if mark and tag in INLINE:
                close()
            if mark == "firm":
                place = place._replace(firm=True)
            elif mark:
                marks += 1
                place = place._replace(marks=(*place.marks, marks))
                if tag == "form":
                    forms.add(marks)
            elements.append((tag, place))
            links += tag == "a"
    if at < len(page):
        read(page[at:])
    close()
    furniture = _in_furniture(places, [words for _, words, _ in blocks], forms)
    return [(*block, f, place.article) for block, f, place in zip(blocks, furniture, places, strict=True)]


def fit_tree(spark: SparkSession) -> tuple:
    """The decision tree over labelled blocks: (feature, threshold, left, right) or a label."""
    rows = [(float(label), Vectors.dense(values)) for *values, label in LABELLED_BLOCKS]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=0).fit(table)

    def nodes(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() > 0
        split = node.split()
        return split.featureIndex(), split.threshold(), nodes(node.leftChild()), nodes(node.rightChild())

    return nodes(model._java_obj.rootNode())


def main_text(page: str, tree: tuple) -> str:
    """The blocks that the tree takes as main text, one a line."""
    blocks = text_blocks(page)
    around = [(0, 0.0), *((words, links) for _, words, links, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, words, links, furniture, article) in enumerate(blocks):
        values = (furniture, article, words, links, *around[i], *around[i + 2])
        node = tree
        while isinstance(node, tuple):
            feature, threshold, low, high = node
            node = low if values[feature] <= threshold else high
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of pages(page_id, url, html).

    A null page, and one without main text, has an empty text. Repeated rows are read each;
    other columns are not.
    """
    tree = fit_tree(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    found = rows.mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
