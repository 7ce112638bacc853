"""Main text of web pages.

A page is cut into flat blocks of text. Every block is described by its words and link density,
those of its neighbours, and what the markup around it says. A decision tree, trained on a small
table of labelled blocks, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices

#: Comments, declarations and tags; a tag cut off by the end of the page counts as a tag.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.S)
_HINTS = re.compile(r"""(?:\s|^)(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_TOKEN = re.compile(r"[a-z]+")

#: Elements whose content is no text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas", "math", "select", "option", "datalist", "audio", "video"}
#: Those of them that hold no markup: only their own end tag ends them, whatever looks like a tag before it.
_UNPARSED = {t: re.compile(rf"</{t}(?:[\s/][^>]*)?(?:>|\Z)", re.I) for t in ("script", "style", "noscript", "textarea", "title", "iframe")}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that another of the same kind closes.
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "a"}
#: Elements, roles and words in class names or ids that mark page furniture.
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
_FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
_FURNITURE_WORDS = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification",
    "pager", "pagination", "paywall", "popup", "promo", "promoted", "promotion", "recommended", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "subscription", "teaser", "toolbar", "widget",
}
#: Words that may stand beside these in a name, as in site-footer. Others, as in has-sidebar or menu-open, tell the state of what is around.
_FURNITURE_PARTS = {
    "area", "articles", "author", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "entry", "form", "global", "header", "icon", "icons", "inner", "item", "items",
    "link", "links", "list", "main", "mobile", "page", "post", "posts", "primary", "secondary", "section", "site", "text", "title", "top", "wrap", "wrapper",
}

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
#: Blocks labelled by hand, in the order of FEATURES; the last value is 1 for article text.
LABELLED = (
    # paragraphs and headings of an article element
    (80, 0.0, 60, 0.0, 70, 0.0, 0, 1, 1), (12, 0.0, 0, 0.0, 90, 0.0, 0, 1, 1), (1, 0.0, 0, 0.0, 40, 0.0, 0, 1, 1), (3, 0.0, 50, 0.0, 45, 0.0, 0, 1, 1),
    (1, 0.0, 2, 0.0, 3, 0.0, 0, 1, 1), (25, 0.3, 30, 0.0, 20, 0.1, 0, 1, 1), (6, 1.0, 40, 0.0, 60, 0.0, 0, 1, 1), (2, 0.0, 3, 1.0, 80, 0.0, 0, 1, 1),
    (15, 0.6, 70, 0.0, 0, 0.0, 0, 1, 1), (4, 0.0, 90, 0.0, 12, 0.3, 0, 1, 1), (200, 0.1, 6, 1.0, 1, 1.0, 0, 1, 1), (1, 0.0, 90, 0.0, 8, 0.2, 0, 1, 1),
    # closing paragraphs after links, lists of linked references, and the headings of these
    (50, 0.0, 14, 1.0, 0, 0.0, 0, 1, 1), (30, 0.0, 3, 1.0, 0, 0.0, 0, 1, 1), (9, 0.0, 12, 0.9, 0, 0.0, 0, 1, 1), (45, 0.0, 4, 1.0, 3, 1.0, 0, 1, 1),
    (60, 0.0, 0, 0.0, 1, 1.0, 0, 1, 1), (35, 0.0, 2, 0.0, 2, 1.0, 0, 1, 1), (8, 0.0, 1, 1.0, 40, 0.0, 0, 1, 1), (20, 0.1, 2, 1.0, 2, 1.0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 0, 0.0, 0, 1, 1), (3, 0.0, 12, 0.0, 0, 0.0, 0, 1, 1), (2, 0.0, 3, 0.0, 2, 0.0, 0, 1, 1), (4, 0.0, 5, 0.0, 1, 1.0, 0, 1, 1),
    (14, 1.0, 12, 1.0, 16, 1.0, 0, 1, 1), (11, 1.0, 1, 0.0, 13, 1.0, 0, 1, 1), (18, 1.0, 15, 1.0, 0, 0.0, 0, 1, 1), (1, 0.0, 70, 0.0, 12, 1.0, 0, 1, 1),
    # the same on pages without an article element
    (50, 0.0, 14, 1.0, 0, 0.0, 0, 0, 1), (35, 0.0, 40, 0.6, 0, 0.0, 0, 0, 1), (60, 0.0, 5, 1.0, 3, 1.0, 0, 0, 1),
    # lists of links inside an article
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0), (4, 1.0, 2, 1.0, 5, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 4, 1.0, 0, 1, 0), (6, 1.0, 5, 1.0, 7, 1.0, 0, 1, 0),
    (3, 1.0, 2, 1.0, 0, 0.0, 0, 1, 0), (5, 1.0, 4, 1.0, 0, 0.0, 0, 1, 0), (2, 1.0, 60, 0.0, 3, 1.0, 0, 1, 0), (4, 1.0, 3, 1.0, 50, 0.0, 0, 1, 0),
    # article text on pages without an article element
    (75, 0.0, 60, 0.0, 80, 0.0, 0, 0, 1), (40, 0.1, 3, 0.0, 55, 0.0, 0, 0, 1), (25, 0.0, 30, 0.0, 2, 1.0, 0, 0, 1), (3, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1),
    (6, 0.0, 2, 1.0, 70, 0.0, 0, 0, 1), (14, 0.0, 20, 0.0, 18, 0.0, 0, 0, 1), (120, 0.2, 0, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 30, 0.0, 35, 0.1, 0, 0, 1),
    # menus, bylines and imprints that no markup gives away
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (4, 1.0, 80, 0.0, 3, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (5, 0.8, 4, 1.0, 6, 0.9, 0, 0, 0),
    (2, 0.0, 3, 0.0, 1, 1.0, 0, 0, 0), (30, 0.9, 3, 1.0, 4, 1.0, 0, 0, 0), (6, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (12, 1.0, 50, 0.0, 10, 1.0, 0, 0, 0),
    # furniture by its markup, also inside articles
    (60, 0.0, 70, 0.0, 80, 0.0, 1, 0, 0), (60, 0.0, 70, 0.0, 80, 0.0, 1, 1, 0), (3, 1.0, 2, 1.0, 4, 1.0, 1, 0, 0), (8, 0.0, 0, 0.0, 12, 0.0, 1, 0, 0),
    (20, 0.2, 90, 0.0, 0, 0.0, 1, 0, 0), (1, 0.0, 30, 0.0, 45, 0.0, 1, 1, 0), (15, 0.0, 2, 1.0, 50, 0.0, 1, 0, 0), (150, 0.0, 10, 0.0, 140, 0.0, 1, 0, 0),
    (5, 0.5, 60, 0.0, 3, 0.0, 1, 1, 0), (12, 0.0, 15, 0.0, 11, 0.0, 1, 1, 0), (2, 0.0, 90, 0.0, 70, 0.0, 1, 1, 0), (40, 0.1, 35, 0.1, 50, 0.0, 1, 0, 0),
)


def _names_furniture(names: str) -> bool:
    """Whether one of the class names, or the id, names page furniture."""
    for name in names.split():
        words = set(_TOKEN.findall(name))
        if not words.isdisjoint(_FURNITURE_WORDS) and words <= _FURNITURE_WORDS | _FURNITURE_PARTS:
            return True
    return False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    for name, value in _HINTS.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return True
        if name == "role" and value in _FURNITURE_ROLES or name in ("class", "id") and tag not in ("html", "body", "article", "main") and _names_furniture(value):
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Cut a page into blocks: text, words, share of words in links, inside furniture, inside an article.

    Block-level tags end a block, inline tags do not. White space in a block becomes one space.
    Tags may be left open: a closing tag closes all that was opened since its opening tag, and
    one that closes nothing is ignored.

    If all article elements of a page are inside furniture, the outermost of them are the article
    after all, provided that they hold more words than what is outside furniture.
    """
    blocks, around, parts, linked = [], [], [], []
    stack: list[tuple[str, bool, bool]] = []
    furniture = article = link = outside = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, words, min(1.0, in_links / words), furniture > 0, article > 0))
            # How much furniture is around the article element, if there is none inside it.
            around.append(outside if article and furniture == outside else None)
        parts.clear()
        linked.clear()

    def close(tag: str) -> None:
        nonlocal furniture, article, link
        while stack:
            name, marked, main = stack.pop()
            furniture, article, link = furniture - marked, article - main, link - (name == "a")
            if name == tag:
                return

    at, raw = 0, ""
    while found := _MARKUP.search(page, at):
        if found.start() > at and not raw:
            text = page[at : found.start()]
            parts.append(text)
            if link:
                linked.append(text)
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        unparsed = tag in _UNPARSED and not found[1] and not found[3].endswith("/")
        if unparsed:
            end = _UNPARSED[tag].search(page, at)
            at = end.end() if end else len(page)
        if raw:
            raw = "" if found[1] and tag == raw else raw
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _INLINE:
            end_block()
        if found[1]:
            if any(x[0] == tag for x in stack):
                close(tag)
        elif tag in _RAW:
            raw = "" if unparsed or found[3].endswith("/") else tag
        elif tag not in _VOID:
            if stack and (tag in _CLOSED_BY_NEXT and stack[-1][0] == tag or tag not in _INLINE and stack[-1][0] == "p"):
                close(stack[-1][0])
            marked, main = _is_furniture(tag, found[3], article > 0), tag in ("article", "main")
            if marked and tag in _INLINE and not furniture:
                end_block()
            if main and not article:
                outside = furniture
            stack.append((tag, marked, main))
            furniture, article, link = furniture + marked, article + main, link + (tag == "a")
    if not raw:
        parts.append(page[at:])
    end_block()
    least = min((x for x in around if x is not None), default=0)
    if least and sum(b[1] for b, x in zip(blocks, around) if x == least) > sum(b[1] for b in blocks if not b[3]):
        blocks = [(*b[:3], b[3] and x != least, b[4]) for b, x in zip(blocks, around)]
    return blocks


def train_classifier(spark: SparkSession, labelled: tuple = LABELLED) -> Column:
    """Train the decision tree and return it as a condition on the columns or fields in FEATURES."""
    rows = spark.createDataFrame([(*map(float, x),) for x in labelled], [*FEATURES, "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(rows.select(array_to_vector(F.array(*FEATURES)).alias("features"), "label"))

    def condition(node):
        if node.subtreeDepth() == 0:
            return lambda block: F.lit(node.prediction() > 0.5)
        name, limit = FEATURES[node.split().featureIndex()], node.split().threshold()
        left, right = condition(node.leftChild()), condition(node.rightChild())
        return lambda block: F.when(block[name] <= limit, left(block)).otherwise(right(block))

    return condition(model._call_java("rootNode"))


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Extract the article of every page.

    Returns one row per input row: the id, the columns in ``keep``, ``text`` (the kept blocks in
    page order, joined by line feeds) and ``n_chars`` (its code points). A page that is NULL,
    empty or without an article gives an empty text. Repeated rows are handled one by one.
    """
    is_article = train_classifier(pages.sparkSession)
    chosen = pages.select(F.struct(id_column, *keep).alias("row"), F.col(html_column).cast("string").alias("html"))
    fields = "text string, words int, links double, furniture int, article int, words_before int, links_before double, words_after int, links_after double"
    kind = pa.list_(pa.struct([(n, {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}[t]) for n, t in (x.split() for x in fields.split(", "))]))

    def described(page: str) -> list[dict]:
        blocks, edge = text_blocks(page), ("", 0, 0.0, False, False)
        return [
            {"text": b[0], "words": b[1], "links": b[2], "furniture": int(b[3]), "article": int(b[4]), "words_before": a[1], "links_before": a[2], "words_after": c[1], "links_after": c[2]}
            for a, b, c in zip([edge, *blocks], blocks, [*blocks[1:], edge])
        ]

    def parsed(batches):
        for part in slices(batches, 1):
            blocks = pa.array([described(x or "") for x in part.column(1).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([part.column(0), blocks], ["row", "blocks"])

    blocks = chosen.mapInArrow(parsed, f"row {chosen.schema['row'].dataType.simpleString()}, blocks array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")
    text = F.array_join(F.transform(F.filter("blocks", is_article), lambda b: b["text"]), "\n")
    return blocks.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
