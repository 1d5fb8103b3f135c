"""Extract the main text of web pages without the parts that their site repeats around it."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.url_filter import host_of
from tablelens.session import materialize

# A subtree belongs to the site's template if it is on so many of the host's pages, however many it has.
MIN_PAGES = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
OUTSIDE = frozenset("script style noscript template head nav footer aside form button select option textarea input "
                    "iframe object svg canvas dialog menu audio video".split())
MAIN = frozenset(("article", "main"))
# Elements that sites use to put menus and notices into an article.
BOXES = frozenset(("div", "section", "ul"))
# Words of a class or id that mark menus, adverts, notices, reader comments and the like.
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement banner sponsored sponsor promo promotion cookie cookies consent "
                          "notice notices alert popup modal overlay newsletter subscribe signup login nav navbar navigation menu "
                          "breadcrumb breadcrumbs sidebar aside widget widgets footer masthead comment comments replies "
                          "disqus share sharing social related recommended pagination pager toolbar skip".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# An open element of the left kind ends where one of the right kinds begins.
ENDED_BY = {"li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
            "tr": frozenset(("tr", "tbody", "tfoot")), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
            "option": frozenset(("option", "optgroup"))}
_NAME = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("tag", "attributes", "children", "digest", "n_chars", "has_main")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.digest, self.n_chars, self.has_main = b"", 0, tag in MAIN


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("", {})
        self.open = [self.root]
        # Places of the open blocks, and how often each tag is open, spare a search at every tag.
        self.blocks, self.counts = [0], Counter()

    def _close_from(self, place: int) -> None:
        self.counts.subtract(x.tag for x in self.open[place:])
        del self.open[place:]
        while self.blocks[-1] >= place:
            self.blocks.pop()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and self.open[self.blocks[-1]].tag == "p":
            self._close_from(self.blocks[-1])  # a block ends an open paragraph
        if tag in ENDED_BY.get(self.open[-1].tag, ()):
            self._close_from(len(self.open) - 1)
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            if tag not in INLINE:
                self.blocks.append(len(self.open))
            self.counts[tag] += 1
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.counts[tag] > 0:
            self._close_from(next(k for k in reversed(range(len(self.open))) if self.open[k].tag == tag))

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The page's element tree, each element with a digest of all it holds."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    order, waiting = [], [builder.root]
    while waiting:  # children come after their parents, however deep the tree is
        element = waiting.pop()
        order.append(element)
        waiting.extend(x for x in element.children if isinstance(x, Element))
    for element in reversed(order):
        digest = hashlib.blake2b(repr((element.tag, sorted(element.attributes.items(), key=str))).encode("utf-8", "replace"), digest_size=8)
        for child in element.children:
            if isinstance(child, str):
                digest.update(b"\0" + " ".join(child.split()).encode("utf-8", "surrogatepass"))
                element.n_chars += len(child.strip())
            else:
                digest.update(b"\1" + child.digest)
                element.n_chars += child.n_chars
                element.has_main |= child.has_main
        if element.tag in ("script", "style"):
            element.n_chars = 0  # no reader sees it
        element.digest = digest.digest()
    return builder.root


def _is_outside(element: Element, in_main: bool) -> bool:
    if element.tag in OUTSIDE or element.tag == "header" and not in_main or "hidden" in element.attributes:
        return True
    if element.tag in ("html", "body") or element.tag in MAIN and not in_main:
        return False
    names = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".lower()
    return (element.attributes.get("role") or "").lower() in OUTSIDE_ROLES or not OUTSIDE_NAMES.isdisjoint(_NAME.findall(names))


def _key(element: Element, in_main: bool) -> bytes:
    """What stands for the element in a site's template; its place matters, too."""
    return b"main" + element.digest if in_main else element.digest


def _walk(root: Element, templates: frozenset[bytes], main_only: bool) -> Iterator[str]:
    """Text pieces in page order, with a line break at each border of a block."""
    waiting: list = [(root, False)]
    while waiting:
        item, in_main = waiting.pop()
        if isinstance(item, str):
            if in_main or not main_only:
                yield item
            continue
        if _is_outside(item, in_main) or (not item.has_main and _key(item, in_main) in templates):
            continue
        in_main = in_main or item.tag in MAIN
        border = [] if item.tag in INLINE else [("\n", in_main)]
        waiting += border
        waiting += [(" " if isinstance(x, Element) and x.tag == "br" else x.replace("\n", " ") if isinstance(x, str) else x, in_main)
                    for x in reversed(item.children)]
        waiting += border


def has_main_text(root: Element) -> bool:
    """Whether an ``article`` or ``main`` element holds text, so that what stands around it doesn't matter."""
    return any(not x.isspace() for x in _walk(root, frozenset(), True) if x)


def _blocks(root: Element, templates: frozenset[bytes], main_only: bool) -> str:
    blocks = (" ".join(x.split()) for x in "".join(_walk(root, templates, main_only)).split("\n"))
    return "\n".join(x for x in blocks if x)


def main_text(root: Element, templates: frozenset[bytes] = frozenset()) -> str:
    """Blocks of the article, one on each line, with single spaces inside.

    An article that would lose half of its text to the template stays whole.
    """
    if whole := _blocks(root, frozenset(), True):
        cut = _blocks(root, templates, True) if templates else whole
        return cut if 2 * len(cut) > len(whole) else whole
    return _blocks(root, templates, False)


def subtrees(root: Element) -> set[bytes]:
    """Digests of the elements around the main content that hold text and less than half of the page's.

    An element with the main content somewhere below it is never one of them.
    """
    found, waiting = set(), [root]
    while waiting:
        element = waiting.pop()
        if element.tag not in MAIN:
            if not element.has_main and element.n_chars and 2 * element.n_chars < root.n_chars and element.tag not in INLINE:
                found.add(element.digest)
            waiting.extend(x for x in element.children if isinstance(x, Element))
    return found


def boxes(root: Element) -> dict[bytes, int]:
    """Boxes with less than half of an article's text, each with a hash of the longest text beside it.

    Copies of an article have the same text beside a box, articles that only share the box don't.
    """
    found, waiting = {}, [root]
    while waiting:
        element = waiting.pop()
        if element.tag in MAIN:
            found |= _boxes_in(element)
        else:
            waiting.extend(x for x in element.children if isinstance(x, Element) and x.has_main)
    return found


def _boxes_in(main: Element) -> dict[bytes, int]:
    texts, spans, waiting = [], [], [main]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            texts.append(" ".join(item.split()))
        elif isinstance(item, tuple):
            spans.append((*item, len(texts)))
        else:
            if item.tag in BOXES and not item.has_main and item.n_chars and 2 * item.n_chars < main.n_chars:
                waiting.append((item, len(texts)))  # comes up again after all it holds
            waiting.extend(reversed(item.children))
    if not spans:
        return {}

    def longer(x: str, y: str) -> str:
        return y if len(y) > len(x) else x

    before = list(itertools.accumulate(texts, longer, initial=""))
    after = list(itertools.accumulate(reversed(texts), longer, initial=""))[::-1]
    return {_key(box, True): xxhash.xxh3_64_intdigest(longer(before[start], after[end]).encode("utf-8", "surrogatepass")) >> 1
            for box, start, end in spans}


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """For each ``__host`` and ``__page`` the ``templates``: keys of its element subtrees that at least
    ``min_pages`` different pages of the host hold.

    Subtrees around an article are only listed for pages whose text they can change.
    """
    @F.pandas_udf("keys array<binary>, beside array<bigint>, has_main boolean")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for root in map(parse, batch):
                around, inside = list(subtrees(root)), boxes(root)
                found.append(([*around, *inside], [None] * len(around) + list(inside.values()), has_main_text(root)))
            yield pd.DataFrame(found, columns=["keys", "beside", "has_main"])

    held = materialize(
        pages.select("__host", "__page", parts("html").alias("parts"))
        .select("__host", "__page", "parts.has_main", F.explode(F.arrays_zip("parts.keys", "parts.beside")).alias("part"))
        .select("__host", F.when(~F.col("has_main") | F.col("part.beside").isNotNull(), F.col("__page")).alias("__page"),
                F.col("part.keys").alias("key"), F.coalesce("part.beside", F.xxhash64("__page")).alias("beside")),
        "page-subtrees")
    shared = (held.select("__host", "key", "beside").distinct().groupBy("__host", "key").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_pages).drop("n"))
    # Each page gets only its own subtrees, so no row grows with the size of a host.
    return (held.where(F.col("__page").isNotNull()).select("__host", "__page", "key").distinct().join(shared, ["__host", "key"])
            .groupBy("__host", "__page").agg(F.collect_list("key").alias("templates")))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace or add ``text``: the article of each page's whole ``html``, from ``url``'s host.

    Element subtrees that recur on ``min_pages`` pages of a host are its template and go, as do
    elements that by their kind, role or name are menus, adverts, forms, comments and so on. Inside an
    ``article`` or ``main`` element only boxes (``BOXES``) can be template, and only if the articles
    around them differ: copied articles and sentences that many articles share are still text. A page
    without such an element gives the text of all its other blocks. Character references are decoded
    and white space becomes single blanks.

    A null or empty page, or one without article text, gives an empty text. Pages without a host are
    a site of their own. Copies of a page count once.
    """
    hosted = pages.withColumns({"__host": host_of(F.col("url")), "__page": F.md5(F.col("html").cast("binary"))})
    templates = materialize(page_templates(hosted, min_pages), "page-templates")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, known in batches:
            yield pd.Series([main_text(parse(x), frozenset(() if t is None else map(bytes, t))) for x, t in zip(html, known, strict=True)], dtype=object)

    return (hosted.join(templates.withColumnRenamed("templates", "__templates"), ["__host", "__page"], "left")
            .withColumn("text", text("html", "__templates")).drop("__templates", "__host", "__page"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
