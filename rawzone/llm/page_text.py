"""Main text of web pages by composite text density.

For every node of a page the characters per tag are computed, with text in links
counted against it.  The node whose children have the largest sum of densities
is the core of the article; blocks elsewhere belong to it if they are as dense as
the sparsest node between the core and the body.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm.tables import map_batches, read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
#: Elements without readable text.
_SKIPPED = frozenset("head script style noscript template iframe object svg canvas button select textarea".split())
#: Elements, and words in class, id or role, that mark something beside the article, unless they hold the article itself.
_ASIDE = frozenset("nav footer aside form menu dialog".split())
_BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|"
                     r"commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal|nav|"
                     r"navbar|navigation|newsletter|notice|overlay|popup|promo|promoted|related|respond|share|sharing|"
                     r"sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)s?(?=$|[\s_-])", re.I)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div body main".split())
_ARTICLE = frozenset(("article", "main"))


class _Page(HTMLParser):
    """Nodes in page order with their own characters and blocks; ``beside``: marked as standing beside the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.stack = ["body"], [-1], [0]
        self.chars, self.link_chars, self.link_tags = [0], [0], [0]
        self.beside = [False]
        self.blocks = [(0, [])]
        self.skipped = None  # depth of the stack at which an omitted element began

    def _pop(self, depth):
        if any(self.tags[n] not in _INLINE for n in self.stack[depth:]):
            self.blocks.append((self.stack[depth - 1], []))
        del self.stack[depth:]
        if self.skipped is not None and depth <= self.skipped:
            self.skipped = None

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.blocks[-1][1].append(" ")
            return
        if tag in ("html", "body"):
            if self.skipped is not None and self.tags[self.stack[self.skipped]] == "head":
                self._pop(self.skipped)
            return
        closes = _CLOSES.get(tag, () if tag in _INLINE else ("p",))
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.tags[self.stack[depth]]
            if open_tag in closes:
                self._pop(depth)
                break
            if open_tag in _SCOPES:
                break
        inside = any(self.tags[n] in _ARTICLE for n in self.stack)
        values = dict(attrs)
        named = " ".join(filter(None, (values.get("class"), values.get("id"), values.get("role"))))
        omitted = tag in _SKIPPED or "hidden" in values or values.get("aria-hidden") == "true"
        self.beside.append(tag in _ASIDE or tag == "header" and not inside
                           or tag not in _ARTICLE and bool(_BESIDE.search(named)))
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        for counts in (self.chars, self.link_chars, self.link_tags):
            counts.append(0)
        self.stack.append(len(self.tags) - 1)
        if omitted and self.skipped is None:
            self.skipped = len(self.stack) - 1
        if tag not in _INLINE:
            self.blocks.append((self.stack[-1], []))
        if tag == "a" and self.skipped is None:
            self.link_tags[-1] = 1

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[depth]] == tag:
                return self._pop(depth)

    def handle_data(self, data):
        if self.skipped is not None:
            return
        self.blocks[-1][1].append(data)
        n = len("".join(data.split()))
        self.chars[self.stack[-1]] += n
        if any(self.tags[node] == "a" for node in self.stack):
            self.link_chars[self.stack[-1]] += n


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Composite density of each node, and the sum of it over each node's children."""
    n = len(page.tags)
    chars, links, link_tags, tags = page.chars[:], page.link_chars[:], page.link_tags[:], [1] * n
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        chars[parent] += chars[i]
        links[parent] += links[i]
        link_tags[parent] += link_tags[i]
        tags[parent] += tags[i]
    share = links[0] / max(chars[0], 1)
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n):
        if chars[i]:
            base = log(chars[i] * links[i] / max(chars[i] - links[i], 1) + share * chars[i] + e)
            value = chars[i] / max(links[i], 1) * tags[i] / max(link_tags[i], 1)
            density[i] = chars[i] / tags[i] * max(log(value), 0.0) / base
        if i:
            sums[page.parents[i]] += density[i]
    return density, sums


def _core(density: list[float], sums: list[float]) -> int:
    return max(range(len(sums)), key=lambda i: (sums[i], density[i], -i))


def _drop_beside(page: _Page) -> None:
    """Empty the nodes marked as beside the article, except those around it.

    Such a node holds the core or most of the page's text, and no text block outside
    of it is half as long as its longest one: beside long comments stands an article.
    """
    if not any(page.beside):
        return
    n, parents = len(page.tags), page.parents
    around, node = set(), _core(*_densities(page))
    while node >= 0:
        around.add(node)
        node = parents[node]
    chars, mark = page.chars[:], [-1] * n
    for i in range(n - 1, 0, -1):
        chars[parents[i]] += chars[i]
    for i in range(1, n):
        mark[i] = i if page.beside[i] else mark[parents[i]]
    lengths = [(node, len(" ".join("".join(text).split()))) for node, text in page.blocks]

    def holds_article(i: int) -> bool:
        if i not in around and 2 * chars[i] <= chars[0]:
            return False
        above, up = {-1}, parents[i]
        while up >= 0:
            above.add(up)
            up = parents[up]
        within = [False] * n
        for k in range(i, n):
            within[k] = k == i or within[parents[k]]
        longest = max((size for node, size in lengths if within[node]), default=0)
        return 2 * max((size for node, size in lengths if not within[node] and mark[node] in above), default=0) < longest

    gone = [False] * n
    for i in range(1, n):
        gone[i] = gone[parents[i]] or page.beside[i] and not holds_article(i)
        if gone[i]:
            page.chars[i] = page.link_chars[i] = page.link_tags[i] = 0
    page.blocks = [(node, text) for node, text in page.blocks if not gone[node]]


def main_text(html: str | None) -> str:
    """The article's text in page order; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _drop_beside(page)
    density, sums = _densities(page)
    core = _core(density, sums)
    path = [core]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    core = next((i for i in reversed(path) if page.tags[i] in _ARTICLE), core)
    inside = [False] * len(sums)
    for i in range(len(sums)):
        inside[i] = i == core or i > 0 and inside[page.parents[i]]
    article = page.tags[core] in _ARTICLE
    parts = [" ".join("".join(text).split()) for node, text in page.blocks
             if inside[node] or not article and density[node] >= threshold]
    return " ".join(filter(None, parts))


def _extract(batches):
    import pyarrow as pa

    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (columns ``page_id``, ``url``, ``html``).

    Null html and pages without text give an empty text.  Broken markup is read as
    browsers do: a new block ends an open paragraph, stray end tags are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in the folder's ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages"))
