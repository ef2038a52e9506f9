"""Main text of web pages by composite text density.

The density of a DOM node is its characters per tag, lowered as more of them are link text.
The node whose children's densities sum highest heads the main text. A page with an article or
main element is searched inside it, and the text widened while it stays as dense as the whole body.
On other pages the node is widened to its parent only for further prose there: siblings with paragraphs that are as dense as
the least dense node between the body and the main text. Navigation, forms, notices and the like,
told by tag, role, class or mostly linked text, take no part and never reach the result, but a
layout element that wraps the main text doesn't hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
HIDDEN = frozenset(
    "aside button canvas dialog footer head iframe input menu nav noscript object option script select style svg template textarea title video audio".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# A name in class, id or role marks page furniture when all its parts are such words or say where
# it stands: "site-footer" does, "has-sidebar" and "tag-search" don't.
PLACE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|bar|box|area|list|links?|buttons?|items?|form|widget|section|wrap|wrapper|container|block|icons?|posts?|articles?)"
# Text that is no article, however long it is.
FOREIGN = (
    r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|notices?|gdpr|popup|newsletter|subscribe|subscription|breadcrumbs?|footer"
    r"|pagination|pager|related|recommended|comments?|commentlist|disqus|respond|replies|reply|login|contentinfo|alert|alertdialog)"
)
# Parts of a layout, which now and then wrap the article.
LAYOUT = r"(?:modal|overlay|sidebar|side-bar|menu|nav|navbar|navigation|masthead|toolbar|share|sharing|social|search|skip|complementary)"


def _names(words: str) -> re.Pattern[str]:
    part = f"(?:{PLACE}|{FOREIGN}|{LAYOUT})"
    return re.compile(rf"(?<!\S)(?:{part}[_-]+)*{words}(?:[_-]+(?:{part}|\d+))*(?!\S)", re.IGNORECASE)


FOREIGN_NAME, LAYOUT_NAME = _names(FOREIGN), _names(LAYOUT)
# A start tag that ends an open element of these kinds, looked for above the nearest container.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "tbody": ("tr", "td", "th", "thead", "tbody"), "tfoot": ("tr", "td", "th", "tbody"),
}
CONTAINERS = frozenset("ul ol dl table body html root article main section div".split())
# A paragraph can hold these, so they don't end it.
PHRASING = INLINE | frozenset("button canvas iframe input object script select svg template textarea video audio noscript".split())
# What prose is made of, and the least part of the main text that a sibling needs to widen it.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
LEAST_PROSE = 0.1
ROOT = 0


class Page(HTMLParser):
    """Nodes in document order, so that a subtree is a range of numbers, and their text runs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends, self.hidden = ["root"], [ROOT], [0], [False]
        # Layout elements, hidden unless they turn out to wrap the main text.
        self.layout: set[int] = set()
        self.open = [ROOT]
        self.open_tags: Counter[str] = Counter()
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()
        while self.open:
            self.ends[self.open.pop()] = len(self.tags)
        self._hide_layout()

    def _hide_layout(self) -> None:
        """Hide layout elements but those with a main element or most of the unlinked text."""
        if not self.layout:
            return
        size = [0] * len(self.tags)
        linked = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            linked[node] = linked[self.parents[node]] or self.tags[node] == "a"
        for node, _, text in self.texts:
            if not self.hidden[node] and not linked[node]:
                size[node] += len(text.strip())
        holds = [tag == "main" and not hidden for tag, hidden in zip(self.tags, self.hidden, strict=True)]
        for node in range(len(self.tags) - 1, ROOT, -1):
            size[self.parents[node]] += size[node]
            holds[self.parents[node]] |= holds[node]
        for node in range(1, len(self.tags)):
            furniture = node in self.layout and not holds[node] and 2 * size[node] <= size[ROOT]
            self.hidden[node] = self.hidden[node] or self.hidden[self.parents[node]] or furniture

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            node = self.open.pop()
            self.ends[node] = len(self.tags)
            self.open_tags[self.tags[node]] -= 1

    def _close_implied(self, tag: str) -> None:
        closes = CLOSES.get(tag, ()) + (() if tag in PHRASING else ("p",))
        for depth in range(len(self.open) - 1, 0, -1) if any(self.open_tags[name] for name in closes) else ():
            name = self.tags[self.open[depth]]
            if name in closes:
                self._close_to(depth)
            elif name in CONTAINERS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        parent = self.open[-1]
        names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
        outside = tag == "header" and not (self.open_tags["article"] or self.open_tags["main"])
        named = bool(names) and tag not in ("html", "body")
        hides = tag in HIDDEN or (named and FOREIGN_NAME.search(names) is not None)
        hides = hides or any(key == "hidden" for key, _ in attrs)
        if tag == "form" or outside or (named and tag not in ("article", "main") and LAYOUT_NAME.search(names)):
            self.layout.add(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.hidden.append(self.hidden[parent] or hides)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.open_tags[tag] += 1
        if tag == "br":
            self.texts.append((parent, self.block, " "))
        elif tag not in INLINE:
            self.block += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for depth in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.tags[self.open[depth]] == tag:
                self._close_to(depth)
                break

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))


def densities(page: Page) -> tuple[list[float], list[int], list[int]]:
    """Composite text density, characters and linked characters of every node, hidden text left out."""
    n = len(page.tags)
    chars, linked, tags, links = [0] * n, [0] * n, [1] * n, [0] * n
    for node, _, text in page.texts:
        if not page.hidden[node]:
            chars[node] += len(text.strip())
    for node in range(n - 1, ROOT, -1):
        if page.tags[node] == "a":
            linked[node], links[node] = chars[node], links[node] + 1
        parent = page.parents[node]
        for counts in (chars, linked, tags, links):
            counts[parent] += counts[node]
    share = linked[ROOT] / max(1, chars[ROOT])
    out = []
    for c, lc, t, lt in zip(chars, linked, tags, links, strict=True):
        if not c:
            out.append(0.0)
            continue
        base = log(c / max(1, c - lc) * lc + share * c + e)
        out.append(c / t * max(0.0, log(c / max(1, lc) * t / max(1, lt) + 1)) / max(1.0, log(base + e)))
    return out, chars, linked


def main_node(page: Page) -> int:
    """Root of the subtree that holds the main text; hides what in it is mostly links."""
    density, chars, linked = densities(page)
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        if not page.hidden[node]:
            sums[page.parents[node]] += density[node]
    body = next((n for n, tag in enumerate(page.tags) if tag == "body"), ROOT)
    articles = [n for n, tag in enumerate(page.tags) if tag in ("article", "main") and not page.hidden[n] and density[n]]
    top = max(articles, key=lambda n: (sums[n], -n)) if articles else body
    best = max(range(top, page.ends[top]), key=lambda n: (not page.hidden[n], sums[n], -n))
    if articles:
        while best != top and (page.parents[best] == top or density[page.parents[best]] >= density[body]):
            best = page.parents[best]
        return best
    children: dict[int, list[int]] = {}
    for node in range(body + 1, page.ends[body]):
        if chars[node] and not page.hidden[node]:
            children.setdefault(page.parents[node], []).append(node)
    path = [best]
    while path[-1] != body:
        path.append(page.parents[path[-1]])
    threshold = min(density[n] for n in path)

    written_before = list(accumulate((tag in PROSE for tag in page.tags), initial=0))

    def written(node: int) -> bool:
        return written_before[page.ends[node]] > written_before[node]

    taken = [best]
    for parent in path[1:]:
        others = [n for n in children[parent] if n != best and page.tags[n] not in PROSE]
        more = sum(chars[n] for n in others if written(n) and 2 * linked[n] <= chars[n] and density[n] >= threshold)
        if others and more < LEAST_PROSE * chars[best]:
            break
        best = parent
        taken.append(best)
    for level in taken:
        parts = children.get(level, [])
        # Prose in containers of their own: bare text beside them belongs to the page, not to it.
        contained = chars[level] == chars[body] and not any(page.tags[n] in PROSE for n in parts) and any(written(n) for n in parts)
        for node in parts:
            if page.tags[node] not in INLINE | PROSE and (2 * linked[node] > chars[node] or (contained and not written(node))):
                page.hidden[node : page.ends[node]] = [True] * (page.ends[node] - node)
    return best


def main_text(html: str | None) -> str:
    """Blocks of the main text joined by an empty line; an empty text when there is none."""
    if not html:
        return ""
    page = Page(html)
    first = main_node(page)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if first <= node < page.ends[first] and not page.hidden[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def extract_text(html: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page. NULL or empty HTML gives an empty text; no page is left out."""
    found = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
