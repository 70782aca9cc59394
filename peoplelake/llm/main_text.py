"""Main text of web pages, by their markup and by what they share with the nearest page of their host."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import takewhile
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is not shown as text, or is not read as markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
ARTICLE = {"article", "main"}
# Elements and names of elements that hold no part of the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
#: Those of them that some pages put around all their text, or leave open before it.
WRAPPERS = {"form", "head"}
COMMENTS = {"comment", "comments", "comment-list", "comments-area", "comments-section"}
#: Whole class names, ids and roles: 'has-sidebar' says something about an element that is no sidebar.
ASIDE_NAMES = COMMENTS | {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "complementary",
    "contentinfo", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "ad-banner", "ad-container", "ad-slot", "cookie-banner", "cookie-notice", "main-menu", "main-nav", "main-navigation", "nav-menu",
    "page-footer", "related-articles", "related-posts", "share-buttons", "side-bar", "sidebar-left", "sidebar-right", "site-footer",
    "site-nav", "site-navigation", "social-links", "social-share",
}
#: From this many characters on, a line is running text rather than an entry of a menu.
PROSE = 80
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that may be left open, and so don't enclose others here.
LOOSE = {"p", "li", "dt", "dd", "hr", "td", "th", "tr", "html", "body"}


def page_lines(html: str) -> tuple[list[str], bool]:
    """The page's lines outside of menus, adverts and the like, and whether an article element marks them.

    One line is the text of one block element, with references decoded and white space joined.
    """
    lines: list[tuple[str, int]] = []  # with the element around them
    text: list[str] = []
    elements: list[tuple[str, int, set[str]]] = [("", 0, set())]  # name, parent, class names; the first is the page
    stack, at = [0], 0

    def end_line() -> None:
        if text:
            line = " ".join(unescape("".join(text)).split())
            text.clear()
            if line:
                lines.append((line, stack[-1]))

    while m := _MARKUP.search(html, at):
        text.append(html[at:m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if name in RAW and not m[1] and not m[3].endswith("/"):
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS or name in ASIDE:
            end_line()
            if name in LOOSE:
                continue
            if not m[1]:
                elements.append((name, stack[-1], {w for x in _NAMES.findall(m[3]) for w in x.strip("\"'").lower().split()} if m[3] else set()))
                stack.append(len(elements) - 1)
            elif any(elements[k][0] == name for k in stack):
                while elements[stack.pop()][0] != name:
                    pass
    text.append(html[at:])
    end_line()
    return _article(lines, elements)


def _article(lines: list[tuple[str, int]], elements: list[tuple[str, int, set[str]]]) -> tuple[list[str], bool]:
    """The lines of the article elements, or else all, less those in asides.

    An element with most of the page's running text is no aside, whatever its name, unless it holds comments; nor is a
    wrapper around an article or most of the text. If all article elements seem to lie in asides and the
    largest has more text than is left, it is the article, and what encloses it is no aside either.
    """
    size, prose, holds = [0] * len(elements), [0] * len(elements), [name in ARTICLE for name, _, _ in elements]
    for line, k in lines:
        size[k] += len(line)
        prose[k] += len(line) if len(line) >= PROSE else 0
    for k in range(len(elements) - 1, 0, -1):
        up = elements[k][1]
        size[up] += size[k]
        prose[up] += prose[k]
        holds[up] = holds[up] or holds[k]
    comments = [False] * len(elements)
    free = set()
    for k, (name, up, names) in enumerate(elements):
        comments[k] = comments[up] or bool(names & COMMENTS)
        if 2 * prose[k] > prose[0] and not comments[k] or name in WRAPPERS and (holds[k] or 2 * size[k] > size[0]):
            free.add(k)

    def sorted_out() -> tuple[list[str], list[str]]:
        article, aside = [False] * len(elements), [False] * len(elements)
        for k, (name, up, names) in enumerate(elements):
            article[k] = article[up] or name in ARTICLE and not aside[up]
            aside[k] = aside[up] or k not in free and (name in ASIDE or bool(names & ASIDE_NAMES) or name == "header" and not article[k])
        shown = [(line, article[k]) for line, k in lines if not aside[k]]
        return [line for line, within in shown if within], [line for line, within in shown if not within]

    inside, outside = sorted_out()
    if not inside and holds[0]:
        k = max((k for k, e in enumerate(elements) if e[0] in ARTICLE), key=lambda k: (not comments[k], size[k]))
        left = sum(map(len, outside))
        if size[k] > left and not (comments[k] and left):
            while k:
                free.add(k)
                k = elements[k][1]
            inside, outside = sorted_out()
    return (inside, True) if inside else (outside, False)


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` less those that lie on a longest common subsequence with ``other``.

    Every line is compared with all of ``other`` at once: bit j of a row is 0 where the subsequence
    grows with the j-th line there. Walking back through the rows gives the lines on it.
    """
    places = defaultdict(int)
    both = set(lines) & set(other)
    other = [line for line in other if line in both]
    for j, line in enumerate(other):
        places[line] |= 1 << j
    every = (1 << len(other)) - 1
    tried = [i for i, line in enumerate(lines) if line in both]
    rows = [every]
    for i in tried:
        hits = rows[-1] & places[lines[i]]
        rows.append((rows[-1] + hits | rows[-1] - hits) & every)
    shared, k, j = set(), len(tried), len(other) - 1
    while k and j >= 0:
        if rows[k] >> j & 1:
            j -= 1
        elif rows[k - 1] >> j & 1:
            shared.add(tried[k - 1])
            k, j = k - 1, j - 1
        else:
            k -= 1
    return [line for i, line in enumerate(lines) if i not in shared]


#: A page with less than this share of text of its own is a copy of its neighbour.
COPY = 0.1


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            hosts, paths, lines, marked = [], [], [], []
            for url, html in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                try:
                    where = urlsplit(url or "")
                    hosts.append(where.hostname and where.hostname.removeprefix("www."))
                    paths.append(where.path)
                except ValueError:  # not a URL
                    hosts.append(None)
                    paths.append("")
                found, article = page_lines(html or "")
                lines.append("\n\n".join(found))
                marked.append(article)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(hosts, pa.string()),
                                              pa.array(paths, pa.string()), pa.array(lines, pa.string()), pa.array(marked, pa.bool_())],
                                             ["page_id", "url", "host", "path", "text", "marked"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages in the order of host and path, each less what it shares with the nearer of its two neighbours."""
    def nearness(a, b) -> int:
        return -1 if a is None or b is None or a["host"] is None or a["host"] != b["host"] else sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(a["path"], b["path"])))

    def finished(before, page, after):
        if not page["marked"]:
            for near in sorted((before, after), key=lambda x: -nearness(page, x)):
                if nearness(page, near) < 0:
                    break
                own = "\n\n".join(without_shared(page["text"].split("\n\n"), near["text"].split("\n\n")))
                if len(own) >= COPY * len(page["text"]):
                    page = page | {"text": own}
                    break
        return {k: page[k] for k in ("page_id", "url", "text")}

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    before, page, done = None, None, []
    for after in (row for batch in batches for at in range(0, batch.num_rows, 500) for row in batch.slice(at, 500).to_pylist()):
        if page:
            done.append(finished(before, page, after))
        before, page = page, after
        if len(done) == 500:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if page:
        done.append(finished(before, page, None))
    yield pa.RecordBatch.from_pylist(done, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page: its article, one block a paragraph.

    Menus, headers, footers, forms, adverts and the like are left out by their elements and names. In a page with
    an article element, its lines are the text. Other pages are compared with the page of the same host
    whose path is nearest: lines that both share, in order, belong to the host's template and are deleted.
    Articles are exempt, since pages may rightly quote each other, and so are copies of a page, which would leave
    nothing of each other, and pages without a host. A null or empty page has an empty text.

    Pages are range-partitioned by host and path, so that a large host spreads over many tasks; a page
    at the end of a range has its neighbour on one side only.
    """
    read = pages.select("page_id", "url", "html").mapInArrow(
        _read, "page_id bigint, url string, host string, path string, text string, marked boolean")
    near = read.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInArrow(_compare, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
