"""The main text of web pages, found by text density.

Running text has many characters for each tag, menus and lists of links few, and
most of those in links. The density of an element is its characters per tag,
lowered by the share of link text. The element whose children have the largest
sum of densities holds the article; other parts of the page are taken with it if
they are as dense as every element on the way from the body to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?/][^>]*>|[^<]+|<""", re.DOTALL
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
# Elements that never hold the article's own text.
APART = RAW | frozenset("head nav aside footer button select option svg canvas object audio video dialog menu map".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in class and id names of such elements. Names of wrappers around the article can hold them too.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|login|comments?|commentlist|replies|respond|disqus)(?=$|[\s_-])"
)
# Words that parts of an article are named with as well: within one they only count for lists of links.
LINK_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|notice|share|sharing|social|related|recommended|pagination|pager|widget)(?=$|[\s_-])"
)
# Elements of running text; their ids are anchors made from headings.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset("p section blockquote pre figure table dl ol ul li".split())
# How class and id of a list of comments begin; it can be longer than the article.
COMMENTS = re.compile(r"(?:comments?|commentlist|replies|respond|disqus)(?=$|[\s_-](?!open|closed|enabled))")
# Characters outside links that can be an article, however short.
LEAST_ARTICLE = 140
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Elements that end an open one of the same kind, and what shields those further out.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}


def _is_apart(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool, bool]:
    """Whether an element is set apart for certain; looks so as a form or by its name; does if it is full of links; holds comments."""
    if tag in APART or tag == "header" and not in_article:
        return True, False, False, False
    if not attributes or tag in ("html", "body", "main", "article"):
        return False, tag == "form", False, False
    found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    certain = (
        "hidden" in found
        or found.get("aria-hidden") == "true"
        or found.get("role") in APART_ROLES
        or "display:none" in found.get("style", "").replace(" ", "")
    )
    names = [found.get("class", ""), found.get("id", "")]
    comments = tag not in HEADINGS and any(map(COMMENTS.match, names))
    if tag in TEXT_TAGS:
        names = names[:1]
    if tag in HEADINGS:
        names = []
    linked = any(map(LINK_NAMES.search, names))
    named = tag == "form" or comments or any(map(APART_NAMES.search, names)) or linked and not in_article and tag != "p"
    return certain, named, linked and not named, comments


class _Page:
    """Elements of a page in page order, with the text runs between them.

    ``runs`` holds (element, text), and (element, None) where a block begins or ends.
    """

    def __init__(self, html: str):
        self.parent, self.link, self.article = [-1], [False], [False]
        self.doubtful, self.titled, self.comments, self.if_linked = [False], [False], [False], [False]
        self.runs: list[tuple[int, str | None]] = []
        stack, tags = [0], ["body"]
        skipped = 0  # depth of the stack at which an element set apart began
        at, size = 0, len(html)

        def close(depth: int) -> None:
            nonlocal skipped
            if any(t not in INLINE for t in tags[depth:]):
                self.runs.append((stack[depth - 1], None))
            del stack[depth:], tags[depth:]
            if skipped and depth <= skipped:
                skipped = 0

        while at < size:
            m = TOKEN.match(html, at)
            at = m.end()
            tag = m[2] and m[2].lower()
            if not tag:
                text = m[0]
                if not skipped and (text == "<" or text[0] != "<"):
                    self.runs.append((stack[-1], text))
                continue
            if m[1]:
                depth = len(tags) - 1
                while depth > 0 and tags[depth] != tag:
                    depth -= 1
                if depth > 0:
                    close(depth)
                continue
            if tag in ("html", "body"):
                continue
            if tag in RAW:
                done = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.IGNORECASE).search(html, at)
                at = done.end() if done else size
                continue
            if tag in VOID:
                if not skipped:
                    self.runs.append((stack[-1], " " if tag in INLINE else None))
                continue
            if tag not in INLINE:
                ending, shields = ENDS.get(tag, ({"p"}, {"table", "button"}))
                for depth in range(len(tags) - 1, 0, -1):
                    if tags[depth] in ending:
                        close(depth)
                        if tag != "tr":
                            break
                    elif tags[depth] in shields:
                        break
            doubtful = if_linked = comments = False
            if not skipped:
                certain, doubtful, if_linked, comments = _is_apart(tag, m[3], "article" in tags or "main" in tags)
                if certain:
                    skipped = len(tags)
            tags.append(tag)
            if skipped or tag in INLINE and tag != "a" and not (doubtful or if_linked):
                stack.append(stack[-1])  # formatting is part of the text around it
                continue
            up = stack[-1]
            stack.append(len(self.parent))
            self.parent.append(up)
            self.link.append(tag == "a" or self.link[up])
            self.article.append(tag in ("article", "main"))
            self.doubtful.append(doubtful)
            self.comments.append(comments or self.comments[up])
            self.if_linked.append(if_linked)
            self.titled.append(tag in ("h1", "article", "main"))
            if tag not in INLINE:
                self.runs.append((stack[-1], None))
        self.apart = self._apart()
        self.runs = [run for run in self.runs if not self.apart[run[0]]]

    def _apart(self) -> list[bool]:
        """Which elements are, or lie in, forms and named elements that do not hold the article.

        One with most of the page's text outside links and comments is taken for
        a wrapper around the article if it holds the title or an element marked as
        article, or if none is marked and too little text is left without it.
        Nothing is set apart if that would leave hardly any text and no marked
        article, as when the article is dealt over many named elements.
        """
        n = len(self.parent)
        apart = [False] * n
        if any(self.if_linked):
            chars, linked = [0] * n, [0] * n
            for node, text in self.runs:
                chars[node] += len((text or "").strip())
            for node in range(n - 1, 0, -1):
                linked[node] = chars[node] if self.link[node] else linked[node]
                chars[self.parent[node]] += chars[node]
                linked[self.parent[node]] += linked[node]
            self.doubtful = [a or b and 2 * c > d for a, b, c, d in zip(self.doubtful, self.if_linked, linked, chars)]
        if not any(self.doubtful):
            return apart
        own, titled, total = [0] * n, list(self.titled), 0
        for node, text in self.runs:
            if text and not self.link[node]:
                total += len(text.strip())
                own[node] += len(text.strip()) * (not self.comments[node])
        held, nearest, direct = list(own), [0] * n, [0] * n
        for node in range(n - 1, 0, -1):
            held[self.parent[node]] += held[node]
            titled[self.parent[node]] |= titled[node]
        for node in range(n):
            nearest[node] = node if self.doubtful[node] else nearest[max(self.parent[node], 0)]
            direct[nearest[node]] += own[node]
        left = direct[0]
        for node in range(1, n):
            apart[node] = apart[self.parent[node]]
            if self.doubtful[node] and not apart[node]:
                if 2 * held[node] > held[0] and (titled[node] or left < LEAST_ARTICLE and not any(self.article)):
                    left += direct[node]
                else:
                    apart[node] = True
        marked = any(a and not b for a, b in zip(self.article, apart))
        return apart if marked or left >= min(LEAST_ARTICLE, total - left) else [False] * n

    def densities(self) -> tuple[list[float], list[float]]:
        """Density of each element, and the sum of its children's."""
        n = len(self.parent)
        chars, linked, tags, link_tags = [0] * n, [0] * n, [int(not x) for x in self.apart], [int(x and not y) for x, y in zip(self.link, self.apart)]
        for node, text in self.runs:
            if text:
                length = len(text.strip())
                chars[node] += length
                linked[node] += length * self.link[node]
        for node in range(n - 1, 0, -1):
            up = self.parent[node]
            for totals in (chars, linked, tags, link_tags):
                totals[up] += totals[node]
        body_links = linked[0] / max(chars[0], 1)
        density, sums = [0.0] * n, [0.0] * n
        for node in range(n):
            c, lc = chars[node], linked[node]
            if c:
                base = log(c / max(c - lc, 1) * lc + body_links * c + e)
                density[node] = c / tags[node] * max(0.0, log(c / max(lc, 1) * tags[node] / max(link_tags[node], 1))) / max(log(base + 1), 1e-9)
            if node:
                sums[self.parent[node]] += density[node]
        return density, sums


def main_text(html: str) -> str:
    """The article of a page as blocks with an empty line between them; empty if the page has no text.

    Where the densest part lies in an element marked as article, all of that is taken.
    Forms and elements named like a sidebar or comments are left out, unless they
    are wrappers around the article.
    """
    page = _Page(html)
    density, sums = page.densities()
    best = max(range(len(sums)), key=lambda node: (sums[node], -node))
    path = [best]
    while page.parent[path[-1]] >= 0:
        path.append(page.parent[path[-1]])
    best = next((node for node in reversed(path) if page.article[node]), best)
    least = min(density[node] for node in path)
    chosen = [False] * len(sums)
    for node, up in enumerate(page.parent):
        chosen[node] = node == best or node and (chosen[up] or up in path and node not in path and density[node] >= least > 0)
    blocks, current = [], []
    for node, text in [*page.runs, (0, None)]:
        if text is None:
            if block := " ".join(unescape("".join(current)).split()):
                blocks.append(block)
            current = []
        elif chosen[node] or best == 0:
            current.append(text)
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row, from the whole html.

    A NULL or empty html gives an empty text. Repeated rows and NULL ids are
    returned as they come; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    wanted = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return wanted.mapInArrow(extract, f"page_id {dict(wanted.dtypes)['page_id']}, url string, text string, n_chars long")
