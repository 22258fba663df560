"""Extract the main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import with_results

RAW = "script|style|noscript|template|textarea|iframe|svg|select|title|object|canvas|math|noembed|noframes|xmp"
#: Comments, elements whose content is no text, declarations, and tags with their attributes.
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:"[^"]*"|'[^']*'|[^>"'])*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: The same without ids, which sections and headings often take from their own words.
CLASSES = re.compile(NAMES.pattern.replace("|id|", "|"), re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
CLUTTER_TAGS = frozenset("nav footer aside form button menu dialog head".split())
CLUTTER = re.compile(r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|footer|sidebar|side|aside|cookies?|consent|notice|gdpr|popup|modal|comments?|disqus|replies|respond|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|pagination|pager|widget|toolbar|complementary|contentinfo|navigation|skip)([\s_-]|$)", re.I)
READERS = re.compile(r"(^|[\s_-])(comments?|disqus|replies|respond)([\s_-]|$)", re.I)
HEADER = re.compile(r"(^|[\s_-])(header|masthead|topbar)([\s_-]|$)", re.I)
ARTICLE = re.compile(r"(^|[\s_-])(article|post|entry|story|content|main|body|text)([\s_-]|$)", re.I)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that a start tag closes when they are still open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACES = re.compile(r"\s+")


def points_of(text: str, linked: float) -> float:
    """Points of a block for length and commas, less for links."""
    return (1 + text.count(",") + text.count("、") + text.count("，") + min(len(text) / 100, 3)) * (1 - linked)


class Page:
    """The containers of a page, its text blocks in order, and the points of each container."""

    def __init__(self, html: str):
        self.parents, self.tags, self.points, self.skipped = [-1], [""], [0.0], [False]
        self.named, self.inside = [False], [False]
        #: Containers inside an article with a name of clutter, and the points that they need to stay.
        self.doubtful: dict[int, float] = {}
        self.blocks: list[tuple[int, str, float]] = []
        self.read(html)
        self.drop_doubtful()
        for node, text, linked in self.blocks:
            self.pass_points(node, text, linked)

    def read(self, html: str) -> None:
        node, at, text, linked, links = 0, 0, [], 0, 0

        def flush() -> None:
            nonlocal text, linked
            block = SPACES.sub(" ", unescape("".join(text))).strip()
            if block and not self.skipped[node]:
                self.blocks.append((node, block, min(1.0, linked / len(block))))
            text, linked = [], 0

        for m in MARKUP.finditer(html):
            if m.start() > at:
                text.append(html[at:m.start()])
                linked += (m.start() - at) * (links > 0)
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag in INLINE or not tag:
                links = max(0, links + (-1 if m["close"] else 1)) if tag == "a" else links
                if tag == "br":
                    text.append(" ")
                continue
            flush()
            links = 0
            if m["close"]:
                up = node
                while up > 0 and self.tags[up] != tag:
                    up = self.parents[up]
                node = self.parents[up] if up > 0 else node
            elif tag != "hr":
                while node > 0 and self.tags[node] in CLOSES.get(tag, ()):
                    node = self.parents[node]
                if not m["rest"].rstrip().endswith("/") or tag in ("p", "div"):
                    node = self.open(node, tag, m["rest"])
        text.append(html[at:])
        flush()

    def open(self, parent: int, tag: str, attributes: str) -> int:
        heading, inside = tag in HEADINGS, self.inside[parent]
        pattern = CLASSES if heading or inside and tag == "section" else NAMES
        names = " ".join("".join(x) for x in pattern.findall(attributes)) if "=" in attributes else ""
        in_header = self.tags[parent] == "header" or tag == "header" or bool(HEADER.search(names))
        clutter = tag in CLUTTER_TAGS or tag == "article" and bool(re.search(r"comment|teaser|related", names, re.I))
        if not clutter and tag not in ("body", "html", "article", "main") and CLUTTER.search(names):
            clutter = not inside or not heading and bool(READERS.search(names))
            if not clutter and not heading:
                self.doubtful[len(self.tags)] = 5.0
        elif inside and tag == "section" and "=" in attributes and CLUTTER.search(" ".join("".join(x) for x in NAMES.findall(attributes))):
            self.doubtful[len(self.tags)] = 0.0
        article = tag in ("article", "main") or bool(ARTICLE.search(names)) and tag in ("div", "section")
        self.parents.append(parent)
        self.tags.append("header" if in_header and not heading else tag)
        self.points.append(0.0)
        self.named.append(article)
        self.inside.append(inside or article)
        above = self.skipped[parent]
        title = heading and above and self.tags[parent] == "header" and self.within_article(parent)
        self.skipped.append(clutter or in_header and not heading or above and not title)
        return len(self.tags) - 1

    def drop_doubtful(self) -> None:
        """Drop containers named like clutter whose text is mostly links or has few points."""
        if not self.doubtful:
            return
        sums = [[0.0, 0.0, 0.0] for _ in self.tags]
        for node, text, linked in self.blocks:
            for k, x in enumerate((len(text), len(text) * linked, points_of(text, linked))):
                sums[node][k] += x
        for node in range(len(sums) - 1, 0, -1):
            for k, x in enumerate(sums[node]):
                sums[self.parents[node]][k] += x
        gone = [False] * len(sums)
        for node in range(1, len(sums)):
            length, linked, points = sums[node]
            gone[node] = gone[self.parents[node]] or node in self.doubtful and (linked > length / 2 or points < self.doubtful[node])
        self.blocks = [b for b in self.blocks if not gone[b[0]]]

    def within_article(self, node: int) -> bool:
        while node > 0:
            if self.tags[node] in ("article", "main"):
                return True
            node = self.parents[node]
        return False

    def pass_points(self, node: int, text: str, linked: float) -> None:
        """The points of a block to each container above: all, half, a third and so on."""
        points = points_of(text, linked)
        up = self.parents[node] if self.tags[node] not in ("article", "main", "body", "") else node
        share = 1
        while up >= 0:
            self.points[up] += points / share
            share += 1
            up = self.parents[up]

    def kept(self) -> set[int]:
        """The best container, or the article around it, and those of its siblings that also hold text."""
        best = max(range(len(self.points)), key=lambda k: (self.points[k] * (1.25 if self.named[k] else 1.0), -k))
        up = best
        while up > 0:
            if self.tags[up] in ("article", "main"):
                return {up}
            up = self.parents[up]
        keep = {best}
        if best > 0:
            own = {k for k in range(1, len(self.parents)) if self.parents[k] == self.parents[best]}
            keep |= {k for k in own if self.points[k] >= max(5.0, 0.2 * self.points[best])}
            keep |= {n for n, text, linked in self.blocks if n in own and (self.tags[n] in HEADINGS or linked < 0.25 and len(text) > 80)}
        return keep

    def text(self) -> str:
        if not self.blocks:
            return ""
        keep, inside = self.kept(), {}
        for node in range(len(self.parents)):
            inside[node] = node in keep or inside.get(self.parents[node], False)
        return "\n".join(text for node, text, _ in self.blocks if inside[node])


def main_text(html: str) -> str:
    """The article of a page, one line for each block of text."""
    return Page(html).text()


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out; character references are decoded. A null or empty page, or one without text, gives
    an empty text. Repeated rows are alike; other columns stay, one named like a result is replaced.
    """
    def make():
        def run(rows):
            texts = [main_text(h or "") for h in rows]
            return [{"text": t, "n_chars": len(t)} for t in texts]
        return run

    return with_results(pages, [F.col(html)], "text string, n_chars bigint", make)
