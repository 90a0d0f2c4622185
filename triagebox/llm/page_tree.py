"""The block structure of a web page and the measures its text is judged by."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
INLINE |= frozenset(
    """math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle
    msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split()
)
# Browsers show no annotations of formulas, only the formulas.
SILENT = frozenset("script style template noscript svg iframe object canvas audio video textarea select button title annotation annotation-xml".split())
MEDIA = frozenset("audio canvas video".split())  # a new block in one of them can end what holds it
NOT_NESTED = frozenset("button select".split())  # opening one ends an open one
KEEPS_PARAGRAPH = SILENT | {"body", "html", "head"}
# What an opening tag ends when it is left open, and how far out it may reach.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}

FURNITURE = frozenset(
    """ad ads advert advertisement aside author banner breadcrumb breadcrumbs byline comment comments cookie cookies consent disqus
    footer form header login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo promoted
    recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split()
)
CONTENT = frozenset("article articlebody blog body content entry main post prose story text".split())
TOKEN = re.compile(r"[a-z]+")
KINDS = ("p", "li", "div section", "article main", "nav menu", "aside", "header", "footer", "form fieldset", "h1", "h2 h3 h4 h5 h6", "ul ol dl", "table tr td th tbody", "blockquote pre figure figcaption")
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags.split()}
MARKS = re.compile(r"[.,;:?!]")
FEATURES = 16 + len(KINDS)


class PageTree(HTMLParser):
    """Elements that form blocks, and runs of text between block boundaries, as one list of nodes.

    A node's parent comes before it. ``text`` is None for elements. Markup that is left open ends
    where browsers end it; text of scripts, styles and controls is left out. One of these that is left
    open ends with the element that holds it, so what follows there is kept.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.text = [-1], ["html"], [None]
        self.names: list[tuple[int, int]] = [(0, 0)]  # own attribute tokens that suggest furniture, content
        self.linked: list[int] = [0]
        self.marked: set[int] = set()
        self.open, self.parts, self.in_link, self.link_chars = [0], [], 0, 0
        self.inline: Counter[str] = Counter()  # open inline elements by tag
        # Open silent elements: tag, open blocks and inline elements around it, and the first block that a new block in it may end.
        self.silent: list[tuple[str, int, Counter[str], int]] = []
        self.feed(html)
        self.close()
        self.end_run()

    def add(self, tag: str, text: str | None, names: tuple[int, int], linked: int) -> int:
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.text.append(text)
        self.names.append(names)
        self.linked.append(linked)
        return len(self.tag) - 1

    def end_run(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.add("", text, (0, 0), min(self.link_chars, len(text)))
            self.parts = []
        self.link_chars = 0

    def end_open(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element among ``tags``, unless one of ``within`` holds it."""
        first = self.silent[-1][3] if self.silent and within else 1
        for depth in range(len(self.open) - 1, first - 1, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                while self.silent and self.silent[-1][1] > depth:
                    self.silent.pop()
                return
            if tag in within:
                return

    def end_silent(self, tag: str) -> None:
        """Close the innermost silent element of this tag and all that was left open in it."""
        for i in range(len(self.silent) - 1, -1, -1):
            if self.silent[i][0] == tag:
                _, depth, self.inline, _ = self.silent[i]
                del self.open[depth:], self.silent[i:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            if tag in NOT_NESTED:
                self.end_silent(tag)
            depth, first = len(self.open), self.silent[-1][3] if self.silent else 1
            self.silent.append((tag, depth, self.inline.copy(), first if tag in MEDIA else depth))
            return
        if tag in VOID:
            if tag == "hr":
                self.end_run()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            self.inline[tag] += 1
            return
        self.end_run()
        self.in_link = 0
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        elif tag not in KEEPS_PARAGRAPH:
            self.end_open(frozenset("p"), frozenset(("td", "th", "li", "div", "article", "section")))
        words = {tag}
        for name, value in attrs:
            if value and name in ("class", "id", "role", "itemprop", "aria-label"):
                words.update(TOKEN.findall(value.lower()))
        node = self.add(tag, None, (len(words & FURNITURE), len(words & CONTENT)), 0)
        if any(name == "data-main" for name, _ in attrs):
            self.marked.add(node)
        self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.end_silent(tag)
        elif tag in INLINE:
            self.inline[tag] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            self.end_silent(tag)
        elif tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            self.inline[tag] = max(0, self.inline[tag] - 1)
            while self.silent and self.silent[-1][2][tag] > self.inline[tag]:
                del self.open[self.silent.pop()[1] :]
        elif tag not in VOID:
            self.end_run()
            self.end_open(frozenset((tag,)))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data) if self.in_link else 0


def measures(page: PageTree) -> list[list[float]]:
    """For every node: its kind, attribute tokens of its own and of what holds it, depth, siblings,
    and the text, link and punctuation density of its subtree."""
    n = len(page.tag)
    chars, links, marks, nodes, children, alike = [0] * n, page.linked[:], [0] * n, [1] * n, [0] * n, {}
    for i in range(n - 1, 0, -1):
        if page.text[i] is not None:
            chars[i] = len(page.text[i])
            marks[i] = len(MARKS.findall(page.text[i]))
        up = page.parent[i]
        for total in (chars, links, marks, nodes):
            total[up] += total[i]
        children[up] += 1
        alike[up, page.tag[i]] = alike.get((up, page.tag[i]), 0) + 1
    depth, held, every, nth, out = [0] * n, [(0, 0)] * n, max(1, chars[0]), [0] * n, []
    for i in range(n):
        up = page.parent[i]
        if i:
            depth[i] = depth[up] + 1
            held[i] = (held[up][0] + page.names[up][0], held[up][1] + page.names[up][1])
            nth[up] += 1
        size = max(1, chars[i])
        row = [0.0] * FEATURES
        row[:16] = (
            float(page.text[i] is not None), float(page.names[i][0]), float(page.names[i][1]), float(held[i][0]), float(held[i][1]),
            float(depth[i]), math.log1p(chars[i]), chars[i] / every, links[i] / size, 10 * marks[i] / size, math.log1p(nodes[i]),
            math.log1p(chars[i] / nodes[i]), float(min(children[up], 50)), float(min(alike.get((up, page.tag[i]), 1), 50)),
            nth[up] / max(1, children[up]), math.log1p(chars[up]) if i else 0.0,
        )
        kind = KIND.get(page.tag[i] or page.tag[up])
        if kind is not None:
            row[16 + kind] = 1.0
        out.append(row)
    return out
