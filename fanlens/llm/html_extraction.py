"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks. What a classifier holds against calling a block content or boilerplate
are the capacities of its edges to the two terminals. Neighbouring blocks, and neighbours inside the same
element, are tied by further edges, so that a doubtful block goes with those around it. The minimum cut,
found by maximum flow, is the labelling of least total cost."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fanlens.llm.text import chunks

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
HIDDEN = frozenset("audio button canvas datalist iframe math noscript object select svg template video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that a start tag of the same kind ends.
SINGLE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

MAIN = frozenset(["article", "main"])
BOILERPLATE = frozenset("aside dialog footer form header menu nav search".split())
#: Words in class, id or role that mark boilerplate.
NAMED = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split())
READERS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())

# Costs, in the logarithm of odds: positive speaks for content.
IN_MAIN, IN_BOILERPLATE, ALL_LINKS = 7.0, -14.0, -4.0
SHORTEST, LONGEST, PER_WORD, SENTENCE, HEADLINE = -1.5, 3.0, 0.15, 0.5, 1.0
NEXT, SAME_PARENT = 0.5, 0.5

#: Comments, tags and declarations; one that the page doesn't end takes the rest.
MARKUP = re.compile(r"""(?sx) <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""")
ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|[^\s>]*+)["']?)?""")
#: Elements whose text is not shown as such and ends at their own end tag only.
RAW = {tag: re.compile(rf"(?i)</{tag}(?=[\s/>])") for tag in ("script", "style", "textarea", "title")}


class _Element:
    """An open element: what it and those around it say about its text, and its last block."""

    def __init__(self, tag: str, main: bool, boilerplate: bool, readers: bool):
        self.tag, self.main, self.boilerplate, self.readers, self.last = tag, main, boilerplate, readers, -1


class Page:
    """Text blocks of a page in order, their costs, and pairs of blocks that are neighbours in an element."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.costs: list[float] = []
        self.near: list[tuple[int, int]] = []
        self.open, self.number = [_Element("", False, False, False)], dict.fromkeys(BLOCKS, 0)
        self.hidden, self.depth, self.link, self.parts, self.linked = "", 0, False, [], 0
        at = 0
        while found := MARKUP.search(html, at):
            self.add(html[at:found.start()])
            at = found.end()
            if tag := (found["tag"] or "").lower():
                if found["slash"]:
                    self.end_tag(tag)
                elif tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
                else:
                    self.start_tag(tag, found["rest"])
        self.add(html[at:])
        self.end_block()

    def add(self, text: str) -> None:
        if text and not self.hidden:
            self.parts.append(unescape(text))
            if self.link:
                self.linked += len(self.parts[-1])

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element, words = self.open[-1], text.count(" ") + 1
            cost = min(SHORTEST + PER_WORD * words, LONGEST) + ALL_LINKS * min(self.linked / len(text), 1)
            cost += SENTENCE * text.endswith((".", "!", "?", "…", "。")) + IN_MAIN * element.main
            cost += HEADLINE * (element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"))
            cost += IN_BOILERPLATE * (element.boilerplate or element.readers)
            parent = self.open[-2] if len(self.open) > 2 else element
            if parent.last >= 0:
                self.near.append((parent.last, len(self.texts)))
            parent.last = len(self.texts)
            self.texts.append(text)
            self.costs.append(cost)
        self.parts, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
        elif tag in HIDDEN:
            if tag not in ("math", "svg") or not attributes.endswith("/"):
                self.hidden, self.depth = tag, 1
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if self.open[-1].tag in SINGLE.get(tag, ()) or self.open[-1].tag == "p":
                self.leave()
            if tag not in VOID:
                around, main = self.open[-1], tag in MAIN
                names = set() if tag in ("html", "body") else {
                    w for k, v in ATTRIBUTE.findall(attributes) if k.lower() in ("class", "id", "role") for w in re.findall("[a-z]+", v.lower())}
                if around.main:  # its headline
                    names.discard("header")
                # An article inside a wrapper that is named after its sidebar is still an article.
                other = around.boilerplate and not main or bool(names & NAMED) or tag in BOILERPLATE and not (tag == "header" and around.main)
                self.open.append(_Element(tag, around.main or main, other, around.readers or bool(names & READERS)))
                self.number[tag] += 1

    def leave(self) -> None:
        self.number[self.open.pop().tag] -= 1

    def end_tag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.end_block()
            while self.number[tag]:
                last = self.open[-1].tag == tag
                self.leave()
                if last:
                    break


def content(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    A node costs ``-cost`` there if its cost is negative, and ``cost`` on the other side if it is positive. An
    edge (a, b, capacity) costs its capacity if it is cut. Ties go to the sink's side."""
    excess = list(costs)  # what the source still offers to a node, or (negative) what it can pass to the sink
    links: list[list[int]] = [[] for _ in costs]
    ends, room = [], []
    for a, b, capacity in edges:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends += [b, a]
        room += [capacity, capacity]
    while True:
        # Levels of the nodes that the source reaches; each phase uses only shortest ways to the sink.
        level = [0 if e > 1e-9 else -1 for e in excess]
        reached, open_end = [i for i, x in enumerate(level) if not x], False
        for node in reached:
            for k in links[node]:
                if room[k] > 1e-9 and level[ends[k]] < 0:
                    level[ends[k]] = level[node] + 1
                    reached.append(ends[k])
                    open_end |= excess[ends[k]] < -1e-9
        if not open_end:
            return [x >= 0 for x in level]
        at = [0] * len(costs)
        for start in range(len(costs)):
            way, node = [], start
            while excess[start] > 1e-9 and level[start] == 0:
                if excess[node] < -1e-9:
                    flow = min(excess[start], -excess[node], *(room[k] for k in way))
                    excess[start] -= flow
                    excess[node] += flow
                    for k in way:
                        room[k] -= flow
                        room[k ^ 1] += flow
                    way, node = [], start
                elif at[node] < len(links[node]):
                    k = links[node][at[node]]
                    if room[k] > 1e-9 and level[ends[k]] == level[node] + 1:
                        way.append(k)
                        node = ends[k]
                    else:
                        at[node] += 1
                elif way:
                    node = ends[way.pop() ^ 1]
                    at[node] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The content blocks of a page, one a line."""
    page = Page(html)
    edges = [(i, i + 1, NEXT) for i in range(len(page.texts) - 1)] + [(a, b, SAME_PARENT) for a, b in page.near]
    return "\n".join(t for t, kept in zip(page.texts, content(page.costs, edges)) if kept)


def extract(html: Column) -> Column:
    """The main text of a page: its article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and readers' comments. Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks. NULL and pages without such text give ''."""

    @F.arrow_udf("string")
    def run(col: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for part in chunks(col) for html in part], pa.string())

    return run.asNondeterministic()(html)
