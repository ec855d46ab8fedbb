"""Main-text extraction with wrappers that are induced from pages of the same host."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import product
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold running text and are never a template part or the root of an article by themselves.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dt dd figcaption a b i em strong span u s small sub sup code q cite br".split())
BLOCK = frozenset(
    "p h1 h2 h3 h4 h5 h6 li blockquote pre td th tr dt dd figcaption div article section main ul ol dl table tbody thead tfoot figure header footer nav aside body html form fieldset address details summary hr".split()
)
NEVER_TEXT = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts, side matter and reader comments, unless the element
#: holds the page's content.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus related share sharing social subscribe newsletter login search complementary contentinfo dialog alert".split()
)
#: Words that go with the side words in such names: `related-posts` is side matter, `related-work` is not.
FRAME_WORDS = frozenset(
    "area bar block bottom box button buttons container content form global header inner items left link links list main modules outer page panel post posts right section signup site top widget widgets wrap wrapper".split()
)
#: Elements that an opening tag ends, up to the nearest list or table around it.
_CELLS = {"td", "th"}
_ROWS = {"tr", *_CELLS}
_GROUPS = {"tbody", "thead", "tfoot", *_ROWS}
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _GROUPS, "thead": _GROUPS, "tfoot": _GROUPS
}
#: Deeper elements follow one another on this level, as in browsers; their text stays.
DEEPEST = 512


@dataclass
class Node:
    tag: str
    label: str = ""
    side: bool = False
    parts: list = field(default_factory=list)  #: texts and child nodes, in page order

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def text(self) -> str:
        """All text below the node, white space as one space."""
        return " ".join("".join(_texts(self)).split())


def _texts(top: Node) -> Iterator[str]:
    todo = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            yield part
        else:
            todo.extend(reversed(part.parts))


def _names_side_matter(names: list[str]) -> bool:
    """Whether one of the names (classes, id, role) consists of side words and words for the frame around them."""
    for name in " ".join(names).split():
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}
        if words & SIDE_WORDS and words <= SIDE_WORDS | FRAME_WORDS:
            return True
    return False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = Node("html", "html")
        self.open = [self.top]

    def _close(self, tags: set[str], within: frozenset[str], outermost: bool = False) -> None:
        """End the innermost open element with one of the tags, or the outermost one, but none around the `within` elements."""
        found = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                found = i
                if not outermost:
                    break
            elif self.open[i].tag in within:
                break
        if found:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag in BLOCK:
            self._close({"p"}, BLOCK - {"p"})
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], frozenset(("ul", "ol", "dl", "table")), outermost=True)
        if len(self.open) > DEEPEST:
            self.open.pop()
        side = tag in NEVER_TEXT or tag != "body" and _names_side_matter([v for k, v in attrs if k in ("class", "id", "role") and v])
        if tag == "header":  # the page's own, unless it opens an article or a part of one
            side = side or not any(n.tag in ("article", "main", "section") for n in self.open)
        kind = next((v for k, v in attrs if k == "class" and v), "")
        node = Node(tag, f"{tag}.{'.'.join(kind.split())}" if kind else tag, side)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Node:
    """Element tree of a page; broken markup gives the best tree it can."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _show_content(builder.top)
    return builder.top


def _show_content(top: Node) -> None:
    """Clear the side mark of forms and containers that hold the page's content, whatever their names.

    These are the ones around its first h1 (or, without any h1, its first article) if none stands outside side matter; and
    while less than a tenth of the text is outside, the outermost one that holds more than half of it.
    """
    headings: dict[str, list[list[Node]]] = {"h1": [], "article": []}
    texts: list[tuple[list[Node], int]] = []
    todo: list[tuple[Node, list[Node]]] = [(top, [])]
    while todo:
        node, marked = todo.pop()
        if node.side:
            if node.tag in NEVER_TEXT and node.tag != "form":
                continue
            marked = [*marked, node]
        if node.tag in headings:
            headings[node.tag].append(marked)
        texts.append((marked, sum(len(p.strip()) for p in node.parts if isinstance(p, str))))
        todo.extend((c, marked) for c in reversed(node.children()))
    places = headings["h1"] or headings["article"]
    if places and all(places):
        for node in places[0]:
            node.side = False
    total = sum(n for _, n in texts)
    while True:
        held: dict[int, int] = {}
        outermost: dict[int, Node] = {}
        for marked, n in texts:
            if node := next((m for m in marked if m.side), None):
                held[id(node)] = held.get(id(node), 0) + n
                outermost[id(node)] = node
        largest = max(held, key=held.__getitem__, default=None)
        if largest is None or 10 * (total - sum(held.values())) >= total or 2 * held[largest] <= total:
            return
        outermost[largest].side = False


class _Matcher:
    """Simple tree matching: the largest order-preserving match of two trees with equal labels on each level.

    The size of a match depends on the trees' shapes only, so each pair of shapes is worked out once.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.shapes: list[tuple[str, tuple[int, ...]]] = []
        self.elements: list[int] = []
        self.sizes: dict[tuple[int, int], int] = {}

    def shape(self, top: Node, found: dict[int, int]) -> None:
        """Number the shapes of a tree's elements outside side matter, from the leaves up."""
        order, todo = [], [top]
        while todo:
            node = todo.pop()
            order.append(node)
            todo.extend(c for c in node.children() if not c.side)
        for node in reversed(order):
            key = (node.label, tuple(found[id(c)] for c in node.children() if not c.side))
            if key not in self.numbers:
                self.numbers[key] = len(self.shapes)
                self.shapes.append(key)
                self.elements.append(1 + sum(self.elements[c] for c in key[1]))
            found[id(node)] = self.numbers[key]

    def size(self, a: int, b: int) -> int:
        """Elements in the largest match of two shapes; parts are worked out before the wholes that need them."""
        todo, waiting = [(a, b)], []
        while todo:
            pair = todo.pop()
            if pair not in self.sizes:
                (label, left), (other, right) = (self.shapes[x] for x in pair)
                self.sizes[pair] = self.elements[pair[0]] if pair[0] == pair[1] else int(label == other)
                if pair[0] != pair[1] and label == other and left and right:
                    waiting.append((pair, left, right))
                    same = _equal_start(left, right)
                    todo.extend(product(set(left[same:]), set(right[same:])))
        for pair, left, right in sorted(waiting, key=lambda w: sum(w[0])):
            self.sizes[pair] = 1 + sum(n for _, _, n in self.siblings(left, right))
        return self.sizes[a, b]

    def siblings(self, left: tuple[int, ...], right: tuple[int, ...]) -> list[tuple[int, int, int]]:
        """(place, place, size) of the matched members of two lists of shapes.

        Equal members at the start always belong to a largest match.  The rest is compared pair by pair, a row at a time.  Only
        some rows are kept and the others worked out again on the way back, so long lists need little memory.
        """
        same = _equal_start(left, right)
        matched = [(i, i, self.elements[left[i]]) for i in range(same)]
        left, right = left[same:], right[same:]
        if not left or not right:
            return matched
        rows, columns = ({shape: k for k, shape in enumerate(dict.fromkeys(x))} for x in (left, right))
        sizes = np.array([[self.sizes[a, b] for b in columns] for a in rows])
        places = np.array([columns[b] for b in right])

        def below(line: np.ndarray, i: int) -> np.ndarray:
            best = np.maximum(line[1:], line[:-1] + sizes[rows[left[i]]][places])
            return np.concatenate(([0], np.maximum.accumulate(best)))

        step = isqrt(len(left)) + 1
        line = np.zeros(len(right) + 1, np.int64)
        kept = [line]
        for i in range(len(left)):
            line = below(line, i)
            if (i + 1) % step == 0:
                kept.append(line)
        i, j = len(left), len(right)
        while i and j:
            first = (i - 1) // step * step
            lines = [kept[first // step]]
            for k in range(first, i):
                lines.append(below(lines[-1], k))
            while i > first and j:
                line, above = lines[i - first], lines[i - first - 1]
                if line[j] == above[j]:
                    i -= 1
                elif line[j] == line[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    matched.append((same + i, same + j, self.sizes[left[i], right[j]]))
        return matched


def _equal_start(left: tuple[int, ...], right: tuple[int, ...]) -> int:
    """Number of members that two lists have in common at their start."""
    return next((i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), min(len(left), len(right)))


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Size of the largest match of two trees, and the matched elements, the tops first."""
    matcher, shapes = _Matcher(), {}
    matcher.shape(a, shapes)
    matcher.shape(b, shapes)
    size = matcher.size(shapes[id(a)], shapes[id(b)])
    matched = [(a, b)] if size else []
    for x, y in matched:
        left, right = ([c for c in n.children() if not c.side] for n in (x, y))
        found = matcher.siblings(tuple(shapes[id(c)] for c in left), tuple(shapes[id(c)] for c in right))
        matched += [(left[i], right[j]) for i, j, _ in found]
    return size, matched


def _paths(top: Node) -> Iterator[tuple[tuple[str, ...], Node]]:
    """Every element outside side matter with the labels that lead to it, in page order."""
    todo = [((top.label,), top)]
    while todo:
        path, node = todo.pop()
        yield path, node
        todo.extend(((*path, c.label), c) for c in reversed(node.children()) if not c.side)


def _with_text(top: Node) -> list[tuple[tuple[str, ...], Node]]:
    """Elements outside side matter that have text of their own."""
    return [(path, node) for path, node in _paths(top) if any(isinstance(p, str) and p.strip() for p in node.parts)]


def induce_wrapper(pages: list[str]) -> dict:
    """Learn a host's template from a few of its pages.

    The first page is aligned with each other one.  An element whose text is the same in all of them is
    constant; its path and text make up the wrapper.  With one page, or equal pages, nothing is constant.
    """
    first, *others = map(parse, pages)
    same: dict[int, int] = {}
    for other in others:
        for a, b in align(first, other)[1]:
            same[id(a)] = same.get(id(a), 0) + (a.text() == b.text())
    own = _with_text(first)
    constant = [[list(path), node.text()] for path, node in own if others and same.get(id(node), 0) == len(others)]
    return {"constant": constant if len(constant) < len(own) else []}


def _root(top: Node, constant: set[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """Path to the lowest element that holds every text of this page that is not constant on its host.

    It is found on each page anew, so a page whose layout no other page has loses none of its own text.
    """
    paths, own = {path for path, _ in constant}, _with_text(top)
    slots = [path for path, node in own if path not in paths or (path, node.text()) not in constant] or [path for path, _ in own]
    if not slots:
        return ()
    root = slots[0]
    for path in slots[1:]:
        while path[: len(root)] != root:
            root = root[:-1]
    while len(root) > 1 and root[-1].split(".")[0] in PROSE:
        root = root[:-1]
    return root


def main_text(html: str | None, wrapper: dict | None = None) -> str:
    """Text of the article, one line per block, without side matter and the host's template."""
    top = parse(html)
    constant = {(tuple(path), text) for path, text in (wrapper or {}).get("constant", ())}
    root = _root(top, constant) if wrapper else ()
    roots = [n for path, n in _paths(top) if path == root] if root else []
    if not roots:
        found = list(_paths(top))
        roots = next((r for tag in ("article", "main", "body") if (r := [n for _, n in found if n.tag == tag][:1])), [top])
    template = {(path[-1], text) for path, text in constant if path[-1].split(".")[0] not in PROSE}
    labels = {label for label, _ in template}
    blocks, words = [], []

    def end_block() -> None:
        if line := " ".join("".join(words).split()):
            blocks.append(line)
        words.clear()

    for start in roots:
        todo: list = [start]
        while todo:
            part = todo.pop()
            if part is None:
                end_block()
            elif isinstance(part, str):
                words.append(part)
            elif part.tag == "br":
                words.append(" ")
            elif part.side or part.label in labels and (part.label, part.text()) in template:
                words.append(" ")
            elif part.tag in BLOCK:
                end_block()
                todo += [None, *reversed(part.parts)]
            else:
                todo.extend(reversed(part.parts))
        end_block()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, reference_pages: int = 4) -> DataFrame:
    """Extract the article of every page (page_id, url, html) with its host's wrapper.

    Each host's wrapper comes from up to reference_pages of its pages, chosen by a hash of the id; they are found
    from ids alone, so a host with very many pages costs no more than another.  Reference ids and wrappers are
    written as tables whose size Spark knows: while they are small it broadcasts them and the pages stay where they
    are; beyond its limit it shuffles.  Returns page_id, url, text,
    n_chars, one row per page.  A null html is empty text; pages without a host share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))
    lane = F.pmod(F.xxhash64("page_id"), F.lit(reference_pages))
    chosen = materialize(keyed.where("html <> ''").groupBy("host", lane.alias("lane")).agg(F.min("page_id").alias("page_id")).select("page_id"))
    references = keyed.join(chosen, "page_id", "left_semi").select("host", "page_id", "html")

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        ordered = frame.sort_values(["page_id", "html"]).drop_duplicates("page_id")
        return pd.DataFrame({"at": [frame["host"].iloc[0]], "wrapper": [json.dumps(induce_wrapper(list(ordered["html"])))]})

    wrappers = materialize(references.groupBy("host").applyInPandas(learn, "at string, wrapper string"))

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, learnt: pd.Series) -> pd.Series:
        known = {w: json.loads(w) for w in learnt.dropna().unique()}
        return pd.Series([main_text(h, known.get(w)) for h, w in zip(htmls, learnt, strict=True)], dtype="object")

    joined = keyed.join(wrappers, keyed["host"] == wrappers["at"], "left")
    return joined.select("page_id", "url", extract("html", "wrapper").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
