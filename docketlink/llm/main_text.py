"""Main text of web pages by wrapper induction.

Pages of one host are built from one template. Their element trees are aligned with
a reference page by simple tree matching: a node whose text stays the same across
pages belongs to the template, one whose text varies is a slot for content. Versions of
one article count as one page there, as what they share is content. Pages
that mark their article are read there, less its template nodes; marked menus, forms, adverts, comments and the
like never count.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlink.llm.hashing import shingles, word_hashes

GROUP_PAGES = 200
#: Sibling lists are matched exactly up to this many pairs; longer ones are first cut at siblings with equal content.
MATCH_CELLS = 4_000
#: Elements nested deeper become siblings, as in browsers.
MOST_LEVELS = 200
#: Share of common three-word runs from which two articles are versions of one.
SAME_ARTICLE = 0.4

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = frozenset("script style noscript template textarea title svg iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_OUTSIDE = frozenset("nav footer aside form head script style noscript template button select menu dialog iframe svg textarea title".split())
_MARKS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?"
    r"|sidebar|footer|masthead|site-header|comments?|respond|replies|share|sharing|social|related|complementary|contentinfo)"
)
_MARKED = re.compile(rf"(?:^|[\s_-]){_MARKS}(?=$|[\s_-])", re.I)
#: Inside an article only a whole attribute counts: ``share-buttons``, but not ``market share``.
_MARKED_WHOLE = re.compile(rf"^{_MARKS}(?:[_-][\w-]*)?$", re.I | re.M)


class Node:
    """An element, or a piece of text when ``tag`` is empty."""

    __slots__ = ("tag", "mark", "text", "children")

    def __init__(self, tag: str, mark: str = "", text: str = ""):
        self.tag, self.mark, self.text = tag, mark, text
        self.children: list[Node] = []


def parse(page: str) -> Node:
    """The element tree of ``page``; missing and stray end tags are forgiven as browsers do."""
    root = Node("html")
    stack = [root]
    too_deep: Counter[str] = Counter()
    at = 0

    def close(tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in stop:
                return

    def add_text(text: str) -> None:
        if text and not text.isspace():
            stack[-1].children.append(Node("", text=html.unescape(text)))

    while found := _TOKEN.search(page, at):
        add_text(page[at : found.start()])
        at = found.end()
        end, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end and too_deep[tag]:
            too_deep[tag] -= 1
            continue
        if end:
            close((tag,), ("article", "main", "body") if tag in _INLINE or tag == "p" else ())
            continue
        if tag in ("html", "body"):
            continue
        if tag not in _INLINE:
            close(("p",), ("article", "section", "div", "li", "td", "th", "blockquote", "aside", "button"))
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            close((tag,) if tag not in ("dt", "dd", "td", "th") else ("dt", "dd") if tag[0] == "d" else ("td", "th"), ("ul", "ol", "dl", "table"))
        node = Node(tag, "\n".join(filter(None, (x for m in _MARK.findall(rest) for x in m))) if "=" in rest else "")
        stack[-1].children.append(node)
        if tag in _RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif tag not in _VOID and not rest.endswith("/"):
            if len(stack) < MOST_LEVELS:
                stack.append(node)
            else:
                too_deep[tag] += 1
    add_text(page[at:])
    return root


#: Matched pairs below two nodes, by their ids.
Scores = dict[tuple[int, int], int]


def _alike(a: Node, b: Node) -> bool:
    return a.tag == b.tag and a.mark == b.mark


def _content(node: Node) -> int:
    """A hash of all that ``node`` holds."""
    return hash((node.tag, node.mark, node.text.strip(), *map(_content, node.children)))


def _anchors(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Places of siblings whose content occurs once on either side, in the longest common order."""
    sides = [list(map(_content, side)) for side in (left, right)]
    once = [{x for x, n in Counter(side).items() if n == 1} for side in sides]
    place = {x: j for j, x in enumerate(sides[1]) if x in once[1]}
    common = [(i, place[x]) for i, x in enumerate(sides[0]) if x in once[0] and x in place]
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(common):
        length = bisect_left(ends, j)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [j], [n]
    found, n = [], last[-1] if last else -1
    while n >= 0:
        found.append(common[n])
        n = before[n]
    return found[::-1]


def _match_in_order(left: list[Node], right: list[Node], known: Scores, pairs: list[tuple[Node, Node]] | None) -> int:
    """Match each sibling with the next one of its kind that is left, however far on."""
    places: dict[tuple[str, str], list[int]] = {}
    for j, y in enumerate(right):
        places.setdefault((y.tag, y.mark), []).append(j)
    total, at = 0, 0
    for x in left:
        same = places.get((x.tag, x.mark), [])
        if (k := bisect_left(same, at)) < len(same):
            total, at = total + match(x, right[same[k]], known, pairs), same[k] + 1
    return total


def _match_long(left: list[Node], right: list[Node], known: Scores, pairs: list[tuple[Node, Node]] | None) -> int:
    """Match long sibling lists piece by piece between siblings with equal content."""
    total, i, j = 0, 0, 0
    for x, y in [*_anchors(left, right), (len(left), len(right))]:
        a, b = left[i:x], right[j:y]
        total += (_match_siblings if len(a) * len(b) <= MATCH_CELLS else _match_in_order)(a, b, known, pairs)
        if x < len(left):
            total += match(left[x], right[y], known, pairs)
        i, j = x + 1, y + 1
    return total


def match(a: Node, b: Node, known: Scores, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: most node pairs with equal tags, parents and order kept.

    Fills ``pairs`` with the nodes that are matched. ``known`` keeps the results of nodes
    already compared, so that none are compared twice.
    """
    if not _alike(a, b):
        return 0
    if pairs is not None:
        pairs.append((a, b))
    left, right = a.children, b.children
    if not left or not right:
        return 1
    if pairs is None and (id(a), id(b)) in known:
        return known[id(a), id(b)]
    found = 1 + (_match_siblings if len(left) * len(right) <= MATCH_CELLS else _match_long)(left, right, known, pairs)
    known[id(a), id(b)] = found
    return found


def _match_siblings(left: list[Node], right: list[Node], known: Scores, pairs: list[tuple[Node, Node]] | None) -> int:
    """The best matching of two sibling lists that keeps their order."""
    score = [[match(x, y, known) for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(score):
        above, here = best[i], best[i + 1]
        for j, w in enumerate(row):
            here[j + 1] = max(above[j] + w if w else 0, above[j + 1], here[j])
    if pairs is not None:
        i, j = len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                match(left[i], right[j], known, pairs)
    return best[-1][-1]


def _shape(page: Node) -> set[tuple[str, str, str]]:
    """The kinds of elements in the two upper levels of a page."""
    upper = [("", x) for x in page.children] + [(x.tag, y) for x in page.children for y in x.children]
    return {(above, x.tag, x.mark) for above, x in upper if x.tag}


def layouts(pages: list[Node]) -> list[list[int]]:
    """Places of the pages that hold anything, those of one layout together."""
    found: list[tuple[set, list[int]]] = []
    for i, page in enumerate(pages):
        if page.children:
            shape = _shape(page)
            same = next((members for other, members in found if 2 * len(shape & other) >= len(shape | other)), None)
            if same is None:
                found.append((shape, [i]))
            else:
                same.append(i)
    return [members for _, members in found]


def template_nodes(pages: list[Node], versions: list[int]) -> set[int]:
    """Ids of text nodes that stay the same, at their place, in most pages of their layout.

    Pages with the same number in ``versions`` count once.
    """
    return {
        node for members in layouts(pages) for node in _constant([pages[i] for i in members], [versions[i] for i in members])
    }


def _constant(pages: list[Node], versions: list[int]) -> set[int]:
    reference = pages[0]
    places: dict[int, dict[str, list[tuple[int, int]]]] = {}
    for page, version in zip(pages, versions, strict=True):
        pairs: list[tuple[Node, Node]] = []
        match(reference, page, {}, pairs)
        for place, node in pairs:
            if not node.tag:
                places.setdefault(id(place), {}).setdefault(node.text.strip(), []).append((id(node), version))
    every = len(set(versions))
    constant: set[int] = set()
    for texts in places.values():
        for nodes in texts.values():
            seen = len({version for _, version in nodes})
            if seen >= 3 and 2 * seen > every:
                constant.update(node for node, _ in nodes)
    return constant


def article_versions(trees: list[Node], marked: list[list[Node]]) -> list[int]:
    """A number for each page, the same for versions of one article.

    Marked articles are compared whole. Of other pages, texts that nearly all of them
    hold are left out first, as menus would make any two pages alike.
    """
    texts = [[x for article in articles for x in blocks(article, set(), True)] for articles in marked]
    plain = {i: blocks(tree, set()) for i, tree in enumerate(trees) if not marked[i]}
    spread = Counter(x for found in plain.values() for x in set(found))
    filled = sum(map(bool, plain.values()))
    for i, found in plain.items():
        texts[i] = [x for x in found if 10 * spread[x] < 9 * filled]
    runs, bounds = shingles(*word_hashes([" ".join(x) for x in texts]), size=3)
    page = np.repeat(np.arange(len(texts)), np.diff(bounds))
    _, run = np.unique(runs, return_inverse=True)
    page, run = np.divmod(np.unique(page * (len(run) + 1) + run), len(run) + 1)
    times = np.bincount(run)
    common = times > 1
    held = np.zeros((len(texts), int(common.sum())), dtype=np.float32)
    held[page[common[run]], (np.cumsum(common) - 1)[run[common[run]]]] = 1
    own, both = np.bincount(page, minlength=len(texts)), held @ held.T
    same = both >= SAME_ARTICLE * (own[:, None] + own - both)
    np.fill_diagonal(same, True)
    version = np.arange(len(texts))
    while (lower := np.where(same, version, len(texts)).min(axis=1)).tolist() != version.tolist():
        version = lower
    return version.tolist()


def _outside(node: Node, in_article: bool = False) -> bool:
    """Whether tag or attributes say that ``node`` is no part of the text around it."""
    if node.tag in _OUTSIDE or (node.tag == "header" and not in_article):
        return True
    return bool(node.mark and (_MARKED_WHOLE if in_article else _MARKED).search(node.mark))


def _articles(node: Node) -> list[Node]:
    """The outermost marked articles, or the main element if most of its text lies outside them."""
    found: dict[str, list[Node]] = {"article": [], "main": []}
    todo = [node]
    while todo:
        node = todo.pop()
        if _outside(node):
            continue
        kind = "main" if node.mark == "main" else node.tag
        if kind in found:
            found[kind].append(node)
            if kind == "article":
                continue
        todo.extend(reversed(node.children))
    articles, main = found["article"], found["main"][:1]
    if articles and main:
        size = lambda nodes: sum(len(x) for node in nodes for x in blocks(node, set(), True))
        return main if size(main) > 2 * size(articles) else articles
    return articles or main


def blocks(node: Node, dropped: set[int], in_article: bool = False) -> list[str]:
    """Texts of the blocks below ``node`` in page order, white space made single."""
    out: list[str] = []
    open_block: list[str] = []

    def end() -> None:
        if text := " ".join("".join(open_block).split()):
            out.append(text)
        open_block.clear()

    def walk(node: Node) -> None:
        for child in node.children:
            if not child.tag:
                if id(child) not in dropped:
                    open_block.append(child.text)
            elif child.tag in ("br", "hr"):
                open_block.append(" ")
            elif not _outside(child, in_article):
                inline = child.tag in _INLINE
                if not inline:
                    end()
                walk(child)
                if not inline:
                    end()

    walk(node)
    end()
    return out


def extract_group(pages: list[str | None]) -> list[str]:
    """Main texts of pages of one host; a null or empty page has none."""
    trees = [parse(page or "") for page in pages]
    marked = [_articles(tree) for tree in trees]
    constant = template_nodes(trees, article_versions(trees, marked))
    texts = []
    for tree, articles in zip(trees, marked, strict=True):
        if articles:
            found = [text for article in articles for text in blocks(article, constant, True) or blocks(article, set(), True)]
        else:
            found = blocks(tree, constant) or blocks(tree, set())
        texts.append("\n".join(found))
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text. Repeated rows each have their own result, other
    columns are ignored, and an empty table gives no rows. Pages without a usable url count as one host.

    Pages are dealt out by host and a hash of page_id in ranges, so a large host is
    shared by many tasks and a small one stays together; ``GROUP_PAGES``
    neighbours of a host, and up to twice as many where it ends, are aligned at a time.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def done(rows: list[tuple]) -> pd.DataFrame:
            texts = extract_group([row[3] for row in rows])
            return pd.DataFrame(
                {"page_id": [r[1] for r in rows], "url": [r[2] for r in rows], "text": texts, "n_chars": [len(x) for x in texts]}
            )

        rows: list[tuple] = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if rows and row[0] != rows[0][0]:
                    yield done(rows)
                    rows = []
                elif len(rows) == 2 * GROUP_PAGES:
                    yield done(rows[:GROUP_PAGES])
                    rows = rows[GROUP_PAGES:]
                rows.append(row)
        if rows:
            yield done(rows)

    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    dealt = pages.select(host.alias("host"), "page_id", "url", "html")
    order = ("host", F.xxhash64("page_id"), "page_id")
    return (
        dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(extract, "page_id long, url string, text string, n_chars long")
    )
