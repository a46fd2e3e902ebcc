"""Main text of web pages by minimum-cut labelling.

A page becomes a list of text blocks in page order.  Each block has a cost for
being labelled content and one for being labelled boilerplate; neighbouring blocks
and blocks of the same container share edges that cost something when their labels
differ.  The cheapest labelling is a minimum cut, found by maximum flow.

Costs add up two kinds of evidence.  A logistic model looks at the text: links, length,
punctuation, and how much text its container holds next to the fullest one.  It is trained on
blocks of pages that name their parts, and works as well on pages that don't.
Markup adds what elements such as ``nav`` or ``article`` say, and less for words in
class names, which text and neighbours can outvote.

Character references are decoded, white space in a block becomes one space, and
blocks are joined by one space.  A null or empty page, and one without content, has
an empty text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import texts

# Pages that the text model is trained on at most.
FIT_PAGES = 2_000
# The text model's say is at most this, for or against content.
TEXT_LIMIT = 2.5
# What markup adds: for an article; for parts that are never article text, which can stand
# in one; and for a class name or id.  Other text beside an article is less likely part of it.
ARTICLE = 3.0
NOT_ARTICLE = -6.5
NAME = -1.5
BESIDE_ARTICLE = -1.5
INVISIBLE = -50.0
# What an edge weighs.
BESIDE = 0.5
SAME_CONTAINER = 1.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+[^>]*)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, or never text of the page.
OPAQUE = frozenset("script style title textarea noscript template iframe object svg annotation canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr img math semantics mrow mi mn mo ms mtext msub msup mfrac msqrt".split()
)
# Elements that hold text of the container around them; all other block elements are containers.
TEXT_ELEMENTS = frozenset("p li h1 h2 h3 h4 h5 h6 ul ol dl dt dd blockquote pre table tbody tr td th figure figcaption".split())
# Elements that a new element of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog head select button".split())
BOILERPLATE_ROLES = frozenset("navigation contentinfo complementary search form menu menubar dialog alertdialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion reactions recommended "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names that still hold inside an element marked as an article.
DISCUSSION = frozenset("comment comments disqus replies respond reactions related recommended".split())
CONTENT_NAMES = frozenset("article story".split())


# Without pages that name their parts, long sentences in a full container are content, links are not.
START_WEIGHTS = np.array([-2.5, -3.0, 2.0, 0.5, 0.5, 3.0, -2.0])


class Block(NamedTuple):
    """A run of text with its markup's evidence for content, text features, and number of its container."""

    text: str
    markup: float
    features: tuple[float, ...]
    container: int


class _Element(NamedTuple):
    """An open element: its evidence with that of the elements around it, and whether they discuss the article."""

    tag: str
    markup: float
    discussion: bool
    container: int


@lru_cache(100_000)
def _evidence(tag: str, attributes: str) -> tuple[str, float]:
    """What an element's own markup says: a kind (main, article, discussion, hidden, header or none) and evidence."""
    names, role, value = set(), "", ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return "hidden", INVISIBLE
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return "hidden", INVISIBLE
        if name in ("class", "id"):
            names.update(x.lower() for x in _NAME_PARTS.findall(value))
        if name == "role":
            role = value.lower()
    if tag in ("html", "body"):
        return "", 0.0
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return "", NOT_ARTICLE
    if names & DISCUSSION:
        return "discussion", NOT_ARTICLE
    if "main" in (tag, role):
        return "main", ARTICLE
    if "article" in (tag, role):
        return "article", ARTICLE
    if tag == "header" or role == "banner":
        return "header", NOT_ARTICLE
    return "", NAME * bool(names & BOILERPLATE_NAMES) - NAME * bool(names & CONTENT_NAMES)


def _open(tag: str, attributes: str, around: _Element, container: int) -> _Element:
    """An element within another: evidence adds up, but an article has its say once, and a header in it is part of it."""
    kind, own = _evidence(tag, attributes)
    discussion = around.discussion or kind == "discussion"
    if kind in ("main", "article"):
        # An article in a discussion is a comment.
        own = 0.0 if discussion or around.markup >= ARTICLE else own
        if kind == "main" and not discussion:
            return _Element(tag, max(ARTICLE, around.markup), discussion, container)
    elif kind == "header" and around.markup >= ARTICLE + NAME:
        own = 0.0
    return _Element(tag, around.markup + own, discussion, container)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in page order."""
    # Text, evidence, container, and the share of links.
    found: list[tuple[str, float, int, float]] = []
    stack = [_Element("", 0.0, False, 0)]
    containers = 1
    parts: list[str] = []
    linked = position = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            holder = next(x for x in reversed(stack) if x.tag not in INLINE)
            found.append((text, holder.markup, holder.container, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(index: int) -> None:
        nonlocal in_link
        in_link -= sum(x.tag == "a" for x in stack[index:])
        del stack[index:]

    while match := _TOKEN.match(page, position):
        position = match.end()
        text = match["text"] or match["data"]
        if text is not None:
            if "&" in text and match["data"] is None:
                text = html.unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text)
            continue
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        if tag not in INLINE:
            flush()
        if match["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag in OPAQUE:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            closes = SIBLINGS.get(tag, frozenset())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in closes:
                    close(i)
                    if tag not in ("tr",):
                        break
                elif stack[i].tag not in INLINE and (not closes or stack[i].tag in LISTS):
                    break
        in_link += tag == "a"
        container = stack[-1].container
        if tag not in INLINE and tag not in TEXT_ELEMENTS and tag not in ("html", "body"):
            container, containers = containers, containers + 1
        stack.append(_open(tag, match["attributes"], stack[-1], container))
    flush()
    return _with_features(found, containers)


def _with_features(found: list[tuple[str, float, int, float]], containers: int) -> list[Block]:
    """Blocks with the features of the text model."""
    held = [0.0] * containers
    for text, _, container, links in found:
        held[container] += len(text) * (1 - links)
    most = max(held) or 1.0
    out = []
    for text, markup, container, links in found:
        n = len(text)
        stops = sum(map(text.count, ".,;:!?"))
        out.append(Block(text, markup, (
            1.0, links, min(n, 400) ** 0.5 / 20, min(1.0, 10 * stops / n), float(text[-1] in ".!?\"'"),
            held[container] / most, float("\u00a9" in text),
        ), container))
    return out


def cheapest_labels(pull: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: node i gains ``pull[i]`` when labelled true, each edge costs its weight when cut."""
    near: list[dict[int, float]] = [{} for _ in pull]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    # A node that outweighs all its edges keeps its own label; its neighbours then lean to it.
    pull, free = list(pull), {i for i in range(len(pull))}
    settled = deque(free)
    labels = [False] * len(pull)
    while settled:
        i = settled.popleft()
        if i not in free or abs(pull[i]) < sum(near[i].values()):
            continue
        labels[i] = pull[i] > 0
        free.discard(i)
        for j, weight in near[i].items():
            pull[j] += weight if labels[i] else -weight
            del near[j][i]
            settled.append(j)
        near[i] = {}
    if not free:
        return labels
    # Maximum flow: each node with a surplus sends it along shortest paths to nodes with a need.
    for source in sorted(free):
        while source in free and pull[source] > 1e-9:
            came, queue, goal = {source: source}, deque([source]), None
            while queue and goal is None:
                i = queue.popleft()
                for j, room in near[i].items():
                    if room > 1e-9 and j in free and j not in came:
                        came[j] = i
                        if pull[j] < -1e-9:
                            goal = j
                            break
                        queue.append(j)
            if goal is None:
                # Nothing that the rest can still reach is in need, so no later path leads through here.
                for i in came:
                    labels[i] = True
                free.difference_update(came)
                break
            path = [goal]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(-pull[goal], pull[source], *(near[a][b] for b, a in zip(path, path[1:])))
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
            pull[goal] += flow
            pull[source] -= flow
    return labels


def pulls(found: list[Block], weights: np.ndarray) -> list[float]:
    """How much each block gains as content: the text model's say, within limits, and that of the markup."""
    rest = BESIDE_ARTICLE if any(b.markup >= ARTICLE for b in found) else 0.0
    say = np.clip(np.array([b.features for b in found]) @ weights, -TEXT_LIMIT, TEXT_LIMIT)
    return [float(t) + b.markup + (rest if b.markup < ARTICLE + NAME else 0.0) for t, b in zip(say, found)]


def main_text(page: str, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by one space."""
    found = blocks(page)
    if not found:
        return ""
    pull = pulls(found, weights)
    edges, latest = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, BESIDE))
        if (before := latest.get(block.container)) is not None:
            edges.append((before, i, SAME_CONTAINER))
        latest[block.container] = i
    return " ".join(b.text for b, keep in zip(found, cheapest_labels(pull, edges)) if keep)


def named_parts(found: list[Block]) -> list[Block]:
    """The blocks of a page that has an article, each of which its markup then tells apart."""
    return found if any(b.markup >= ARTICLE for b in found) else []


def fit_text_model(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = FIT_PAGES):
    """Weights of the text features, learned from pages whose markup names the article.

    Of more than ``max_pages`` pages, those with the lowest hash of the id are used.
    """
    chosen = pages.select(id_col).orderBy(F.xxhash64(id_col)).limit(max_pages).distinct()

    @F.arrow_udf("array<double>")
    def rows(column: pa.Array) -> pa.Array:
        return pa.array([
            [x for b in named_parts(blocks(t)) for x in (b.markup, *b.features)] for t in texts(column)
        ], pa.list_(pa.float64()))

    sample = pages.join(F.broadcast(chosen), id_col).select(rows.asNondeterministic()(html_col)).toArrow()
    size = len(START_WEIGHTS)
    table = np.array(sample[0].combine_chunks().flatten(), float).reshape(-1, size + 1)
    content, x = table[:, 0] > 0, table[:, 1:]
    if content.all() or not content.any():
        return START_WEIGHTS
    # Both kinds of blocks weigh the same; the ridge keeps a clean split finite.
    weight = np.where(content, 0.5 / content.sum(), 0.5 / (~content).sum()) * 1000
    w, ridge = np.zeros(size), np.eye(size)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(hessian, x.T @ (weight * (content - p)) - w)
    return w


def extract(page: str | Column, weights: np.ndarray) -> Column:
    """Main text (``string``) of a column of HTML pages."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(t, weights) for t in texts(batch)], pa.string())

    return text.asNondeterministic()(page)
