"""The main text of web pages, by a conditional random field over their blocks.

A page is read as the sequence of its blocks: runs of text between block
elements, each with the elements around it. A linear-chain conditional random
field labels the blocks as main text or not. It sees the tags, roles, classes
and ids of the surrounding elements, the block's length, punctuation and share
of links, and the label before. It is trained on labelled pages (by default
the layouts below, filled with invented words), and the best labelling of a page
is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.text import column_function, table

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|template|noscript|title|textarea|iframe|svg|select)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|$)"
    r"|<[!?][^>]*(?:>|$)"
    # A quote counts only right after an equals sign; elsewhere it is part of a name or value.
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$)|[^\s>]*+))*+)(?:>|$)""",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S++)))?""")
NAMING = frozenset(["class", "id", "role"])
# Classes that blogs give an article for its topics.
TOPIC = re.compile(r"(?:category|tag)-\S+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_ITSELF = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th"}


class Block(NamedTuple):
    text: str
    around: tuple[str, ...]
    linked: int


class Element:
    """An open or closed element: its own names, and the characters of text before it and up to its end."""

    __slots__ = ("tag", "names", "parent", "start", "end", "leads", "around")

    def __init__(self, tag: str, names: list[str], parent: Element | None, start: int):
        self.tag, self.names, self.parent, self.start = tag, names, parent, start
        self.end, self.leads, self.around = -1, False, ()


def element_names(attributes: str) -> list[str]:
    """The words of an element's class, id and role."""
    found = [m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes) if m[1].lower() in NAMING]
    text = TOPIC.sub("", " ".join(found))
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower())


def blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded,
    the names of the elements around them, and how many of their characters are links.

    An element that holds the page rather than a part of it has its names marked
    as ``wide``: one with nine tenths of the text, or with half of it and the
    headline or the main element. So a form or a class around everything says
    nothing of a block. Names that aren't ``known`` are left out, which keeps the
    time in proportion to the page's length however deep its elements are nested.
    """
    elements: list[Element] = []
    open_tags: list[Element] = []
    n_open: Counter[str] = Counter()
    found: list[tuple[str, Element | None, int]] = []
    held: list[str] = []
    linked, link_depth, at, total = 0, 0, 0, 0

    def block() -> int:
        text = " ".join(unescape("".join(held)).split())
        if text:
            found.append((text, open_tags[-1] if open_tags else None, linked))
        held.clear()
        return len(text)

    def close(depth: int) -> None:
        for element in open_tags[depth:]:
            element.end = total
            n_open[element.tag] -= 1
        del open_tags[depth:]

    for token in TOKEN.finditer(html):
        text = html[at : token.start()]
        held.append(text)
        linked += len(text) if link_depth else 0
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "a":
            link_depth = 0 if token["end"] else 1
        if tag in INLINE:
            continue
        total += block()
        linked = 0
        if token["end"]:
            if n_open[tag]:
                close(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].tag == tag))
        elif tag not in VOID:
            # An open paragraph or list item ends where the next one begins.
            if open_tags and open_tags[-1].tag in CLOSED_BY_ITSELF.get(tag, "").split() + ["p"]:
                close(len(open_tags) - 1)
            names = element_names(token["attributes"]) if token["attributes"] else []
            elements.append(Element(tag, names, open_tags[-1] if open_tags else None, total))
            open_tags.append(elements[-1])
            n_open[tag] += 1
    held.append(html[at:])
    total += block()
    close(0)

    for element in reversed(elements):
        if element.parent and (element.leads or element.tag in ("h1", "main")):
            element.parent.leads = True
    for element in elements:
        share = (element.end - element.start) / max(total, 1)
        wide = element.tag in ("html", "body") or share >= 0.9 or element.leads and share >= 0.5
        own = [f"<{element.tag}>", *element.names]
        if wide:
            own, element.names = [f"wide {n}" for n in own], []
        before = element.parent.around if element.parent else ()
        new = [n for n in dict.fromkeys(own) if (known is None or n in known) and n not in before]
        element.around = (*before, *new) if new else before
    return [
        Block(text, (*inside.around, f"in {(inside.names or [f'<{inside.tag}>'])[-1]}") if inside else ("in nothing",), linked)
        for text, inside, linked in found
    ]


def features(block: Block) -> tuple[str, ...]:
    """The names of what is true of a block."""
    n = len(block.text)
    size = "words:" + ("1" if n < 20 else "2" if n < 60 else "3" if n < 200 else "4")
    links = "links:" + ("none" if not block.linked else "some" if 2 * block.linked < n else "most")
    stop = "stop:" + ("yes" if block.text[-1] in ".!?…\"”»" else "no")
    return (*block.around, size, links, stop, "notice" if block.text[0] == "©" else "text")


class BlockField:
    """A linear-chain conditional random field with two labels, 1 for main text."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights, steps

    @classmethod
    def train(cls, pages: list[tuple[list[Block], list[int]]], passes: int = 8, decay: float = 1e-3) -> BlockField:
        """Maximum likelihood by stochastic gradient steps scaled per weight (AdaGrad)."""
        described = [([features(b) for b in page], np.array(labels)) for page, labels in pages if page]
        names = {n: i for i, n in enumerate(sorted({n for page, _ in described for b in page for n in b}))}
        field = cls(names, np.zeros((len(names), 2)), np.zeros((2, 2)))
        seen, seen_steps = np.full_like(field.weights, 1e-6), np.full((2, 2), 1e-6)
        rows = [([np.array([names[n] for n in b]) for b in page], labels) for page, labels in described]
        order = np.random.default_rng(3)
        for _ in range(passes):
            for number in order.permutation(len(rows)):
                page, labels = rows[number]
                each, pairs = field._expected(np.array([field.weights[b].sum(axis=0) for b in page]))
                each = np.eye(2)[labels] - each
                slope = -decay * field.weights
                for b, share in zip(page, each, strict=True):
                    slope[b] += share
                np.add.at(pairs, (labels[:-1], labels[1:]), -1)
                pairs = -pairs - decay * field.steps
                seen += slope**2
                seen_steps += pairs**2
                field.weights += 0.3 * slope / np.sqrt(seen)
                field.steps += 0.3 * pairs / np.sqrt(seen_steps)
        return field

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each label, and the expected number of each pair of neighbours."""
        n = len(scores)
        ahead, back = scores.copy(), np.zeros((n, 2))
        for i in range(1, n):
            ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.steps))
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp(*(self.steps + scores[i + 1] + back[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.steps + (scores[1:] + back[1:])[:, None] - total
        return np.exp(ahead + back - total), np.exp(pairs).sum(axis=0)

    def label(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        gains = [self._gain(features(b)) for b in page]
        (stay_0, to_1), (to_0, stay_1) = self.steps.tolist()
        came: list[tuple[int, int]] = []
        best_0 = best_1 = 0.0
        for i, (gain_0, gain_1) in enumerate(gains):
            if i:
                from_0 = int(best_1 + to_0 > best_0 + stay_0), int(best_1 + stay_1 > best_0 + to_1)
                came.append(from_0)
                best_0, best_1 = (
                    (best_1 + to_0 if from_0[0] else best_0 + stay_0),
                    (best_1 + stay_1 if from_0[1] else best_0 + to_1),
                )
            best_0, best_1 = best_0 + gain_0, best_1 + gain_1
        labels = [int(best_1 > best_0)] if page else []
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]

    def _gain(self, names: tuple[str, ...]) -> tuple[float, float]:
        known = [self.names[n] for n in names if n in self.names]
        gain = self.weights[known].sum(axis=0)
        return float(gain[0]), float(gain[1])


# Page layouts for training. [m] stands for a block of main text, [b] for one
# that isn't, [h] for a headline, [l] for a link; blocks of the first and third
# kind are main text.
AROUND = [
    "<html><body>{}",
    "<html><body>{}",
    "<html><body class='comments-open sidebar-right ads home page'>{}</body></html>",
    "<body><form id='form'>{}</form></body>",
    "<body><div class='page wrapper with-sidebar menu-left'>{}</div></body>",
    "<body><div id='container'>{}</div></body>",
]
HEADS = [
    "<header><a href='/'>[l]</a><nav><ul><li><a href='#'>[l]</a></li><li><a href='#'>[l]</a></li></ul></nav></header>",
    "<nav><ul><li><a href='#'>[l]</a></li><li><a href='#'>[l]</a></li><li><a href='#'>[l]</a></li></ul></nav>",
    "<div id='header' class='site-header'><div class='menu navigation'><a href='#'>[l]</a> <a href='#'>[l]</a></div></div>",
    "<div class='cookie-notice banner'>[b]<button>[l]</button></div><div class='navbar'><a href='#'>[l]</a></div>",
    "<div class='topbar'>[l]</div><ul class='menu'><li><a href='#'>[l]</a><li><a href='#'>[l]</a></ul><div class='breadcrumb'>[l]</div>",
    "<div class='notice alert'>[b]</div><div role='navigation'><a href='#'>[l]</a><a href='#'>[l]</a></div>",
]
BODIES = [
    "<article><h1>[h]</h1>{}</article>",
    "<main><article class='post'><header><h1>[h]</h1></header>{}</article></main>",
    "<div id='content' class='main'><h1>[h]</h1><div class='entry-content'>{}</div></div>",
    "<div class='article-body story'><h2>[h]</h2>{}</div>",
    "<main role='main'><h1>[h]</h1>{}</main>",
    "<div class='container'><div class='text'>{}</div></div>",
    "<table><tr><td><h1>[h]</h1>{}</td></tr></table>",
    "<div class='post'><h1>[h]</h1>{}<div class='comments'><p>[b]</p><p>[b]</p></div></div>",
    "<div>{}</div>",
    "<h1>[h]</h1>{}",
    "{}",
]
INSIDE = [
    "<p>[m]</p>",
    "<p>[m]",
    "<p><b>[m]<br><p>[m]</p>",
    "<h2>[h]</h2><p>[m] <a href='#'>[m]</a> [m]</p>",
    "<ul><li>[m]</li><li>[m]</li></ul>",
    "<blockquote>[m]</blockquote>",
    "<p>[h]</p>",
    "<table><tr><td>[h]</td><td>[m]</td></tr></table>",
    "<div>[m]</div>",
    "<figure><figcaption>[m]</figcaption></figure>",
    "<aside>[b]</aside>",
    "<div class='ad'>[b]</div>",
    "<div class='advert promo sponsored'>[b]</div>",
    "<div class='share social'><a href='#'>[l]</a></div>",
    "<form class='newsletter subscribe'><p>[b]</p><label>[l]</label><input></form>",
]
TAILS = [
    "<footer>&copy; [b]</footer>",
    "<div class='ad ads'>[b]</div><footer><p>[b]</p><a href='#'>[l]</a></footer>",
    "<section id='comments' class='comments'><h2>[l]</h2><div class='comment'><p>[b]</p></div><div class='comment'><p>[b]</p></div></section><footer>[b]</footer>",
    "<aside class='sidebar'><h3>[l]</h3><p>[b]</p><ul><li><a href='#'>[l]</a></li></ul></aside><div id='footer'>&copy; [b]</div>",
    "<div class='related'><h3>[l]</h3><a href='#'>[l]</a></div><form><label>[l]</label><p>[b]</p></form><footer>&copy; [b]</footer>",
    "<div id='disqus thread' class='comment-list reply'><ol><li><p>[b]</p></li><li><p>[b]</p></li></ol></div><div class='copyright footer'>[b]</div>",
    "<div class='widget sidebar'><p>[b]</p></div><div class='popup modal'>[b]</div><div class='legal disclaimer'>[b]</div>",
]


def layout_pages(n: int = 500) -> list[tuple[list[Block], list[int]]]:
    """``n`` labelled pages: random layouts filled with made-up words."""
    rng = np.random.default_rng(29)
    mark = "\ue000"

    def pick(options: list[str]) -> str:
        return options[rng.integers(len(options))]

    def wrap(slot: re.Match) -> str:
        # Menus and notices come in paragraphs and headings as well.
        return pick([slot[0], slot[0], f"<p>{slot[0]}</p>", f"<p>{slot[0]}</p>" if slot[1] == "b" else f"<h1>{slot[0]}</h1>"])

    def fill(slot: re.Match) -> str:
        low, high = {"m": (1, 90), "b": (1, 40), "h": (2, 12), "l": (1, 5)}[slot[1]]
        found = ["".join(rng.choice(list("abdefgilmnorstu"), rng.integers(2, 9))) for _ in range(rng.integers(low, high))]
        text = " ".join(found).capitalize() + ("." if slot[1] in "mb" and rng.random() < 0.9 else "")
        return mark + text if slot[1] in "mh" else text

    pages = []
    for _ in range(n):
        inside = "".join(pick(INSIDE) for _ in range(rng.integers(1, 9)))
        parts = [pick(HEADS), pick(TAILS[1:]) if rng.random() < 0.2 else "", pick(BODIES).format(inside), pick(TAILS)]
        layout = re.sub(r"(?<=>)\[([bl])\](?=<)", wrap, pick(AROUND).format("".join(parts)))
        page = blocks(re.sub(r"\[(\w)\]", fill, layout))
        labels = [int(mark in b.text) for b in page]
        pages.append(([b._replace(text=b.text.replace(mark, "")) for b in page], labels))
    return pages


def extract(html: str | None, field: BlockField) -> str:
    """The main text of one page: its main blocks, joined by a space."""
    page = blocks(html or "", field.names)
    return " ".join(b.text for b, main in zip(page, field.label(page), strict=True) if main)


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``pages`` (with a column ``html``) with its main text as ``text``.

    White space within a block becomes one space. A null or empty page, or one
    without main text, gives an empty text; repeated rows stay. A column that
    was called ``text`` before is replaced.
    """
    field = field or BlockField.train(layout_pages())
    return pages.withColumn("text", column_function(pages.sparkSession, lambda h: extract(h, field), "string")("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    found = extract_main_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
