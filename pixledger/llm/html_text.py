"""Extract a web page's main text with a conditional random field over its blocks.

A page is read as the sequence of its leaf blocks: runs of text that no block
element interrupts. Each block is described by its ancestors (tags, and words
in their class and id) and by its text (length, links, punctuation). A
linear-chain CRF, which also learns how often content follows content, labels
the blocks, and Viterbi decoding picks the most likely labels of a whole page.

The model learns from pages composed here in many layouts, whose labels are
known, so it needs no labelled crawl; they are the same in every run.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.rows import map_values, read_table

TRAINING_PAGES = 300
#: Share of them that have no surroundings.
BARE_PAGES = 0.1
_STEPS = 200

#: Elements that don't interrupt a run of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content isn't text of the page. Of these, the first ones reach to the page's end if nothing closes them.
_RAW = "script|style|title|noscript|iframe|textarea"
_SILENT = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in "svg template select button object".split()}
#: Ancestor tags that tell content from its surroundings.
TAGS = "article main section aside nav header footer form table ul ol li p h1 h2 h3 h4 blockquote pre figure figcaption label dl".split()
#: Words in class, id and role that do the same, by what they say.
NAMES = {
    "content": "article content main story entry post body text blog news page prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc links",
    "top": "header head masthead topbar logo brand",
    "bottom": "footer foot copyright legal colophon bottom",
    "side": "side sidebar aside widget related recommended trending popular more teaser",
    "advert": "ad ads advert adverts advertisement banner sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay warning message",
    "comment": "comment comments reply replies discussion disqus respond reader",
    "social": "share sharing social follow newsletter subscribe signup login search form",
    "credit": "byline author meta date tags category caption",
}
_NAME_OF = {word: name for name, words in NAMES.items() for word in words.split()}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = "data-part"


def _tokens(page: str) -> Iterator[tuple[re.Match, int]]:
    """Each tag or comment, and where it ends; a silent element ends with its content."""
    at, unclosed = 0, set()
    while token := _TOKEN.search(page, at):
        at, tag = token.end(), (token[3] or "").lower()
        if tag in _SILENT and tag not in unclosed and not token[2] and not token[4].endswith("/"):
            if end := _SILENT[tag].search(page, at):
                at = end.end()
            else:
                unclosed.add(tag)
        yield token, at


def blocks(page: str) -> Iterator[tuple[str, frozenset[str], float, bool]]:
    """Text, ancestor features, share of link text and label mark of each leaf block, in page order."""
    stack: list[tuple[str, frozenset[str], bool]] = []
    inside: Counter[str] = Counter()  # open elements by tag
    words: list[str] = []
    linked, at, links = 0, 0, 0

    def closed():
        text = " ".join(html.unescape("".join(words)).split())
        above = stack[-1] if stack else ("", frozenset(), False)
        share = min(1.0, linked / max(1, sum(map(len, words))))
        return [(text, above[1], share, above[2])] if text else []

    for token, end in _tokens(page):
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        silent, at = end > token.end(), end
        tag = (token[3] or "").lower()
        if tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            words += [" "] * (tag == "br")
            continue
        if not tag or silent or tag in _SILENT and token[4].endswith("/"):
            words += [" "] * bool(token[1] or tag)
            continue
        yield from closed()
        words, linked, links = [], 0, 0
        if token[2]:
            while inside[tag]:
                inside[name := stack.pop()[0]] -= 1
                if name == tag:
                    break
        elif tag not in _EMPTY:
            if stack and stack[-1][0] in ("p", "li", "dt", "dd") and (stack[-1][0] == "p" or stack[-1][0] == tag):
                inside[stack.pop()[0]] -= 1  # left open
            features, marked = (stack[-1][1], stack[-1][2]) if stack else (frozenset(), False)
            named = " ".join(_ATTRIBUTE.findall(token[4])) if token[4] else ""
            named = {_NAME_OF[w] for w in re.findall("[a-z]+", named.lower()) if w in _NAME_OF}
            stack.append((tag, features | {tag} | named, marked or _LABEL in token[4]))
            inside[tag] += 1
    if at < len(page):
        words.append(page[at:])
    yield from closed()


#: The CRF's features, in the order of its weights.
FEATURES = {name: k for k, name in enumerate([
    "always", *TAGS, *NAMES, "first", "last", "alone", "ends a sentence", "has a comma", "has a copyright sign", "links: some", "links: most",
    *(f"words: {n}" for n in (1, 3, 8, 20, 50, 51))])}


def features(page: list[tuple[str, frozenset[str], float, bool]]) -> list[list[int]]:
    """Numbers of the features of each block."""
    out = []
    for k, (text, above, links, _) in enumerate(page):
        size = text.count(" ") + 1
        names = ["always", f"words: {next((n for n in (1, 3, 8, 20, 50) if size <= n), 51)}", *above]
        names += [name for name, holds in (
            ("first", k == 0), ("last", k == len(page) - 1), ("alone", len(page) == 1),
            ("ends a sentence", text[-1] in ".!?…。"), ("has a comma", ", " in text),
            ("has a copyright sign", "©" in text), ("links: some", 0.2 < links <= 0.7), ("links: most", links > 0.7)) if holds]
        out.append([FEATURES[n] for n in names if n in FEATURES])
    return out


def compose_page(rng: random.Random) -> str:
    """A made-up page in a random layout; its main text stands in elements marked with ``data-part``."""
    word = lambda: "".join(rng.choice("aeioubcdfglmnprstv") for _ in range(rng.randint(1, 9)))
    line = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    sentence = lambda: ", ".join(line(1, 9) for _ in range(rng.randint(1, 3))) + rng.choice("....!?")
    text = lambda: " ".join(sentence() for _ in range(rng.choice((1, 1, 2, 3, 5))))
    name = lambda kind: rng.choice(NAMES[kind].split())
    box = lambda tags, kind, inner: (lambda t: f'<{t}{rng.choice((f" class={chr(34)}{name(kind)}{chr(34)}", f" id={chr(34)}{name(kind)}-{word()}{chr(34)}"))}>{inner}</{t}>')(rng.choice(tags))
    menu = lambda: "<ul>" + "".join(f'<li><a href="/{word()}">{line(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    plain = lambda tag, inner: f"<{tag}>{inner}</{tag}>"

    if rng.random() < BARE_PAGES:  # nothing but an article, a paragraph or plain text
        bare = rng.choice((text, text, lambda: line(2, 12)))()
        return rng.choice((f"<article {_LABEL}><p>{bare}</p></article>", f"<p {_LABEL}>{bare}</p>", f"<plain {_LABEL}>{bare}</plain>",
                           f"<div {_LABEL}><h1>{line(2, 10)}</h1><p>{bare}</p></div>"))
    main = [f"<h1 {_LABEL}>{line(2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 4, 8, 15))):
        main.append(rng.choices((
            f"<p {_LABEL}>{rng.choice((text(), text(), line(1, 12), plain('b', line(1, 6)) + ' ' + text()))}</p>", f"<h2 {_LABEL}>{line(1, 7)}</h2>",
            f"<ul {_LABEL}>{''.join(plain('li', line(2, 12)) for _ in range(3))}</ul>", f"<blockquote {_LABEL}>{text()}</blockquote>",
            box(("div", "aside"), "advert", text()), f"<div {_LABEL}>{text()}</div>",
            f"<table {_LABEL}><tr><td>{line(1, 3)}</td><td>{line(1, 3)}</td></tr></table>"), (12, 2, 1, 1, 1, 1, 0.5))[0])
    comments = box(("div", "section"), "comment", "".join(rng.choice((plain("p", text()), plain("div", text()))) for _ in range(rng.randint(1, 5))))
    inner = "".join(main) + comments * (rng.random() < 0.2)
    body = rng.choice((plain("article", inner), plain("main", inner), plain("main", plain("article", inner)), box(("div", "section"), "content", inner),
                       box(("div",), "content", plain("article", inner)), plain("div", inner)))
    before = [plain("nav", menu()), box(("div", "nav"), "menu", menu()), plain("header", plain("p", line(1, 6)) + menu()),
              box(("div", "header"), "top", rng.choice((line(1, 4), plain("h1", line(1, 4))))), box(("div", "p"), "advert", text()),
              box(("div",), "notice", text() + plain("a", line(1, 2))), box(("div", "form"), "social", plain("label", line(1, 3)) + "<input>")]
    after = [plain("footer", f"&copy; {line(1, 4)} &middot; {rng.choice((text(), line(1, 4)))}"), box(("div", "footer"), "bottom", rng.choice((text(), menu()))),
             box(("aside", "div"), "side", plain("h3", line(1, 3)) + rng.choice((menu(), plain("p", text())))), plain("aside", text()), comments,
             plain("form", plain("p", text()) + "<input>"), box(("div",), "advert", text()), box(("div",), "notice", text())]
    return "".join((*rng.sample(before, rng.randint(0, 4)), body, *rng.sample(after, rng.randint(0, 4))))


class ChainModel:
    """Weights of a two-label linear-chain CRF: for content against the rest, and for each pair of neighbours."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights.tolist(), steps.tolist()

    def decode(self, page: list[list[int]]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay, enter), (leave, go) = self.steps
        rest, content, back = 0.0, 0.0, []
        for k, names in enumerate(page):
            own = sum(map(self.weights.__getitem__, names))
            if k:
                back.append((content + leave > rest + stay, content + go > rest + enter))
                rest, content = max(rest + stay, content + leave), max(rest + enter, content + go)
            content += own
        labels = [content > rest]
        for from_rest, from_content in reversed(back):
            labels.append(from_content if labels[-1] else from_rest)
        return labels[::-1] if page else []


def train(pages: list[tuple[list[list[int]], list[bool]]]) -> ChainModel:
    """Maximum-likelihood weights by gradient ascent, with expectations from forward-backward sums."""
    longest = max(len(x) for x, _ in pages)
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for n, (blocks_, labels) in enumerate(pages):
        for t, names in enumerate(blocks_):
            x[n, t, names] = 1
        y[n, :len(labels)], real[n, :len(labels)] = labels, True
    pairs = real[:, 1:, None, None]
    seen = (np.eye(2)[y[:, :-1]][..., None] * np.eye(2)[y[:, 1:]][:, :, None] * pairs).sum(axis=(0, 1))
    w, s = np.zeros(len(FEATURES)), np.zeros((2, 2))
    sizes = [np.full(w.shape, 1e-8), np.full(s.shape, 1e-8)]
    for _ in range(_STEPS):
        own = np.stack([np.zeros(y.shape), x @ w], axis=2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] = own[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + s, axis=1)
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(s + (own[:, t + 1] + behind[:, t + 1])[:, None], axis=2) * real[:, t + 1, None]
        both = ahead + behind
        chance = np.exp(both[..., 1] - np.logaddexp(both[..., 0], both[..., 1]))
        joint = ahead[:, :-1, :, None] + s + (own + behind)[:, 1:, None]
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(2, 3), keepdims=True)) * pairs
        for value, slope, size in ((w, np.einsum("nt,ntf->f", (y - chance) * real, x) - 0.5 * w, sizes[0]),
                                   (s, seen - joint.sum(axis=(0, 1)) - 0.5 * s, sizes[1])):
            size += slope**2
            value += 0.5 * slope / np.sqrt(size)
    return ChainModel(w, s)


@functools.lru_cache(maxsize=2)
def trained_model(n_pages: int = TRAINING_PAGES) -> ChainModel:
    """The model learned from ``n_pages`` composed pages."""
    rng = random.Random(11)
    made = [list(blocks(compose_page(rng))) for _ in range(n_pages)]
    return train([(features(page), [mark for *_, mark in page]) for page in made if page])


def main_text(page: str, model: ChainModel) -> str:
    """The page's content blocks, one a line."""
    found = list(blocks(page))
    return "\n".join(text for (text, *_), good in zip(found, model.decode(features(found)), strict=True) if good)


def extract_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """The main ``text`` of each page.

    ``pages`` has a key column and an HTML column, in this order. White space
    inside a block becomes one space. Null and empty pages, and pages without
    content, give an empty text.
    """
    learned = model or trained_model()
    return map_values(pages.select(*pages.columns[:2]), lambda: lambda page: (main_text(page or "", learned),), "text string")


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, source_dir, "pages")
    found = extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
