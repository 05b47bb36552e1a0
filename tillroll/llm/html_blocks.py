"""The main text of web pages, chosen block by block.

A page is read as the sequence of its text blocks.  A recurrent network sees
each block's tag path and words, runs over the sequence in both directions,
and so judges every block with the whole page in view.  It is trained on pages
whose markup names its parts, varied at random, and applied to all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import annotate

# The labeller is fitted on so many pages, of those below this many characters.
TRAINING_PAGES = 300
TRAINING_PAGE_CHARACTERS = 50_000
_TRAINING_BLOCKS = 200
PAGES_AT_ONCE = 256
# As in browsers, elements nested deeper than this are not told apart.
_DEEPEST = 512
_SLOTS, _TAG_VECTOR, _WORD_VECTOR, _HIDDEN = 4096, 64, 8, 16

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<",
    re.S,
)
# Where no tag ends any more, only comments are markup.
_UNENDED = re.compile(r"<!--.*|(?:[^<]|<(?!!--))+", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
# Elements whose content is never shown as text of the page.
_HIDDEN_TAGS = frozenset("script style template noscript title textarea select iframe object svg head".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Open elements that a block-level opening tag closes: always a paragraph, and these.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Names by which markup tells the article from the rest of the page.
ARTICLE_NAMES = frozenset("article main".split())
OTHER_NAMES = frozenset(
    "nav menu header footer aside sidebar form ad ads advert advertisement banner sponsor promo notice cookie consent "
    "comment comments reply share social related newsletter signup subscribe breadcrumb pagination login search copyright widget popup modal".split()
)
# Tag paths that training puts in an article's place or adds beside and inside it.
_ARTICLE_PATHS = (
    "article", "main", "main article", "div content", "div post body", "div entry content", "section story",
    "div article text", "div main", "td", "div", "",
)
# What stands in an article beside its paragraphs, and which of it is short.
_CONTENT_PATHS = (
    "ul li", "ol li", "ul li p", "dl dt", "dl dd", "table tbody tr td", "table tr th", "table tr td", "blockquote", "blockquote p",
    "pre", "pre code", "div highlight pre", "figure figcaption", "figure image caption", "h2", "h3", "h4", "section h2", "section p", "div p", "div", "p",
)
_SHORT = frozenset("li dt th td figcaption caption h2 h3 h4 pre code".split())
_OTHER_PATHS = (
    "nav ul li a", "div menu ul li a", "header", "header div banner", "footer", "footer p", "div footer", "aside", "aside p",
    "div sidebar p", "div sidebar ul li a", "form", "form label", "form p", "div ad", "div ads p", "div advert",
    "div advertisement", "div sponsor", "div promo", "div notice", "div cookie notice", "div cookie consent p",
    "div comments p", "div comment p", "section comments div comment body", "ol comments li",
    "div disqus thread", "div disqus thread p", "section discussion div", "div responses ul li p", "div feedback p", "div comment list article p", "div reply", "div share",
    "div social a", "div related ul li a", "div newsletter signup", "div subscribe", "div breadcrumb a",
    "div pagination a", "div login", "div search", "div widget", "div popup", "div modal", "div copyright",
)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float  # share of the characters that are links


def blocks_of(page: str) -> list[Block]:
    """The page's visible text between block-level tags, in page order."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    path: tuple[str, ...] = ("",)

    def finish() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append(Block(path, text, min(linked / len(text), 1.0)))
            parts, linked = [], 0

    position, last_end = 0, page.rfind(">")
    while match := _MARKUP.match(page, position) if position <= last_end else _UNENDED.match(page, position):
        position = match.end()
        tag = (match[2] or match[5] or "").lower() if match.re is _MARKUP else ""
        if not tag:
            if page[match.start()] != "<" or match.end() == match.start() + 1 or match.re is _UNENDED and not match[0].startswith("<!--"):
                piece = html.unescape(match[0])
                if not parts:
                    path = tuple(dict.fromkeys(name for _, names in stack for name in names))
                parts.append(piece)
                if any(name == "a" for name, _ in stack):
                    linked += len(piece.strip())
            continue
        closing = bool(match[1] or match[4])
        if tag == "br":
            if parts:
                parts.append(" ")
            continue
        if tag not in _INLINE:
            finish()
        if closing:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag == "svg" and (match[3] or match[6] or "").endswith("/"):
            continue
        if tag in _HIDDEN_TAGS:
            # Their content ends at their own closing tag, whatever it holds.
            end = re.compile(rf"</{re.escape(tag)}\s*>" if tag != "head" else r"</head\s*>|(?=<body)", re.I).search(page, position)
            if end:
                position = end.end()
            elif tag != "head":
                position = len(page)
            # What may stand in a head is hidden by itself, so one without an
            # end is read on: the first other tag or text belongs to the body.
            continue
        if tag not in _INLINE:
            closed = {"p"} | _CLOSES.get(tag, set())
            depth = len(stack)
            while depth and (stack[depth - 1][0] in closed or stack[depth - 1][0] in _INLINE):
                depth -= 1
            while depth < len(stack) and stack[depth][0] not in closed:
                depth += 1
            del stack[depth:]
        attributes = match[3] or match[6] or ""
        if tag not in _VOID and not attributes.endswith("/") and len(stack) < _DEEPEST:
            named = [name for groups in _NAMES.findall(attributes) for name in _NAME.findall("".join(groups).lower())] if attributes else []
            stack.append((tag, (tag, *named)))
    finish()
    return found


class _Slots(dict):
    def __missing__(self, name: str) -> int:
        slot = crc32(name.encode("utf-8")) % _SLOTS
        if len(self) < 200_000:
            self[name] = slot
        return slot


_slots = _Slots()


def _means(vectors: np.ndarray, names: list) -> np.ndarray:
    """Mean vector of each list of names, zero for an empty one."""
    sizes = np.array([len(x) for x in names])
    ids = np.fromiter((_slots[name] for x in names for name in x), dtype=np.int64, count=sizes.sum())
    out = np.zeros((len(names), vectors.shape[1]), dtype=vectors.dtype)
    filled = sizes > 0
    if filled.any():
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        out[filled] = np.add.reduceat(vectors[ids], starts, axis=0) / sizes[filled, None].astype(vectors.dtype)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class BlockLabeller:
    """Bidirectional LSTM that gives each block its chance of being article text."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        size = _TAG_VECTOR + _WORD_VECTOR + 3
        self.tags = rng.normal(0, 1, (_SLOTS, _TAG_VECTOR)).astype(np.float32)
        self.words = rng.normal(0, 1, (_SLOTS, _WORD_VECTOR)).astype(np.float32)
        # Names that training has not seen say nothing.
        self.names = _INLINE | {name for path in (*_ARTICLE_PATHS, *_OTHER_PATHS, *_CONTENT_PATHS) for name in path.split()}
        self.weights = {
            **{f"in{d}": rng.normal(0, size**-0.5, (size, 4 * _HIDDEN)) for d in (0, 1)},
            **{f"state{d}": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, 4 * _HIDDEN)) for d in (0, 1)},
            **{f"bias{d}": np.repeat([0.0, 1.0, 0.0, 0.0], _HIDDEN) for d in (0, 1)},
            "out": rng.normal(0, 0.2, (2 * _HIDDEN, 1)),
            "bias": np.zeros(1),
        }

    def _inputs(self, pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
        """(blocks, pages, features) and which of them are real blocks."""
        flat = [block for page in pages for block in page]
        words = [block.text.split() for block in flat]
        features = np.hstack([
            _means(self.tags, [[name for name in block.path if name in self.names] for block in flat]) * 2,
            _means(self.words, words),
            np.array([[np.log1p(len(w)) / 4, block.linked, block.text[-1:] in ".!?…"] for w, block in zip(words, flat, strict=True)]),
        ])
        real = np.arange(max(map(len, pages)))[:, None] < np.array([len(page) for page in pages])
        inputs = np.zeros((*real.shape, features.shape[1]), dtype=np.float32)
        inputs.transpose(1, 0, 2)[real.T] = features
        return inputs, real

    def _run(self, inputs: np.ndarray, real: np.ndarray, way: int, memory: list | None = None) -> np.ndarray:
        """Hidden states of one direction; padding leaves the state as it is."""
        w, n = self.weights, _HIDDEN
        gates_in = inputs @ w[f"in{way}"] + w[f"bias{way}"]
        hidden = cell = np.zeros((inputs.shape[1], n))
        out = np.zeros((*real.shape, n))
        for t in range(len(inputs))[:: -1 if way else 1]:
            gates = gates_in[t] + hidden @ w[f"state{way}"]
            i, f, o = (_sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n :])
            on = real[t][:, None]
            new_cell = np.where(on, f * cell + i * g, cell)
            new_hidden = np.where(on, o * np.tanh(new_cell), hidden)
            if memory is not None:
                memory.append((t, i, f, o, g, cell, new_cell, hidden, on))
            out[t] = hidden = new_hidden
            cell = new_cell
        return out

    def chances(self, pages: list[list[Block]]) -> list[np.ndarray]:
        if not any(pages):
            return [np.zeros(0) for _ in pages]
        inputs, real = self._inputs(pages)
        states = np.concatenate([self._run(inputs, real, 0), self._run(inputs, real, 1)], axis=2)
        scores = _sigmoid(states @ self.weights["out"] + self.weights["bias"])[:, :, 0]
        return [scores[: len(page), i] for i, page in enumerate(pages)]

    def gradients(self, pages: list[list[Block]], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the labelled blocks and its slope for every weight."""
        inputs, real = self._inputs(pages)
        memories: list[list] = [[], []]
        states = np.concatenate([self._run(inputs, real, d, memories[d]) for d in (0, 1)], axis=2)
        w, n = self.weights, _HIDDEN
        truth = np.zeros(real.shape)
        for i, label in enumerate(labels):
            truth[: len(label), i] = label
        scores = _sigmoid(states @ w["out"] + w["bias"])[:, :, 0]
        loss = -np.log(np.where(truth > 0.5, scores, 1 - scores)[real] + 1e-12).mean()
        slope = np.where(real, scores - truth, 0)[:, :, None] / real.sum()
        grads = {"out": np.einsum("tbh,tbo->ho", states, slope), "bias": slope.sum(axis=(0, 1))}
        for d in (0, 1):
            from_out = slope @ w["out"][d * n : (d + 1) * n].T
            d_hidden = d_cell = np.zeros((real.shape[1], n))
            d_gates = np.zeros((*real.shape, 4 * n))
            d_state = np.zeros_like(w[f"state{d}"])
            for t, i, f, o, g, cell, new_cell, hidden, on in reversed(memories[d]):
                total = d_hidden + from_out[t]
                squashed = np.tanh(new_cell)
                through = np.where(on, total * o * (1 - squashed**2), 0) + d_cell
                step = np.hstack([through * g * i * (1 - i), through * cell * f * (1 - f), total * squashed * o * (1 - o), through * i * (1 - g**2)])
                d_gates[t] = step = np.where(on, step, 0)
                d_state += hidden.T @ step
                d_hidden = np.where(on, step @ w[f"state{d}"].T, total)
                d_cell = np.where(on, through * f, through)
            grads[f"state{d}"] = d_state
            grads[f"in{d}"] = np.einsum("tbi,tbg->ig", inputs, d_gates)
            grads[f"bias{d}"] = d_gates.sum(axis=(0, 1))
        return float(loss), grads

    def fit(self, pages: list[tuple[list[Block], np.ndarray]], seed: int = 0, turns: int = 14, batch: int = 32) -> None:
        """Adam over varied copies of the labelled pages; word and tag vectors
        stay at random, as fixed codes of their names."""
        rng = Random(seed)
        texts = [block.text for page, _ in pages for block in page]
        self.names |= {name for page, _ in pages for block in page for name in block.path}
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, turns * -(-len(pages) // batch)
        for _ in range(turns):
            rng.shuffle(pages)
            for start in range(0, len(pages), batch):
                varied = [_varied(page, label, texts, rng) for page, label in pages[start : start + batch]]
                _, grads = self.gradients([page for page, _ in varied], [label for _, label in varied])
                step += 1
                for name, grad in grads.items():
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad**2 - square[name])
                    rate = 0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name] -= rate * mean[name] / (square[name] ** 0.5 + 1e-8)


def labelled(page: list[Block]) -> np.ndarray | None:
    """1 for article blocks and 0 for others, if the markup names an article."""
    inside = [bool(ARTICLE_NAMES & {*block.path}) for block in page]
    if not any(inside):
        return None
    return np.array([i and not OTHER_NAMES & {*block.path[block.path.index(next(n for n in block.path if n in ARTICLE_NAMES)) :]} for i, block in zip(inside, page, strict=True)], dtype=float)


def _varied(page: list[Block], label: np.ndarray, texts: list[str], rng: Random) -> tuple[list[Block], np.ndarray]:
    """The page with its article under another path, and with lists, tables, quotes
    and the like added to it and foreign blocks to the page."""
    article = tuple(rng.choice(_ARTICLE_PATHS).split())
    blocks, truth = [], []

    def foreign(inside: bool) -> None:
        path = tuple(rng.choice(_OTHER_PATHS).split())
        for _ in range(rng.choice((1, 1, 2, 5))):
            words = rng.choice(texts).split()[: rng.choice((1, 3, 10, 40, 100))]
            full = ("html", "body", *(article if inside else ()), *path)
            blocks.append(Block(tuple(dict.fromkeys(full)), " ".join(words), float(path[-1] == "a")))
            truth.append(0.0)

    def content(text: str, path: tuple[str, ...]) -> None:
        words = text.split()
        if _SHORT & {*path}:
            start = rng.randrange(len(words))
            words = words[start : start + rng.choice((1, 2, 4, 8, 20))]
        blocks.append(Block(tuple(dict.fromkeys(("html", "body", *article, *path))), " ".join(words), float(rng.random() < 0.05)))
        truth.append(1.0)

    for block, is_article in zip(page, label, strict=True):
        if rng.random() < 0.15:
            foreign(bool(is_article))
        if is_article:
            tail = block.path[block.path.index(next(n for n in block.path if n in ARTICLE_NAMES)) + 1 :]
            block = Block(tuple(dict.fromkeys(("html", "body", *article, *tail))), block.text, block.linked)
        blocks.append(block)
        truth.append(is_article)
        if is_article and rng.random() < 0.2:
            path = tuple(rng.choice(_CONTENT_PATHS).split())
            for _ in range(rng.choice((1, 2, 4, 8))):
                content(rng.choice(texts), path)
    if rng.random() < 0.5:
        foreign(False)
    return blocks, np.array(truth)


def train_labeller(pages: DataFrame, limit: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller fitted on about ``limit`` pages of less than 50,000 characters, and
    at most twice as many, chosen by the hash of their address, that name an article
    in their markup; without any it learns from a plain one."""
    chosen = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(max(pages.count(), 1))) < limit)
    named = chosen.where(F.expr(f"html rlike '(?i)<(article|main)' and length(html) < {TRAINING_PAGE_CHARACTERS}"))
    rows = named.select("html").limit(2 * limit).collect()
    rows.sort(key=lambda row: crc32(row.html.encode("utf-8")))
    parsed = [blocks_of(row.html) for row in rows] or [[Block(("article", "p"), "Some words of text.", 0.0)] * 5]
    whole = [(page, label) for page in parsed if page and (label := labelled(page)) is not None]
    # Long pages are learned in sections.
    examples = [
        (page[i : i + _TRAINING_BLOCKS], label[i : i + _TRAINING_BLOCKS]) for page, label in whole for i in range(0, len(page), _TRAINING_BLOCKS)
    ]
    labeller = BlockLabeller()
    labeller.fit(examples)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """One row per page with the text of its article and that text's length.

    Character references are decoded, white space within a block becomes one
    space, and the article's blocks are joined by one space in page order.  A
    null, empty or text-free page gives an empty text; repeated pages are read
    each on their own, and further columns are ignored.
    """
    labeller = labeller or train_labeller(pages)

    def make() -> Callable:
        def compute(texts: Iterator[str]) -> Iterator[tuple]:
            waiting: list[list[Block]] = []
            for text in texts:
                waiting.append(blocks_of(text))
                if len(waiting) == PAGES_AT_ONCE:
                    yield from chosen(waiting)
                    waiting = []
            yield from chosen(waiting)

        return compute

    def chosen(waiting: list[list[Block]]) -> Iterator[tuple]:
        # Pages of similar length run together, so little of a batch is padding.
        order = sorted(range(len(waiting)), key=lambda i: len(waiting[i]))
        results: list[tuple] = [("", 0)] * len(waiting)
        for start in range(0, len(order), 64):
            group = order[start : start + 64]
            for i, chances in zip(group, labeller.chances([waiting[i] for i in group]), strict=True):
                text = " ".join(block.text for block, chance in zip(waiting[i], chances, strict=True) if chance >= 0.5)
                results[i] = (text, len(text))
        yield from results

    return annotate(pages, make, "text string, n_chars long", keep=("page_id", "url"), text="html")
