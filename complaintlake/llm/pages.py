"""Extract the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by the tags and classes
it stands in and by its hashed words. A bidirectional LSTM reads the whole sequence in both
directions and decides for every block whether it belongs to the article.

No page comes with labels, so the model learns from a bounded sample of pages whose containers say
what they hold. Each is shown several times with its containers renamed to others of the same
role and with foreign blocks put into the article, so that it also learns pages built otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template title textarea select svg".split())
# Containers by role: a tag, or a class of a div.
ARTICLE = "article main .content .post .entry .article-body .story .main-text".split()
OTHER = (
    "nav header footer aside form dialog menu .ad .ads .advert .sponsored .promo .sidebar .menu .navigation .breadcrumbs .footer .header"
    " .cookie-notice .notice .banner .comments .comment .newsletter .subscribe .related .share .widget .login"
).split()
PATHS, WORDS, HIDDEN_UNITS = 192, 32, 16
SAMPLE, SAMPLE_LENGTH = 300, 100_000  # pages the model learns from, and the longest of them in characters


class _Blocks(HTMLParser):
    """Collects (containers, text) of every text block; containers are tag and class names."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.parts: list[str] = []
        self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(name for _, names in self.open for name in names), text))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag in EMPTY:
            return
        if self.open and self.open[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            self.open.pop()  # these end where the next one begins
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        self.open.append((tag, (tag, *("." + n for n in re.findall(r"[a-z][a-z-]*", named)))))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag in INLINE or tag in EMPTY or not any(t == tag for t, _ in self.open):
            return
        self.end_block()
        while True:
            closed, _ = self.open.pop()
            self.hidden -= closed in HIDDEN
            if closed == tag:
                return

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, each with the containers it stands in."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _features(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    rows = np.zeros((len(blocks), PATHS + WORDS + 2), np.float32)
    for row, (containers, text) in zip(rows, blocks):
        for name in containers:
            row[crc32(name.encode()) % PATHS] = 1
        words = text.split()
        hashed = [crc32(word.encode()) % WORDS for word in words]
        row[PATHS : PATHS + WORDS] = np.bincount(hashed, minlength=WORDS) / len(words)
        row[-2:] = np.log1p(len(words)) / 5, text[-1] in ".!?"
    return rows


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page, in numpy."""

    def __init__(self, size: int = PATHS + WORDS + 2, units: int = HIDDEN_UNITS):
        random = np.random.default_rng(2)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * units + size, 1) * 0.1, "bias": np.zeros(1, np.float32)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_x": draw(size, 4 * units), f"{way}_h": draw(units, 4 * units), f"{way}_b": np.zeros(4 * units, np.float32)}
            self.weights[f"{way}_b"][units : 2 * units] = 1  # remember at first

    def _read(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        w, units = self.weights, self.weights[f"{way}_h"].shape[0]
        state = memory = np.zeros((x.shape[1], units), np.float32)
        inputs, states, steps = x @ w[f"{way}_x"] + w[f"{way}_b"], [], []
        for z in inputs:
            z = z + state @ w[f"{way}_h"]
            gates, new = 1 / (1 + np.exp(-z[:, : 3 * units])), np.tanh(z[:, 3 * units :])
            take, keep, show = gates[:, :units], gates[:, units : 2 * units], gates[:, 2 * units :]
            before, earlier = state, memory
            memory = keep * memory + take * new
            shown = np.tanh(memory)
            state = show * shown
            states.append(state)
            steps.append((before, earlier, take, keep, show, new, shown))
        return np.stack(states), steps

    def _learn(self, way: str, x: np.ndarray, steps: list, wanted: np.ndarray, grads: dict) -> None:
        w = self.weights
        d_state = d_memory = np.zeros_like(wanted[0])
        d_z = np.zeros((*x.shape[:2], w[f"{way}_b"].size), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, earlier, take, keep, show, new, shown = steps[t]
            d_state = d_state + wanted[t]
            d_memory = d_memory + d_state * show * (1 - shown**2)
            d_z[t] = np.concatenate(
                [d_memory * new * take * (1 - take), d_memory * earlier * keep * (1 - keep), d_state * shown * show * (1 - show), d_memory * take * (1 - new**2)], axis=1
            )
            grads[f"{way}_h"] = grads.get(f"{way}_h", 0) + before.T @ d_z[t]
            d_state, d_memory = d_z[t] @ w[f"{way}_h"].T, d_memory * keep
        grads[f"{way}_x"] = np.tensordot(x, d_z, ([0, 1], [0, 1]))
        grads[f"{way}_b"] = d_z.sum(axis=(0, 1))

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks by place and page, which of them exist, and each page's places in reverse."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i] = page
        place = np.arange(len(x))[:, None]
        return x, place < lengths, np.where(place < lengths, lengths - 1 - place, place)

    def _forward(self, pages: list[np.ndarray]):
        x, there, turned = self._padded(pages)
        column = np.arange(len(pages))
        back_x = x[turned, column]
        on, on_steps = self._read("on", x)
        back, back_steps = self._read("back", back_x)
        context = np.concatenate([on, back[turned, column], x], axis=2)
        chance = 1 / (1 + np.exp(-(context @ self.weights["out"] + self.weights["bias"])[..., 0]))
        return chance, there, (x, back_x, turned, column, on_steps, back_steps, context)

    def article_chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        chance, _, _ = self._forward(pages)
        return [chance[: len(p), i] for i, p in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 250, batch: int = 32) -> BlockLabeller:
        random, units = np.random.default_rng(3), HIDDEN_UNITS
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for turn in range(1, rounds + 1):
            picked = random.integers(0, len(pages), batch)
            chance, there, (x, back_x, turned, column, on_steps, back_steps, context) = self._forward([pages[i] for i in picked])
            truth = np.zeros_like(chance)
            for i, p in enumerate(picked):
                truth[: len(labels[p]), i] = labels[p]
            error = ((chance - truth) * there / there.sum())[..., None].astype(np.float32)
            grads = {"out": np.tensordot(context, error, ([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
            d_context = error @ self.weights["out"].T
            self._learn("on", x, on_steps, d_context[..., :units], grads)
            self._learn("back", back_x, back_steps, d_context[..., units : 2 * units][turned, column], grads)
            for k, g in grads.items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)
                self.weights[k] = (self.weights[k] - 0.02 * step).astype(np.float32)
        return self


def _role(containers: tuple[str, ...]) -> int:
    """1 inside an article, 0 inside anything else or nothing known."""
    return int(any(c in ARTICLE for c in containers) and not any(c in OTHER for c in containers))


def training_pages(pages: list[str], copies: int = 5) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and labels of pages, each also with renamed containers and foreign blocks in the article."""
    random, features, labels = np.random.default_rng(4), [], []
    named = lambda name: ("div", name) if name[0] == "." else (name,)
    for page in pages:
        blocks = page_blocks(page)
        if not any(_role(c) for c, _ in blocks):
            continue
        for copy in range(copies):
            body, changed, new_names = named(random.choice(ARTICLE)), [], {}
            for containers, text in blocks:
                if copy == 0:
                    changed.append((containers, text))
                    continue
                inside = _role(containers)
                rest = tuple(c for c in containers if c not in ARTICLE and c not in OTHER)
                first = next((c for c in containers if c in OTHER), "")
                other = new_names.setdefault(first, named(random.choice(OTHER)))
                changed.append(((*rest[:2], *(body if inside else other), *rest[2:]), text))
                if inside and random.random() < 0.15:
                    foreign = blocks[random.integers(len(blocks))][1]
                    changed.append(((*rest[:2], *body, *named(random.choice(OTHER)), "p"), foreign))
            features.append(_features(changed))
            labels.append(np.array([_role(c) for c, _ in changed], np.float32))
    return features, labels


def fit_labeller(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller:
    """Learn from at most ``sample`` pages of up to ``SAMPLE_LENGTH`` characters, picked by a hash of their id."""
    short = pages.filter(F.length("html") <= SAMPLE_LENGTH).select("page_id", "html")
    picked = short.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)  # ids only, so no task sends pages
    texts = [r.html for r in short.join(F.broadcast(picked), "page_id", "left_semi").collect()]
    # one page of each role makes the model usable when no page names its containers
    known = "".join(f"<{n}><p>Some text.</p></{n}>" for n in ("nav", "article", "footer"))
    return BlockLabeller().fit(*training_pages([*texts, f"<html><body>{known}</body></html>"]))


def extract_articles(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace ``html`` by ``text``, the page's article; all other columns but ``text`` stay.

    White space inside a block becomes one space, and blocks are joined by an empty line. A page
    without an article, an empty and a null one give an empty text. Whole pages are read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def article(html: pa.Array) -> pa.Array:
        texts = [""] * len(html)
        for group in _groups(html):
            chances = shared.value.article_chances([_features(blocks) for _, blocks in group])
            for (i, blocks), chance in zip(group, chances):
                texts[i] = "\n\n".join(text for (_, text), c in zip(blocks, chance) if c >= 0.5)
        return pa.array(texts, pa.string())

    return pages.withColumn("text", article(F.col("html"))).drop("html")


def _groups(html: pa.Array) -> Iterator[list]:
    """Pages with blocks, up to 64 at once and fewer when they are long."""
    group, longest = [], 0
    for i, page in enumerate(html):
        blocks = page_blocks(page.as_py())
        if not blocks:
            continue
        longest = max(longest, len(blocks))
        if group and (len(group) == 64 or longest * (len(group) + 1) > 20_000):
            yield group
            group, longest = [], len(blocks)
        group.append((i, blocks))
    if group:
        yield group
