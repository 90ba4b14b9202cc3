"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads a page's text blocks from both ends.  Each block is given by hashed
vectors of the elements around it and of its words, with its length, links and punctuation, so
every block is judged in the context of the whole page.  The network is trained on pages laid
out in many common ways, filled with words of the pages at hand: place and context tell menus
from articles, not vocabulary.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.blocks import Block, read_blocks
from logwatch.llm.words import sigmoid, with_scores

PATH_SLOTS, WORD_SLOTS = 128, 32
INPUTS = PATH_SLOTS + WORD_SLOTS + 5
UNITS = 24
CELLS = 20_000         # blocks of a batch, padding included
TRAINING_PAGES = 2_500
VOCABULARY_PAGES = 200  # pages whose words fill the training pages
EPOCHS = 10

#: Containers of main text, and of what surrounds it.
MAIN = ["article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'section class="article"',
        'div class="entry-content"', 'div class="story"', 'div role="main"', 'div class="text"', "div", "section"]
AROUND = ["nav", "header", "footer", "aside", "form", 'div class="menu"', 'div class="nav"', 'ul class="navigation"',
          'div class="sidebar"', 'div id="sidebar"', 'div class="ad"', 'div class="ads"', 'div class="advert"',
          'div class="advertisement"', 'div class="banner"', 'div class="promo"', 'div class="sponsored"',
          'div class="cookie-notice"', 'div class="notice"', 'div class="cookie-banner"', 'div class="consent"',
          'div class="comments"', 'section id="comments"', 'div class="comment"', 'ol class="comment-list"',
          'div class="footer"', 'div id="footer"', 'div class="header"', 'div id="header"', 'div class="breadcrumb"',
          'div class="related"', 'div class="share"', 'div class="social"', 'div class="newsletter"',
          'div class="subscribe"', 'div class="login"', 'div class="search"', 'div class="copyright"',
          'div role="navigation"', 'div role="banner"', 'div role="contentinfo"', 'div class="popup"',
          'div class="widget"', 'div class="tags"', 'div class="pagination"']


@lru_cache(100_000)
def _hashed(token: str) -> int:
    return zlib.crc32(token.lower().encode("utf-8", "surrogatepass"))


@lru_cache(10_000)
def _path_vector(path: frozenset[str]) -> np.ndarray:
    return np.isin(np.arange(PATH_SLOTS), [_hashed(token) % PATH_SLOTS for token in path])


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block of a page: its path, the shares of its hashed words, and five measures of its text."""
    words = [b.text.split() for b in blocks]
    count = np.fromiter(map(len, words), np.int64, len(words))
    slots = np.fromiter(map(_hashed, chain.from_iterable(words)), np.int64, count.sum()) % WORD_SLOTS
    shares = np.bincount(np.repeat(np.arange(len(words)), count) * WORD_SLOTS + slots, minlength=len(words) * WORD_SLOTS)
    signs = np.array([sum(map(b.text.count, ".,;:?!")) for b in blocks])
    measures = [np.log1p(count) / 4, [b.linked for b in blocks], signs / count, [b.text[-1] in ".!?" for b in blocks], count < 4]
    return np.concatenate([[_path_vector(b.path) for b in blocks], shares.reshape(-1, WORD_SLOTS) / count[:, None],
                           np.stack(measures, 1)], 1, dtype=np.float32)


class Lstm:
    """One direction: input, recurrent and bias weights of the gates (input, forget, output, candidate)."""

    def __init__(self, random: np.random.Generator) -> None:
        self.x = random.normal(0, 0.1, (INPUTS, 4 * UNITS))
        self.h = random.normal(0, 0.2, (UNITS, 4 * UNITS))
        self.b = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Outputs for ``x`` (steps, pages, inputs); ``keep`` saves what the backward pass needs."""
        steps, pages, _ = x.shape
        gates_x = x @ self.x + self.b
        h, c, saved = np.zeros((pages, UNITS), self.x.dtype), np.zeros((pages, UNITS), self.x.dtype), []
        out = np.empty((steps, pages, UNITS), self.x.dtype)
        for t in range(steps):
            gates = gates_x[t] + h @ self.h
            i, f, o = np.split(sigmoid(gates[:, :3 * UNITS]), 3, 1)
            g = np.tanh(gates[:, 3 * UNITS:])
            before, c = (h, c), f * c + i * g
            out[t] = h = o * np.tanh(c)
            if keep:
                saved.append((*before, i, f, o, g, c))
        return out, saved

    def backward(self, x: np.ndarray, saved: list, grad: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights."""
        d_gates = np.empty((*grad.shape[:2], 4 * UNITS))
        dh, dc, d_h = 0.0, 0.0, np.zeros_like(self.h)
        for t in reversed(range(len(saved))):
            h, c_before, i, f, o, g, c = saved[t]
            dh = grad[t] + dh
            bent = np.tanh(c)
            dc = dc + dh * o * (1 - bent**2)
            d_gates[t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f),
                                         dh * bent * o * (1 - o), dc * i * (1 - g**2)], 1)
            d_h += h.T @ d_gates[t]
            dh, dc = d_gates[t] @ self.h.T, dc * f
        flat = d_gates.reshape(-1, 4 * UNITS)
        return [x.reshape(-1, INPUTS).T @ flat, d_h, flat.sum(0)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks by (step, page, input), which of them are real, and for each the place counted from the page's end."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    step = np.arange(lengths.max())[:, None]
    real = step < lengths
    return x, real, np.where(real, lengths - 1 - step, step)


class BlockLabeller:
    """The chance of every block of a page to be main text."""

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        self.ahead, self.back = Lstm(random), Lstm(random)
        self.out, self.bias = random.normal(0, 0.2, 2 * UNITS), np.zeros(1)

    def weights(self) -> list[np.ndarray]:
        return [*(w for side in (self.ahead, self.back) for w in (side.x, side.h, side.b)), self.out, self.bias]

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        x, _, turned = _padded(pages)
        column = np.arange(len(pages))
        h = np.concatenate([self.ahead.forward(x)[0], self.back.forward(x[turned, column])[0][turned, column]], 2)
        chance = sigmoid(h @ self.out + self.bias)
        return [chance[:len(p), k] for k, p in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        x, real, turned = _padded(pages)
        column = np.arange(len(pages))
        x_back = x[turned, column]
        (a, kept_a), (b, kept_b) = self.ahead.forward(x, True), self.back.forward(x_back, True)
        h = np.concatenate([a, b[turned, column]], 2)
        truth = np.zeros(real.shape)
        for k, y in enumerate(labels):
            truth[:len(y), k] = y
        error = (sigmoid(h @ self.out + self.bias) - truth) * real / real.sum()
        d_h = error[:, :, None] * self.out
        return [*self.ahead.backward(x, kept_a, d_h[:, :, :UNITS]),
                *self.back.backward(x_back, kept_b, d_h[turned, column][:, :, UNITS:]),
                (h * error[:, :, None]).sum((0, 1)), error.sum(keepdims=True).reshape(1)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, batch: int = 50) -> None:
        random, weights = np.random.default_rng(3), self.weights()
        first, second, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        lengths = np.array([len(p) for p in pages])
        for _ in range(epochs):
            order = np.argsort(lengths + random.uniform(0, 4, len(pages)))  # pages of like length together: little padding
            parts = np.array_split(order, max(1, len(pages) // batch))
            for part in (parts[k] for k in random.permutation(len(parts))):
                t += 1
                for w, g, m, v in zip(weights, self.gradients([pages[k] for k in part], [labels[k] for k in part]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g**2 - v)
                    w -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)

    def scorer(self):
        light = copy.deepcopy(self)  # single precision is enough to apply the network
        for side in (light.ahead, light.back):
            side.x, side.h, side.b = (w.astype(np.float32) for w in (side.x, side.h, side.b))

        def score(pages: list[str]) -> list[list[str]]:
            blocks = [read_blocks(p) for p in pages]
            texts = [""] * len(pages)
            order, start = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k])), 0
            while start < len(order):
                end = start + 1
                while end < len(order) and (end + 1 - start) * len(blocks[order[end]]) <= CELLS:
                    end += 1
                part = order[start:end]
                for k, chance in zip(part, light.chances([block_vectors(blocks[k]) for k in part])):
                    texts[k] = "\n".join(b.text for b, main in zip(blocks[k], chance >= 0.5) if main)
                start = end
            return [texts]
        return score


def training_page(random: np.random.Generator, words: np.ndarray) -> tuple[str, set[str]]:
    """A made-up page and the texts of its main blocks."""
    main: set[str] = set()

    def text(longest: int) -> str:
        chosen = " ".join(words[random.integers(0, len(words), random.integers(1, longest + 1))])
        return chosen + random.choice(["", ".", ".", "!"]) + f" {random.integers(1_000_000)}" * (random.random() < 0.02)

    def around() -> str:
        tag = str(random.choice(AROUND))
        rows = random.integers(1, 7)
        inner = random.choice(["<li><a href='#'>{}</a></li>", "<p>{}</p>", "<a href='#'>{}</a><br>", "<div>{}</div>", "{}<br>"])
        return f"<{tag}>" + "".join(inner.format(text(4 if "<a" in inner else 40)) for _ in range(rows)) + f"</{tag.split()[0]}>"

    def article() -> str:
        tag, parts = str(random.choice(MAIN)), []
        for k in range(random.integers(1, int(random.choice([4, 14, 60])))):
            own = text(int(random.choice([3, 15, 90])))
            main.add(own)
            style = "<h1>{}</h1>" if k == 0 and random.random() < 0.7 else str(random.choice(
                ["<p>{}</p>"] * 6 + ["<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                 "<p><a href='#'>{}</a></p>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>"]))
            parts.append(style.format(own))
            if random.random() < 0.05:
                parts.append(around())
        return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>"

    before, after = ("".join(around() for _ in range(random.integers(0, 5))) for _ in range(2))
    inner = before + article() + after
    return f"<html><body>{f'<div class=page>{inner}</div>' if random.random() < 0.3 else inner}</body></html>", main


def train_labeller(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> BlockLabeller:
    """A labeller trained on made-up pages with the words of at most ``VOCABULARY_PAGES`` of the given ones."""
    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({w for p in batch.column("html").to_pylist() for b in read_blocks(p) for w in b.text.split()
                            if not set(w) & set("<>&")})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["word"])

    picked = pages.select(page_id).distinct().orderBy(F.xxhash64(page_id)).limit(VOCABULARY_PAGES)
    sample = pages.select(page_id, F.col(html).alias("html")).join(F.broadcast(picked), page_id).select("html")
    words = np.array(sorted(r.word for r in sample.mapInArrow(words_of, "word string").distinct().collect()) or ["word"],
                     object)
    random = np.random.default_rng(5)
    made = [training_page(random, words) for _ in range(TRAINING_PAGES)]
    read = [(read_blocks(page), main) for page, main in made]
    labeller = BlockLabeller()
    labeller.fit([block_vectors(blocks) for blocks, _ in read],
                 [np.array([b.text in main for b in blocks], float) for blocks, main in read])
    return labeller


def extract_main_text(df: DataFrame, labeller: BlockLabeller, html: str = "html", name: str = "text") -> DataFrame:
    """Adds the main text of every page: its blocks in page order, one a line; empty where there is none or no page."""
    return with_scores(df, labeller, html, {name: "string"})
