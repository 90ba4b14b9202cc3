"""Toxicity of texts whose abuse may be written to slip past word lists.

Obfuscated words are read as noisy versions of plain ones: figures and signs stand for letters,
letters are repeated, signs or spaces are put between them.  Each such word is a lattice of the
letters it may stand for, and the Viterbi path under a character language model is its plain
form.  The plain words are scored by a logistic model learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.llm.words import WordSums, labelled_sample, sigmoid, slices, with_scores

#: Letters that figures and signs stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: What the channel asks, in nats: a sign for a letter, a sign put in, a sign put in that might be a letter,
#: letters repeated, a word break in a run.
SUBSTITUTED, INSERTED, MISREAD, REPEATED, BREAK = 1.0, 1.0, 8.0, 0.5, 3.0
LETTERS = 28  # word edge, a to z, any other letter

SAMPLE_ROWS = 10_000  # labelled documents learned from
TELLING = 40.0        # least chi-square of a word that is commoner in toxic documents
STEPS = 400

_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]+\S){2,}(?!\S)")
_EDGES = ".,;:?!\"'()[]{}<>#%&*~^_=-…«»“”„’‘¿¡/\\"


def _letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


class CharacterModel:
    """Letter trigrams with additive smoothing; every word stands between edges."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = counts.reshape((LETTERS,) * 3) + 0.05
        self.log = np.log(smooth / smooth.sum(-1, keepdims=True)).tolist()

    def restore(self, word: str) -> str:
        """The most likely plain form; a space marks a break between two words of a spaced run.

        Paths share their beginnings as chains of letters, so the work is linear in the word's length.
        """
        paths = {(0, 0): (0.0, None)}

        def step(paths: dict, letters: str, cost: float, into: dict) -> None:
            for (a, b), (loss, text) in paths.items():
                for c in letters:
                    k = _letter(c)
                    new = loss + cost - self.log[a][b][k]
                    if (b, k) not in into or new < into[b, k][0]:
                        into[b, k] = new, (text, c)

        spaced = " " in word
        for sign, run in groupby(word.replace(" ", "")):
            length, after = len(list(run)), {}
            plain = sign.isalpha()
            letters, cost = (sign, 0.0) if plain else (LEET.get(sign, ""), SUBSTITUTED)
            if letters:
                step(paths, letters, cost + REPEATED * (length > 1), after)
                if length > 1:
                    for c in letters:
                        once: dict = {}
                        step(paths, c, cost, once)
                        step(once, c, cost + REPEATED * (length > 2), after)
            if not plain:
                cost = MISREAD if letters else INSERTED
                for state, (loss, text) in paths.items():
                    if state not in after or loss + cost < after[state][0]:
                        after[state] = loss + cost, text
            if spaced:
                for (a, b), (loss, text) in list(after.items()):
                    new = loss + BREAK - self.log[a][b][0]
                    if text and ((0, 0) not in after or new < after[0, 0][0]):
                        after[0, 0] = new, (text, " ")
            paths = after
        _, text = min(((loss - self.log[a][b][0], text) for (a, b), (loss, text) in paths.items()), key=lambda path: path[0])
        letters = []
        while text:
            text, c = text
            letters.append(c)
        return "".join(reversed(letters)).strip()


def _obfuscated(word: str) -> bool:
    return not word.isalpha() or any(a == b for a, b in zip(word, word[1:]))


def plain_words(model: CharacterModel, word: str) -> list[str]:
    """The plain forms of one written word: itself without signs at its edges, or what its lattice restores."""
    core = word.lower().strip(_EDGES)
    start = word.lower().lstrip(_EDGES.replace("!", ""))
    if start[:1] == "!" and core:
        core = "!" + core
    if not core or not _obfuscated(core):
        return [core] if core else []
    return list(dict.fromkeys([core, *model.restore(core).split()]))


def written_words(text: str) -> list[str]:
    """White-space words; a run of three or more single characters counts as one word with spaces."""
    runs = [" ".join(m.group().split()) for m in _SPACED.finditer(text)]
    return text.split() + [r for r in runs if any(c.isalpha() for c in r)]


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS**3, np.int64)
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            words = [w for w in (w.strip(_EDGES) for w in text.lower().split()) if w.isalpha()]
            codes = np.frombuffer(("  " + "  ".join(words) + "  ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
            codes = np.where(codes == 32, 0, np.where((codes >= 97) & (codes <= 122), codes - 96, 27))
            codes = codes[(codes > 0) | (np.roll(codes, 2) > 0) | (np.roll(codes, 1) > 0) | (np.roll(codes, -1) > 0)]
            counts += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["letters", "n"])


def _key(word: str) -> int:
    """A hash whose last six bits tell the word's length."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) >> 7 << 6 | min(len(word), 63)


class ToxicityModel:
    """Weights of plain words, added up over the distinct words of a text.

    The letters of a spaced run do not show where its words end, so a word with a weight counts
    wherever it stands in the run, both as written and as restored.
    """

    def __init__(self, letters: CharacterModel, weights: dict[int, float], bias: float) -> None:
        self.letters, self.weights, self.bias = letters, weights, bias
        self.lengths = sorted({key & 63 for key in weights})

    def _forms(self, word: str) -> Iterator[str]:
        plain = plain_words(self.letters, word)
        yield from plain
        if " " in word:
            for run in {"".join(plain[:1]).replace(" ", ""), "".join(plain[1:])}:
                yield from (run[k:k + n] for n in self.lengths for k in range(len(run) - n + 1))

    def _values(self, words: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.array([max((get(_key(p), 0.0) for p in self._forms(w)), key=abs, default=0.0)
                         for w in words], float).reshape(-1, 1)

    def scorer(self):
        sums = WordSums(self._values, distinct=True)
        return lambda texts: [sigmoid(sums(map(written_words, texts))[:, 0] + self.bias)]


def fit_logistic(owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, size: int,
                 steps: int = STEPS, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model over binary features, by gradient steps of adapted length."""
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        logit = np.bincount(owner, w[feature], len(labels)) + w[-1]
        error = (sigmoid(logit) - labels) / len(labels)
        grad = np.append(np.bincount(feature, error[owner], size), error.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, wanted: Column, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from documents whose id meets ``wanted``: letters from all, words from at most ``rows`` labelled ones.

    Without labelled ones all texts score 0.5.
    """
    sample = labelled_sample(docs, labels, doc_id, text, label, wanted, rows, "toxicity")
    counted = (docs.where(wanted).select(F.col(text).alias("text")).where("text IS NOT NULL")
               .mapInArrow(_trigrams, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow())
    letters = CharacterModel(np.bincount(counted.column("letters").to_numpy(), counted.column("n").to_numpy(), LETTERS**3))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [list({_key(p) for w in set(written_words(t)) for p in plain_words(letters, w)})
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.list_(pa.int64())), batch.column("label").cast("double")],
                                             ["keys", "label"])

    table = sample.mapInArrow(features, "keys array<long>, label double").toArrow()
    truth = table.column("label").to_numpy()
    if not len(truth):
        return ToxicityModel(letters, {}, 0.0)
    lists = table.column("keys").combine_chunks()
    owner = np.repeat(np.arange(len(truth)), lists.value_lengths().to_numpy())
    keys, feature, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    share = np.clip(truth.mean(), 1e-6, 1 - 1e-6)
    above = np.bincount(feature, truth[owner], len(keys)) - share * seen
    telling = (above > 0) & (above**2 >= TELLING * seen * share * (1 - share))
    used = telling[feature]
    number = np.cumsum(telling) - 1
    weights, bias = fit_logistic(owner[used], number[feature[used]], truth, int(telling.sum()))
    return ToxicityModel(letters, dict(zip(keys[telling].tolist(), weights.tolist())), bias)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Adds a score from 0 to 1 to every row; null and empty texts get the score of no words.

    The added column replaces an input column of the same name.
    """
    return with_scores(df, model, text, {name: "double"})
