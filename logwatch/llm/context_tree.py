"""Probability of texts under context-tree weighting.

A text is a row of words and an end.  Its bytes are predicted bit by bit from the ``DEPTH`` bytes
before them, whatever words these belong to.  In every context of every length the bits seen in
training give a Krichevsky-Trofimov estimate, and the estimates of all lengths are mixed with the
weights that fit the training data best on average over all context trees.

Each large part of the corpus (a language, say) has a tree of its own, and a text's probability is
the mean over the trees, weighted by the parts' shares of the training texts.

Estimates depend on counts alone.  So the corpus is first reduced to its distinct pairs of a context
and a byte.  Contexts with the same last ``ROOT`` bytes form a subtree; tasks work out the subtrees,
and only what lies above them is put together in one place.  Each distinct pair is scored once, and
texts add up their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.llm.rows import saved, shared
from logwatch.llm.words import slices

DEPTH = 5
ROOT = 3              # bytes that the contexts of a subtree share
LEAST = 2             # times a context must be seen to have estimates of its own
COMMON = 2**16        # a word must hold one part in so many of all words for its score to be sent to every task
COMMON_CODES = 2**20  # most context and byte pairs whose scores are sent to every task
PARTS = 16            # a part of the corpus must hold one text in so many to have a tree of its own
WORDS = 2**22         # words that a task counts at a time
BYTES = 2**22         # bytes of text that a task counts at a time
ROWS = 2**17          # pairs of whole subtrees that a task works out at a time
END = "\n"           # the end of a text; no word holds white space


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text with A-Z in lower case; other bytes stay as they are, whatever they encode."""
    lower = pc.ascii_lower(texts.fill_null(b"").cast(pa.string(), safe=False))
    trimmed = pc.ascii_trim_whitespace(lower)
    split = pc.ascii_split_whitespace(trimmed)
    full = pc.greater(pc.binary_length(trimmed), 0)  # the split gives an empty text one empty word
    lengths = pc.if_else(full, pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
    words = split.flatten()
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), words.filter(pc.not_equal(words, "")))


def byte_codes(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in each text, and for every byte its context followed by itself as one number.

    A word is followed by a space.  Before the first byte of a text the context holds ends.
    """
    joined = pc.binary_join(words, " ")
    bodies = pc.if_else(pc.equal(joined, ""), END, pc.binary_join_element_wise(joined, END, " "))
    lengths = pc.binary_length(bodies).to_numpy().astype(np.int64)
    size = int(lengths.sum()) + DEPTH * len(lengths)
    data = np.frombuffer(pc.binary_join_element_wise(END * DEPTH, bodies, "").buffers()[2] or b"", np.uint8)[:size]
    code = np.zeros(max(0, size - DEPTH), np.int64)
    for k in range(DEPTH + 1):
        code <<= 8
        code |= data[k:k + len(code)]
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    return lengths, np.concatenate([code[:0], *[code[s:s + n] for s, n in zip(starts, lengths)]])


def _last(context: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` bytes of contexts; the number of the part above them stays."""
    return context & (-1 << 8 * DEPTH | (1 << 8 * depth) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by eight so that it holds from one half on."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(np.prod([x + k for k in range(8)], 0))


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of any sequence with these counts under the Krichevsky-Trofimov estimator."""
    half = np.log(np.pi)
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - half - _log_gamma(zeros + ones + 1.0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in sorted ``keys``; -1 where there is none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Places:
    """Places of numbers in sorted ``keys``: most are found by a hash, the others by a search.

    ``n`` says how often each key is looked up; of keys with the same hash the most frequent has the place.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.keys, self.shift = np.append(keys, -1), np.uint64(62 - len(keys).bit_length())
        self.places = np.full(1 << 64 - int(self.shift), -1, np.int32)
        order = np.argsort(n, kind="stable")
        self.places[self._hash(keys[order])] = order

    def _hash(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Places of ``wanted``; -1 where there is none."""
        at = self.places[self._hash(wanted)]
        other = np.flatnonzero((self.keys[at] != wanted) & (at >= 0))
        at[other] = _find(self.keys[:-1], wanted[other])
        return at


class ContextTree:
    """Mixed estimates from counts ``(context, byte) -> n`` of each context length from ``first`` on.

    Contexts too rare to be kept are counted together as the rest of the next shorter one.  ``below``
    is what the next longer contexts add to the last level: for each node its place there, the counts
    of its bits and their log probability.  After the first level the same is left for the one above.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], first: int = 0,
                 below: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
        self.levels: list[tuple[np.ndarray, ...]] = []
        for depth in reversed(range(first, first + len(levels))):
            context, byte, n = levels[depth - first]
            own, row = np.unique(context, return_inverse=True)
            kept = np.bincount(row, n, len(own)) >= (LEAST if depth else 0)
            here = kept[row]
            own, row, byte, n = own[kept], (np.cumsum(kept) - 1)[row[here]], byte[here], n[here]
            nodes = np.concatenate([row << 8 | 1 << bit | byte >> (8 - bit) for bit in range(8)])
            ones = np.concatenate([byte >> (7 - bit) & 1 for bit in range(8)]).astype(bool)
            keys, place = np.unique(nodes, return_inverse=True)
            weight = np.tile(n, 8).astype(float)
            count = np.stack([np.bincount(place, weight * ~ones, len(keys)), np.bincount(place, weight * ones, len(keys))])
            rest, mixed, alone = count.copy(), kt_block(*count), np.ones(len(keys))
            if below is not None:
                node, their_count, their_block = below
                up = _find(keys, _find(own, node >> 8) << 8 | node & 255)
                rest -= np.stack([np.bincount(up, c, len(keys)) for c in their_count])
                split = np.bincount(up, their_block, len(keys)) + kt_block(*rest)
                alone = 1 / (1 + np.exp(np.clip(split - mixed, -60, 60)))
                mixed = np.logaddexp(mixed, split) - np.log(2)
            share = lambda c: np.append((c[1] + 0.5) / (c.sum(0) + 1), 0.5)  # the last for nodes never seen
            self.levels.insert(0, (own, keys, share(count), share(rest), np.append(alone, 0.5)))
            if depth:
                below = _last(own, depth - 1)[keys >> 8] << 8 | keys & 255, count, mixed
        self.below = below

    def log10(self, code: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each code after the bytes before it."""
        byte, context, total = code & 255, code >> 8, np.zeros(len(code))
        rows = [_find(level[0], _last(context, depth)) for depth, level in enumerate(self.levels)]
        held = [np.flatnonzero(row >= 0) for row in rows]
        deeper = [row[at] >= 0 for row, at in zip([*rows[1:], np.full(len(code), -1)], held)]
        for bit in range(8):
            node, one = 1 << bit | byte >> (8 - bit), (byte >> (7 - bit) & 1).astype(bool)
            chance = np.full(len(code), 0.5)
            for (_, keys, seen, rest, alone), row, here, more in reversed(list(zip(self.levels, rows, held, deeper))):
                at = _find(keys, row[here] << 8 | node[here])
                chance[here] = alone[at] * seen[at] + (1 - alone[at]) * np.where(more, chance[here], rest[at])
            total += np.log10(np.where(one, chance, 1 - chance))
        return total


def word_counts(docs: DataFrame, text: Column) -> DataFrame:
    """``word`` and ``n``: every distinct word and the end, with its count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []

        def out() -> pa.RecordBatch:
            counts = pa.chunked_array(held, pa.string()).combine_chunks().value_counts()
            held.clear()
            return pa.RecordBatch.from_arrays([counts.field("values").cast(pa.binary()), counts.field("counts")], ["word", "n"])

        for batch in slices(batches):
            words = split_words(batch.column("text"))
            held += [words.flatten(), pa.repeat(END, len(words))]
            if sum(map(len, held)) > WORDS:
                yield out()
        yield out()

    return (docs.select(text.cast("binary").alias("text")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def code_counts(docs: DataFrame, text: Column, learned: Column, part: Column, parts: int) -> DataFrame:
    """``code``, ``n``, ``parts``: every distinct context and byte, with its count in all texts and in each part learned from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys & (1 << 8 * DEPTH + 8) - 1), pa.array(keys >> 8 * DEPTH + 8),
                                               pa.array(n)], ["code", "part", "n"])

        for batch in slices(batches):
            lengths, code = byte_codes(split_words(batch.column("text")))
            held.append(np.repeat(batch.column("part").to_numpy(), lengths) << 8 * DEPTH + 8 | code)
            if sum(map(len, held)) > BYTES:
                yield out()
        yield out()

    rows = docs.select(text.cast("binary").alias("text"), F.when(learned, part).otherwise(parts).cast("long").alias("part"))
    each = [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)) for k in range(parts)]
    return rows.mapInArrow(run, "code long, part long, n long").groupBy("code").agg(F.sum("n").alias("n"), F.array(*each).alias("parts"))


def _subtrees(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Table, tuple[np.ndarray, ...]]]:
    """Rows of whole subtrees, and their counts above zero as contexts (with the part above them), bytes and numbers."""
    def counted(table: pa.Table) -> tuple[pa.Table, tuple[np.ndarray, ...]]:
        code, n = table.column("code").to_numpy(), table.column("parts").combine_chunks().flatten().to_numpy().reshape(-1, parts)
        row, part = np.nonzero(n)
        return table, (part << 8 * DEPTH | code[row] >> 8, code[row] & 255, n[row, part])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            table = pa.Table.from_batches(held)
            root = table.column("root").to_numpy()
            start = int(np.searchsorted(root, root[-1]))  # the last subtree may go on in the next batch
            if start:
                yield counted(table.slice(0, start))
                held = table.slice(start).to_batches()
    if held:
        yield counted(pa.Table.from_batches(held))


def _levels(counts: tuple[np.ndarray, ...], depths: range) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    context, byte, n = counts
    return [(_last(context, depth), byte, n) for depth in depths]


def score_codes(codes: DataFrame, parts: int, used: list[int]) -> DataFrame:
    """``code``, ``n`` and the log10 probability of each code's byte under the tree of each used part."""
    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Byte counts of the contexts right above the subtrees, and what the subtrees add to them."""
        for _, counts in _subtrees(batches, parts):
            node, count, block = ContextTree(_levels(counts, range(ROOT, DEPTH + 1)), ROOT).below
            context, byte, n = counts
            key, place = np.unique(_last(context, ROOT - 1) << 8 | byte, return_inverse=True)
            none = np.zeros(len(key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([False, True], [len(key), len(node)])), pa.array(np.concatenate([key, node])),
                 *[pa.array(np.concatenate(c)) for c in ((np.bincount(place, n, len(key)), count[0]), (none, count[1]), (none, block))]],
                ["below", "node", "zeros", "ones", "block"])

    dealt = (codes.withColumn("root", F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * ROOT) - 1)))
             .repartition("root").sortWithinPartitions("root"))
    table = (dealt.mapInArrow(grown, "below boolean, node long, zeros double, ones double, block double").groupBy("below", "node")
             .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "block")]).toArrow())
    below, node, zeros, ones, block = (c.to_numpy() for c in table.columns)
    below = below.astype(bool)
    counts = node[~below] >> 8, node[~below] & 255, zeros[~below]
    top = codes.sparkSession.sparkContext.broadcast(
        ContextTree(_levels(counts, range(ROOT)), 0, (node[below], np.stack([zeros, ones])[:, below], block[below])).levels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts in _subtrees(batches, parts):
            tree = ContextTree(_levels(counts, range(ROOT, DEPTH + 1)), ROOT)
            tree.levels = top.value + tree.levels
            code = rows.column("code").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(code), rows.column("n").combine_chunks(), *[pa.array(tree.log10(k << 8 * DEPTH + 8 | code)) for k in used]],
                ["code", "n", *own])

    own = [f"score_{k}" for k in range(len(used))]
    return dealt.mapInArrow(scored, f"code long, n long, {', '.join(f'{c} double' for c in own)}")


def _lists(owner: np.ndarray, texts: int, **columns: pa.Array) -> pa.ListArray:
    """For each text the list of its rows; ``owner`` is sorted."""
    starts = pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32())
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def score_texts(docs: DataFrame, text: str, learned: Column, part: str, smoothing: float = 0.1) -> DataFrame:
    """The columns of ``docs`` but its text, with what the model makes of every whole text.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, ``train_tokens`` all
    of training.  ``base_score`` is the log10 probability under smoothed word counts, ``score`` under
    the context trees, and ``bits_per_byte`` its code length.  ``learned`` marks the rows to learn
    from, ``part`` the column by which they are told apart; it plays no role in scoring.  Null texts
    are empty ones: an end alone.  Added columns replace others of the same name.  Without rows to
    learn from, every bit has probability one half.
    """
    spark = docs.sparkSession
    shares = docs.where(learned).groupBy(part).count().withColumn("all", F.sum("count").over(Window.partitionBy()))
    large = shares.where((F.col("count") * PARTS >= F.col("all")) & F.col(part).isNotNull()).orderBy(part).collect()
    names, texts = [r[part] for r in large], shares.agg(F.max("all")).first()[0] or 0
    weight = np.array([texts - sum(r["count"] for r in large), *[r["count"] for r in large]], float)  # the rest comes first
    place = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col(part)), F.lit(0)) if names else F.lit(0)
    parts = len(weight)
    known_rows = F.coalesce(learned, F.lit(False))
    words = saved(word_counts(docs.where(known_rows), F.col(text)), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    used = [k for k in range(parts) if weight[k]] or [0]
    own = [f"score_{k}" for k in range(len(used))]
    chance_of = lambda n: F.log10((n + smoothing) / (total + smoothing * (distinct + 1)))
    base = chance_of(F.col("n"))
    codes = saved(score_codes(saved(code_counts(docs, F.col(text), known_rows, place, parts), "codes"), parts, used), "code-scores")
    least, room = 0, COMMON_CODES
    for size, count in sorted(codes.groupBy(F.floor(F.log2("n")).alias("size")).count().collect(), reverse=True):
        room -= count
        if room < 0:
            least = 2 ** (size + 1)
            break
    often = codes.where(F.col("n") >= least).orderBy("code").toArrow()
    common = words.where(F.col("n") >= max(1.0, total / COMMON)).select("word", base.alias("base")).toArrow()
    known = shared(spark, ({w: k for k, w in enumerate(common.column("word").to_pylist())}, np.append(common.column("base").to_numpy(), 0.0),
                           Places(*[often.column(c).to_numpy() for c in ("code", "n")]), np.stack([np.append(often.column(c).to_numpy(), 0.0) for c in own], 1)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text sums over its common words and codes, and lists of the others with their counts."""
        numbers, bases, often, values = known.value  # the last of the bases and values is zero, for all that is not common
        for batch in slices(batches):
            texts, each = split_words(batch.column("text")), np.arange(batch.num_rows)
            owner = np.concatenate([np.repeat(each, pc.list_value_length(texts).to_numpy()), each])
            coded = pa.concat_arrays([texts.flatten(), pa.repeat(END, len(each))]).dictionary_encode()
            distinct, word = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()
            at = np.fromiter((numbers.get(w, -1) for w in distinct.to_numpy(zero_copy_only=False)), np.int64, len(distinct))[word]
            left = np.flatnonzero(at < 0)
            pairs, times = np.unique(owner[left] * len(distinct) + word[left], return_counts=True)
            words = _lists(pairs // len(distinct), len(each), word=distinct.take(pa.array(pairs % len(distinct))), times=pa.array(times))
            tokens = np.bincount(owner, minlength=len(each))
            sums = [tokens, tokens - np.bincount(owner[left], minlength=len(each)), np.bincount(owner, bases[at], len(each))]

            lengths, code = byte_codes(texts)
            place = often.find(code)
            scores = np.array([np.ones(len(p)) @ values.take(p, 0) for p in np.split(place, np.cumsum(lengths)[:-1])])
            left = np.flatnonzero(place < 0)
            pairs, times = np.unique(np.repeat(each, lengths)[left] << 8 * DEPTH + 8 | code[left], return_counts=True)
            codes = _lists(pairs >> 8 * DEPTH + 8, len(each), code=pa.array(pairs & (1 << 8 * DEPTH + 8) - 1), times=pa.array(times))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), words, codes, *[pa.array(c.astype(float)) for c in (*sums, lengths, *scores.T)]],
                schema.names)

    kept = [c for c in docs.columns if c != text]
    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.col(text).cast("binary").alias("text"))
    kinds = {"words": "array<struct<word: binary, times: long>>", "codes": "array<struct<code: long, times: long>>",
             **dict.fromkeys(("tokens", "known", "base", "bytes", *own), "double")}
    schema = rows.select("id", "row", *[F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]).schema
    texts_summed = saved(rows.mapInArrow(summed, schema), "text-sums")
    trained = words.select("word", F.lit(True).alias("seen"), base.alias("base"))
    rare_words = (texts_summed.select("id", F.inline("words")).join(trained, "word", "left")
                  .groupBy("id").agg(F.sum(F.when(F.col("seen"), F.col("times")).otherwise(0)).alias("rare_known"),
                                     F.sum(F.col("times") * F.coalesce("base", chance_of(F.lit(0)))).alias("rare_base")))
    rare_codes = (texts_summed.select("id", F.inline("codes")).join(codes.where(F.col("n") < least).drop("n"), "code")
                  .groupBy("id").agg(*[F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in own]))
    found = texts_summed.drop("words", "codes").join(rare_words, "id", "left").join(rare_codes, "id", "left").select(
        "row", "tokens", "bytes", *[(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))).alias(c) for c in ("known", "base", *own)])
    chance = weight[used] / weight.sum() if weight.sum() else np.ones(1)
    each = [F.col(c) + float(np.log10(p)) for c, p in zip(own, chance)]
    best = F.greatest(*each) if len(each) > 1 else each[0]
    score = best + F.log10(sum((F.pow(F.lit(10.0), e - best) for e in each), F.lit(0.0)))
    added = {"n_tokens": F.col("tokens").cast("long"), "n_known": F.col("known").cast("long"),
             "train_tokens": F.lit(total).cast("long"), "base_score": F.col("base"), "score": score,
             "bits_per_byte": -score / float(np.log10(2)) / F.col("bytes")}
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept if c not in added],
                        *[v.alias(k) for k, v in added.items()])
