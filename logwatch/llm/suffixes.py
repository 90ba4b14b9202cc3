"""Removes byte strings that an earlier document already holds, by a sparse suffix array.

Not every suffix is sorted, only those at *marks*: in every string of the least length the sixteen
bytes with the smallest hash are marked, so equal strings are marked at the same place, and one mark
serves some eighteen strings in a row.  Marks whose sixteen bytes occur once need no comparison.  The
others are range-partitioned by their leading bytes between sampled splitters; each bucket sorts its
suffixes by multikey quicksort and finds the smallest document of every string.  Strings at the two
ends of a bucket may go on in the next one and are compared across buckets.

Texts travel in packs of several megabytes, compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwatch.llm.rows import saved

LEAST = 50
GRAM = 16          # bytes that mark a string
PACK = 2**23       # bytes of text in a pack; a longer text is a pack of its own
STEP = 2**16       # strings marked at a time, so that the work stays in the processor's cache
BUCKET = 200_000   # suffixes in a bucket, about
SAMPLED = 8        # packs whose suffixes give the splitters
SPLITS = 4_096     # suffixes taken from each of them
LAST = 2**63 - 1   # stands for a null id

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)  # odd multipliers that spread bits
_SHIFT = np.uint64(31)


def _packed(texts: list[bytes], ids: list) -> tuple:
    return ids, [len(t) for t in texts], pa.compress(b"".join(texts), "zstd", asbytes=True)


def _pack(size: int):
    """Texts gathered to packs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack():
            ids, lengths, data = _packed(texts, docs)
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                                               pa.array([data], pa.binary())], ["ids", "lengths", "data"])
        docs, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_py() or "").encode()
                if docs and held + len(text) > size:
                    yield pack()
                    docs, texts, held = [], [], 0
                docs.append(doc)
                texts.append(text)
                held += len(text)
        if docs:
            yield pack()
    return run


class Marks:
    """The marked strings of a pack: runs of strings of ``least`` bytes that share a mark.

    Run k holds the strings that start at ``first[k]`` to ``last[k]``; ``mark[k]`` is their marked place and
    ``doc[k]`` their document's place in the pack.
    """

    def __init__(self, pack: pa.Table, least: int):
        self.least, self.margin = least, least - GRAM
        lengths = pack.column("lengths")[0].values.to_numpy()
        self.ids = pack.column("ids")[0].values.fill_null(LAST).to_numpy()
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        size = int(lengths.sum())
        data = pa.decompress(pack.column("data")[0].as_buffer(), size, "zstd", asbytes=True) if size else b""
        # Room on both sides, so that fixed slices around a mark never leave the buffer.
        self.buffer = b"\0" * least + data + b"\0" * (2 * least)
        self.data = np.frombuffer(self.buffer, np.uint8)[least:least + size]
        self.words = np.ndarray((size + 2 * least - 7,), "<u8", self.buffer, least, (1,))
        self._find(size)

    def _gram(self, at) -> np.ndarray:
        """Hash of the sixteen bytes at places (a slice or an array of them)."""
        shifted = slice(at.start + 8, at.stop + 8) if isinstance(at, slice) else at + 8
        h = self.words[at] * _A
        h ^= h >> _SHIFT
        h += self.words[shifted]
        h *= _B
        h ^= h >> _SHIFT
        return h

    def _find(self, size: int) -> None:
        ahead = np.zeros(size, np.uint8)  # from each string's start to its leftmost smallest hash
        for start in range(0, size, STEP):
            count = min(STEP, size - start)
            low = self._gram(slice(start, start + count + self.margin))
            offset = np.zeros(len(low), np.uint8)
            width = 1
            while width <= self.margin:
                step = min(width, self.margin + 1 - width)
                left, right = low[:-step], low[step:]
                offset = np.where(right < left, offset[step:] + np.uint8(step), offset[:-step])
                low = np.minimum(left, right)
                width += step
            ahead[start:start + count] = offset[:count]
        turn = np.ones(size, bool)
        turn[1:] = ahead[1:] + np.uint8(1) != ahead[:-1]
        turn[self.starts[self.starts < size]] = True
        over = self.ends - self.least + 1  # the first string that would leave its document
        turn[over[over >= self.starts]] = True
        first = np.flatnonzero(turn)
        last = np.r_[first[1:], size] - 1
        doc = np.searchsorted(self.starts, first, "right") - 1
        whole = first + self.least <= self.ends[doc]
        self.first, self.last, self.doc = first[whole], last[whole], doc[whole]
        self.mark = self.first + ahead[self.first]
        self.gram = self._gram(self.mark)

    def _string(self, at: np.ndarray) -> np.ndarray:
        h = np.zeros(len(at), np.uint64)
        for k in [*range(0, self.least - 8, 8), self.least - 8]:
            h += self.words[at + k]
            h *= _A
            h ^= h >> _SHIFT
        return h

    def contents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A digest of each run's bytes, runs ordered by digest then document id, and where digests start in that order."""
        shape = ((self.last - self.first) * 256 + self.mark - self.first).astype(np.uint64)
        digest = (self._string(self.first) * _B + self._string(self.last) + shape) * _A
        digest ^= digest >> _SHIFT
        order = np.lexsort((self.ids[self.doc], digest))
        some = digest[order]
        return digest, order, np.flatnonzero(np.r_[True, some[1:] != some[:-1]]) if len(some) else np.empty(0, int)


def _short(grams: np.ndarray) -> bytes:
    """The low six bytes of each hash."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(data: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    full = np.zeros((len(short), 8), np.uint8)
    full[:, :6] = short
    return full.view("<u8").ravel()


def _grams(least: int, parts: int):
    """Hashes of the marks of each pack, by part; one that several documents of the pack hold is sent twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                pack = pa.Table.from_batches([batch.slice(n, 1)])
                marks = Marks(pack, least)
                order = np.argsort(marks.gram, kind="stable")
                gram = marks.gram[order]
                if not len(gram):
                    continue
                start = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
                doc = marks.doc[order]
                several = np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)
                gram = np.repeat(gram[start], several + 1)
                part = (gram >> np.uint64(48)) % np.uint64(parts)
                by = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by], np.arange(parts + 1, dtype=np.uint64))
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.repeat(pack.column("pack")[0], len(filled)),
                     pa.array([_short(gram[by[cuts[k]:cuts[k + 1]]]) for k in filled], pa.binary())], ["part", "pack", "grams"])
    return run


def _shared(part: pa.Table) -> pa.Table:
    """For each pack the hashes that occur elsewhere too."""
    data = part.column("grams").to_pylist()
    grams = _long(data)
    owner = np.repeat(np.arange(len(data)), [len(d) // 6 for d in data])
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    often = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    cuts = np.searchsorted(owner[often], np.arange(len(data) + 1))
    return pa.table({"pack": part.column("pack"), "grams": pa.array([_short(grams[often[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _suffix_type(least: int) -> np.dtype:
    """A suffix: the bytes from its mark on, then those before it, and which strings hold the mark."""
    return np.dtype([("bytes", f"V{2 * least - GRAM}"), ("doc", "<i8"), ("digest", "<u8"), ("low", "u1"), ("high", "u1")])


def _suffixes(marks: Marks, shared: np.ndarray) -> np.ndarray:
    """One suffix for each distinct run of the pack with a shared mark, of the smallest document that holds it."""
    digest, order, start = marks.contents()
    run = order[start]
    run = run[np.isin(marks.gram[run] & np.uint64(2**48 - 1), shared)]
    mark, margin, least = marks.mark[run], marks.margin, marks.least
    around = np.lib.stride_tricks.sliding_window_view(np.frombuffer(marks.buffer, np.uint8), margin + least)[mark + least - margin]
    out = np.zeros(len(run), _suffix_type(least))
    low, high = mark - marks.last[run], mark - marks.first[run]
    column = np.arange(margin + least) - margin
    held = np.where((column >= -high[:, None]) & (column < least - low[:, None]), around, 0).astype(np.uint8)
    out["bytes"] = np.concatenate([held[:, margin:], held[:, :margin]], 1).view(f"V{margin + least}").ravel()
    out["doc"], out["digest"], out["low"], out["high"] = marks.ids[marks.doc[run]], digest[run], low, high
    return out


def _leading(suffixes: np.ndarray) -> np.ndarray:
    return suffixes["bytes"].copy().view(f"S{suffixes['bytes'].dtype.itemsize}")


def _sampled(least: int):
    def run(pack: pa.Table, shared: pa.Table) -> pa.Table:
        found = _suffixes(Marks(pack, least), _long(shared.column("grams").to_pylist())) if pack.num_rows else []
        some = np.random.default_rng(0).permutation(len(found))[:SPLITS]
        return pa.table({"leading": pa.array(_leading(found[some]).tolist() if len(some) else [], pa.binary()),
                         "total": pa.array([len(found)] * len(some), pa.int64())})
    return run


def _dealt(least: int, splitters: np.ndarray):
    """Suffixes of a pack, sent to the buckets between the splitters."""
    def run(pack: pa.Table, shared: pa.Table) -> pa.Table:
        found = _suffixes(Marks(pack, least), _long(shared.column("grams").to_pylist())) if pack.num_rows else np.empty(0, _suffix_type(least))
        bucket = np.searchsorted(splitters, _leading(found), "right")
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
        filled = np.flatnonzero(np.diff(cuts))
        data = [found[order[cuts[k]:cuts[k + 1]]].tobytes() for k in filled]
        return pa.table({"bucket": pa.array(filled, pa.int64()), "pack": pa.array([pack.column("pack")[0].as_py()] * len(data), pa.int64()),
                         "size": pa.array([len(d) for d in data], pa.int64()),
                         "data": pa.array([pa.compress(d, "zstd", asbytes=True) for d in data], pa.binary())})
    return run


def multikey_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of equally long byte strings (rows) and where distinct ones start in it.

    Multikey quicksort on eight bytes at a time: only strings equal so far are sorted by their next bytes.
    """
    count, width = strings.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    words = padded.view(">u8")
    order, group = np.arange(count), np.zeros(count, np.int64)
    tied = np.arange(count)
    for column in range(words.shape[1]):
        row = order[tied]
        word = words[row, column].astype(np.uint64)
        by = np.lexsort((word, group[tied]))
        order[tied], word = row[by], word[by]
        new = np.r_[True, (word[1:] != word[:-1]) | (group[tied][1:] != group[tied][:-1])] if len(tied) else np.empty(0, bool)
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] if len(tied) else tied
        alone = new & np.r_[new[1:], True] if len(tied) else new
        tied = tied[~alone]
        if not len(tied):
            break
    return order, np.flatnonzero(group == np.arange(count))


def _least_doc(order: np.ndarray, start: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row the smallest document among the rows equal to it."""
    out = np.empty(len(order), np.int64)
    if len(order):
        out[order] = np.repeat(np.minimum.reduceat(doc[order], start), np.diff(np.r_[start, len(order)]))
    return out


def _compared(least: int):
    """Strings of a bucket that a smaller document holds, as bits of their run; those at its ends stay open."""
    kind, margin = _suffix_type(least), least - GRAM

    def run(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(pa.decompress(d.as_buffer(), n.as_py(), "zstd", asbytes=True), kind)
                 for d, n in zip(bucket.column("data"), bucket.column("size"))]
        found = np.concatenate(parts)
        pack = np.repeat(bucket.column("pack").to_numpy(), [len(p) for p in parts])
        data = np.concatenate([found["bytes"].copy().view(np.uint8).reshape(len(found), -1), found["low"][:, None], found["high"][:, None]], 1)
        doc, low, high = found["doc"], found["low"].astype(int), found["high"].astype(int)
        order, start = multikey_order(data)
        first = _least_doc(order, start, doc)
        every = ((np.uint64(1) << (high - low + 1).astype(np.uint64)) - np.uint64(1)) << low.astype(np.uint64)
        bits = np.where(doc > first, every, np.uint64(0))
        # Runs of one mark lie together; strings are compared where a mark has different runs around it.
        gram = data[order, :GRAM]
        turn = np.r_[True, (gram[1:] != gram[:-1]).any(1)]
        mark = np.cumsum(turn) - 1
        runs = np.bincount(mark[start])
        end = (mark == 0) | (mark == mark[-1])
        chosen = np.flatnonzero((runs[mark] > 1) | end)
        chosen, end = order[chosen], end[chosen]
        ours = doc[chosen] == first[chosen]
        chosen, end = chosen[ours], end[ours]
        strings, docs, packs, digests, places = [], [], [], [], []
        for before in range(margin + 1):  # bytes of the string before its mark
            holds = (low[chosen] <= before) & (high[chosen] >= before)
            some, open_ = chosen[holds], end[holds]
            if not len(some):
                continue
            string = np.concatenate([data[some, least + margin - before:least + margin], data[some, :least - before]], 1)
            least_doc = _least_doc(*multikey_order(string), doc[some])
            bits[some[doc[some] > least_doc]] |= np.uint64(1 << before)
            rest = np.flatnonzero(open_ & (doc[some] == least_doc))
            strings += [s.tobytes() for s in string[rest]]
            docs += doc[some[rest]].tolist()
            packs += pack[some[rest]].tolist()
            digests += found["digest"][some[rest]].tolist()
            places += [1 << before] * len(rest)
        hit = np.flatnonzero(bits)
        hit = hit[np.argsort(pack[hit], kind="stable")]
        cut = np.flatnonzero(np.r_[True, np.diff(pack[hit]) != 0, True]) if len(hit) else np.zeros(1, int)
        pairs = np.stack([found["digest"][hit], bits[hit]], 1)
        return pa.table({
            "pack": pa.array([int(pack[hit[a]]) for a in cut[:-1]] + packs, pa.int64()),
            "bits": pa.array([pairs[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                             + [np.array(p, np.uint64).tobytes() for p in zip(digests, places)], pa.binary()),
            "string": pa.array([None] * (len(cut) - 1) + strings, pa.binary()),
            "doc": pa.array([None] * (len(cut) - 1) + docs, pa.int64())})
    return run


def _cut(least: int, texts: bool):
    """Removed spans and what is left of every document of a pack."""
    def run(pack: pa.Table, found: pa.Table) -> pa.Table:
        marks = Marks(pack, least)
        digest, order, start = marks.contents()
        doc = marks.ids[marks.doc]
        smallest = _least_doc(order, start, doc)
        pairs = np.frombuffer(b"".join(found.column("bits").to_pylist()), np.uint64).reshape(-1, 2)
        known, at = np.unique(pairs[:, 0], return_inverse=True)
        bits = np.zeros(len(known) + 1, np.uint64)
        np.bitwise_or.at(bits, at, pairs[:, 1])
        place = np.searchsorted(known, digest)
        hit = np.where(np.r_[known, 0][place] == digest, bits[place], np.uint64(0)) if len(known) else np.zeros(len(digest), np.uint64)
        change = np.zeros(len(marks.data) + 1, np.int32)  # covering strings that start or end at each byte
        whole = doc > smallest
        np.add.at(change, marks.first[whole], 1)
        np.add.at(change, marks.last[whole] + least, -1)
        for before in range(marks.margin + 1):
            some = marks.mark[~whole & (hit >> np.uint64(before) & np.uint64(1) == 1)] - before
            np.add.at(change, some, 1)
            np.add.at(change, some + least, -1)
        covered = np.cumsum(change[:-1], dtype=np.int32) > 0
        rows = {"id": pack.column("ids")[0].values, "n_bytes": pack.column("lengths")[0].values}
        spans, hashes, kept = [], [], []
        for a, b in zip(marks.starts, marks.ends):
            inside = covered[a:b]
            edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8))).reshape(-1, 2)
            spans.append([{"start": int(s), "length": int(e - s)} for s, e in edges])
            left = marks.data[a:b][~inside].tobytes() if len(edges) else marks.data[a:b].tobytes()
            hashes.append(hashlib.sha256(left).hexdigest())
            kept.append(left if texts else None)
        rows |= {"spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 "kept_sha256": pa.array(hashes, pa.string()), "kept": pa.array(kept, pa.binary())}
        return pa.table(rows)
    return run


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST,
                             texts: bool = True, pack: int = PACK, bucket: int = BUCKET) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, removed ``spans``, ``kept`` bytes and their ``kept_sha256``.

    Texts count as UTF-8 bytes.  A byte goes if a string of ``least`` bytes that covers it also starts in a
    document with a smaller id; strings never cross documents and are judged on the input.  Spans are the
    longest removed runs (``start``, ``length``).  Null texts are empty.  A null id counts as the largest, and
    rows with equal ids do not remove each other's text.  Ids are whole numbers.  ``texts=False`` leaves
    ``kept`` null.  ``least`` is 24 to 79.
    """
    if not GRAM + 8 <= least < GRAM + 64:
        raise ValueError("the least length is 24 to 79 bytes")
    packs = saved(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
                  .mapInArrow(_pack(pack), "ids array<long>, lengths array<long>, data binary")
                  .withColumn("pack", F.monotonically_increasing_id()), "text-packs")
    count = packs.count()
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(min(count, tasks), count // 16, 1)
    shared = saved(packs.mapInArrow(_grams(least, parts), "part long, pack long, grams binary")
                   .groupBy("part").applyInArrow(_shared, "pack long, grams binary"), "shared-marks")
    together = lambda a, b: a.groupBy("pack").cogroup(b.groupBy("pack"))
    some = F.broadcast(packs.select("pack").orderBy(F.xxhash64("pack")).limit(SAMPLED))
    sample = together(packs.join(some, "pack"), shared.join(some, "pack")).applyInArrow(
        _sampled(least), "leading binary, total long").collect()  # at most SAMPLED * SPLITS suffixes
    mean = sum(r.total / min(r.total, SPLITS) for r in sample) / min(count, SAMPLED) if sample else 0
    buckets = max(min(count, tasks), int(mean * count / bucket), 1)
    leading = np.sort(np.array([bytes(r.leading) for r in sample], f"S{2 * least - GRAM}"))
    splitters = np.unique(leading[np.arange(1, buckets) * len(leading) // buckets]) if len(leading) else leading
    found = saved(together(packs, shared).applyInArrow(_dealt(least, splitters), "bucket long, pack long, size long, data binary")
                  .groupBy("bucket").applyInArrow(_compared(least), "pack long, bits binary, string binary, doc long"), "repeated-strings")
    smallest = F.min("doc").over(Window.partitionBy("string"))
    across = found.where("string IS NOT NULL").withColumn("smallest", smallest).where("doc > smallest")
    removed = found.where("string IS NULL").select("pack", "bits").unionByName(across.select("pack", "bits"))
    return together(packs, removed).applyInArrow(
        _cut(least, texts), "id long, n_bytes long, spans array<struct<start: long, length: long>>, kept_sha256 string, kept binary")
