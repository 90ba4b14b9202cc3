"""Text operators on small rows against brute force, exact counts and held-out accuracy.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from logwatch.llm import (components, context_tree, decontamination, language, main_text, mixing, quality, sharding,
                          simhash, toxicity, vectors)
from logwatch.llm.blocks import read_blocks
from logwatch.llm.rows import word_count

DOCS = "doc_id long, text string, source string, size string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and a column named like an added one."""
    rng = random.Random(1)
    rows = [(k, sentence(rng, rng.randint(1, 60)), f"s{k % 5}", "kept") for k in range(200)]
    rows += [(None, None, None, None), (None, "", "s1", ""), (7, "two words", "s0", "x"), (7, "two words", "s0", "x"),
             (900, sentence(rng, 20_000), "s2", "long")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_reaches_targets_and_replaces_clashing_columns(spark, odd_docs):
    got = mixing.mix_sources(odd_docs, word_count(F.col("text")), F.col("source"), ["doc_id", "text"])
    assert got.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"][:3] + [
        "size", "source_size", "target", "taken"]
    rows = got.collect()
    assert len(rows) == odd_docs.count()
    by = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        by.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert math.isclose(sum(own[0].target for own in by.values()), total)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 5)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    limit, weight, level = {"a": 300, "b": 3, "c": 30, None: 15}, {"a": 1, "b": 2, "c": 3, None: 1}, 0.0
    while sum(min(limit[s], level * weight[s]) for s in limit) < 116:
        level += 0.001
    for s in limit:
        assert got[s] == pytest.approx(min(limit[s], level * weight[s]), abs=0.02)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, odd_docs):
    hot = odd_docs.unionByName(odd_docs.where("doc_id = 7").crossJoin(spark.range(50)).drop("id"))
    rows = sharding.shard_rows(hot, ["doc_id"], 6).collect()
    assert len(rows) == hot.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(v) for v in slots.values()]
    assert set(slots) == set(range(6)) and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(4000).withColumnRenamed("id", "key")
    before, after = ({r.key: r.shard for r in sharding.shard_rows(keys, ["key"], n).collect()} for n in (8, 9))
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.45 * len(before)


def test_items_found_exactly_where_contained(spark):
    rng = random.Random(2)
    items = [(k, sentence(rng, rng.choice([3, 5, 9, 30, 60]))) for k in range(30)] + [(99, None), (98, "")]
    docs = []
    for k in range(120):
        words = sentence(rng, rng.choice([4, 50, 900])).split()
        if k % 3 == 0:
            own = items[k % 30][1].split()
            if k % 2 and len(own) > 8:
                own[0] = "changed"
            words[2:2] = own
        docs.append((k % 110, " ".join(words).upper() if k % 5 == 0 else ", ".join(words)))
    docs.append((None, None))
    plain = lambda t: (t or "").lower().replace(",", "").split()
    runs = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()

    def holds(text, item):
        n = min(5, len(plain(item)))
        own = runs(plain(item), n)
        return bool(own) and len(own & runs(plain(text), n)) >= 0.8 * len(own)

    want = {(d, i) for d, t in docs for i, u in items if holds(t, u)}
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(table, bench).collect()}
    assert got == want and len(want) > 20
    assert {len(plain(u)) for _, i in want for k, u in items if k == i} >= {3, 5, 9}
    dirty = {t for _, t in docs for _, u in items if holds(t, u)}
    assert decontamination.without_items(table, bench).count() == sum(t not in dirty for _, t in docs)


def test_documents_are_read_once_to_find_odd_items(spark):
    # made-up items: ids that repeat or are null, fewer than five words, none at all
    items = [(1, "a b c d e f"), (1, "k l m"), (1, "k l m"), (None, "W, x; y z"), (None, None), (2, "..."), (3, "q")]
    texts = ["a b c d e", "A-b c d e f g", "m k l m", "k l", "u v w x y z", "w x y", "w x y z z a b c d e f", "", None, "r q", "qq"]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(t,) for t in texts + texts], "text string").mapInArrow(counted, "text string")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert reads.value == 2 * len(texts)
    key = lambda t: hashlib.md5(t.encode()).hexdigest()
    want = {(1, "A-b c d e f g"), (1, "m k l m"), (None, "u v w x y z"), (None, "w x y z z a b c d e f"), (1, "w x y z z a b c d e f"), (3, "r q")}
    assert sorted((str(r.item_id), r.text_key, r.containment) for r in found) == sorted((str(i), key(t), 1.0) for i, t in want)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    pieces = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    base = sentence(rng, 400).split()
    near = [(1000 + k, " ".join(base[:k] + ["other"] + base[k + 1:]), "s", "") for k in range(60)]
    docs = odd_docs.unionByName(spark.createDataFrame(near, DOCS))
    rows = docs.collect()
    got = simhash.near_duplicates(docs, "doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    assert Counter(r.fingerprint % 2**64 for r in got) == Counter(prints)
    group = {p: {p} for p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    ids = {}
    for r, p in zip(rows, prints):
        ids.setdefault(p, []).append(r.doc_id)
    for r in got:
        own = [i for p in group[r.fingerprint % 2**64] for i in ids[p] if i is not None]
        assert r.component_id == (min(own) if own else None)
    kept = simhash.one_of_each_group(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(40)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    monkeypatch.setattr(simhash, "CROWD", 3)
    batch = simhash.pa.RecordBatch.from_pydict({"fingerprint": signed})
    cells = simhash.pa.Table.from_batches(list(simhash._cells(iter([batch])))).sort_by([("cell", "ascending"), ("fingerprint", "ascending")])
    links = simhash.pa.Table.from_batches(list(simhash._compare(iter(cells.to_batches(max_chunksize=50))))).to_pydict()
    pairs = [(a, b) for a, b in zip(links["a"], links["b"]) if a != b]
    marked = sorted({a for a, b in zip(links["a"], links["b"]) if a == b})
    assert marked
    middle = simhash.pa.Table.from_batches(list(simhash._midpoints(iter([simhash.pa.RecordBatch.from_pydict({"a": marked})]))))
    met = simhash.pa.Table.from_batches(list(simhash._meet(iter(middle.sort_by([("cell", "ascending")]).to_batches(max_chunksize=999))))).to_pydict()
    pairs += zip(met["a"], met["b"])
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    stars = lambda links: {k: v for k, v in zip(*map(np.ndarray.tolist, components.star_edges(*np.array(links).T)))}
    assert stars(pairs) == stars(near)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


def test_vectors_link_as_exact_cosines_do(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    points = [(centres[k % 30] + rng.normal(size=16) * (0.1 if k % 2 else 2)).tolist() for k in range(600)]
    rows = [(k, v) for k, v in enumerate(points)] + [(700, points[0]), (701, points[0]), (702, None), (703, [0.0] * 16),
                                                     (704, [float("nan")] * 16), (705, [None] * 16), (706, [1.0, 2.0]), (707, [])]
    got = {r.id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", shards=3).collect()}
    ids = [k for k, v in rows if k < 702]
    unit = np.array([v for k, v in rows if k < 702])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    root = dict(zip(*components.star_edges(np.array(ids)[a], np.array(ids)[b])))
    found = sum(got[k].n_links for k in ids)
    assert 0.98 * near.sum() <= found <= near.sum()
    assert np.mean([got[k].component_id == root.get(k, k) for k in ids]) > 0.98
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(702, 708))


def test_shards_of_vectors_grow_with_the_table(spark, monkeypatch):
    table = spark.createDataFrame([([float(k), 1.0],) for k in range(100)], "vector array<double>")
    assert vectors.shard_count(table) == vectors.SHARDS
    monkeypatch.setattr(vectors, "NUMBERS", 10)
    assert vectors.shard_count(table) == 20
    assert vectors.shard_count(table.limit(0)) == vectors.SHARDS


def test_context_trees_are_a_distribution_near_the_source(spark):
    rng = random.Random(6)
    parts = ["ka", "lo", "mi", "tor", "shen"]
    docs = [(k, " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(0, 80))), "x")
            for k in range(300)] + [(300, None, None), (301, "", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in context_tree.score_texts(table, "text", F.col("doc_id") % 5 != 0, "lang").collect()}
    counts = Counter(w for k, t, _ in docs if k % 5 for w in [*(t or "").split(), "\n"])
    total = sum(counts.values())
    for k, t, _ in docs:
        words = [*(t or "").split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[k].base_score == pytest.approx(base)
    syllables = lambda w: sum(w.count(p) for p in parts)
    source = sum(math.log10(1 / 41) + sum(math.log10(40 / 41 * 0.25 * 0.2 ** syllables(w)) for w in (t or "").split())
                 for k, t, _ in docs if k % 5 == 0)  # texts have 40 words on average, then an end
    assert 1.05 * source < sum(r.score for k, r in got.items() if k % 5 == 0) < 0.98 * source
    levels = [(np.zeros(3, int), np.array([97, 98, 32]), np.array([5, 3, 2]))]
    chance = 10 ** context_tree.ContextTree(levels).log10(np.arange(256))
    assert chance.sum() == pytest.approx(1)


def test_texts_are_split_and_their_codes_found_as_whole_columns():
    texts = [b" a  B\n", None, b"", b" \t", b"\xff\xc3 Q\x1cz \x0b", "\u00c9 x\u2003y".encode()]  # made up, some not UTF-8
    words = context_tree.split_words(pa.array(texts, pa.binary()))
    assert words.cast(pa.list_(pa.binary())).to_pylist() == [(t or b"").lower().split() for t in texts]
    lengths, code = context_tree.byte_codes(words)
    assert lengths.tolist() == [5, 1, 1, 1, 8, 10] and code[:2].tolist() == [int.from_bytes(b"\n\n\n\n\na"), int.from_bytes(b"\n\n\n\na ")]
    keys = np.unique(np.random.default_rng(3).integers(0, 2**48, 5000))
    asked = np.concatenate([keys[::-1], keys + 1])
    places = context_tree.Places(keys, np.arange(len(keys))).find(asked)
    assert places.tolist() == [{k: i for i, k in enumerate(keys.tolist())}.get(k, -1) for k in asked.tolist()]


def test_beam_widens_when_only_self_matches_are_found():
    class Narrow:
        """Finds every vector itself, and others only with a wide beam."""

        def within(self, asked, least, width):
            row, point = np.nonzero(asked @ unit.T >= (least if width >= 64 else 0.99999))
            return row, point

    unit = np.random.default_rng(11).normal(size=(2000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert vectors.audited_beam(Narrow(), unit, 0.9) == 64


def test_bytes_are_predicted_from_the_words_before_and_from_rare_contexts(spark):
    rng = random.Random(10)
    pairs = ["red fox", "old cat", "big hen", "sad dog"]  # made up, like the word that only ten texts hold
    docs = [(k, " ".join(rng.choice(pairs) for _ in range(50)) + " quzxj" * (k < 10), "x") for k in range(2000)]
    docs += [(5000, "red fox old cat big hen", "x"), (5001, "red hen old fox big cat", "x"), (5002, "quzxj", "x"), (5003, "jxzuq", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = {r.doc_id: r.score for r in context_tree.score_texts(table, "text", F.col("doc_id") < 5000, "lang").collect()}
    assert got[5000] > got[5001] + 3 and got[5002] > got[5003] + 3


def test_scores_do_not_depend_on_what_is_sent_or_on_the_size_of_tasks(spark, monkeypatch, odd_docs):
    scores = lambda: sorted((r.doc_id or 0, round(r.score, 6)) for r in context_tree.score_texts(
        odd_docs.drop("size"), "text", F.col("doc_id") % 5 != 0, "source").collect())
    whole = scores()
    for name, value in (("COMMON_CODES", 50), ("COMMON", 20), ("BYTES", 1000), ("ROWS", 100)):
        monkeypatch.setattr(context_tree, name, value)
    assert scores() == whole


def test_toxic_words_are_restored_and_caught(spark):
    rng = random.Random(7)
    bad = ["zorgul", "blenkot"]
    texts, labels = [], []
    for k in range(400):
        words = sentence(rng, 40, "aeioulmnrst").split()
        toxic = k % 4 == 0
        if toxic:
            words.insert(rng.randint(0, 39), rng.choice(bad))
        texts.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs, marks = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, marks, F.col("doc_id") % 5 != 0)
    for written in ("z0rgul", "Z O R G U L", "zorrrrgul", "zor.gul", "blenk0t!!"):
        assert {"zorgul", "blenkot"} & set(toxicity.plain_words(model.letters, " ".join(written.split()))), written
    for written in ("z" + "o" * 50 + "rgul", "z" + "." * 60 + "orgul", " ".join("zorgulblenkot" * 4)):
        assert "zorgul" in toxicity.plain_words(model.letters, written), written
    spaced = [" ".join((a + b + c).replace(" ", "")) for a, b, c in (  # made-up texts wholly in spaced letters
        (texts[1][1], "zorgul", texts[2][1]), ("", "zorgul", "x" * 40), (texts[1][1], "", texts[2][1]))]
    long = spark.createDataFrame(list(enumerate(spaced)), "doc_id long, text string")
    assert [r.toxicity >= 0.5 for r in toxicity.score_toxicity(long, model).orderBy("doc_id").collect()] == [True, True, False]
    asked = spark.createDataFrame([(1, "some z0rgul here"), (2, "some words here"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(asked, model).collect()}
    assert score[1] >= 0.5 > score[2] and score[3] == score[4] < 0.5
    held = [r for r in toxicity.score_toxicity(docs, model).collect() if r.doc_id % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held]) > 0.95
    few = toxicity.train_toxicity(docs, marks.where("doc_id % 4 > 0"), F.col("doc_id") % 5 != 0)  # no label where z occurs
    assert few.letters.log[0][0][26] > few.letters.log[0][0][17] + 3  # z begins words, q none
    none = toxicity.train_toxicity(docs.limit(0), marks, F.lit(True))
    assert {r.toxicity for r in toxicity.score_toxicity(asked, none).collect()} == {0.5}


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for k in range(600):
        words = sentence(rng, rng.randint(5, 60), "abcdefg" if k % 2 else "mnopqrs").split()
        good = k % 3 > 0
        rows.append((k, " ".join(words if good else [w + "%%" for w in words]), "ab" if k % 2 else "mn", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    wanted = F.col("doc_id") % 5 != 0
    model = quality.train_quality(docs.drop("quality", "lang"), docs.select("doc_id", "quality"), wanted)
    held = [r for r in quality.score_quality(docs.withColumnRenamed("quality", "truth"), model).collect() if r.doc_id % 5 == 0]
    assert np.mean([(r.quality >= 0.5) == (r.truth == 1) for r in held]) > 0.95
    learned = language.train_language(docs, wanted)
    held = [r for r in language.predict_language(docs, learned).collect() if r.doc_id % 5 == 0]
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 34")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, learned).collect()} == {("und", 0.0)}
    assert all(0 <= r.quality <= 1 for r in quality.score_quality(odd, model).collect())


def test_languages_are_learned_from_words_seen_once(spark):
    """A small language written without spaces beside a large one, both made up for the test."""
    rng = random.Random(9)
    rows = [(k, sentence(rng, 40, "abcdefg"), "large") for k in range(400)]
    parts = sentence(rng, 40, "mnopqrs").split()
    rows += [(k, "".join(rng.choices(parts, k=15)), "small") for k in range(400, 420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.train_language(docs, F.col("doc_id") % 4 != 0)
    held = [r for r in language.predict_language(docs, learned).collect() if r.doc_id % 4 == 0]
    assert all(r.lang_pred == r.lang for r in held) and len({r.lang for r in held}) == 2


def test_blocks_of_broken_pages():
    texts = lambda page: [b.text for b in read_blocks(page)]
    assert texts("<p>one <b>bold</b>\n  text<p>two &amp; three<script>var a='</p>';</script><li>four") == [
        "one bold text", "two & three", "four"]
    assert texts("<title>no</title><style>p{}</style><body>a<br>b<![foo[ x ]]>") == ["a", "b"]
    assert texts(None) == texts("") == texts("<p> &nbsp; </p>") == []


def test_main_text_of_unseen_pages(spark):
    pages = spark.createDataFrame([(k, "<p>some words of a page here</p>") for k in range(5)] + [(9, None)], "page_id long, html string")
    labeller = main_text.train_labeller(pages)
    rng, right, total = np.random.default_rng(9), 0, 0
    for _ in range(100):
        page, main = main_text.training_page(rng, np.array(["new", "words,", "only."], object))
        blocks = read_blocks(page)
        if blocks:
            chance = labeller.chances([main_text.block_vectors(blocks)])[0]
            right += sum((c >= 0.5) == (b.text in main) for b, c in zip(blocks, chance))
            total += len(blocks)
    assert right / total > 0.93
    got = main_text.extract_main_text(pages, labeller).collect()
    assert len(got) == 6 and next(r.text for r in got if r.page_id == 9) == ""


@pytest.mark.parametrize("make", [
    lambda d: mixing.mix_sources(d, word_count(F.col("text")), F.col("source"), ["doc_id"]),
    lambda d: sharding.shard_rows(d, ["doc_id"]),
    lambda d: simhash.near_duplicates(d, "doc_id", "text"),
    lambda d: simhash.one_of_each_group(d, "doc_id", "text"),
    lambda d: decontamination.without_items(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: context_tree.score_texts(d, "text", F.lit(True), "source"),
    lambda d: language.predict_language(d, language.train_language(d, F.lit(True), lang="source")),
    lambda d: vectors.link_vectors(d.select("doc_id", F.array(F.lit(1.0)).alias("v")), "doc_id", "v"),
])
def test_empty_tables_stay_empty(spark, make):
    assert make(spark.createDataFrame([], DOCS)).count() == 0
