"""Source divergence, collocations and shards on small made-up rows, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinstack.llm import collocations as mining
from coinstack.llm.collocations import collocations, frequent_prefixes
from coinstack.llm.shards import shard_documents, with_shard
from coinstack.llm.source_divergence import source_divergences

DOCS = "doc_id long, text string, lang string, source string, value string, shard string"


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def made_up_documents(spark, n=400, sources=37):
    """Random words, skewed towards the first ones, with nulls, odd characters and repeated rows."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(n):
        words = [f"{'wxyz'[x % 4]}{chr(97 + x // 4 % 26)}{'É' * (x % 3)}" for x in random.zipf(1.4, random.integers(0, 60)) % 90]
        text = "".join(w + random.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " A ", "-"]) for w in words)
        lang = [None, "", "en", "en", "en", "de"][i % 6]
        rows.append((i, text, lang, None if i % 41 == 0 else f"s{random.integers(0, sources)}", "x", "y"))
    rows += [(n, None, "en", "silent", "x", "y"), (n + 1, "", "fr", "a", "x", "y"), (n + 2, "alone", "fr", "b", "x", "y")]
    return spark.createDataFrame([*rows, *rows[:50]], DOCS)


def test_source_divergences_match_plain_python(spark):
    docs = made_up_documents(spark)
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in docs.collect():
        lang, source = row.lang or "", row.source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", row.text or "")
        words = [lowered(w) for w in words]
        groups[lang].add(source)
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    want = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    got = source_divergences(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_source_divergences_of_nothing(spark):
    assert source_divergences(spark.createDataFrame([], DOCS)).collect() == []


def test_shards_number_every_row_without_gaps(spark):
    docs = made_up_documents(spark)
    hot = spark.createDataFrame([(None, "t" * 300_000, "en", "s", "x", "y")] + [(7, "again", "en", "s", "x", "y")] * 300, DOCS)
    docs = docs.union(hot)
    got = shard_documents(docs, shards=5)
    assert got.columns == ["doc_id", "text", "lang", "source", "value", "shard", "slot"]
    slots, shard_of = defaultdict(list), defaultdict(set)
    for row in got.collect():
        slots[row.shard].append(row.slot)
        shard_of[row.doc_id].add(row.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    assert all(len(s) == 1 for s in shard_of.values())
    plain = docs.drop("shard")
    assert got.drop("shard", "slot").exceptAll(plain).isEmpty() and plain.exceptAll(got.drop("shard", "slot")).isEmpty()
    assert shard_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("shards", [1, 2, 40, 1000])
def test_a_further_shard_only_takes_rows(spark, shards):
    keys = spark.range(20_000)
    rows = with_shard(with_shard(keys, "id", shards), "id", shards + 1, "grown").collect()
    held = np.bincount([r.shard for r in rows], minlength=shards)
    assert len(held) == shards and abs(held - 20_000 / shards).max() < 6 * (20_000 / shards) ** 0.5 + 1
    moved = [r for r in rows if r.shard != r.grown]
    assert {r.grown for r in moved} == {shards}
    assert abs(len(moved) - 20_000 / (shards + 1)) < 6 * (20_000 / (shards + 1)) ** 0.5


def plain_collocations(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        covered = {q for p, f in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f >= 50 * count[q]}
        rated = []
        for p, a in found.items():
            if p not in covered:
                cuts = ((count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                rated.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return want


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_python(spark, monkeypatch, top):
    docs = made_up_documents(spark, 900)
    long_text = spark.createDataFrame([(1, "one two three four. " * 60_000 + "x" * 100_000, "en", "s", "x", "y")], DOCS)
    docs = docs.union(long_text)
    # Many routes, as a large corpus has.
    monkeypatch.setattr(mining, "ROUTE_BYTES", 50_000)
    got = collocations(docs, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(docs.collect(), top)
    assert len(want) > 15 and sorted(map(tuple, got.collect())) == sorted(want)


def test_long_texts_and_large_routes_are_worked_off_in_slices(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(mining, "BLOCK_WORDS", 50)
    monkeypatch.setattr(mining, "HELD_SUFFIXES", 40)
    words = [f"w{x}" for x in np.random.default_rng(3).integers(0, 6, 5000)]
    text = " ".join(words).encode()
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, b""]})
    found = {}
    for batch in mining._counter(10)(mining._router(1)(iter([texts]))):
        found |= {tuple(w for w in row[1:4] if w): row[4] for row in zip(*batch.to_pydict().values())}
    want = Counter(tuple(w.encode() for w in words[i : i + k]) for k in (1, 2, 3) for i in range(5001 - k))
    assert found == {p: n for p, n in want.items() if n >= 10} | {(): 5000}


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, None, "x", "y"), (2, " . ", "en", None, "x", "y")], DOCS)).collect() == []


def test_prefixes_are_counted_by_weight():
    keys = np.array([[1, 2, 3], [1, 2, 0], [1, 4, 3], [5, 0, 0], [0, 0, 0]])
    found = {
        tuple(keys[row, :length]): total
        for rows, totals, length in frequent_prefixes(keys, np.array([4, 5, 6, 3, 99]), 5)
        for row, total in zip(rows, totals)
    }
    assert found == {(1,): 15, (1, 2): 9, (1, 4): 6, (1, 4, 3): 6}
