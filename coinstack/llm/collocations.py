"""Phrases of two or three words that occur together far more often than apart.

Every word starts a suffix of its piece of text, of which the first three words
matter.  Suffixes are routed by their leading words, so that all that begin alike meet
in one task.  There they are sorted by three-way partitioning, one word at a time: the
suffixes that equal the pivot's word share a longer beginning, and how many there are
is that phrase's count.  A partition that is too small to hold a frequent phrase is
abandoned unsorted, which is the fate of most suffixes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import read_table, rows_of, staged
from coinstack.llm.words import mix, word_hashes

WORDS = 3
LEAST_COUNT = 10
TOP_PHRASES = 2000
# A pair is dropped if a frequent phrase around it has this share of its occurrences.
COVERED_PERCENT = 50
# Text for each route: its suffixes fit a task's memory several times.
ROUTE_BYTES = 2 << 20
# Words numbered together; three such numbers fit 63 bits, also with one more slice of a text.
BLOCK_WORDS = 400_000
HELD_SUFFIXES = 1 << 22
SHORTLISTS = 32

# Sentence marks and line ends become full stops, which are no part of any word.
_PIECES = bytes(
    46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_END = b"."
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_ROUTED = pa.schema([("route", pa.int64()), ("lang", pa.string()), ("suffixes", pa.binary()), ("counts", pa.binary())])
_COUNTED = pa.schema(
    [("lang", pa.string()), *((name, pa.binary()) for name in ("first", "second", "third")), ("n", pa.int64())]
)


def numbers() -> defaultdict[bytes, int]:
    """Numbers words as they come; 0 is the end of a piece."""
    terms: defaultdict[bytes, int] = defaultdict()
    terms.default_factory = terms.__len__
    terms[_END]
    return terms


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Beginnings that rows of ``keys`` with a total weight of ``least`` or more share.

    Yields arrays of rows that begin so, one for each, with the totals and the length.
    Rows end at their first 0.  All partitions take each step of the sort together;
    as only their sizes are wanted, rows get their partition's number and stay in place.
    """
    rows = np.random.default_rng(0).permutation(np.flatnonzero(keys[:, 0]))
    part = np.zeros(len(rows), dtype=np.int64)
    depth = np.zeros(1, dtype=np.int64)
    while len(rows):
        pivot = np.zeros(len(depth), dtype=np.int64)
        pivot[part] = rows  # the last one written stays: any row, as they come in random order
        column = depth[part]
        side = np.sign(keys[rows, column] - keys[pivot[part], column]) + 1
        part = 3 * part + side
        totals = np.bincount(part, weights[rows], 3 * len(depth)).astype(np.int64)
        large = totals >= least
        for length in range(1, keys.shape[1] + 1):
            equal = np.flatnonzero(large[1::3] & (depth == length - 1))
            if len(equal):
                yield pivot[equal], totals[1::3][equal], length
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        going_on = large & (depth < keys.shape[1])
        number = np.cumsum(going_on) - 1
        stays = going_on[part]
        rows, part = rows[stays], part[stays]
        stays = keys[rows, depth[part]] != 0
        rows, part = rows[stays], number[part[stays]]
        depth = depth[going_on]


def _routed(lang: str, terms: dict[bytes, int], codes: list[np.ndarray], begins: list[np.ndarray], routes: int) -> pa.RecordBatch:
    """The different suffixes of a block with their counts, one row for each route they take."""
    every, own = np.concatenate(codes), np.concatenate(begins)
    a, b, c = every[:-2], every[1:-1], every[2:]
    own = own[:-2] & (a > 0)
    single = np.bincount(a[own], minlength=len(terms))
    paired = own & (b > 0)
    size = len(terms)
    packed, counts = np.unique((a[paired] * size + b[paired]) * size + c[paired], return_counts=True)
    words = np.flatnonzero(single)
    none = np.zeros_like(words)
    keys = np.concatenate(
        [np.column_stack([words, none, none]), np.column_stack([packed // size**2, packed // size % size, packed % size])]
    )
    counts = np.concatenate([single[words], counts])
    # Single words are routed by themselves, longer suffixes by their first two words.
    hashes = word_hashes(list(terms))
    hashes[0] = 0
    leading = hashes[keys[:, 0]] * _FACTORS[0] + hashes[keys[:, 1]] * _FACTORS[1]
    route = (mix(leading + word_hashes([lang.encode()])[0]) % np.uint64(routes)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    taken, starts = np.unique(route[order], return_index=True)
    spelled = np.array(list(terms), dtype=object)[keys[order].ravel()].tolist()
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=False))
    counts = counts[order].astype(np.int64)
    columns = [
        taken,
        [lang] * len(taken),
        [b" ".join(spelled[3 * s : 3 * e]) for s, e in spans],
        [counts[s:e].tobytes() for s, e in spans],
    ]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _ROUTED, strict=True)], schema=_ROUTED)


def _router(routes: int) -> Callable:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple] = {}
        for lang, text in rows_of(batches, "lang", "text"):
            words = text.translate(_PIECES).replace(_END, b" . ").split()
            for start in range(0, len(words), BLOCK_WORDS):
                terms, codes, begins = held.setdefault(lang, (numbers(), [], []))
                # Two more words complete the last suffixes of a slice.
                part = [*words[start : start + BLOCK_WORDS + 2], _END, _END]
                codes.append(np.fromiter(map(terms.__getitem__, part), np.int64, len(part)))
                begins.append(np.arange(len(part)) < BLOCK_WORDS)
                if sum(map(len, codes)) >= BLOCK_WORDS:
                    yield _routed(lang, *held.pop(lang), routes)
        for lang, block in held.items():
            yield _routed(lang, *block, routes)

    return route


def _merged(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal suffixes as one row with their total count."""
    every, weight = np.concatenate(keys), np.concatenate(weights)
    order = np.lexsort(every.T)
    every = every[order]
    starts = np.flatnonzero(np.append(True, (every[1:] != every[:-1]).any(axis=1)))
    return every[starts], np.add.reduceat(weight[order], starts)


def _counter(least: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Frequent phrases of one route; a row without words has the number of all words."""
        terms, langs = numbers(), {None: 0}
        keys, weights, held = [], [], 0
        for lang, suffixes, counts in rows_of(batches, "lang", "suffixes", "counts", at_once=16):
            words = suffixes.split(b" ")
            codes = np.fromiter(map(terms.__getitem__, words), np.int64, len(words)).reshape(-1, WORDS)
            keys.append(np.column_stack([np.full(len(codes), langs.setdefault(lang, len(langs))), codes]))
            weights.append(np.frombuffer(counts, dtype=np.int64))
            held += len(codes)
            if held >= HELD_SUFFIXES:  # as many blocks repeat them
                merged, weight = _merged(keys, weights)
                keys, weights, held = [merged], [weight], len(merged) // 2
        every, weight = np.concatenate(keys), np.concatenate(weights)
        spelled, named = np.array(list(terms), dtype=object), list(langs)
        spelled[0] = None
        single = every[:, 2] == 0
        totals = np.bincount(every[single, 0], weight[single], len(named)).astype(np.int64)
        columns = [[named[i], None, None, None, n] for i, n in enumerate(totals.tolist()) if n]
        for chosen, shortest in ((single, 2), (~single, 3)):
            own, own_weight = every[chosen], weight[chosen]
            for rows, n, length in frequent_prefixes(own, own_weight, least):
                if length >= shortest:
                    found = own[rows, 1:]
                    found[:, length - 1 :] = 0
                    columns += ([named[x], *w, k] for x, w, k in zip(own[rows, 0], spelled[found].tolist(), n.tolist(), strict=True))
        arrays = [pa.array(c, f.type) for c, f in zip(zip(*columns, strict=True), _COUNTED, strict=True)] if columns else []
        if arrays:
            yield pa.RecordBatch.from_arrays(arrays, schema=_COUNTED)

    return count


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to three words with ``least`` or more occurrences in ``text``, by ``lang``.

    Returns (lang, first, second, third, n); rows without words have parts of the
    number of all words.  Phrases stay within pieces of text between sentence marks and
    line ends.
    """
    rows = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routed = rows.mapInArrow(_router(-(-size // ROUTE_BYTES) or 1), "route long, lang string, suffixes binary, counts binary")
    counted = routed.groupBy("route").applyInArrow(
        _counter(least), "lang string, first binary, second binary, third binary, n long"
    )
    words = [F.col(c).cast("string").alias(c) for c in ("first", "second", "third")]
    return staged(counted.select("lang", *words, "n"), "phrase-counts")


def _score(together: Column, left: Column, right: Column) -> Column:
    """How often the parts of a phrase meet, against how often each occurs, in millionths."""
    # Counts of 15 digits at most, so that the products fit decimals of 38.
    a, l, r = (c.cast("decimal(15,0)") for c in (together, left, right))
    return F.call_function("div", (a * a) * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how firmly they hold together.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A phrase is cut in
    two where its parts hold together least; ``a`` is its count, ``l`` and ``r`` are
    those of the parts and ``n`` that of all words of the language.  Pairs that mostly
    occur inside one longer frequent phrase are dropped.  A null text is empty, a null
    language ``und``.  Repeated rows count each time, texts of any length are read
    whole, and no rows give no rows.
    """
    counted = count_phrases(docs, least)
    total = counted.where("first IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    words = counted.where("first IS NOT NULL AND second IS NULL").select("lang", "first", "n")
    pairs = counted.where("second IS NOT NULL AND third IS NULL").drop("third")
    triples = counted.where("third IS NOT NULL").withColumnRenamed("n", "a")

    def part(of: DataFrame, name: str, *columns: str) -> DataFrame:
        """Counts of a part of a phrase that has its words in ``columns``."""
        keys = [F.col(c).alias(to) for c, to in zip(("first", "second"), columns, strict=False)]
        return of.select("lang", *keys, F.col("n").alias(name))

    around = triples.select("lang", "first", "second", "a").union(triples.select("lang", "second", "third", "a"))
    longest = around.groupBy("lang", "first", "second").agg(F.max("a").alias("around"))
    two = (
        pairs.withColumnRenamed("n", "a")
        .join(longest, ["lang", "first", "second"], "left")
        .where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
        .join(part(words, "l", "first"), ["lang", "first"])
        .join(part(words, "r", "second"), ["lang", "second"])
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    )
    cuts = [
        F.struct(_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
        for k, (l, r) in enumerate((("l1", "r1"), ("l2", "r2")), 1)
    ]
    three = (
        triples.join(part(words, "l1", "first"), ["lang", "first"])
        .join(part(pairs, "r1", "second", "third"), ["lang", "second", "third"])
        .join(part(pairs, "l2", "first", "second"), ["lang", "first", "second"])
        .join(part(words, "r2", "third"), ["lang", "third"])
        .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.least(*cuts).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # Shortlists first, so that no task ranks all phrases of a language.
    rated = two.union(three).withColumn("list", F.pmod(F.xxhash64("phrase"), F.lit(SHORTLISTS)))
    place = F.row_number().over(Window.partitionBy("lang", "list").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    short = rated.withColumn("place", place).where(F.col("place") <= top)
    best = F.struct((-F.col("score")).alias("score"), (-F.col("a")).alias("a"), "phrase", "l", "r")
    ranked = short.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(best)), 1, top).alias("best"))
    return (
        ranked.join(total, "lang")
        .select("lang", "n", F.posexplode("best").alias("place", "p"))
        .select("lang", (F.col("place") + 1).alias("rank"), "p.phrase", (-F.col("p.a")).alias("a"), "p.l", "p.r", "n", (-F.col("p.score")).alias("score"))
    )


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language of the whole ``documents`` table."""
    found = collocations(read_table(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
