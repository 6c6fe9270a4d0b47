"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes the set of its distinct five-word shingles.  Documents
   with equal sets form one class, represented by its smallest id.
2. ``BANDS`` bands of ``ROWS`` minima propose candidates: classes that share a
   band are put in one candidate group.  Of each minimum only
   ``BITS`` scrambled bits are retained, packed into one short signature per document.
3. Inside a candidate group, bit counts over the signatures estimate each
   pair's similarity, corrected for low bits that agree by chance.  Pairs
   well below the threshold are dropped; the others are compared on their full
   sets.  A large group is cut into blocks and every pair of blocks is a task of
   its own, so no task holds a whole group and only links leave a task.

Two texts at the threshold share no band with probability below 1e-5, and the
estimate of such a pair is off by ``SLACK`` with a probability below 1e-5.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.components import connected_components
from coinstack.llm.tables import in_batches, read_table, rows_of, staged
from coinstack.llm.words import mix, shingle_set, spaced_words

BANDS = 32
ROWS = 4
BITS = 2
SLACK = 0.21
BLOCK = 512

_SEEDS = np.random.default_rng(20240229)
_FACTORS = (_SEEDS.integers(0, 2**31, BANDS * ROWS, dtype=np.uint64) * 2 + 1).astype(np.uint32)
_OFFSETS = _SEEDS.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
_BAND_FACTORS = _SEEDS.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_key", pa.binary()),
        ("bands", pa.list_(pa.int64())),
        ("signature", pa.binary()),
    ]
)
_SETS = pa.schema([("doc_id", pa.int64()), ("component", pa.int64()), ("signature", pa.binary()), ("shingles", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 4096):
        hashed = np.multiply.outer(_FACTORS, values[start : start + 4096])
        hashed += _OFFSETS[:, None]
        np.minimum(found, hashed.min(axis=1), out=found)
    return found


def pack(lowest: np.ndarray) -> bytes:
    """Keep low bits of every scrambled minimum, 64 / BITS of them to a word.

    Unscrambled, two different shingles would share their low bits under all of
    the hash functions or none, as each multiplies by an odd factor.
    """
    low = (mix(lowest.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low << shifts, axis=1).tobytes()


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard estimates of all pairs of packed signatures, by bit counts."""
    differs = np.zeros((len(one), len(other)), dtype=np.int32)
    marks = np.uint64(sum(1 << s for s in range(0, 64, BITS)))
    for word in range(one.shape[1]):
        bits = one[:, word, None] ^ other[None, :, word]
        folded = bits.copy()
        for shift in range(1, BITS):
            folded |= bits >> np.uint64(shift)
        differs += np.bitwise_count(folded & marks)
    agree = 1 - differs / (BANDS * ROWS)
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for doc_id, text in rows_of(batches, "doc_id", "text"):
            shingles = shingle_set(spaced_words(text or b""))
            if not len(shingles) or doc_id is None:
                yield doc_id, len(shingles), None, None, None
                continue
            lowest = minima(shingles)
            grouped = lowest.reshape(BANDS, ROWS).astype(np.uint64)
            keys = mix((mix(grouped) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            yield doc_id, len(shingles), key, keys.view(np.int64).tolist(), pack(lowest)

    return in_batches(rows(), _SIGNED)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for doc_id, component, signature, text in rows_of(batches, "doc_id", "component", "signature", "text"):
            yield doc_id, component, signature, shingle_set(spaced_words(text)).tobytes()

    return in_batches(rows(), _SETS, size=512)


def _linker(threshold_percent: int):
    """A function that finds the links between two blocks of a candidate group."""

    def link(key: tuple, members: pa.Table) -> pa.Table:
        _, first, second = (k.as_py() for k in key)
        ids = members["doc_id"].to_pylist()
        blocks = np.array(members["block"].to_pylist())
        signatures = np.frombuffer(b"".join(members["signature"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in members["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
        close = estimated_similarity(signatures[left], signatures[right])
        small = np.minimum.outer(sizes[left], sizes[right])
        large = np.maximum.outer(sizes[left], sizes[right])
        possible = (close >= threshold_percent / 100 - SLACK) & (100 * small >= threshold_percent * large)
        if first == second:
            possible &= np.tri(len(left), k=-1, dtype=bool)
        one, two = np.nonzero(possible)
        order = np.argsort(-close[one, two], kind="stable")

        # Likely links come first; a pair that they already connect needs no check.
        parent = list(range(len(ids)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        found = []
        for a, b in zip(left[one[order]].tolist(), right[two[order]].tolist(), strict=True):
            x, y = root(a), root(b)
            if x == y:
                continue
            common = len(ids) and len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= threshold_percent * (sizes[a] + sizes[b] - common):
                parent[x] = y
                found.append((ids[a], ids[b]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)

    return link


def near_duplicates(docs: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by the threshold or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document's own included) and
    ``kept`` (whether it is that smallest one).  A null or blank text has an
    empty set and links with nothing; fewer than five words count as one shingle.
    Rows that repeat an id are one document with several texts.  A row without
    an id stays as it is, with a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = staged(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"),
        "signatures",
    )
    keyed = signed.where("set_key IS NOT NULL")
    classes = staged(keyed.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes")

    # One row for each distinct set, with its bands.
    heads = keyed.join(classes.withColumnRenamed("class_id", "doc_id"), ["set_key", "doc_id"], "left_semi")
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    proposed = banded.join(first, "band").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(proposed)

    links = _confirmed_links(texts, heads, groups, threshold_percent)
    joined = connected_components(links)
    labelled = (
        classes.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    )
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(labelled, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _confirmed_links(texts: DataFrame, heads: DataFrame, groups: DataFrame, threshold_percent: int) -> DataFrame:
    """Links inside candidate groups, enough of them to connect what belongs together."""
    members = heads.select("doc_id", "signature").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    sets = texts.where("text IS NOT NULL").join(members.hint("shuffle_hash"), "doc_id").mapInArrow(
        _full_sets, "doc_id long, component long, signature binary, shingles binary"
    )
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))
    tasks = (
        sets.join(blocks, "component")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    return staged(
        tasks.groupBy("component", "low", "high").applyInArrow(_linker(threshold_percent), "a long, b long"), "near-links"
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
