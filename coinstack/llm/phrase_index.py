"""Positional inverted index over training texts, and benchmark contamination.

``build_index`` turns documents into segments.  A segment is one row that holds
the words of some hundred documents with the sorted positions of each word (its
posting list).  ``find_phrases`` looks benchmark phrases up in every segment: it
starts from the list of a phrase's rarest word there, shifts it by the word's
place in the phrase and intersects it with the other lists, rarest first.  A
phrase is looked up once, however many items hold it or however often one does.
Both steps are narrow: texts and postings are never shuffled, and a phrase that a
third of all documents share costs its segments no more than any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.tables import read_table, rows_of, staged
from coinstack.llm.words import alnum_words

PHRASE_WORDS = 13
NEAR_SLOP = 2
SEGMENT_WORDS = 1 << 20
# Positions left free between documents, so that no match reaches into the next one.
DOCUMENT_GAP = 64
PHRASES_AT_ONCE = 1 << 16
# Places looked at together; a single phrase may have as many as a segment has words.
PLACES_AT_ONCE = 1 << 20

_SEGMENT = pa.schema(
    [
        ("segment", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("terms", pa.binary()),
        ("counts", pa.binary()),
        ("postings", pa.binary()),
    ]
)
_SEGMENT_DDL = (
    "segment string, doc_ids array<long>, starts array<long>, lengths array<long>,"
    " terms binary, counts binary, postings binary"
)
_MATCH = pa.schema(
    [
        ("segment", pa.string()),
        ("place", pa.int32()),
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("exact", pa.bool_()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_MATCH_DDL = "segment string, place int, doc_id long, item_id long, exact boolean, start long, end long"


class Phrases(NamedTuple):
    """Different phrases, as rows of word numbers filled up with -1, and who holds them.

    ``items`` and ``held`` pair item ids with phrase numbers, in the order of items.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray
    items: np.ndarray
    held: np.ndarray


def _segment(doc_ids: list, codes: list[np.ndarray], terms: dict[bytes, int]) -> pa.RecordBatch:
    lengths = np.array([len(c) for c in codes], dtype=np.int64)
    starts = np.cumsum(lengths + DOCUMENT_GAP) - lengths
    places = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    every = np.concatenate(codes).astype(np.int64)
    keys = np.sort((every << 32) | places)
    # Differences between neighbouring positions are small and compress well.
    postings = np.diff(keys & 0xFFFFFFFF, prepend=0).astype(np.int32)
    counts = np.bincount(every, minlength=len(terms)).astype(np.int32)
    row = [uuid4().hex, doc_ids, starts.tolist(), lengths.tolist(), b" ".join(terms), counts.tobytes(), postings.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT, strict=True)], schema=_SEGMENT)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fresh() -> tuple[list, list, defaultdict]:
        terms: defaultdict[bytes, int] = defaultdict()
        terms.default_factory = terms.__len__
        return [], [], terms

    doc_ids, codes, terms = fresh()
    held = 0
    for doc_id, text in rows_of(batches, "doc_id", "text"):
        words = alnum_words(text or b"")
        codes.append(np.fromiter(map(terms.__getitem__, words), dtype=np.int32, count=len(words)))
        doc_ids.append(doc_id)
        held += len(words) + DOCUMENT_GAP
        if held >= SEGMENT_WORDS:
            yield _segment(doc_ids, codes, terms)
            doc_ids, codes, terms = fresh()
            held = 0
    if doc_ids:
        yield _segment(doc_ids, codes, terms)


def build_index(docs: DataFrame) -> DataFrame:
    """Index the words of ``text`` by ``doc_id``; null texts are kept, without words."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return staged(texts.mapInArrow(_index, _SEGMENT_DDL), "phrase-index")


def _block(vocabulary: dict[bytes, int], numbers: dict[tuple, int], holders: set[tuple], width: int) -> Phrases:
    words = np.array([phrase + (-1,) * (width - len(phrase)) for phrase in numbers])
    items, held = np.array(sorted(holders)).T
    return Phrases(vocabulary, words, items, held)


def phrase_blocks(items: DataFrame, width: int = PHRASE_WORDS) -> Iterator[Phrases]:
    """Cut ``items(item_id, text)`` into phrases of ``width`` words, in bounded blocks.

    An item of fewer words is one phrase; one without words gives none.
    """
    vocabulary: dict[bytes, int] = {}
    numbers: dict[tuple, int] = {}
    holders: set[tuple] = set()
    columns = F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")
    for item_id, text in items.select(*columns).where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        words = [vocabulary.setdefault(w, len(vocabulary)) for w in alnum_words(bytes(text))]
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            phrase = tuple(words[start : start + width])
            holders.add((item_id, numbers.setdefault(phrase, len(numbers))))
        if len(holders) >= PHRASES_AT_ONCE:
            yield _block(vocabulary, numbers, holders, width)
            vocabulary, numbers, holders = {}, {}, set()
    if holders:
        yield _block(vocabulary, numbers, holders, width)


def _slices(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Neighbouring entries in groups whose sizes add up to ``most``, or one entry more."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1)


def _match(keys: np.ndarray, begins: np.ndarray, counts: np.ndarray, words: np.ndarray, slop: int):
    """Phrase number, first position and exactness of every match in one segment."""
    used = words >= 0
    sizes = np.where(used, counts[words], np.iinfo(np.int64).max)
    alive = np.flatnonzero(sizes.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    order = np.argsort(sizes[alive], axis=1, kind="stable")
    places = counts[words[alive, order[:, 0]]]
    found = []
    for part in _slices(places, PLACES_AT_ONCE):
        phrase, start, exact = _intersect(keys, begins, places[part], words[alive[part]], order[part], slop)
        found.append((alive[part][phrase], start, exact))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _intersect(keys: np.ndarray, begins: np.ndarray, size: np.ndarray, words: np.ndarray, order: np.ndarray, slop: int):
    """Shift each phrase's rarest list to the phrase's start and keep what the other lists confirm."""
    rarest = order[:, 0]
    phrase = np.repeat(np.arange(len(words)), size)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    first = begins[words[np.arange(len(words)), rarest]]
    start = (keys[np.repeat(first, size) + within] & 0xFFFFFFFF) - rarest[phrase]
    exact = np.ones(len(start), dtype=bool)
    for step in range(1, words.shape[1]):
        place = order[phrase, step]
        term = words[phrase, place]
        wanted = (term << 32) | np.maximum(start + place, 0)
        lowest = np.maximum(wanted - slop, term << 32)
        found = keys[np.minimum(np.searchsorted(keys, lowest), len(keys) - 1)]
        near = (term < 0) | ((found >= lowest) & (found <= wanted + slop))
        if slop:
            found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)]
        exact &= (term < 0) | (found == wanted)
        phrase, start, exact = phrase[near], start[near], exact[near]
    return phrase, start, exact


def _joined(group: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching spans of equal group; returns groups, begins and ends in order."""
    if not len(group):
        return group, begin, end
    order = np.lexsort((begin, group))
    group, begin, end = group[order], begin[order], end[order]
    _, rank = np.unique(group, return_inverse=True)
    # Positions fit in 40 bits, so that a group's reach never touches the next group.
    reach = np.maximum.accumulate((rank << 40) + end)
    opens = np.flatnonzero(np.concatenate([[True], (rank[1:] << 40) + begin[1:] > reach[:-1]]))
    lasts = np.append(opens[1:], len(group)) - 1
    return group[opens], begin[opens], reach[lasts] - (rank[lasts] << 40)


def _spans(starts: np.ndarray, lengths: np.ndarray, matches: tuple, phrases: Phrases, slop: int) -> Iterator[tuple]:
    """Spans of words that repeat an item in a document: arrays of place, item, exactness, start and end."""
    number, first, exact = matches
    # A proximity match may start up to slop words before its document.
    place = np.searchsorted(starts, first + slop, side="right") - 1
    begin = np.maximum(first, starts[place])
    end = np.minimum(first + (phrases.words[number] >= 0).sum(axis=1), starts[place] + lengths[place])
    for kind in (True, False):
        chosen = exact == kind
        # Documents lie apart in a segment, so spans of different documents never meet.
        phrase, low, high = _joined(number[chosen], begin[chosen], end[chosen])
        found = np.bincount(phrase, minlength=len(phrases.words))
        offset = np.cumsum(found) - found
        size = found[phrases.held]
        _, item = np.unique(phrases.items, return_inverse=True)
        for items in _slices(np.bincount(item, weights=size).astype(np.int64), PLACES_AT_ONCE):
            holders = np.arange(*np.searchsorted(item, [items[0], items[-1] + 1]))
            many = size[holders]
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at = np.repeat(offset[phrases.held[holders]], many) + within
            owner, from_, to = _joined(np.repeat(phrases.items[holders], many), low[at], high[at])
            if len(owner):
                where = np.searchsorted(starts, from_, side="right") - 1
                yield where, owner, np.full(len(owner), kind), from_ - starts[where], to - starts[where]


def _searcher(shared, slop: int):
    """A function that looks the shared phrases up in index segments."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = shared.value
        columns = ("segment", "doc_ids", "starts", "lengths", "terms", "counts", "postings")
        for segment, doc_ids, starts, lengths, terms, sizes, postings in rows_of(batches, *columns, at_once=1):
            sizes = np.frombuffer(sizes, dtype=np.int32).astype(np.int64)
            if not len(sizes):
                continue
            # Keep the lists of words that the phrases use, under the phrases' numbers.
            number = np.array([phrases.vocabulary.get(t, -1) for t in terms.split(b" ")])
            positions = np.cumsum(np.frombuffer(postings, dtype=np.int32), dtype=np.int64)
            each = np.repeat(number, sizes)
            keys = np.sort((each[each >= 0] << 32) | positions[each >= 0])
            if not len(keys):
                continue
            counts = np.zeros(len(phrases.vocabulary), dtype=np.int64)
            counts[number[number >= 0]] = sizes[number >= 0]
            begins = np.cumsum(counts) - counts
            matches = _match(keys, begins, counts, phrases.words, slop)
            ids = pa.array(doc_ids, pa.int64())
            for place, item, exact, start, end in _spans(np.array(starts), np.array(lengths), matches, phrases, slop):
                names = pa.repeat(pa.scalar(segment), len(place))
                arrays = [names, pa.array(place, pa.int32()), ids.take(pa.array(place)), *map(pa.array, (item, exact, start, end))]
                yield pa.RecordBatch.from_arrays(arrays, schema=_MATCH)

    return search


def find_phrases(index: DataFrame, items: DataFrame, width: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """Occurrences of the items' phrases in indexed documents.

    Returns spans of word positions, ``[start, end)``, by document and item.
    ``exact`` spans repeat the phrase word for word.  With ``slop`` above 0 the
    others are proximity matches: every word of the phrase stands at most
    ``slop`` words away from its place.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], _MATCH_DDL)
    for phrases in phrase_blocks(items, width):
        found = found.union(index.mapInArrow(_searcher(spark.sparkContext.broadcast(phrases), slop), _MATCH_DDL))
    return found


def covered_words(spans) -> F.Column:
    """Number of words in the union of an array of (start, end) spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach")),
        lambda seen, span: F.struct(
            (seen["total"] + F.greatest(span["end"] - F.greatest(span["start"], seen["reach"]), F.lit(0))).alias("total"),
            F.greatest(seen["reach"], span["end"]).alias("reach"),
        ),
        lambda seen: seen["total"],
    )


def contamination(docs: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per input row:
    ``n_words``, ``n_hit`` (words inside exact matches), ``n_near`` (words inside
    exact or proximity matches), ``item_ids`` (items with exact matches, as
    sorted strings) and ``contaminated``: at least a twentieth of the words are
    hit.  A null or wordless text is clean, and no items leave all texts clean.
    """
    index = build_index(docs)
    place = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("place", "doc")
    words = index.select("segment", place).select("segment", "place", "doc.doc_ids", "doc.lengths")
    span = F.struct("start", "end")
    hits = (
        find_phrases(index, items, slop=slop)
        .groupBy("segment", "place")
        .agg(
            F.collect_list(F.when(F.col("exact"), span)).alias("exact"),
            F.collect_list(span).alias("near"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("item_ids"),
        )
        .select("segment", "place", covered_words("exact").alias("n_hit"), covered_words("near").alias("n_near"), "item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return words.join(hits, ["segment", "place"], "left").select(
        F.col("doc_ids").alias("doc_id"),
        F.col("lengths").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("lengths"))).alias("contaminated"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), slop=NEAR_SLOP)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )
