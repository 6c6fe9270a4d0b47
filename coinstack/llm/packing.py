"""Pack tokenized documents into training sequences of a fixed length.

Documents are packed best-fit decreasing over the whole corpus: longest piece first,
each into the open sequence that it leaves fullest, which a segment tree over remaining
capacities finds in logarithmic time.  Pieces of equal length are interchangeable, so
the fit is planned on the number of pieces of each length alone.  The plan has a few
thousand lines however large the corpus is, and each piece finds its place in it by its
number among the pieces of its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import in_batches, read_table, rows_of, staged
from coinstack.llm.vocabulary import byte_level_encoding, tokenizer_text

SEQUENCE_TOKENS = 1024
END_ID = 2
# Numbers of pieces of one length stay below this.
_RANKS = 1 << 40
# Long runs of what Unicode calls white space.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")

_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("task", pa.int32()),
        ("place", pa.int64()),
    ]
)
_PIECE_DDL = "doc_id long, piece int, start long, length long, ids binary, task int, place long"


class OpenSequences:
    """Runs of open sequences by remaining capacity, under a segment tree.

    A run is the number of its first sequence and how many follow each other.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.width)
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, run: tuple[int, int], room: int) -> None:
        self.by_room[room].append(run)
        node = self.width + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[tuple[int, int], int] | None:
        """Remove and return a run of the tightest sequences with room for ``length``, and their room."""
        node = self.width + length
        if not self.filled[node]:
            # Up until a subtree to the right holds something, then down its left edge.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.width
        run = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled[node] = 0
            node >>= 1
            while node and not self.filled[2 * node] and not self.filled[2 * node + 1]:
                self.filled[node] = 0
                node >>= 1
        return run, room


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces go, given how many there are of each length.

    Returns sorted rows of length, rank, sequence and offset: pieces from that rank
    on, counted among those of their length, go to that sequence and the ones after
    it, each at that offset.
    """
    plan = []
    open_ones = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = open_ones.take(length)
            if found is None:
                many = -(-left // (capacity // length))
                found = (n_sequences, many), capacity
                n_sequences += many
            (first, many), room = found
            # A sequence just added to is the tightest one for the next piece, so it takes all that fit.
            fits = room // length
            full = min(many, left // fits)
            for n, pieces in ((full, fits), (min(1, many - full), min(fits, left - full * fits))):
                if not n or not pieces:
                    continue
                for at in range(pieces):
                    plan.append((length, rank, first, capacity - room + at * length))
                    rank += n
                left -= n * pieces
                if room > pieces * length:
                    open_ones.add((first, n), room - pieces * length)
                first, many = first + n, many - n
            if many:
                open_ones.add((first, many), room)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def look_up(plan: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of pieces, given their lengths and their ranks among equal ones."""
    line = np.searchsorted(plan[:, 0] * _RANKS + plan[:, 1], lengths * _RANKS + ranks, side="right") - 1
    return plan[line, 2] + ranks - plan[line, 1], plan[line, 3]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and the piece's offset in it."""
    seen: Counter[int] = Counter()
    ranks = np.zeros(len(lengths), dtype=np.int64)
    for at, length in enumerate(lengths.tolist()):
        ranks[at] = seen[length]
        seen[length] += 1
    return look_up(best_fit_plan(seen, capacity), lengths, ranks)


def _pieces(doc_id: int | None, ids: np.ndarray, capacity: int) -> Iterator[tuple]:
    """Cut a document so that every piece but the first fills a sequence."""
    start, end = 0, (len(ids) - 1) % capacity + 1
    for piece in range(-(-len(ids) // capacity)):
        yield doc_id, piece, start, end - start, ids[start:end].tobytes()
        start, end = end, end + capacity


def token_ids(encoding: tiktoken.Encoding, text: str, special: set[str]) -> np.ndarray:
    """The ids of a text, however long its runs of white space are.

    The tokenizer's pattern takes white space before a word as one piece, but for its
    last character, and whole at the end of a text or before a special token.  Its search
    fails on runs of about a million characters, so long ones are cut out here as just
    these pieces.
    """
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(special), end):
            end -= 1
        parts.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special=special))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
        start = end
    parts.append(encoding.encode_to_numpy(text[start:], allowed_special=special))
    return np.concatenate(parts)


def _cutter(shared, capacity: int, end_id: int):
    """A function that tokenizes texts, cuts them and numbers each task's pieces of a length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        special = encoding.special_tokens_set
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()

        def pieces() -> Iterator[tuple]:
            for doc_id, text in rows_of(batches, "doc_id", "text"):
                ids = np.append(token_ids(encoding, text or "", special), end_id).astype("<u4")
                for piece in _pieces(doc_id, ids, capacity):
                    length = piece[3]
                    yield *piece, task, seen[length]
                    seen[length] += 1

        return in_batches(pieces(), _PIECE)

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut what is longer than a sequence.

    Returns one row per piece with its token ids, and its task and place there among
    pieces of equal length, by which ``packed`` tells pieces apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_cutter(shared, capacity, end_id), _PIECE_DDL)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each of the ``token_pieces`` its sequence and offset; other columns stay as they are."""
    rows = staged(pieces, "pieces")
    counts = staged(rows.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    # One line for each length, so no more than a sequence has tokens.
    plan = best_fit_plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = look_up(plan, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = rows.join(starts, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("place")))
    return ranked.select(*(c for c in pieces.columns if c not in ("task", "place")), "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack it into sequences of ``capacity`` tokens.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  ``end_id`` follows
    each document, so a null or empty text still has one token.  Documents longer
    than a sequence are cut, however long they are.  Returns one row per piece with its
    token ids (little-endian unsigned 32-bit), sequence and offset; pieces of a sequence
    lie side by side from offset 0.  Repeated rows are packed as often as they
    occur, other columns are ignored, and an empty table gives no pieces.
    """
    return packed(token_pieces(docs, tokenizer, capacity, end_id), capacity)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of the whole ``documents`` table, with a checksum for the ids of each piece."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "place")
    return packed(checked)
