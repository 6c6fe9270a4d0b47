"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel of two words counts the runs of four letters that both hold in the
same order, gaps allowed, and weighs each by a decay for every gap.  A word's
start counts as a letter.  An
insult with extra characters or gaps between its letters therefore stays close
to the plain one.  Landmark words give the kernel finite features (Nyström), on
which a linear machine is trained.

Only documents are labelled.  In a toxic document, the words speak for it whose
beginnings stand out most against clean documents; clean documents give the
counterexamples, the hardest of them in several rounds.  A text's score comes from its most toxic word.

The trained machine is a sum over kernels with landmarks, and the kernel is a
sum over subsequences of four letters.  So the whole machine folds into one weight
per subsequence, and scoring a word needs no kernel at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.labelled import is_held_out, labelled_sample, logistic_fit
from coinstack.llm.tables import in_batches, read_table, rows_of

SAMPLE_PER_CLASS = 1200
LANDMARKS = 240
ROUNDS = 4
DECAY = 0.6
SPAN = 7
WIDTH = 16
START = 31
TOXIC_FROM = 0.3
MEMO_WORDS = 400_000
# Expected number of beginnings that would seem telling by chance alone.
CHANCE = 0.01
# Values of a text's most toxic word below this are all equally harmless.
LEAST = -3.0
DOCUMENTS_AT_ONCE = 256

_SYMBOLS = 32
_START = bytes([START])
# Letters typed apart, as in "i d i o t", are read as one word.
_APART = re.compile(rb"(?<!\S)(?:[^\s\x80-\xff] ){3,}[^\s\x80-\xff](?!\S)")
_SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def _letter_codes() -> bytes:
    """A small number for each byte: 1 to 26 for letters, 0 for what never matches.

    Case doesn't count, other letters than a to z share four numbers, and digits or
    signs that look like a letter stand for it.
    """
    codes = bytearray(256)
    for i in range(26):
        codes[97 + i] = codes[65 + i] = i + 1
    for sign, letter in zip(b"01345@$7", b"oieasast", strict=True):
        codes[sign] = letter - 96
    for place in range(0x80, 0xC0):  # last byte of other letters; upper case lies 0x20 below
        codes[place] = 27 + place % 4
    return bytes(codes)


_CODES = _letter_codes()


def _subsequences(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of four letters within a word, at most SPAN places wide, and the decay of each."""
    places = [
        (first, *inner, last)
        for first in range(width)
        for last in range(first + 3, min(width, first + SPAN))
        for inner in combinations(range(first + 1, last), 2)
    ]
    return np.array(places), np.array([DECAY ** (p[-1] - p[0] - 3) for p in places], dtype=np.float32)


_BY_WIDTH = {width: _subsequences(width) for width in (5, 7, 9, 11, 13, WIDTH + 1)}


class ToxicityModel(NamedTuple):
    """A weight for each subsequence of four letters, and the calibration of a word's value."""

    weights: np.ndarray
    offset: float
    slope: float
    intercept: float


UNTRAINED = ToxicityModel(np.zeros(_SYMBOLS**4, dtype=np.float32), 0.0, 0.0, -30.0)


def _beginnings(word: bytes) -> list[bytes]:
    """A word's first four to eight letters, or the shorter word itself."""
    word = word.strip(b"\0")
    return [word[:n] for n in range(4, min(len(word), 8) + 1)] or [word]


def toxic_words(text: bytes) -> list[bytes]:
    """Words as letter codes; one longer than ``WIDTH`` is cut into overlapping parts."""
    words = text.translate(_CODES_KEEPING_SPACE).split(b"\x20")
    single = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) == 1
    if (single[3:] & single[2:-1] & single[1:-2] & single[:-3]).any():
        words = _APART.sub(lambda m: m[0].replace(b" ", b""), text).translate(_CODES_KEEPING_SPACE).split(b"\x20")
    long = [w for w in words if len(w) > WIDTH]
    if long:
        words = [w for w in words if len(w) <= WIDTH]
        words += [w[i : i + WIDTH] for w in long for i in range(0, len(w) - WIDTH // 2, WIDTH // 2)]
    return words


# White space stays a separator (0x20), which no letter code uses.
_CODES_KEEPING_SPACE = bytes(0x20 if b in b" \t\n\r\x0b\x0c" else _CODES[b] for b in range(256))


def kernel_sums(words: list[bytes], weights: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """For each word, the decayed sum of ``weights`` over its subsequences.

    ``weights`` has one entry for each subsequence, or ``rows`` says which entry is whose.
    """
    sums = np.zeros((len(words), *weights.shape[1:]), dtype=np.float32)
    words = [_START + w.strip(b"\0") for w in words]
    sizes = np.array([len(w) for w in words])
    shortest = 3
    for width, (places, decays) in _BY_WIDTH.items():
        chosen = np.flatnonzero((sizes > shortest) & (sizes <= width))
        shortest = width
        for start in range(0, len(chosen), 4096):
            part = chosen[start : start + 4096]
            letters = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in part.tolist()), dtype=np.uint8)
            letters = np.ascontiguousarray(letters.reshape(len(part), width).T.astype(np.int32))
            total = np.zeros((len(part), *weights.shape[1:]), dtype=np.float32)
            for (i, j, k, m), decay in zip(places.tolist(), decays.tolist(), strict=True):
                code = (letters[i] << 15) | (letters[j] << 10) | (letters[k] << 5) | letters[m]
                total += np.float32(decay) * weights[code if rows is None else rows[code]]
            sums[part] = total
    return sums


def _explicit(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The kernel's own features of some words: a row for each subsequence they hold.

    Also returns each subsequence's row; all that the words lack share the last, empty one.
    """
    entries: list[tuple[int, int, float]] = []
    for at, word in enumerate(words):
        word = _START + word.strip(b"\0")
        places, decays = _BY_WIDTH[next(w for w in _BY_WIDTH if len(word) <= w)]
        letters = np.frombuffer(word.ljust(WIDTH + 1, b"\0"), dtype=np.uint8).astype(np.int64)[places]
        codes = letters @ [_SYMBOLS**3, _SYMBOLS**2, _SYMBOLS, 1]
        used = letters.all(axis=1)
        entries += zip(codes[used].tolist(), [at] * int(used.sum()), decays[used].tolist(), strict=True)
    codes, columns, values = map(np.array, zip(*entries, strict=True))
    held, row = np.unique(codes, return_inverse=True)
    features = np.zeros((len(held) + 1, len(words)), dtype=np.float32)
    np.add.at(features, (row, columns.astype(np.int64)), values)
    rows = np.full(_SYMBOLS**4, len(held), dtype=np.int32)
    rows[held] = np.arange(len(held))
    return features, rows


def _squared_hinge(features: np.ndarray, truth: np.ndarray, weight: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """A linear support vector machine by Newton steps; the last weight is the offset."""
    design = np.column_stack([features, np.ones(len(features))])
    side = np.where(truth, 1.0, -1.0)

    def loss(at: np.ndarray) -> float:
        return at @ at + cost * weight @ np.maximum(1 - side * (design @ at), 0) ** 2

    found = np.zeros(design.shape[1])
    for _ in range(60):
        inside = side * (design @ found) < 1
        active, share = design[inside], cost * weight[inside]
        curve = np.eye(len(found)) + (active * share[:, None]).T @ active
        step = np.linalg.solve(curve, (active * share[:, None]).T @ side[inside]) - found
        while loss(found + step) > loss(found) and np.abs(step).max() > 1e-6:
            step /= 2
        found += step
        if np.abs(step).max() < 1e-5:
            break
    return found


def _share_of_ones(labels: DataFrame, label: str) -> float:
    """How common the label 1 is outside the held-out part."""
    return labels.where(~is_held_out(F.col("doc_id"))).agg(F.avg(F.col(label).cast("double"))).first()[0]


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of either class.

    Without telling documents of both classes no text is called toxic.
    """
    rows = labelled_sample(docs, labels, label, per_class).collect()
    truth = np.array([r.label for r in rows])
    if len(set(truth.tolist())) < 2:
        return UNTRAINED
    texts = [sorted({w for w in toxic_words(bytes(r.text)) if len(w) > 2}) for r in rows]
    parts = [{part for w in words for part in _beginnings(w)} for words in texts]
    in_toxic = Counter(part for found, t in zip(parts, truth, strict=True) if t for part in found)
    in_clean = Counter(part for found, t in zip(parts, truth, strict=True) if not t for part in found)
    n_toxic = int(truth.sum())
    ratio = (len(truth) - n_toxic) / n_toxic
    telling = {}
    for part, toxic in in_toxic.items():
        clean_ones = in_clean[part]
        seen = toxic + clean_ones
        # How surprising this split is if the part were as common in either kind of document.
        surprise = toxic * np.log(toxic / seen * (1 + ratio))
        surprise += clean_ones * np.log(clean_ones / seen * (1 + 1 / ratio)) if clean_ones else 0
        if surprise >= np.log(len(in_toxic) / CHANCE) and clean_ones <= 0.1 * ratio * toxic:
            telling[part] = surprise

    def voice(word: bytes) -> float:
        return max((telling.get(part, 0.0) for part in _beginnings(word)), default=0.0)

    insults = Counter()
    for words, toxic in zip(texts, truth, strict=True):
        if toxic and words:
            # Several insults may share a document; those nearly as loud as the loudest count, too.
            loud = {w: v for w in words if (v := voice(w))}
            insults.update(w for w, v in loud.items() if 2 * v >= max(loud.values()))
    heard = np.array([n for _, n in insults.most_common(4000)])
    insults = [w for w, _ in insults.most_common(4000)]
    clean = sorted({w for words, t in zip(texts, truth, strict=True) if not t for w in words})
    if not insults or not clean:
        return UNTRAINED

    random = np.random.default_rng(13)
    landmarks = insults[: LANDMARKS // 2]
    landmarks += [clean[i] for i in random.choice(len(clean), min(len(clean), LANDMARKS - len(landmarks)), replace=False)]
    basis, rows = _explicit(landmarks)
    values, axes = np.linalg.eigh((basis.T @ basis).astype(np.float64))
    useful = values > 1e-5 * values.max()
    root = axes[:, useful] / np.sqrt(values[useful])  # K^(-1/2), without directions that carry nothing
    against = {clean[i] for i in random.choice(len(clean), min(len(clean), 2000), replace=False)}
    for _ in range(ROUNDS):
        examples = insults + sorted(against)
        is_insult = np.arange(len(examples)) < len(insults)
        share = np.append(np.sqrt(heard) / np.sqrt(heard).sum(), np.full(len(against), 1 / len(against)))
        machine = _squared_hinge(kernel_sums(examples, basis, rows) @ root, is_insult, share * len(examples) / 2)
        weights = (basis @ (root @ machine[:-1])).astype(np.float32)[rows]
        hardest = np.argsort(-kernel_sums(clean, weights), kind="stable")[:1000]
        against |= {clean[i] for i in hardest.tolist()}
    every = sorted({w for words in texts for w in words})
    value = dict(zip(every, kernel_sums(every, weights).tolist(), strict=True))
    offset = float(machine[-1])
    scores = np.array([max(max(map(value.__getitem__, words), default=0.0) + offset, LEAST) for words in texts])
    return ToxicityModel(weights, offset, *logistic_fit(scores, truth, _share_of_ones(labels, label)))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        memo: dict[bytes, float] = {}

        def rows() -> Iterator[tuple]:
            # New words are valued for many documents at once.
            for part in batched(rows_of(batches, "doc_id", "text"), DOCUMENTS_AT_ONCE):
                texts = [set(toxic_words(text or b"")) for _, text in part]
                words = set().union(*texts)
                new = [w for w in words if w not in memo]
                if len(memo) + len(new) > MEMO_WORDS:
                    memo.clear()
                    new = list(words)
                memo.update(zip(new, kernel_sums(new, model.weights).tolist(), strict=True))
                for (doc_id, _), found in zip(part, texts, strict=True):
                    value = max(max(map(memo.__getitem__, found), default=0.0) + model.offset, LEAST)
                    value = model.slope * value + model.intercept
                    yield doc_id, float(1 / (1 + np.exp(-np.clip(value, -30, 30))))

        return in_batches(rows(), _SCORED)

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``: 0 is harmless, 1 is toxic.

    A null or wordless text scores like one whose words match nothing.  Repeated
    rows are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_scorer(shared), "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity_scores(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
