"""Document quality from supervised subword embeddings.

Every word, pair of neighbouring words and run of three or four characters is
hashed to a learned vector.  A document is the mean of its vectors, and a softmax
over two classes gives its quality.  The vectors are trained by stochastic
gradient descent on a bounded sample of labelled documents.  Scoring needs only
each vector's share in the decision, one number per hash bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.labelled import is_held_out, labelled_sample, logistic_fit
from coinstack.llm.tables import in_batches, read_table, rows_of
from coinstack.llm.words import word_hashes

BUCKET_BITS = 17
DIMENSIONS = 8
EPOCHS = 4
SAMPLE_PER_CLASS = 1500
KEEP_FROM = 0.7

_CHARS_AT_ONCE = 1 << 20
_SPREAD = np.uint32(2654435769)
_SHIFT = np.uint32(32 - BUCKET_BITS)
# One bucket for any word that follows itself, whatever the word.
_REPEATED = 0
_COUNTED = pa.schema([("features", pa.binary()), ("label", pa.int32())])
_SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


class QualityModel(NamedTuple):
    """Each bucket's share in the decision, and the calibration of their mean."""

    shares: np.ndarray
    slope: float
    intercept: float


def features(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of a text's characters runs, words and word pairs, in parts."""
    for start in range(0, len(text), _CHARS_AT_ONCE):
        chars = np.frombuffer(text[start : start + _CHARS_AT_ONCE + 3], dtype=np.uint8).astype(np.uint32)
        if len(chars) >= 3:
            runs = chars[:-2] | chars[1:-1] << np.uint32(8) | chars[2:] << np.uint32(16)
            yield (runs * _SPREAD) >> _SHIFT
            yield ((runs[:-1] | chars[3:] << np.uint32(24)) * _SPREAD) >> _SHIFT
    words = word_hashes(text.split())
    if len(words):
        yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
        pairs = ((words[:-1] * np.uint64(3) + words[1:]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        yield np.where(words[:-1] == words[1:], _REPEATED, pairs).astype(np.uint32)


def pack_counts(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending buckets and their counts in about an eighth of their size."""
    return zlib.compress(np.concatenate([np.diff(buckets, prepend=0), counts]).astype(np.int32).tobytes(), 1)


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(packed), dtype=np.int32).reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for text, label in rows_of(batches, "text", "label"):
            counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
            for part in features(text):
                counts += np.bincount(part, minlength=len(counts))
            used = np.flatnonzero(counts)
            yield pack_counts(used, counts[used]), label

    return in_batches(rows(), _COUNTED, size=256)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn the vectors from at most ``per_class`` documents of either class.

    Without documents of both classes every text counts as good.
    """
    sample = labelled_sample(docs, labels, label, per_class)
    rows = sample.mapInArrow(_count_features, "features binary, label int").collect()
    truth = np.array([r.label for r in rows])
    if len(set(truth.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0, 30.0)

    # The sample stays packed, and one document at a time is unpacked.
    def document(at: int) -> tuple[np.ndarray, np.ndarray]:
        used, counts = unpack_counts(rows[at].features)
        return used, (counts / max(counts.sum(), 1)).astype(np.float32)

    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    output[:, 1] = random.normal(0, 0.5, DIMENSIONS)
    weight = {value: 0.5 * len(truth) / (truth == value).sum() for value in (0, 1)}
    n_steps = EPOCHS * len(rows)
    for step in range(n_steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        at = order[step % len(rows)]
        used, part = document(at)
        mean = part @ vectors[used]
        logits = mean @ output
        chances = np.exp(logits - logits.max())
        error = chances / chances.sum()
        error[truth[at]] -= 1
        error *= weight[truth[at]] * (1 - step / n_steps)
        # A mean over thousands of vectors moves little, hence their larger rate.
        vectors[used] -= 20 * np.outer(part, output @ error)
        output -= 0.2 * np.outer(mean, error)
    shares = vectors @ (output[:, 1] - output[:, 0])
    means = np.array([part @ shares[used] for used, part in map(document, range(len(rows)))])
    return QualityModel(shares, *logistic_fit(means, truth))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: QualityModel = shared.value

        def rows() -> Iterator[tuple]:
            for doc_id, text in rows_of(batches, "doc_id", "text"):
                total, n = 0.0, 0
                for part in features(text or b""):
                    total += float(model.shares[part].sum(dtype=np.float64))
                    n += len(part)
                value = model.slope * total / max(n, 1) + model.intercept
                yield doc_id, float(1 / (1 + np.exp(-np.clip(value, -30, 30))))

        return in_batches(rows(), _SCORED)

    return score


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``: 0 is junk, 1 is good prose.

    Null texts count as empty and get the model's neutral score.  Repeated rows
    are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_scorer(shared), "doc_id long, score double")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    scores = quality_scores(docs, train_quality(docs, read_table(spark, folder, "labels")))
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``, in one pass and with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(shared)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            ids = pa.nulls(batch.num_rows, pa.int64())
            scored = pa.Table.from_batches(score(iter([pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"])])), _SCORED)
            yield batch.filter(pa.array(scored["score"].to_numpy() >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
