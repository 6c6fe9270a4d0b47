"""Secrets in texts, told apart by how many owners share them.

A scan finds credentials by three patterns, and bare tokens that look like one.
The hashes of all values are then counted over the whole corpus by distinct
repositories and owners.  A value that many owners hold is a copied example; one
that a single owner holds looks live.  Bare tokens count only if they look live.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.tables import in_batches, read_table, rows_of, staged

KINDS = ("assign", "access", "hex", "bare")
# A value held by more owners than this is a widely copied example.
LIVE_OWNERS = 2

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_BARE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}")
_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
_SCANNED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("repository", pa.string()), ("owner", pa.string()), ("spans", pa.list_(_SPAN))]
)


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end (code points) and value of each candidate, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    known = sorted(found)
    starts = [start for start, *_ in known]
    reach = [0, *accumulate((end for _, _, end, _ in known), max)]
    for m in _BARE.finditer(text):
        # No span that starts before this one's end reaches into it.
        if reach[bisect_left(starts, m.end())] <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 36
    rows = (
        (
            first + at,
            doc_id,
            repository,
            owner,
            [(start, kind, end, hashlib.blake2b(value.encode(), digest_size=16).digest()) for start, kind, end, value in find_secrets(text)],
        )
        for at, (doc_id, repository, owner, text) in enumerate(rows_of(batches, "doc_id", "repository", "owner", "text"))
    )
    return in_batches(rows, _SCANNED)


def secrets_by_ownership(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Secrets of each text with the number of repositories and owners of each value.

    ``docs`` needs ``doc_id``, ``text`` and the two named columns.  Returns one row
    per input row: ``doc_id`` and ``spans``, an array of (start, kind, end,
    n_repositories, n_owners) in text order; ``kind`` numbers ``KINDS``, positions
    are code points.  A null text has no secrets.  A null repository or owner is
    one of its own.  Values leave a task only as hashes.
    """

    def name(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        name(repository).alias("repository"),
        name(owner).alias("owner"),
        name("text").alias("text"),
    )
    scanned = staged(
        texts.mapInArrow(
            _scan,
            "row long, doc_id long, repository string, owner string,"
            " spans array<struct<start: long, kind: int, end: long, value: binary>>",
        ),
        "secrets",
    )
    single = scanned.select("row", "repository", "owner", F.explode("spans").alias("span")).select("*", "span.*")
    # Distinct holders first: a value copied everywhere is one row per holder by then.
    holders = single.select("value", "repository", "owner").distinct()
    owned = holders.groupBy("value").agg(
        F.countDistinct("repository").alias("n_repositories"), F.countDistinct("owner").alias("n_owners")
    )
    span = F.struct("start", "kind", "end", "n_repositories", "n_owners")
    spans = single.join(owned, "value").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    chosen = F.filter("found", lambda s: (s["kind"] < KINDS.index("bare")) | (s["n_owners"] <= LIVE_OWNERS))
    none = F.array().cast(spans.schema["found"].dataType)
    return scanned.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce(chosen, none).alias("spans"))


def _written(spans) -> F.Column:
    """Spans as comma-joined kind:start:end."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table; a source is an owner, each of its languages a repository."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", F.concat_ws("/", "source", "lang").alias("part"))
    found = secrets_by_ownership(docs, "part", "source")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("bare"))
    live = F.filter("spans", lambda s: s["n_owners"] <= LIVE_OWNERS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written("spans").alias("spans"),
        F.size(live).cast("long").alias("n_live"),
    )
