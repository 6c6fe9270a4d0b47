"""How far the word use of sources differs: an audit over all pairs of sources.

Word shares of G sources over V terms form a G x V table, and comparing all pairs is
a cube of source x source x term.  It is cut along all three axes.  A task owns one
cell: a block of sources, another such block and a block of terms.  The slices of the
table are copied to the cells that need them, each cell sums the divergence of its
pairs over its own terms, and the partial sums are added up along the term axis.

Languages are audited apart.  All values are integers: a share is counted in
billionths, plus one, and smoothed by two occurrences a term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import in_batches, read_table, rows_of, staged

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SOURCE_BLOCK = 16
TERM_BLOCK = 512
# Different words that a task counts before it passes the counts on.
HELD_COUNTS = 1 << 19

# Letters only, A-Z in lower case; all other ASCII separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTED = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("n_docs", pa.int64())]
)
_PARTIAL = pa.schema([("lang", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("value", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, added up in the task."""

    def rows() -> Iterator[tuple]:
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for lang, source, text in rows_of(batches, "lang", "source", "text"):
            words = text.translate(_LETTERS).split()
            uses, docs = held[lang, source]
            size -= len(uses)
            uses.update(words)
            docs.update(set(words))
            size += len(uses)
            if size >= HELD_COUNTS:
                for group, counted in held.items():
                    yield from ((*group, term, n, counted[1][term]) for term, n in counted[0].items())
                held.clear()
                size = 0
        for group, counted in held.items():
            yield from ((*group, term, n, counted[1][term]) for term, n in counted[0].items())

    return in_batches(rows(), _COUNTED, 1 << 16)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms."""
    # As decimals: a billion times a count of a large corpus does not fit 64 bits.
    part = (n + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    whole = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(19,0)")
    return 1 + F.call_function("div", part, whole)


def _divergences(cell: pa.Table) -> pa.Table:
    """Partial divergence of each pair of sources of one cell, over the cell's terms."""
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    source, place, p = (cell[c].to_numpy() for c in ("number", "place", "p"))
    seeds = place < 0  # one for each source, with the share of a term it never uses
    sources, first = np.unique(source[seeds], return_index=True)
    shares = np.repeat(p[seeds][first][:, None], cell["width"][0].as_py(), axis=1)
    shares[np.searchsorted(sources, source[~seeds]), place[~seeds]] = p[~seeds]
    split = np.searchsorted(sources, high * SOURCE_BLOCK)
    found: list[tuple] = []
    for i in range(len(sources) if low == high else split):
        others = slice(i + 1 if low == high else split, None)
        gap = shares[others] - shares[i]
        sums = (gap * gap // (shares[others] + shares[i])).sum(axis=1)
        found += zip([sources[i]] * len(sums), sources[others], sums, strict=True)
    a, b, value = zip(*found, strict=True) if found else ((), (), ())
    lang = pa.array([cell["lang"][0].as_py()] * len(a), pa.string())
    return pa.table([lang, *(pa.array(x, pa.int64()) for x in (a, b, value))], schema=_PARTIAL)


def _term_shares(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The sources, numbered within their language, and the shares of the terms each one uses.

    Terms are dealt to blocks and numbered within them.
    """

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    rows = docs.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    counted = (
        rows.mapInArrow(_count, "lang string, source string, term binary, n long, n_docs long")
        .repartition("lang", "term")  # serves the sums by source and those over all sources
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )
    everywhere = Window.partitionBy("lang", "term")
    kept = staged(
        counted.withColumn("n_lang", F.sum("n").over(everywhere))
        .withColumn("n_docs", F.sum("n_docs").over(everywhere))
        .where(F.col("n_docs") >= least)
        .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "n_lang"),
        "term-counts",
    )
    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    named = rows.select("lang", "source").distinct().withColumn("number", number.cast("long"))
    none = F.lit(0).cast("long")
    sources = staged(
        named.join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", "number", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "total_lang")])
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / TERM_BLOCK), F.lit(1))),
        "sources",
    )
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    place = F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    shares = kept.join(sources, ["lang", "source"]).withColumn("block", block).select(
        "lang",
        "source",
        "number",
        "term",
        "block",
        place.cast("long").alias("place"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
    )
    return sources, staged(shares, "term-shares")


def _pair_divergences(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources of a language, by number, ``a`` below ``b``."""
    widths = shares.groupBy("lang", "block").agg((F.max("place") + 1).alias("width"))
    unused = share(F.lit(0), F.col("total"), F.col("terms"))
    seeds = sources.select(
        "lang", "number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(-1).cast("long").alias("place"), unused.alias("p"),
    )
    slices = shares.select("lang", "number", "block", "place", "p").union(seeds.select("lang", "number", "block", "place", "p"))
    last = sources.groupBy("lang").agg(F.floor(F.max("number") / SOURCE_BLOCK).alias("last"))
    own = F.floor(F.col("number") / SOURCE_BLOCK)
    cells = (
        slices.join(last, "lang")
        .join(widths, ["lang", "block"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .select(
            "lang", "block", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"),
            "number", "place", "p", F.coalesce("width", F.lit(0).cast("long")).alias("width"),
        )
    )
    partial = cells.groupBy("lang", "low", "high", "block").applyInArrow(_divergences, "lang string, a long, b long, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of all sources of each language, and name each source's own words.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored, and
    null counts as empty.  A word takes part if it stands in ``least_documents``
    documents of its language.  Returns (lang, source, part, item, value, rank):

    - part ``pair``: every other source of the language, the most different first;
    - part ``term``: up to ``top_terms`` words that the source uses more than its
      language does, the most telling first.

    Sources without words are compared too, and where a language keeps no word, all
    its pairs have the value 0.  Rows that repeat count each time, texts of any length
    are read whole, and no rows give no rows.
    """
    sources, shares = _term_shares(docs, least_documents)
    pairs = _pair_divergences(sources, shares)
    both = pairs.union(pairs.select("lang", "b", "a", "value"))
    names = sources.select("lang", "number", "source")
    compared = (
        both.join(names.withColumnRenamed("number", "a"), ["lang", "a"])
        .join(names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    gap = F.col("p") - F.col("q")
    telling = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return compared.select("*", rank).union(telling.select("*", rank).where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word use of all sources of the whole ``documents`` table."""
    return source_divergences(read_table(spark, folder, "documents"))
