"""Token counts that merge only what is not a whole token already.

Most pre-tokens of a text are vocabulary entries.  ``whole_tokens`` proves with
the tokenizer itself which vocabulary strings encode alone as one token; such
pre-tokens are counted without any merging.  The others are merged together,
in one call for each text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinstack.llm.tables import in_batches, read_table, rows_of
from coinstack.llm.vocabulary import byte_of_character, tokenizer_text

CONTEXT_TOKENS = 2048
WORD_END = "</w>"
# Ends a word for the merges below; texts that hold control characters never get there.
END_MARK = "\x01"

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Outside these characters (visible ASCII and Latin letters, without the dotted
# capital I), Unicode versions or normalization could differ: the tokenizer counts such texts.
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-įı-ɏ]")
_COUNTED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def whole_tokens(text: str) -> set[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as one token."""
    table = byte_of_character()
    words = []
    for entry in json.loads(text)["model"]["vocab"]:
        if entry.endswith(WORD_END) and all(c in table for c in entry[: -len(WORD_END)]):
            raw = bytes(table[c] for c in entry[: -len(WORD_END)])
            words.append(raw.decode("utf-8", "replace"))
    encoded = Tokenizer.from_str(text).encode_batch_fast(words, add_special_tokens=False)
    return {word for word, tokens in zip(words, encoded, strict=True) if len(tokens.ids) == 1}


def merger(text: str) -> tiktoken.Encoding:
    """The tokenizer's merges as an encoding of words that END_MARK ends.

    A word's last character carries the word end from the start, so those pairs
    merge first; all others follow in the tokenizer's order.
    """
    table = byte_of_character()
    mark = END_MARK.encode()

    def raw(entry: str) -> bytes:
        return bytes(table[c] for c in entry.removesuffix(WORD_END)) + mark * entry.endswith(WORD_END)

    merges = json.loads(text)["model"]["merges"]
    ordered = [bytes([b]) for b in range(256)] + [bytes([b]) + mark for b in range(256)]
    ordered += [raw(left) + raw(right) for left, right in merges]
    ranks = {entry: rank for rank, entry in enumerate(ordered)}
    if len(ranks) < len(ordered):
        raise ValueError("two merges give the same token")
    return tiktoken.Encoding("words", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks, special_tokens={})


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, whole = shared.value
        tokenizer = Tokenizer.from_str(text)
        special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(text)["added_tokens"]) or r"(?!)")
        merges = merger(text)

        def n_tokens(content: str) -> int:
            if _UNUSUAL.search(content) or special.search(content):
                return len(tokenizer.encode(content, add_special_tokens=False).ids)
            words = _SPLIT.findall(content.lower())
            rest = [word for word in words if word not in whole]
            merged = merges.encode_to_numpy(END_MARK.join([*rest, ""])) if rest else ()
            return len(words) - len(rest) + len(merged)

        rows = ((d, len(t.encode()), n_tokens(t)) for d, t in rows_of(batches, "doc_id", "text"))
        return in_batches(rows, _COUNTED)

    return count


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """UTF-8 bytes and tokens of each text of ``docs(doc_id, text)``.

    ``tokenizer`` is the JSON text of a lower-casing BPE tokenizer with word
    ends.  No special tokens are added, and texts are never cut.  A null text
    counts as empty; repeated rows are counted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_counter(shared), "doc_id long, n_bytes long, n_tokens long")


def token_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, flagging texts over the context length."""
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
