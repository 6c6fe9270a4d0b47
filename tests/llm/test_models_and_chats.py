"""Classifiers by held-out accuracy; top scores and chats against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from coinstack.llm.components import connected_components
from coinstack.llm.quality import good_documents, quality_report, quality_scores, train_quality
from coinstack.llm.reply_trees import format_branches, formatted_conversations, learned_text, read_turns, threads
from coinstack.llm.top_scores import scaled_vectors, top_scores
from coinstack.llm.toxicity import toxicity_report, toxicity_scores, train_toxicity


def held_out(report, spark, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = report(spark, folder).where("held_out").join(labels, "doc_id").where(f"{label} IS NOT NULL").collect()
    return np.array([r[label] for r in rows]), np.array([r.predicted for r in rows])


def test_quality_on_held_out_documents(spark, sf001):
    truth, predicted = held_out(quality_report, spark, sf001, "quality")
    assert (truth == predicted).mean() >= 0.97
    assert (truth == predicted).mean() > max(truth.mean(), 1 - truth.mean())


def test_toxicity_on_held_out_documents(spark, sf001):
    truth, predicted = held_out(toxicity_report, spark, sf001, "toxic")
    assert (truth == predicted).mean() > max(truth.mean(), 1 - truth.mean())
    assert predicted[truth == 0].mean() <= 0.05


def test_toxicity_sees_through_inserted_characters(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{sf001}/labels.parquet"))
    # Insults are made up to test the classifier.
    texts = ["the thing of anen", "you id.iot of anen", "you i d i o t", "you 1d10t of anen", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity_scores(rows, model).collect()}
    assert min(score[1], score[2], score[3]) > 0.3 > max(score[0], score[4], score[5])


def test_classifiers_without_examples_reject_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, None, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality, toxicity = train_quality(docs, labels), train_toxicity(docs, labels)
    assert good_documents(docs, quality).count() == 2
    assert min(r.score for r in quality_scores(docs, quality).collect()) > 0.9
    assert max(r.score for r in toxicity_scores(docs, toxicity).collect()) < 0.1


def test_top_scores_match_all_products(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.2, (600, 8)).round(2)
    vectors[100:300] = vectors[0]  # a very common vector: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, []), (1100, [float("nan")] * 8), (1150, [None] * 8), (None, [1.0] * 8)]
    parts = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {tuple(r) for r in top_scores(parts, parts.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    want = set()
    for query in range(0, 600, 50):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    assert got == want


def test_top_scores_of_large_components_are_exact(spark):
    random = np.random.default_rng(6)
    table = random.integers(-4, 5, (300, 4)) * 10.0 ** random.integers(0, 7, (300, 1))
    parts = scaled_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>"))
    whole = [[int(256 * x) for x in v] for v in table]
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_scores(parts, parts.where("vec_id % 50 = 0")).collect()} == want
    assert top_scores(parts.limit(0), parts.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(8, 20)] + [(5, 7), (3, 3), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    assert {got[i] for i in range(100, 131)} == {100} and {got[i] for i in range(7, 20)} == {5} and got[3] == 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


TRICKY = ["<|end|>\n", r"\### Assistant: </turn> ok", "<|>\\", "a|>\n<", "", None]  # made-up control text


def test_branches_are_ranked_and_read_back(spark):
    columns = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    rows = [(1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9)]
    rows += [(1, 4, 3, "user", "more", 0.9), (2, 1, 9, "user", "lost parent", None)]
    rows += [(3, i + 1, i, "assistant" if i % 2 else "user", TRICKY[i % 6], 0.0) for i in range(37)]
    found = format_branches(spark.createDataFrame(rows, columns), best=None)
    read = found.select("tree_id", "rank", read_turns(found.formatted).alias("turns"), learned_text(found.formatted, found.learned).alias("said"))
    got = {(r.tree_id, r["rank"]): r for r in read.collect()}
    assert [t.text for t in got[1, 1].turns] == ["root", "good", "more"] and got[1, 1].said == "good"
    assert [t.text for t in got[1, 2].turns] == ["root", "bad"] and got[2, 1].said == ""
    assert [tuple(t) for t in got[3, 1].turns] == [(r[3], r[4] or "") for r in rows if r[0] == 3]
    assert got[3, 1].said == "".join(r[4] or "" for r in rows if r[0] == 3 and r[3] == "assistant")


def test_digests_match_plain_python(spark):
    # Made-up turns: control text, emoji, repeated turns and one long conversation.
    turns = [(c, t, ("user", "assistant", None)[(c + t) % 3], TRICKY[(c * t) % 6]) for c in range(5) for t in range(9)]
    turns += [(5, 0, "assistant", "\U0001f600 é"), (5, 0, "assistant", "\U0001f600 é"), (5, 1, "assistant", "x" * 100_000)]
    turns += [(6, t, ("user", "assistant")[t % 2], f"turn {t} <|") for t in range(3000)]
    want = {}
    for conv in range(7):
        said = [(r or "", x or "") for _, _, r, x in sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])]
        learned = "".join(x for r, x in said if r == "assistant")
        every = "".join(f"{r}\n{x}\n" for r, x in said)
        want[conv] = (len(said), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    found = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found.collect()} == want


def test_turns_without_a_conversation_are_kept(spark):
    # Made-up turns.
    turns = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 2, "user", "c"), (1, 0, "user", "d")]
    found = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in found.collect()} == {(None, 3, 1), (1, 1, 0)}


@pytest.mark.parametrize("turns", [[], [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x")]])
def test_threads_keep_every_turn(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = format_branches(threads(table))
    assert [len(r.turns) for r in found.select(read_turns(found.formatted).alias("turns")).collect()] == ([3] if turns else [])


def test_a_training_sample_travels_packed():
    from coinstack.llm.quality import BUCKET_BITS, pack_counts, unpack_counts

    random = np.random.default_rng(3)
    buckets = np.flatnonzero(random.random(1 << BUCKET_BITS) < 0.03)
    counts = random.geometric(0.8, len(buckets))
    packed = pack_counts(buckets, counts)
    assert len(packed) < 8 * len(buckets) / 3
    assert all(np.array_equal(*pair) for pair in zip(unpack_counts(packed), (buckets, counts)))
    assert [len(x) for x in unpack_counts(pack_counts(buckets[:0], counts[:0]))] == [0, 0]
