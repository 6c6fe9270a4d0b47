"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinstack.llm import packing, phrase_index
from coinstack.llm.near_duplicates import SLACK, estimated_similarity, minima, near_duplicates, pack
from coinstack.llm.packing import best_fit, pack_documents
from coinstack.llm.phrase_index import contamination
from coinstack.llm.secrets_scan import secrets_by_ownership
from coinstack.llm.surrogates import redraws, with_surrogates
from coinstack.llm.token_counts import token_counts
from coinstack.llm.vocabulary import byte_level_encoding, tokenizer_text

DOCS = "doc_id long, text string, source string, component_id string, n_words string"


def documents(spark, texts):
    """Documents numbered from 0, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, f"s{i % 4}", "x", None) for i, t in enumerate(texts)], DOCS)


def words(text, pattern):
    lower = {c: c + 32 for c in range(65, 91)}
    return re.findall(pattern, (text or "").translate(lower))


def prose(seed, n):
    random = np.random.default_rng(seed)
    return [f"w{x}" for x in random.integers(0, 5000, n)]


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 120)
    texts = [None, "", "  \n ", "One two", "one  TWO", " ".join(base), " ".join(base)]
    for changes in range(1, 14):  # from close copies to ones below the threshold
        copy = list(base)
        for place in np.random.default_rng(changes).choice(120, changes, replace=False):
            copy[place] = f"new{changes}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(s, 60)) for s in range(50, 60)]
    sets = []
    for text in texts:
        w = words(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), root(i), root(i) == i)


def test_estimates_hold_for_very_short_texts():
    # Three shingles against the same and one more: exactly at 75%.
    sets = np.random.default_rng(5).integers(0, 2**64, (20_000, 4), dtype=np.uint64)
    lowest = 1.0
    for four in sets:
        one, other = (np.frombuffer(pack(minima(s)), dtype=np.uint64)[None] for s in (four[:3], four))
        lowest = min(lowest, estimated_similarity(one, other)[0, 0])
    assert lowest >= 0.75 - SLACK


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_contamination_matches_a_window_search(spark):
    item = prose(2, 30)
    texts = [None, "", " ".join(item), " ".join(item[:12]), " ".join(prose(3, 400) + item[5:20]), "Hot DOG!", "hot x dog"]
    texts.append(" ".join(item[:15] + item[:15]))
    texts.append(" ".join([*item[:6], "gap", *item[6:13]]))  # one extra word: near, but not exact
    items = [(1, " ".join(item)), (2, "hot, dog"), (3, None), (4, "..."), (None, "hot dog"), (20, " ".join(item[3:18]))]
    windows = defaultdict(set)
    for number, text in items:
        w = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for i in range(max(1, len(w) - 12)) if w and number is not None else ():
            windows[tuple(w[i : i + 13])].add(str(number))
    found = contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), slop=2)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        hit, ids = set(), set()
        for window, numbers in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= numbers
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(ids))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert got[8].n_hit == 0 and got[8].n_near > 0 and got[6].n_near > 0


def test_proximity_matches_stay_in_their_document(spark):
    # The rarest word, "park", stands earlier than in the phrase, which then seems to start before its text.
    docs = documents(spark, ["hot dog hot dog", "hot park dog"]).coalesce(1)
    found = contamination(docs, spark.createDataFrame([(1, "hot dog park")], "item_id long, text string"), slop=2)
    assert {r.doc_id: (r.n_hit, r.n_near) for r in found.collect()} == {0: (0, 0), 1: (0, 2)}


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_repeated_phrases_are_looked_up_once(spark, monkeypatch, at_once):
    monkeypatch.setattr(phrase_index, "PLACES_AT_ONCE", at_once)
    items = [(i, "so " * 212 + "it goes" * (i % 2)) for i in range(20)] + [(3, "so it"), (3, "so it")]
    (phrases,) = phrase_index.phrase_blocks(spark.createDataFrame(items, "item_id long, text string"))
    assert len(phrases.words) == 1 + 2 + 1  # all "so", the two last windows of odd items, and "so it"
    texts = [b"so " * 500, b"x so it", b"so " * 12, b""]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(4), "text": texts})
    search = phrase_index._searcher(SimpleNamespace(value=phrases), 0)
    found = [row for b in search(phrase_index._index(iter([batch]))) for row in b.to_pylist()]
    got = sorted((r["doc_id"], r["item_id"], r["exact"], r["start"], r["end"]) for r in found)
    assert got == [(0, i, True, 0, 500) for i in range(20)] + [(1, 3, True, 1, 3)]


TEXTS = [None, "", "Two  words\n\n and more\t", "<|endoftext|> ΣΑΣ 日本 é", "x" * 5000, "we'll say 12 'S ½ " * 900]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark, TEXTS), tokenizer_text("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert all(r.length == 1024 for r in own[1:])
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_spans_tasks(spark):
    # One document of each length lies in a task of its own; two sequences hold them all.
    texts = ["a" + " a" * (n - 2) for n in (600, 424, 512, 512)]
    docs = documents(spark, texts).repartitionByRange(4, "doc_id")
    rows = pack_documents(docs, tokenizer_text("byte_bpe_50k.json")).collect()
    assert sorted(r.length for r in rows) == [424, 512, 512, 600]
    assert len({r.sequence_id for r in rows}) == 2


def test_best_fit_equals_one_by_one_packing():
    for seed in range(40):
        random = np.random.default_rng(seed)
        lengths = random.choice(random.integers(1, 101, random.integers(1, 30)), random.integers(1, 400))
        rooms = []
        for length in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 100) - length)
        sequence, offset = best_fit(lengths, 100)
        spans = defaultdict(list)
        for s, o, n in zip(sequence, offset, lengths, strict=True):
            spans[s].append((o, n))
        for own in spans.values():
            own.sort()
            assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sorted(100 - sum(n for _, n in own) for own in spans.values()) == sorted(rooms)


def test_long_white_space_is_tokenized_as_the_library_does(monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = byte_level_encoding(tokenizer_text("byte_bpe_50k.json"))
    special = encoding.special_tokens_set
    assert len(packing.token_ids(encoding, "a" + " " * 1_200_000 + "b", special)) > 2
    monkeypatch.setattr(packing, "_LONG_SPACE", re.compile(packing._LONG_SPACE.pattern.replace("100000", "3")))
    random = np.random.default_rng(8)
    pieces = [" ", " ", "  ", "\n", "\t", "\u3000", "\xa0", "\x1c", "a", "7", "'s", "-", "É", *special]
    for _ in range(2000):
        text = "".join(random.choice(pieces, random.integers(0, 12)))
        assert packing.token_ids(encoding, text, special).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.random.default_rng(4).integers(1, 101, 500)
    got, offsets = best_fit(lengths, 100)
    room = []
    want = np.zeros(500, dtype=int)
    for at in np.argsort(-lengths, kind="stable"):
        fitting = [(r, s) for s, r in enumerate(room) if r >= lengths[at]]
        if not fitting:
            room.append(100)
            fitting = [(100, len(room) - 1)]
        want[at] = min(fitting)[1]
        room[want[at]] -= lengths[at]
    assert got.max() + 1 == len(room)
    assert (np.bincount(got, lengths) <= 100).all() and offsets.min() == 0


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_counts(documents(spark, TEXTS), tokenizer_text("word_bpe_49k.json")).collect()}
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert (got[i].n_bytes, got[i].n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_secrets_copied_widely_are_told_from_live_ones(spark):
    # All credentials here are made up for the test.
    copied, own = "password=changeme123", "é token: abcdef0123456789abcdef01"
    bare = "Zx9kLmQ2vTr8yWb4NcPa"
    texts = [copied, copied, copied, own, None, f"see {bare}", "secret=ab", "ſecret=abcdefg"]
    got = {r.doc_id: r.spans for r in secrets_by_ownership(documents(spark, texts), "source", "source").collect()}
    assert [s.n_owners for s in got[0]] == [3]
    assert [(s.start, s.kind, s.end, s.n_owners) for s in got[3]] == [(2, 0, 33, 1), (9, 2, 33, 1)]
    assert [s.kind for s in got[5]] == [3]
    assert got[4] == got[6] == got[7] == []


def test_surrogates_keep_type_and_identity(spark):
    # Invented people and numbers.
    texts = [
        "Write jane.doe7@corp.test or JANE.DOE7@corp.test, bob@corp.test",
        "+1 (979) 555-6697 or +1 979 555 6697; host 52.139.117.253.",
        "card 4111 1111 1111 1111 and 4111111111111111",
        "Mrs. Anna Smith and Mr. John Smith",
        None,
        "",
        "plain text, 12 numbers",
    ]
    docs = documents(spark, texts)
    got = [r.text for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    first, again, other = re.findall(r"\S+@[a-z.]+", got[0])
    assert first.rstrip(",") == again.rstrip(",") != other and "doe" not in got[0]
    one, two = re.findall(r"\+1[ 0-9()-]+[0-9]", got[1])
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", one)
    spaced, plain = re.fullmatch(r"card ([\d ]{19}) and (\d{16})", got[2]).groups()
    digits = [int(d) for d in reversed(plain)]
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    names = re.fullmatch(r"Mrs\. (\w+lia) (\w+) and Mr\. (\w+ron) (\w+)", got[3]).groups()
    assert names[1] == names[3] != "Smith"
    assert got[4:] == texts[4:]
    assert got == [r.text for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    assert got[0] != with_surrogates(docs, "other key").orderBy("doc_id").first().text


def test_surrogates_stay_distinct_when_draws_collide(spark):
    names = [f"Q{chr(97 + a)}{chr(97 + b)}{chr(97 + c)}" for a in range(10) for b in range(10) for c in range(10)]
    docs = documents(spark, [f"Mr. {name}" for name in names])
    got = [r.text for r in with_surrogates(docs, "key").collect()]
    assert len(set(got)) == len(names)


def test_surrogates_suffice_for_crowded_shapes(spark):
    # One-letter mailboxes of one host: more of them than single letters to replace them.  All invented.
    docs = documents(spark, [f"{chr(97 + i)}@corp.test" for i in range(26)])
    got = [r.text for r in with_surrogates(docs, "key").collect()]
    assert len(set(got)) == 26 and not any("corp" in text for text in got)


def test_surrogates_keep_neighbouring_numbers_apart(spark):
    # Invented numbers.
    texts = ["+1 (979) 555-6697 129.137.223.204", "+1 (979) 555-6697 129 apples", "+1 (979) 555-6697"]
    got = [r.text for r in with_surrogates(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert "137.223.204" not in got[0] and got[0].startswith(got[2] + " ")
    assert got[1] == got[2] + " 129 apples"


NATIONAL = """555-123-4567|(555) 123-4567|555.123.4567|1-800-555-1234|0171 2345678|0171/2345678|(030) 123456|020 7946 0958
01 23 45 67 89|06.12.34.56.78|01712345678|8 (495) 123-45-67|612 34 56 78|912 345 678|+33 1 23 45 67 89|+49 (0)171 2345678|0049 171 2345678"""


def test_surrogates_for_national_phone_numbers(spark):
    # Invented numbers.
    numbers = re.split(r"[|\n]", NATIONAL)
    other = ["on 2024-01-15 12:30", "am 01.02.2024 12:30", "from 01.02.24 12:30", "0.0312345678", "v1.2.3", "id 1700000000", "in 2019-2024", "1,234,567 of 12 345"]
    docs = documents(spark, [f"Call {n}, or 12 others." for n in numbers] + other)
    got = [r.text for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    for number, text in zip(numbers, got, strict=False):
        assert number not in text
        shape = re.sub(r"\d", "0", number)
        assert re.sub(r"\d", "0", text) == f"Call {shape}, or 00 others." and text.endswith("or 12 others.")
    assert got[len(numbers) :] == other


def test_surrogates_tell_cards_from_phone_numbers(spark):
    # Invented numbers.
    texts = ["0123 4567 8901 2345 or 0123456789012345", "0012 3456 7890 1234 or 0012345678901234"]
    for row in with_surrogates(documents(spark, texts), "key").collect():
        grouped, plain = row.text.split(" or ")
        assert grouped.replace(" ", "") == plain and row.text not in texts


def test_surrogates_for_names_without_their_title(spark):
    # Invented people.
    texts = [
        "Weber came. Mr. Karl Weber left; Weber's dog, Karl Weber and the Webers stayed. A weber, Weberei.",
        "Mr. O'Brien and Mrs. Anna Smith-Jones: O'Brien met Smith-Jones.",
        "Mr. J. Miller and Frau von der Heide; Miller, Heide, J. and von der.",
        "Weber, O'Brien",
    ]
    got = [r.text for r in with_surrogates(documents(spark, texts), "key").orderBy("doc_id").collect()]
    names = re.fullmatch(r"(\w+) came\. Mr\. (\w+) (\w+) left; (\w+)'s dog, (\w+) (\w+) and the (\w+)s stayed\. A weber, Weberei\.", got[0]).groups()
    assert names[0] == names[2] == names[3] == names[5] == names[6] != "Weber" and names[1] == names[4] != "Karl"
    one, _, two, *again = re.fullmatch(r"Mr\. (\w+) and Mrs\. (\w+) (\w+): (\w+) met (\w+)\.", got[1]).groups()
    assert [one, two] == again and "Brien" not in got[1] and "Jones" not in got[1]
    assert "Miller" not in got[2] and "Heide" not in got[2] and got[2].endswith(", J. and von der.")
    assert got[3] == texts[3]


def test_surrogates_follow_an_entity_through_its_spellings(spark):
    # Invented people and numbers.
    texts = [
        "+1 979 555 6697, (979) 555-6697, 1-979-555-6697",
        "+49 171 2345678, 0171 2345678, 0049 171 2345678, +49 (0)171 2345678",
        "Mr. Karl came. Mr. Karl Weber left, and Karl stayed.",
        "Prof. Dr. Anna Smith, Dr. Smith and Frau Dr. Lee",
    ]
    got = [r.text for r in with_surrogates(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for text, given, size in ((got[0], "9795556697", 10), (got[1], "1712345678", 10)):
        numbers = {re.sub(r"\D", "", n)[-size:] for n in text.split(", ")}
        assert len(numbers) == 1 and given not in numbers
    assert got[0].startswith("+1 ") and got[1].startswith("+49 ") and "+49 (0)" in got[1]
    one, two, surname, three = re.fullmatch(r"Mr\. (\w+) came\. Mr\. (\w+) (\w+) left, and (\w+) stayed\.", got[2]).groups()
    assert one == two == three != surname and one.endswith("ron")
    first, last, again, lee = re.fullmatch(r"Prof\. Dr\. (\w+) (\w+), Dr\. (\w+) and Frau Dr\. (\w+)", got[3]).groups()
    assert last == again != "Smith" and first != "Anna" and lee != "Lee"


def test_surrogates_for_accounts_and_social_security_numbers(spark):
    # Invented numbers.
    texts = ["IBAN DE89 3704 0044 0532 0130 00, DE89370400440532013000 or GB82 WEST 1234 5698 7654 32.", "SSN 078-05-1120"]
    got = [r.text for r in with_surrogates(documents(spark, texts), "key").orderBy("doc_id").collect()]
    spaced, plain, other = re.fullmatch(r"IBAN (DE[\d ]{25}), (DE\d{20}) or (GB\d\d [A-Z]{4} [\d ]{17})\.", got[0]).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000" and "WEST" not in other
    for account in (plain, other.replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert re.fullmatch(r"SSN 9\d\d-\d\d-\d{4}", got[1])


def test_surrogates_suffice_when_a_corpus_holds_most_numbers(spark):
    # Invented numbers: every one of its length, so that none is free.
    entities = spark.range(100).select(F.format_string("phone:%02d", "id").alias("entity"))
    changed = redraws(entities, "key")
    assert changed.count() > 90


def test_surrogates_leave_other_columns(spark):
    rows = [("Mr. Weber", "a", "b", "c", "d", 7), ("Mr. Weber", "a", "b", "c", "d", 7), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "text string, _found string, names string, `a.b` string, doc string, n_surrogates int")
    got = with_surrogates(docs, "key")
    assert got.columns == docs.columns
    assert sorted((r[1:] for r in got.collect()), key=repr) == [("a", "b", "c", "d", 1)] * 2 + [(None, None, None, None, 0)]


@pytest.mark.parametrize("operator", ["contamination", "packing", "counts", "secrets", "surrogates"])
def test_empty_tables_give_empty_results(spark, operator):
    docs = documents(spark, ["a"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    found = {
        "contamination": lambda: contamination(docs, items),
        "packing": lambda: pack_documents(docs, tokenizer_text("byte_bpe_50k.json")),
        "counts": lambda: token_counts(docs, tokenizer_text("word_bpe_49k.json")),
        "secrets": lambda: secrets_by_ownership(docs, "source", "source"),
        "surrogates": lambda: with_surrogates(docs, "key").where(F.lit(True)),
    }[operator]()
    assert found.count() == 0
