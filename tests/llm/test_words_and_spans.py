"""Lexical search, personal data and spelling variants against brute force.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import pytest

from chartsmith.llm import jobs
from chartsmith.llm.lexical_search import rank_documents
from chartsmith.llm.personal_data import find_personal_data, iban_valid, luhn_valid, personal_spans
from chartsmith.llm.spelling import spelling_variants

# Extra columns whose names the operators use themselves.
DOCS = "doc_id long, text string, n long, word string, spans string, score int, rank int"
ODD_TEXTS = [None, "", "  \n", "!?", "é", "ß" * 9, "x" * 30_000, "the same words", "the same words", "😀 the Ärger the"]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéinorstü", k=rng.randint(2, 11))) for _ in range(120)]
    weights = [1 / (i + 1) for i in range(len(stems))]
    found = [" ".join(w.title() if rng.random() < .1 else w for w in rng.choices(stems, weights, k=rng.randint(1, 300)))
             for _ in range(150)]
    return found + [found[7], found[8] + "."] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 - 40, t, 7, "w", "s", 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def _ranking(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], k: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        return [_lower(t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 100 - 25 + 25 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranked_search_matches_brute_force(spark, docs, texts, monkeypatch):
    items = [(1, texts[0]), (2, texts[3][:60] + " THE the the"), (3, None), (4, ""), (5, "unheardof"), (-6, "same the"),
             (7, texts[7])]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in [*items, items[0]]],
                                  "item_id long, text string, doc_id string, score int")
    expected = _ranking([(i * 3 - 40, t) for i, t in enumerate(texts)], items, 20)
    assert sorted(map(tuple, rank_documents(docs, table).collect())) == expected
    # Items that do not fit one block are searched in turns.
    monkeypatch.setattr("chartsmith.llm.lexical_search.BLOCK_ITEMS", 2)
    assert sorted(map(tuple, rank_documents(docs, table).collect())) == expected


def test_ranked_search_tells_short_terms_apart(spark):
    """Terms of a letter and a digit, all of them made up."""
    terms = [a + b for a in "abcdefgxyz0123456789" for b in "abcxyz0123456789"]
    docs, items = [(i, f"{t} same") for i, t in enumerate(terms)], [(i, t) for i, t in enumerate(terms)]
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    assert sorted(map(tuple, rank_documents(*tables).collect())) == _ranking(docs, items, 20)


def test_ranked_search_of_odd_tables(spark, docs):
    items = spark.createDataFrame([(1, "same"), (1, "words"), (None, "words")], "item_id long, text string")
    odd = spark.createDataFrame([(None, "same"), (5, "same"), (5, "same"), (9, "words")], "doc_id long, text string")
    found = sorted(rank_documents(odd, items, 3).collect(), key=str)
    assert [(r.item_id, r["rank"], r.doc_id) for r in found if r.doc_id != 9] == [(1, 1, 5), (1, 2, 5), (1, 3, None)]
    assert sorted(str(r.item_id) for r in found if r.doc_id == 9) == ["1", "None"]
    assert rank_documents(docs, items.limit(0)).count() == 0 == rank_documents(docs.limit(0), items).count()


def _base_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return sorted(found)


def test_personal_data_matches_the_patterns_on_random_texts():
    rng, spans = random.Random(5), personal_spans()
    pieces = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+", "1", "22", "255", "256", "4111", "0", "(", ")", "é", "😀", "@x.y",
              "1.2.3.4", "4111111111111111", "+1 555 010 0199"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 40)))
        assert [s for s in spans(text) if s[0] in jobs.BASE_KINDS] == [(k, s, e) for s, _, k, e in _base_spans(text)], text


@pytest.mark.parametrize("text, expected", [
    ("see ftp://ann:pw1@host.example/x", ("login", 4, 30)),
    ("IBAN: GB82 WEST 1234 5698 7654 32.", ("iban", 6, 33)),
    ("IBAN: GB83 WEST 1234 5698 7654 32.", None),
    ("Passport no. AB1234567", ("account", 13, 22)),
    ('token = "04dbebab91ab85"', ("secret", 9, 23)),
    ("the tokens = many and accounts of 2023", None),
])
def test_announced_identifiers(text, expected):
    assert [s for s in personal_spans()(text) if s[0] not in jobs.BASE_KINDS] == ([expected] if expected else [])


def test_check_digits():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert iban_valid("DE89370400440532013000") and not iban_valid("DE88370400440532013000")


@pytest.mark.parametrize("unit", ["@", "a@", "1", "1.", "1 ", "+1", "+1 ", "token=", "://a", "iban ", "a.b", "0.0.0.0"])
def test_no_text_takes_long(unit):
    start = time.process_time()
    personal_spans()(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 10


def test_personal_data_of_a_table(spark, docs, texts):
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts) and not any(found.values())
    assert find_personal_data(docs.limit(0)).count() == 0


def _variants(docs: list[tuple[int, str | None]]) -> dict[str, tuple]:
    n = Counter()
    for i, text in docs:
        for word in map(_lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += len(word) >= 7
    n = {w: k for w, k in n.items() if k >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]

    beside = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in beside.items() if v and n[v[0]] >= 10 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n[w], len(beside[w]), n.get(form.get(w))) for w in n}


def test_spelling_variants_match_brute_force(spark, docs, texts):
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts)]
    # A chain of forms, repeated letters, and ties.
    rows += [(1000 + i, t) for i, t in enumerate([
        "chainsaw " * 2 + "chainsaws " * 25 + "chainsawsy " * 300 + "balloon balloon baloon! baloon! ballloon ballloon",
        "tieword tieword atieword atieword btieword btieword " + "aaaaaaa " * 3 + "aaaaaaaa " * 40, "longest" * 2000 + " x",
        "longest" * 2000 + " y"])]
    found = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = _variants(rows)
    assert {r.word: tuple(r) for r in found} == expected and len(found) == len(expected)
    assert expected["chainsaw"][1:3] == ("chainsaws", "chainsawsy")
    assert spelling_variants(docs.limit(0)).count() == 0


def test_queries_over_stored_tables(spark, docs, texts, scratch):
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts)] + [(9000, "Mail ann@example.com or +1 (487) 555-7209, ann@b.c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, jobs.ranked_documents(spark, scratch).collect())) == _ranking(rows, [(1, texts[1])], 20)
    assert {r.word: tuple(r) for r in jobs.word_variants(spark, scratch).collect()} == _variants(rows)
    row = jobs.personal_data(spark, scratch).where("doc_id = 9000").first()
    listed = "email:5:20,phone:24:41,email:43:50"
    assert tuple(row) == (9000, 2, 0, 0, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
