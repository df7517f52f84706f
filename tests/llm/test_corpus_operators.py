"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartsmith.llm.exact_search import exact_top_k
from chartsmith.llm.language_mix import fit_language_model, identify_languages
from chartsmith.llm.licenses import scan_licenses, whole_texts
from chartsmith.llm.main_text import main_text
from chartsmith.llm.order_minhash import (_between_classes, _described, aligned_similarity, bit_sets, near_duplicates,
                                          shingles, smallest)
from chartsmith.llm.packing import pack_pieces, plan_sequences, tokenize_pieces
from chartsmith.llm.prefix_hashes import PrefixHashes, fingerprint_neighbours
from chartsmith.llm.quality import fit_quality_model, score_quality
from chartsmith.llm.repeated_text import remove_repeats
from chartsmith.llm.source_mix import mix_sources, word_count
from chartsmith.llm.word_tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, _key string, part int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(rng: random.Random, n: int, letters: str = "abcdeimnorst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, shared passages, empty, null, one letter and a long one."""
    rng = random.Random(4)
    passage = _words(rng, 15)
    found = {i: _words(rng, rng.randint(1, 120)) for i in range(40)}
    found |= {i: f"{_words(rng, 20)} {passage} {_words(rng, 9)}" for i in range(40, 50)}
    found |= {50: found[3], 51: found[45], 52: None, 53: "", 54: "a", 55: "é" * 70, 56: "x " * 200, 57: "x " * 90,
              58: _words(rng, 9000), 59: "  \n\t ", 60: "!!! 123"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "k", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_removed_strings_match_brute_force(docs, texts):
    found, seen = {r.doc_id: r for r in remove_repeats(docs).collect()}, set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        grams = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, gram in enumerate(grams):
            gone[k:k + 50] |= gram in seen
        seen.update(grams)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), gone.sum())
        assert found[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates(spark, docs, texts):
    rng = random.Random(8)
    long = _words(rng, 200).split()
    edited = [*long[:90], "changed", *long[91:]]
    extra = [(100, " ".join(long)), (101, " ".join(edited).upper() + "!"), (101, " ".join(edited).upper() + "!")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    found = {r.doc_id: r.class_id for r in near_duplicates(rows).collect()}
    same = {50: 3, 51: 45, 53: 52, 59: 52, 101: 100}
    assert found == {i: same.get(i, i) for i in [*texts, 100, 101]}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_a_large_group_of_near_copies(spark):
    """Most pairs of these made-up copies are just too different, so that few links join them."""
    rng = random.Random(12)
    base, rows = _words(rng, 150).split(), []
    for i in range(500):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(2, 4)):
            words[at] = f"w{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    value, counts = shingles([text.encode() for _, text in rows])
    parts = np.split(value, np.cumsum(counts)[:-1])
    label = list(range(len(rows)))
    for i in label[:]:
        for j in range(i):
            if label[i] != label[j] and aligned_similarity(parts[i], parts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(label))


def test_texts_that_share_a_passage_are_not_paired(spark):
    """Every four of these made-up texts hold the same passage, a fifth of each; no count of some texts only tells."""
    rng = random.Random(4)
    passages = [" ".join(f"p{rng.randrange(10**9)}" for _ in range(15)) for _ in range(3000)]
    rows = [(i, " ".join(f"w{rng.randrange(10**9)}" for _ in range(40)) + " " + passages[i // 4]) for i in range(12000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, "doc_id").checkpoint()
    classes = _described(texts).select("whole", F.col("doc_id").alias("id"), F.col("doc_id").alias("label"))
    assert _between_classes(texts, classes, 0.8).count() == 0


def test_similar_texts_share_enough_of_their_smallest_shingles():
    rng = np.random.default_rng(3)
    for _ in range(300):
        one, more = rng.integers(0, 2**63, rng.integers(1, 120), np.uint64), rng.integers(0, 2**63, 60, np.uint64)
        other = np.concatenate([one[rng.integers(0, len(one) // 8 + 1):], more[:rng.integers(0, len(one) // 8 + 1)]])
        if aligned_similarity(one, other) >= 0.8:
            doc, kept, common = smallest(np.concatenate([one, other]), np.array([len(one), len(other)]), 0.8)
            assert len(np.intersect1d(kept[doc == 0], kept[doc == 1])) >= common.max()


def test_alignment_respects_order():
    one = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(one, one) == 1
    assert aligned_similarity(one, np.delete(one, range(10))) == 0.9
    assert aligned_similarity(one, one[::-1].copy()) < 0.1


def test_tokens_equal_the_definition(texts):
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    fast, plain, rng = WordTokenizer(definition), Tokenizer.from_str(definition), random.Random(2)
    odd = ["".join(rng.choices("aabceinorstTHE'sé  ,.!1²½Ⅷ_\n\x01\x1cΣσİ中́🙂", k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [*odd, *(t or "" for t in texts.values())]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_whole(docs, texts):
    rows = pack_pieces(tokenize_pieces(docs, TOKENIZER)).toPandas()
    assert set(rows["doc_id"]) == set(texts) and (rows["length"] <= 4096).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 4096
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 4096)
    assert pack_pieces(tokenize_pieces(docs.limit(0), TOKENIZER)).count() == 0


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for capacity in (10, 50, 300):
        counts = np.concatenate([[0], rng.integers(0, 30, capacity) * (rng.random(capacity) < 0.5)]).astype(int)
        plan, sequences = plan_sequences(counts, capacity)
        fill, placed = np.zeros(sequences, int), np.zeros(capacity + 1, int)
        for i, (length, rank, first, each, _) in enumerate(plan):
            end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
            np.add.at(fill, first + np.arange(end - rank) // each, length)
            placed[length] += end - rank
        assert (placed == counts).all() and (fill <= capacity).all()
        assert sequences <= 1.25 * np.ceil((counts * np.arange(capacity + 1)).sum() / capacity) + 1


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mix_sources(docs, word_count(F.col("text"))).toPandas()
    again = mix_sources(docs.repartition(3), word_count(F.col("text"))).toPandas()
    assert rows.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    total = rows.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert np.allclose(total["taken"], total["target"], atol=1)
    assert np.isclose(total["target"].sum(), 1.5 * rows["size"].sum())
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 12) * (rng.random(12) < 0.4 + 0.6 * (i % 2))]) for i in range(120)]
    rows += [(200, rows[5][1]), (201, None), (202, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_top_k(frame.where("vec_id % 10 = 0"), frame, 4).toPandas().sort_values(["query_id", "rank"])
    vectors = {i: np.array(v + [0] * (12 - len(v))) for i, v in rows if v is not None}
    for query, got in found.groupby("query_id"):
        want = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query)[:4]
        assert list(zip(-got["score"], got["vec_id"])) == want
    assert exact_top_k(frame.limit(0), frame, 4).count() == 0


def test_prefix_hashes_find_common_extensions():
    one, other = PrefixHashes("say: the cat sat on the mat"), PrefixHashes("the cat sat on a mat")
    assert one.common_extension(5, other, 0) == len("the cat sat on ")
    assert one.same(5, other, 0, 7) and not one.same(4, other, 0, 7)


def test_fingerprints_follow_descending_ids(docs, texts):
    found = {r.doc_id: r for r in fingerprint_neighbours(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, head = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 3] + head[:len(text) // 3]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1 and (found[i].near_edited > 0.2 or len(text) < 3)
    assert found[3].fingerprint == found[50].fingerprint and found[52].fingerprint == found[53].fingerprint
    assert fingerprint_neighbours(docs.limit(0)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(6)
    make = {"aa": lambda: _words(rng, 40, "abcdef"), "bb": lambda: _words(rng, 40, "uvwxyz")}
    known = spark.createDataFrame([(i, make[k](), k) for i in range(30) for k in make], "doc_id long, text string, lang string")
    model = fit_language_model(known)
    asked = [(1, make["aa"]()), (2, make["bb"]()), (3, f"{make['aa']()} {make['bb']()} {make['bb']()}"), (4, None), (5, "12 !"), (6, "")]
    frame = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, sorted(r.languages)) for r in identify_languages(frame, model).collect()}
    nothing = ("und", [])
    assert found == {1: ("aa", ["aa"]), 2: ("bb", ["bb"]), 3: ("bb", ["aa", "bb"]), 4: nothing, 5: nothing, 6: nothing}
    empty = fit_language_model(known.limit(0))
    assert {r.lang_pred for r in identify_languages(frame, empty).collect()} == {"und"}


def test_languages_are_learned_from_all_texts(spark):
    known = spark.range(9000).selectExpr("'abcd' as text", "'aa' as lang")
    learned = fit_language_model(known).log_prob.astype(float)
    # A gram seen in n texts is (n + 0.5) / 0.5 times as likely as one never seen.
    assert round((np.exp(learned.max() - learned.min()) - 1) / 2) == 9000


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    make = [lambda: " ".join(w + "!!" for w in _words(rng, 30).upper().split()), lambda: _words(rng, 30)]
    rows = [(i, make[i % 2](), i % 2) for i in range(300)]
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = fit_quality_model(frame.where("doc_id < 200"), order="doc_id")
    found = {r.doc_id: r.score for r in score_quality(frame, model).collect()}
    assert all((found[i] > 0.5) == bool(label) for i, _, label in rows[200:])
    assert found[900] == found[901] and 0 <= found[900] <= 1
    untrained = fit_quality_model(frame.limit(0))
    assert {r.score for r in score_quality(frame, untrained).collect()} == {0.5}


def test_licenses_with_spans(spark):
    notice = "Licensed under the Apache License,\n Version 2.0"
    rows = [(1, f"Größe é {notice}. More text"), (2, "the license of the town"), (3, None), (4, ""), (5, "All rights reserved")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "Apache-2.0"), (5, "All-rights-reserved")]
    assert rows[0][1][found[0].start:found[0].end] == notice and found[0].coverage == 1


def test_main_text_of_pages():
    """The pages are made up for the test."""
    story = "It was the best of times and it was the worst of times, as they say in the book of the city."
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><a href=/>Home</a> <a href=/x>News</a></nav>
        <article><h1>A &amp; B</h1><p>{story}<p>Short.<br>Line&nbsp;two</p><div class="share-bar">Tell a friend</div>
        <form><p>{story}</p></form><section class="comments"><p>{story}</p></section></article>
        <aside>{story}</aside><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == f"A & B\n{story}\nShort. Line two"
    bare = f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{story}</p><p>{story}</p><ul><li><a href=3>Next page</a></ul>"
    assert main_text(bare) == f"{story}\n{story}"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


def test_article_keeps_sentences_with_links():
    """The page is made up for the test."""
    linked = "The town council met <a href=/c>the builders of the new bridge</a> on Monday and asked for a later date for it."
    page = f"<article><h1>Bridge</h1><p><a href=/a>By A. Writer</a></p><p>{linked}</p><p>See <a href=/b>the plans</a>.</p></article>"
    plain = "The town council met the builders of the new bridge on Monday and asked for a later date for it."
    assert main_text(page) == f"Bridge\n{plain}\nSee the plans."


def test_wrappers_around_the_page_hide_nothing():
    """The pages are made up for the test."""
    story = "It was the best of times and it was the worst of times, as they say in the book of the city."
    comments = f"<section class=comments><article><p>{story} No!</p></article></section>"
    for inner in (f"<article><p>{story}</p></article>", f"<main><p>{story}</p></main>", f"<div><p>{story}</p></div>"):
        for page in (f"<form>{inner}</form>", f'<div class="content has-sidebar">{inner}</div>',
                     f'<form><div class="has-sidebar"><nav><a href=/>Home</a></nav>{inner}</div></form>'):
            assert main_text(f"<body>{page}<footer>Imprint</footer></body>") == story
    assert main_text(f"<article><p>{story}</p></article>{comments}") == story
    assert main_text(f"<div><p>{story}</p></div>{comments}") == story


@pytest.mark.parametrize("story", [
    "Городской совет встретился в понедельник со строителями нового моста и попросил их перенести открытие на весну.",
    "Το δημοτικό συμβούλιο συναντήθηκε τη Δευτέρα με τους κατασκευαστές της νέας γέφυρας και ζήτησε νέα ημερομηνία.",
    "市议会星期一会见了新桥的建设者，并要求他们把开放日期推迟到春天。" * 3,
])
def test_main_text_in_any_language(story):
    """The pages are made up for the test."""
    assert main_text(f"<div><a href=1>1</a> <a href=2>2</a></div><div><p>{story}</p><p>{story}</p></div>") == f"{story}\n{story}"


def test_whole_licenses_and_their_versions(spark):
    """The documents around the licence texts are made up for the test."""
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation; either version {} of the License")
    rows = {"GPL-2.0": notice.format(2), "GPL-3.0": notice.format(3)}
    whole = {f"{name} whole": f"Copyright 2020 A. Writer\n\n{text}\nThe end." for name, (text,) in whole_texts().items()}
    found = scan_licenses(spark.createDataFrame([*rows.items(), *whole.items()], "doc_id string, text string")).collect()
    assert {r.doc_id for r in found} == {*rows, *whole} and len(found) == len(rows) + len(whole)
    for r in found:
        assert r.license == r.doc_id.removesuffix(" whole") and r.coverage > 0.97
        if r.doc_id in whole:
            assert r.end - r.start > 0.97 * len(whole_texts()[r.license][0].strip())


def test_bit_sets_of_near_texts_differ_no_more_than_the_texts():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        one = draw.integers(0, 2**63, size).astype(np.uint64)
        other = np.concatenate([one[size // 5:], draw.integers(0, 2**63, size // 7).astype(np.uint64)])
        bits = bit_sets(np.concatenate([one, other]), np.array([len(one), len(other)]))
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(one, other))
