"""The pipeline's near-duplicate stage on odd rows; the documents are made up for the test."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_near_copies


def test_only_near_copies_go(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [(1, long), (2, long + " end"), (2, "another text under the same id"), (3, "a text of its own"), (3, "a text of its own"),
             (None, "a text without an id"), (None, "one more text without an id"), (None, long)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r.text for r in keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(t for t in kept if not t.startswith("word")) == sorted({t for _, t in texts if not t.startswith("word")})
    assert sum(t.startswith("word") for t in kept) == 1
    assert keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0
