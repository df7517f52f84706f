"""Corpus jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as
``<name>.parquet``.  Rows held out from training are told by a checksum of their id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsmith.llm.exact_search import exact_top_k
from chartsmith.llm.language_mix import fit_language_model, identify_languages
from chartsmith.llm.lexical_search import rank_documents
from chartsmith.llm.licenses import scan_licenses
from chartsmith.llm.main_text import extract_main_text
from chartsmith.llm.order_minhash import near_duplicates
from chartsmith.llm.packing import pack_pieces, tokenize_pieces
from chartsmith.llm.personal_data import BASE_KINDS, find_personal_data, span_list, spans_of
from chartsmith.llm.prefix_hashes import fingerprint_neighbours
from chartsmith.llm.quality import fit_quality_model, score_quality
from chartsmith.llm.repeated_text import remove_repeats
from chartsmith.llm.source_mix import mix_sources, word_count
from chartsmith.llm.spelling import spelling_variants

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_fold("doc_id", 4) != 2))
    return identify_languages(docs, model).withColumn("held_out", _fold("doc_id", 4) == 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = (labels.where(_fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
             .join(docs.select("doc_id", "text"), "doc_id"))
    scored = score_quality(docs, fit_quality_model(known, order="doc_id"))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 4096 as can be found."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenize_pieces(_table(spark, data_dir, "documents"), tokenizer))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight."""
    return mix_sources(_table(spark, data_dir, "documents"), word_count(F.col("text")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return exact_top_k(rows.where(F.col("vec_id") % 50 == 0), rows, 5)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy edited in its last third."""
    return fingerprint_neighbours(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document, with matched share and span."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings earlier documents hold."""
    return remove_repeats(_table(spark, data_dir, "documents"), with_text=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    counts = [F.size(spans_of("spans", kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list("spans", BASE_KINDS), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the documents with its usual spelling."""
    return spelling_variants(_table(spark, data_dir, "documents"))
