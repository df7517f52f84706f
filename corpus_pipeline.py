"""Turn raw documents into packed token sequences for language-model training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in the
columns they came in; the last returns the packed pieces.  ``run`` writes every stage's
result to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.llm.language_mix import UNDETERMINED, fit_language_model, identify_languages
from chartsmith.llm.order_minhash import near_duplicates, sent_if_few
from chartsmith.llm.packing import pack_pieces, tokenize_pieces
from chartsmith.llm.repeated_text import remove_repeats
from chartsmith.llm.source_mix import mix_sources, word_count
from chartsmith.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _few_rows_at_once(spark: SparkSession) -> None:
    """Documents are long: hand a thousand to Python at a time, not Spark's usual ten thousand."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language and set ``lang`` to the main one found."""
    _few_rows_at_once(spark)
    model = fit_language_model(docs)
    found = identify_languages(docs, model, carry=("text", "source", "n_chars"))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates.

    Documents are told apart by id and text together, so those without an id, or with an id
    that others have too, go only if another document is like them.
    """
    _few_rows_at_once(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed, doc_id="_key").withColumnRenamed("doc_id", "_key").checkpoint()
    gone = classes.where("_key != class_id").select("_key").distinct().checkpoint()
    repeated = classes.where("_key = class_id").groupBy("_key").count().where("count > 1").select("_key").checkpoint()
    # Only rows that repeat another are sorted; the texts of all others stay where they are.
    once = keyed.join(sent_if_few(gone.union(repeated)), "_key", "left_anti")
    repeat = F.row_number().over(Window.partitionBy("_key", "doc_id").orderBy("source"))
    first = keyed.join(sent_if_few(repeated), "_key", "left_semi").withColumn("_nth", repeat).where("_nth = 1")
    return once.select(*COLUMNS).union(first.select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove strings an earlier document holds; documents without any text left go."""
    cut = remove_repeats(docs).where(F.trim("text") != "").select("doc_id", "text")
    return (cut.join(docs.select("doc_id", "lang", "source"), "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their targets.

    A document stands in the result once for every time the mix takes it; the one at the end
    of a source's budget is kept whole.
    """
    taken = mix_sources(docs, word_count(F.col("text"))).where("taken > 0")
    times = taken.select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return (docs.join(times, "doc_id").withColumn("_nth", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenize_pieces(docs, tokenizer))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
