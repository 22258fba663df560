"""Clean a corpus for training: language, near duplicates, benchmark leaks, secrets, then tokens.

Each stage takes what the one before it kept. ``run`` writes every stage as Parquet under the
shared folder of the session and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.bpe import encode_texts
from flowcast.llm.decontamination import find_benchmark_items
from flowcast.llm.language_id import identify_language
from flowcast.llm.near_duplicates import drop_near_duplicates
from flowcast.llm.secret_scan import redact_secrets
from flowcast.session import run_folder

#: A text whose best language scores below this is taken for no language at all.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or look like none of the corpus's languages."""
    rows = docs.select(F.struct(*docs.columns).alias("__row"), "doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}"))
    scored = identify_language(rows, F.lit(True))
    return scored.where((F.col("lang_pred") == "und") | (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("__row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count their characters anew, if they were counted."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every text as packed 32-bit integers, beside the text that they decode to."""
    coded = encode_texts(docs.select("doc_id", "text", "lang", "source"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
