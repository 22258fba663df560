"""Jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.bpe import encode_texts
from flowcast.llm.decontamination import find_benchmark_items
from flowcast.llm.language_id import identify_language
from flowcast.llm.licenses import scan_licenses
from flowcast.llm.main_text import extract_main_text
from flowcast.llm.near_duplicates import near_duplicate_groups
from flowcast.llm.repeated_passages import remove_repeats
from flowcast.llm.secret_scan import KINDS, scan_secrets
from flowcast.llm.toxicity import score_toxicity
from flowcast.llm.vector_search import nearest_vectors
from flowcast.llm.warc import read_archives, write_archives
from flowcast.session import run_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row for held-out tests, from a checksum of its key."""
    return F.crc32(key.cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    return identify_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; fold 0 of 5 is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read(spark, data_dir, "labels").select("doc_id", "toxic"), lambda key: fold(key, 5) != 0)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, a digest of their places, and all spans."""
    found = scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined_spans(of(*KINDS[:3])), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: places of the naming phrases, labels and the best match."""
    found = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["base"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by inner product."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), lambda key: key % 100 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), size=2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that stand elsewhere too are taken out.

    ``text`` is what is left to read; a character that was cut in two shows as a replacement mark.
    """
    cleaned = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                          F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through archives: its payload's size and digest, and the page that holds the payload."""
    pages = read(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", "html")
    found = read_archives(write_archives(pages, run_folder(spark, "archives"))).where("problem is null")

    def page_id(name: str) -> Column:
        return F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("long").alias(name)

    return found.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to"))
