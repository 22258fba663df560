"""Remove long passages that stand more than once in a corpus, to the byte.

The text after each chosen place (see ``anchors``) is an entry of a sparse suffix index. New
batches of entries are sorted by content into a level of their own, scanned for entries that
other levels hold too, and levels of equal size merge, so the number of levels stays
logarithmic in the number of batches. Entries found whole elsewhere are settled at once. Those
that share only a part are split into blocks and then into single windows, which are few: they
lie where a repeated passage begins or ends.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.anchors import window_groups
from flowcast.llm.columns import ship_package, with_results
from flowcast.session import run_folder

#: Windows in a block of a partly repeated entry.
BLOCK = 24
#: Copies of one text that a task may get.
COPIES = 1000


def digest(data: memoryview, salt: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, salt) - 2**63


def entries(texts: DataFrame, size: int) -> DataFrame:
    """One row for each group of windows: a digest of all its bytes, one of its chosen string, and where it stands."""
    def run(batches):
        for batch in batches:
            rows = []
            for text, n_bytes, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = t.encode()
                view = memoryview(raw)
                for place, first, last in zip(*(x.tolist() for x in window_groups(raw, size))):
                    rows.append((digest(view[first:last + size], place - first), digest(view[place:place + 64]), text, n_bytes, place, first, last))
                if len(rows) > 200_000:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    def batch_of(rows):
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["entry", "anchor", "text_id", "n_bytes", "place", "first", "last"])

    return texts.mapInArrow(run, "entry long, anchor long, text_id long, n_bytes long, place long, first long, last long")


class SuffixLevels:
    """Levels of the index: each entry once, with how often it stands in the texts and one of its places."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.levels, self.written = spark, folder, [], 0

    def add(self, batch: DataFrame) -> None:
        """Sort a batch into a new level, then merge levels while two have the same number of batches."""
        where = F.struct("text_id", "n_bytes", "place", "first", "last")
        level, size = self.store(batch.groupBy("entry").agg(F.count("*").alias("n"), F.first("anchor").alias("anchor"), F.min(where).alias("at"))), 1
        while self.levels and self.levels[-1][0] == size:
            size, older = size * 2, self.levels.pop()[1]
            level = self.store(self.merged(level.unionAll(older)))
        self.levels.append((size, level))

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("entry").agg(F.sum("n").alias("n"), F.first("anchor").alias("anchor"), F.min("at").alias("at"))

    def store(self, level: DataFrame) -> DataFrame:
        path = f"{self.folder}/level-{self.written}"
        self.written += 1
        level.write.parquet(path)
        return self.spark.read.parquet(path)

    def all(self) -> DataFrame:
        """Every entry once, over all levels."""
        rows = self.levels[0][1]
        for _, level in self.levels[1:]:
            rows = rows.unionAll(level)
        return rows if len(self.levels) == 1 else self.merged(rows)


def blocks(contexts: DataFrame, size: int) -> DataFrame:
    """For each block of an entry's windows, digests of the bytes they share and of all their bytes (if all are there)."""
    def run(batches):
        for batch in batches:
            rows = []
            for entry, place, raw in zip(*(batch.column(k).to_pylist() for k in range(3))):
                view, windows = memoryview(raw), len(raw) - size + 1
                for block in range(max(0, place - windows + 1) // BLOCK, place // BLOCK + 1):
                    high = place - block * BLOCK
                    low = high - BLOCK + 1
                    whole = digest(view[low:high + size], block) if low >= 0 and high < windows else None
                    rows.append((entry, block, digest(view[high:low + size], block), whole))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["entry", "block", "core", "whole"])

    return contexts.select("entry", "place", "raw").mapInArrow(run, "entry long, block long, core long, whole long")


def windows_of(contexts: DataFrame, size: int) -> DataFrame:
    """A digest of every window in the listed blocks of an entry."""
    def run(batches):
        for batch in batches:
            rows = []
            for entry, place, raw, listed in zip(*(batch.column(k).to_pylist() for k in range(4))):
                view, windows = memoryview(raw), len(raw) - size + 1
                for block in listed:
                    high = place - block * BLOCK
                    rows += [(entry, w, digest(view[w:w + size])) for w in range(max(0, high - BLOCK + 1), min(windows - 1, high) + 1)]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["entry", "start", "window"])

    return contexts.select("entry", "place", "raw", "listed").mapInArrow(run, "entry long, start long, window long")


def cut(raw: bytes, ranges: list[dict] | None, size: int) -> tuple[bytes, int]:
    """The bytes outside all windows that start in ``ranges``, and the number of stretches taken out."""
    out, done, spans, end = [], 0, 0, -1
    for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
        if first > end:
            out.append(raw[done:first])
            spans += 1
        end = max(end, last + size)
        done = end
    return b"".join([*out, raw[done:]]), spans


def remove_repeats(docs: DataFrame, size: int = 400, text: str = "text", batches: int = 2) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_spans`` and ``kept``, each text's UTF-8 bytes without repeated passages.

    A byte goes if a string of ``size`` bytes that covers it also starts at any other place in
    the texts, the same text included. Null counts as empty; shorter texts stay whole; repeated
    rows lose every passage of that length. Texts are known by a 64-bit hash and their length.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text_key = [F.xxhash64(F.col(text)).alias("text_id"), F.octet_length(F.col(text)).cast("long").alias("n_bytes")]
    texts = docs.where(F.octet_length(F.col(text)) >= size).select(*text_key, F.col(text).alias("t"))
    found = stored(entries(texts, size), "entries")
    index = SuffixLevels(spark, folder)
    for batch in range(batches):
        index.add(found.where(F.pmod(F.xxhash64("text_id"), F.lit(batches)) == batch))
    known = index.all()

    # entries whose chosen string also stands in another entry may share a part of their windows
    contested = known.groupBy("anchor").agg(F.count("*").alias("others")).where("others > 1").select("anchor")
    partial = known.join(contested, "anchor").select("entry", "n", "at.*")
    sliced = texts.join(partial.groupBy("text_id", "n_bytes").agg(F.collect_list(F.struct("entry", "n", "place", "first", "last")).alias("parts")), ["text_id", "n_bytes"])
    pieces = F.transform("parts", lambda p: F.struct(p["entry"].alias("entry"), p["n"].alias("n"), (p["place"] - p["first"]).alias("place"), p["first"].alias("first"),
                                                     F.substring(F.encode("t", "UTF-8"), (p["first"] + 1).cast("int"), (p["last"] - p["first"] + size).cast("int")).alias("raw")))
    contexts = stored(sliced.select("text_id", "n_bytes", F.explode(pieces).alias("p")).select("text_id", "n_bytes", "p.*").dropDuplicates(["entry"]), "contexts")

    shared = stored(blocks(contexts, size), "blocks")
    alike = shared.groupBy("core", F.coalesce("whole", F.xxhash64("entry", "block")).alias("whole")).agg(
        F.count("*").alias("n"), F.min(F.struct("entry", "block")).alias("one"))
    alike = stored(alike, "alike")
    mixed = alike.groupBy("core").agg(F.count("*").alias("others")).where("others > 1").select("core")
    listed = alike.join(mixed, "core").select("one.*").groupBy("entry").agg(F.collect_list("block").alias("listed"))
    single = stored(windows_of(contexts.join(listed, "entry"), size), "windows")
    twice = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")

    place = contexts.where("n = 1").select("entry", "text_id", "n_bytes", "place", "first", (F.octet_length("raw") - size).alias("span"))
    whole = shared.join(alike.where("n > 1").select("whole"), "whole").join(place, "entry").select(
        "text_id", "n_bytes", (F.col("first") + F.col("place") - F.col("block") * BLOCK - BLOCK + 1).alias("first"),
        (F.col("first") + F.col("place") - F.col("block") * BLOCK).alias("last"))
    some = single.join(twice, "window").join(place, "entry").select("text_id", "n_bytes", (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("start")).alias("last"))
    full = found.join(known.where("n > 1").select("entry"), "entry").select("text_id", "n_bytes", "first", "last")
    ranges = full.unionAll(whole).unionAll(some).groupBy("text_id", "n_bytes").agg(F.collect_set(F.struct("first", "last")).alias("__ranges"))

    plain = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_bytes"], F.xxhash64(F.col(text)).alias("__text"),
                        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"))
    # copies of one text may be a third of all rows: the more there are, the more tasks share them
    many = docs.groupBy(*text_key).agg(F.ceil(F.count("*") / COPIES).alias("__tasks")).where("__tasks > 1")
    many = stored(many.withColumnRenamed("text_id", "__text"), "many")
    tasks = F.coalesce("__tasks", F.lit(1))
    dealt = plain.join(many, ["__text", "n_bytes"], "left").withColumn("__task", F.monotonically_increasing_id() % tasks).drop("__tasks")
    spread = (ranges.withColumnRenamed("text_id", "__text").join(many, ["__text", "n_bytes"], "left")
              .withColumn("__task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("__tasks"))
    joined = dealt.join(spread, ["__text", "n_bytes", "__task"], "left").drop("__task")

    def make():
        def run(texts, ranges):
            rows = []
            for t, r in zip(texts, ranges):
                kept, spans = cut((t or "").encode(), r, size)
                rows.append({"n_spans": spans, "kept": kept})
            return rows
        return run

    return with_results(joined, [F.col(text), F.col("__ranges")], "n_spans long, kept binary", make).drop("__text", "__ranges")
