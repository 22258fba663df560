"""Group documents whose sets of word shingles are nearly the same.

Each set has a signature of ``SYMBOLS`` minimum hashes cut to 16 bits. The signature is split
into chunks; by the pigeonhole principle, two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` symbols have a chunk with at most ``ERRORS`` differences. Leaving out
each symbol of a chunk in turn names all such cases, so a plain join on the rest finds them.
Links are then confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.columns import send_few_rows, ship_package
from flowcast.llm.graph import connected_components
from flowcast.llm.words import WordHashes, mix, shingles, spaced_words
from flowcast.session import run_folder

CHUNKS, CHUNK, ERRORS = 8, 5, 1
SYMBOLS = CHUNKS * CHUNK


def signature(items: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each multiplier, cut to 16 bits."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(items), 16384):
        low = np.minimum(low, np.multiply.outer(items[k:k + 16384], multipliers).min(0))
    return (mix(low) & np.uint64(0xFFFF)).astype(np.int32)


def shingle_set(text: str | None, hashes: WordHashes, size: int) -> np.ndarray:
    return np.unique(shingles(hashes.of(spaced_words(text)), size))


def name_of(items: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63


def describe(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id, n_shingles, node, signature`` of every document; equal sets share a node."""
    def run(batches):
        hashes = WordHashes()
        multipliers = np.random.default_rng(7).integers(0, 2**63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for t in batch.column(1).to_pylist():
                items = shingle_set(t, hashes, size)
                counts.append(len(items))
                nodes.append(name_of(items) if len(items) else None)
                signatures.append(signature(items, multipliers) if len(items) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                                             names=["id", "n_shingles", "node", "signature"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, "id long, n_shingles long, node long, signature array<int>")


def sets_of(texts: DataFrame, size: int) -> DataFrame:
    """``node, items`` for rows of ``node, text``; a text that is not that node's is left out."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            nodes, sets = [], []
            for node, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                items = shingle_set(t, hashes, size)
                if name_of(items) == node:
                    nodes.append(node)
                    sets.append(items.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "items"])

    return texts.mapInArrow(run, "node long, items array<long>")


def sharing_differences(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` in different components that can be similar, from their differences to a hub.

    ``sets`` has ``a, b, component, x, y``: a document, its hub, and both sets. Two sets are similar
    only if they differ in at most ``t = (100 - percent) / (100 + percent)`` of their summed sizes.
    One of the two is not similar to the hub, so they must differ from it in common items, at least
    ``(d1 + d2 - t) / 2`` of their ``d1`` and ``d2`` differences. With the differences from the rarest
    to the most common, such a pair has one in common among the first ``d - that + 1`` of each.
    """
    items = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    rows = (sets.select(F.col("b").alias("hub"), "a", "component", F.size("x").alias("n"), items.alias("items"))
            .select("hub", "a", "component", "n", F.size("items").alias("d"), F.explode("items").alias("item")))
    uses = rows.groupBy("hub", "item").agg(F.count("*").alias("uses")).where("uses > 1")
    # differences that no other document has stand before all others, so they only count
    shared = rows.join(uses, ["hub", "item"]).withColumn("own", F.col("d") - F.count("*").over(Window.partitionBy("hub", "a")))
    order = Window.partitionBy("hub", "a").orderBy("uses", "item")
    rows = shared.withColumn("rank", F.col("own") + F.row_number().over(order) - 1).drop("uses", "own")
    other = rows.select("hub", "item", *[F.col(c).alias(f"{c}_2") for c in ("a", "component", "n", "d", "rank")])
    apart = f"floor((n + n_2) * {100 - percent} / {100 + percent})"
    common = f"ceil((d + d_2 - {apart}) / 2)"
    near = rows.join(other, ["hub", "item"]).where(f"component < component_2 and rank <= d - {common} and rank_2 <= d_2 - {common}")
    return near.select("a", F.col("a_2").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every document.

    Documents are linked if ``100 * common >= percent * all`` of their distinct runs of ``size``
    words (a shorter text is one run; A-Z in lower case, words between ASCII white space).
    ``component_id`` is the smallest key that links lead to, ``kept`` marks the document with that
    key. Null and empty texts are linked with nothing; a row without a key has no component and
    is kept. Rows that repeat a key are rows of their own in the result.

    Documents with equal sets count once in all joins. Within a bucket of candidates every
    document is compared with one hub rather than with each other. Documents that stay in
    different components are compared only if they differ from their hub in the same places,
    which loses no link, so a large group of copies costs about as much as its documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    send_few_rows(spark)
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(describe(docs, key, text, size), "described")
    classes = described.where("node is not null and id is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    symbols = [F.col("signature")[i] for i in range(SYMBOLS)]
    keys = [F.xxhash64(F.lit(c * CHUNK + left), *[symbols[c * CHUNK + i] for i in range(CHUNK) if i != left]) for c in range(CHUNKS) for left in range(CHUNK)]
    named = classes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    shared = named.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    grouped = stored(named.join(shared, "bucket"), "buckets")
    # the document that shares most buckets stands in the middle of its group and links to most of it
    central = grouped.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = grouped.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    members = stored(grouped.select("bucket", "node").join(hubs, "bucket"), "members")

    wanted = members.select("node").distinct().join(classes.select("node", "id"), "node")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, "id").select("node", "text")
    sets = stored(sets_of(texts, size), "sets")

    def with_sets(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs whose full sets are similar enough."""
        common = F.size(F.array_intersect("x", "y"))
        return with_sets(pairs).where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    links = stored(confirmed(members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()), "links-to-hubs")
    components = connected_components(links, f"{folder}/components-0")
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    apart = stored(placed.join(split, "bucket").select("node", "hub", "component").where("node != hub").distinct(), "apart")
    if not apart.isEmpty():
        differences = with_sets(apart.select(F.col("node").alias("a"), F.col("hub").alias("b"), "component"))
        links = links.unionAll(stored(confirmed(sharing_differences(differences, percent)), "links-aside"))
        components = connected_components(links, f"{folder}/components-1")

    joined = classes.select("node", "id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(first, "component").select("node", "component_id")
    result = described.select("id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest key."""
    groups = near_duplicate_groups(docs, size, percent, key, text)
    return docs.join(groups.where("not kept").select(key).distinct(), key, "left_anti").select(*docs.columns)
