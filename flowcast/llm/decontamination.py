"""Find benchmark items that stand in documents, exactly or with small changes.

Windows as long as an item get a 64-bit SimHash over their shingles. An index over
blocks of the fingerprint, with all block values within the allowed errors, finds every item
within the radius; the exact weighted similarity of the shingle sets decides.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import ship_package
from flowcast.llm.words import WordHashes, mix, plain_words, shingles

SHINGLE = 5
#: Largest Hamming distance of fingerprints, and the blocks they are split into.
RADIUS = 18
BLOCKS = 8
#: Items that are sent to all tasks at once; more of them take further scans.
ITEMS_AT_ONCE = 20_000


def bits(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value as a row of -1 and 1."""
    return np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


class ItemIndex:
    """Benchmark items by length, each length with a block index over its fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shared: dict[int, int]):
        """``shared`` has the number of uses of each shingle that several items have."""
        hashes = WordHashes()
        self.short: dict[tuple[bytes, ...], list[int]] = {}
        for i, t in items:
            if 0 < len(words := plain_words(t)) < SHINGLE:
                self.short.setdefault(tuple(words), []).append(i)
        self.items = [(i, w, shingles(hashes.of(w), SHINGLE)) for i, w in ((i, plain_words(t)) for i, t in items) if len(w) >= SHINGLE]
        self.words = {w: hashes[w] for _, words, _ in self.items for w in words}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(sh for _, _, sh in self.items)]))
        self.weights = 1 / np.array([shared.get(s, 1) for s in self.known.tolist()], np.float64)
        self.by_length: dict[int, list[int]] = {}
        for k, (_, words, _) in enumerate(self.items):
            self.by_length.setdefault(len(words), []).append(k)
        self.tables = {}
        close = np.array([[bin(a ^ b).count("1") <= RADIUS // BLOCKS for b in range(256)] for a in range(256)])
        for length, own in self.by_length.items():
            prints = np.array([self.fingerprints(self.sums(self.items[k][2]), length - SHINGLE + 1)[0] for k in own])
            # for each block and value, the items whose block differs in few enough bits
            self.tables[length] = prints, [close[:, prints[:, b]] for b in range(BLOCKS)]

    def weigh(self, sh: np.ndarray) -> np.ndarray:
        """Shingles that several items share weigh less; those of no item have no weight of their own."""
        at = np.minimum(np.searchsorted(self.known, sh), len(self.known) - 1)
        return np.where(self.known[at] == sh, self.weights[at], 0.0)

    def sums(self, sh: np.ndarray) -> np.ndarray:
        """Running sums of the shingles' bits."""
        return np.concatenate([np.zeros((1, 64), np.float32), np.cumsum(bits(mix(sh)), axis=0)])

    def fingerprints(self, sums: np.ndarray, size: int) -> np.ndarray:
        """SimHash of every window of ``size`` shingles, as 8 bytes each. All shingles count alike, so
        a fingerprint does not depend on the other items."""
        return np.packbits(sums[size:] - sums[:-size] > 0, axis=1)

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weight of the common shingles over the weight of all; those not in the item weigh as much as its own on average."""
        own, window = np.unique(item), np.unique(window)
        weights, common = self.weigh(own), np.isin(own, window, assume_unique=True)
        return float(weights[common].sum() / (weights.sum() + (len(window) - common.sum()) * weights.mean()))

    def touches(self, words: list[bytes]) -> bool:
        """Whether a text has any shingle of an item; words of no item need no hash for that."""
        sh = shingles(np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words)), SHINGLE)
        return bool(len(self.known)) and bool((self.known[np.minimum(np.searchsorted(self.known, sh), len(self.known) - 1)] == sh).any())

    def find(self, sh: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """For each item in a text, its best similarity and the first word of that window.

        A window similar enough to an item has at least one of its shingles, so only windows
        around such shingles are looked at.
        """
        found: dict[int, tuple[float, int]] = {}
        if not len(self.known) or not len(sh):
            return found
        hits = np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, sh), len(self.known) - 1)] == sh)
        if not len(hits):
            return found
        longest = max(self.by_length)
        breaks = np.flatnonzero(np.diff(hits) > longest) + 1
        for part in np.split(hits, breaks):
            low = max(0, int(part[0]) - longest)
            near = sh[low:int(part[-1]) + longest]
            sums = self.sums(near)
            for length, own in self.by_length.items():
                size = min(length - SHINGLE + 1, len(near))  # a text shorter than the item is one window
                prints, table = self.tables[length]
                windows = self.fingerprints(sums, size)
                maybe = np.zeros((len(windows), len(own)), bool)
                for b in range(BLOCKS):
                    maybe |= table[b][windows[:, b]]
                at, item = np.nonzero(maybe)
                distance = np.bitwise_count(windows[at] ^ prints[item]).sum(1)
                for w, i in zip(at[distance <= RADIUS].tolist(), item[distance <= RADIUS].tolist()):
                    score = self.similarity(near[w:w + size], self.items[own[i]][2])
                    name = self.items[own[i]][0]
                    if score >= least and score > found.get(name, (0.0, 0))[0]:
                        found[name] = score, low + w
        return found


def item_shingles(batches):
    """``i, text, s``: the shingles of every item, with a hash of its words in order."""
    hashes = WordHashes()
    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = plain_words(t)
            if len(words) >= SHINGLE:
                values = hashes.of(words)
                own, whole = np.unique(shingles(values, SHINGLE)), shingles(values, len(words)).view(np.int64)[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), x, np.int64)) for x in (i, whole)] + [pa.array(own.view(np.int64))], names=["i", "text", "s"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item_id, similarity, first_word``: one row for each document and benchmark item in it.

    Shingles have five words. Fewer words are one shingle of their own, so an item of so few words is found
    only in documents that say nothing else. Texts without words match nothing. Shingles that
    stand in several different items weigh less, counted over the whole benchmark; an item listed
    twice counts once. Equal similarities give the first of their places. Items go to the tasks in
    blocks of bounded size, one scan of the documents for each block. Repeated documents give repeated rows; documents without an item give none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t")).where("i is not null and t is not null").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id long, similarity double, first_word long"
    of_items = items.mapInArrow(item_shingles, "i long, text long, s long")
    uses = of_items.select("text", "s").distinct().groupBy("s").count().where("count > 1")
    result = None
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("i"), F.lit(blocks)) == block
        rows = items.where(in_block).collect()
        shared = uses.join(of_items.where(in_block).select("s"), "s", "left_semi").collect()
        sent = spark.sparkContext.broadcast((sorted((r[0], r[1]) for r in rows), {r[0] % 2**64: r[1] for r in shared}))

        def search(batches, sent=sent):
            index, hashes = ItemIndex(*sent.value), WordHashes()
            for batch in batches:
                at, out = [], []
                for k, t in enumerate(batch.column(1).to_pylist()):
                    words = plain_words(t)
                    if 0 < len(words) < SHINGLE:
                        whole = index.short.get(tuple(words), [])
                        at += [k] * len(whole)
                        out += [(name, 1.0, 0) for name in sorted(whole)]
                    elif len(words) >= SHINGLE and index.touches(words):
                        for name, (score, first) in sorted(index.find(shingles(hashes.of(words), SHINGLE), least).items()):
                            at.append(k)
                            out.append((name, score, first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array([r[0] for r in out], pa.int64()),
                     pa.array([r[1] for r in out], pa.float64()), pa.array([r[2] for r in out], pa.int64())],
                    names=[key, "item_id", "similarity", "first_word"])

        found = docs.select(F.col(key), F.col(text)).mapInArrow(search, schema)
        result = found if result is None else result.unionAll(found)
    return result
