"""The trie of all prefixes that conversations share, for planning caches and packing.

Every distinct conversation starts in one container at the root. A container with too many of
them bursts: it becomes a node of the trie's head, and what is left of its conversations moves
to one container for each next turn. The containers that remain are dealt over the cluster,
sorted, and swept into nodes one after another. Totals of the head's nodes are added up last.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import ship_package
from flowcast.llm.joined_digest import EMPTY, joined_sha256
from flowcast.session import run_folder

#: Distinct conversations that a container holds at most.
CONTAINER = 1000
#: Neighbouring ids that are joined to one text before they are hashed.
ID_BLOCK = 256
NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
COLUMNS = ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def short_digest(data: Column) -> Column:
    """The first 128 bits of a SHA-256."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as the digests (``ids``) and lengths (``sizes``) of its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", short_digest(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.char_length(text).cast("long").alias("size"))
    found = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    if conversations is not None:
        found = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
    return found.select("conv_id", F.coalesce(F.col("t.id"), F.array().cast("array<binary>")).alias("ids"),
                        F.coalesce(F.col("t.size"), F.array().cast("array<long>")).alias("sizes"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each sequence once, with its smallest conversation, their number and the digest of their ids."""
    named = sequences.withColumn("sequence", short_digest(F.concat(F.lit(b""), F.array_join(F.transform("ids", F.hex), "").cast("binary"))))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = named.groupBy("sequence", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(F.array_join(ids, ",").alias("text"))
    once = named.groupBy("sequence", "ids", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    return once.join(joined_sha256(blocks, "sequence", "block", ",").withColumnRenamed("sha256", "ends"), "sequence").drop("sequence")


class Open:
    """A node whose conversations are still being read."""
    __slots__ = ("turn", "node", "above", "depth", "size", "conv", "n", "children", "leaves", "saved", "ends")

    def __init__(self, turn, node, above, depth, size):
        self.turn, self.node, self.above, self.depth, self.size = turn, node, above, depth, size
        self.conv, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, EMPTY

    def take(self, conv, n):
        self.conv, self.n = conv if self.conv is None else min(conv, self.conv), self.n + n

    def close(self):
        """Settle the node's totals and pass them on to the node above."""
        self.leaves, self.saved = self.leaves or 1, self.saved + (self.n - 1) * self.size
        if self.above:
            self.above.take(self.conv, self.n)
            self.above.children, self.above.leaves, self.above.saved = self.above.children + 1, self.above.leaves + self.leaves, self.above.saved + self.saved


def sweep(top: Open, suffixes: list[tuple]) -> list[Open]:
    """The nodes of one container, from its suffixes in sorted order: ``ids, sizes, conv_id, n, ends``."""
    path, closed = [top], []
    for ids, sizes, conv, n, ends in suffixes:
        shared = 0
        while shared < min(len(ids), len(path) - 1) and path[shared + 1].turn == ids[shared]:
            shared += 1
        while len(path) > shared + 1:
            closed.append(path.pop())
            closed[-1].close()
        for turn, size in zip(ids[shared:], sizes[shared:]):
            above = path[-1]
            path.append(Open(turn, hashlib.sha256(above.node + turn).digest()[:16], above, above.depth + 1, size))
        path[-1].take(conv, n)
        path[-1].ends = ends
    while path:
        closed.append(path.pop())
        closed[-1].close()
    return closed


def swept_nodes(containers: DataFrame) -> DataFrame:
    """All nodes of all containers; ``heads`` is set for a container's own node only."""
    ship_package(containers.sparkSession)
    fields = ["node", "heads", "parent_conv_id", "depth", "size", "ids", "sizes", "conv_id", "n", "ends"]

    def run(batches):
        current, suffixes, out = None, [], []
        for batch in batches:
            for node, heads, above, depth, size, *suffix in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or node != current[0]:
                    out += finished(current, suffixes)
                    current, suffixes = (node, heads, above, depth, size), []
                suffixes.append(suffix)
            if len(out) > 20_000:
                yield batch_of(out)
                out = []
        yield batch_of(out + finished(current, suffixes))

    def finished(container, suffixes):
        if container is None:
            return []
        node, heads, above, depth, size = container
        rows = [(x.node, x.above and x.above.node, x.conv, x.depth, x.above and x.above.conv, x.n, x.children, x.leaves, x.saved, x.ends, None)
                for x in sweep(Open(None, node, None, depth, size), suffixes)]
        rows[-1] = (node, heads[-1] if heads else None, *rows[-1][2:4], above, *rows[-1][5:10], heads)
        return rows

    def batch_of(rows):
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.binary())]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*COLUMNS, "heads"])

    dealt = containers.select(fields).repartition("node").sortWithinPartitions("node", "ids")
    return dealt.mapInArrow(run, f"{NODE}, heads array<binary>")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct sequence of first turns, down from the empty one at the root.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, null first, and turns with the same number by a digest of role and text; repeated
    rows are turns of their own. Null roles and texts are empty, rows without ``conv_id`` are left
    out. ``conversations`` may list ids (``conv_id``) that have no turns; these end at the root.
    Without any conversation there are no rows.

    ``node`` and ``parent`` name a node and the one above it; ``conv_id`` is the smallest of the
    ``n_convs`` conversations that start so, ``saved_tokens`` the code points below and in the
    node that need no second computation, and ``ends_sha256`` the digest of the ids of the
    conversations that end here. Of a conversation, a task holds 24 bytes a turn, not its text.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "prefix-trie")
    read = spark.read.parquet
    turn_sequences(turns, conversations).write.parquet(f"{folder}/sequences")
    rows = distinct_sequences(read(f"{folder}/sequences")).select(
        short_digest(F.lit(b"")).alias("node"), F.array().cast("array<binary>").alias("heads"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "ids", "sizes", "conv_id", "n", "ends")
    settled, burst = [], []
    while True:
        at = f"{folder}/depth-{len(burst)}"
        rows.write.parquet(f"{at}/rows")
        rows = read(f"{at}/rows")
        groups = rows.groupBy("node", "heads", "parent_conv_id", "depth", "size").agg(
            F.count("*").alias("held"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        groups.where(F.col("held") > container).write.parquet(f"{at}/heads")
        large = read(f"{at}/heads")
        settled.append(rows.join(large, "node", "left_anti"))
        if large.isEmpty():
            break
        ended = rows.where(F.size("ids") == 0).select("node", "ends")
        burst.append(large.join(ended, "node", "left"))
        first = F.element_at("ids", 1)
        rows = rows.where(F.size("ids") > 0).join(large.select("node", F.col("conv_id").alias("above")), "node").select(
            short_digest(F.concat("node", first)).alias("node"), F.array_append("heads", F.col("node")).alias("heads"), F.col("above").alias("parent_conv_id"),
            (F.col("depth") + 1).alias("depth"), F.element_at("sizes", 1).alias("size"),
            F.expr("slice(ids, 2, size(ids))").alias("ids"), F.expr("slice(sizes, 2, size(sizes))").alias("sizes"), "conv_id", "n", "ends")
    swept_nodes(reduce(DataFrame.unionByName, settled)).write.parquet(f"{folder}/nodes")
    nodes = read(f"{folder}/nodes")
    if not burst:
        return nodes.select(COLUMNS)
    heads = reduce(DataFrame.unionByName, burst).withColumn("own", (F.col("n_convs") - 1) * F.col("size"))
    return nodes.select(COLUMNS).unionByName(head_nodes(heads, nodes.where("heads is not null")))


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of the head with the totals of all containers and other heads below them."""
    below = tops.select("heads", "n_leaves", "saved_tokens").unionByName(
        heads.select("heads", F.lit(0).cast("long").alias("n_leaves"), F.col("own").alias("saved_tokens")))
    totals = (below.select(F.size("heads").alias("last"), "n_leaves", "saved_tokens", F.posexplode("heads").alias("at", "node"))
              .groupBy("node").agg(F.count_if(F.col("at") == F.col("last") - 1).alias("n_children"),
                                   F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below")))
    return heads.join(totals, "node").select(
        "node", F.try_element_at("heads", F.lit(-1)).alias("parent"), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("own") + F.col("saved_below")).alias("saved_tokens"), F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"))
