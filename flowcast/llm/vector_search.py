"""Exact nearest neighbours by inner product, with bounds from distances to pivots.

For any pivot p, the distance of a query q to a vector x is at least |d(q, p) - d(x, p)|, so
the table of distances to many pivots bounds every score from above. Vectors are scored in the
order of their bounds until no bound can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.columns import ship_package

#: Queries that are sent to all tasks at once; more of them take further scans.
QUERIES_AT_ONCE = 8192
PIVOTS = 32
#: Vectors scored between two looks at the bounds.
STRIDE = 512


def scaled(vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows of usable vectors, and each as whole numbers ``floor(scale * x)``."""
    rows, out = [], []
    for k, v in enumerate(vectors):
        if v.is_valid and v.values is not None and not v.values.null_count:
            x = np.floor(np.asarray(v.values, dtype=np.float64) * scale)
            if np.isfinite(x).all():
                rows.append(k)
                out.append(x)
    return np.array(rows, np.int64), out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; held at the limits of a long if they lie beyond."""
    top = max(float(np.abs(a).max(initial=0)), 1.0) * max(float(np.abs(b).max(initial=0)), 1.0) * max(1, a.shape[-1])
    if top < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in r] for r in a], object).reshape(a.shape) @ np.array([[int(x) for x in r] for r in b], object).reshape(b.shape).T
    return np.clip(whole, -2**63, 2**63 - 1).astype(np.int64)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query row, vector id, score)`` of one block for each query, repeats once, ties to the smaller id."""
    pivots = vectors[np.random.default_rng(0).permutation(len(vectors))[:PIVOTS]]
    norms, query_norms = (vectors**2).sum(1), (queries**2).sum(1)

    def distances(x, x_norms):
        return np.sqrt(np.maximum(0, x_norms[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T))

    table, query_table = distances(vectors, norms), distances(queries, query_norms)
    found = []
    for q in range(len(queries)):
        nearest = np.abs(table - query_table[q]).max(1)
        bounds = (query_norms[q] + norms - nearest**2) / 2
        bounds += 1e-6 * (query_norms[q] + norms) + 1
        order = np.argsort(-bounds, kind="stable")
        top_ids, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(order), STRIDE):
            part = order[start:start + STRIDE]
            if len(top_scores) == k and bounds[part[0]] < top_scores[-1]:
                break
            part = part[ids[part] != query_ids[q]]
            all_ids = np.concatenate([top_ids, ids[part]])
            all_scores = np.concatenate([top_scores, products(queries[q:q + 1], vectors[part])[0]])
            best = np.lexsort((all_ids, -all_scores))
            all_ids, all_scores = all_ids[best], all_scores[best]
            first = np.ones(len(best), bool)  # repeats of a row must not take the places of others
            first[1:] = (all_ids[1:] != all_ids[:-1]) | (all_scores[1:] != all_scores[:-1])
            top_ids, top_scores = all_ids[first][:k], all_scores[first][:k]
        found += zip([q] * len(top_ids), top_ids.tolist(), top_scores.tolist())
    return found


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` highest inner products over all other rows.

    Components count as ``floor(scale * x)``; ties go to the smaller id. ``is_query`` marks the
    query rows by their key column. Vectors that are null or hold a null or non-finite component
    take no part, nor do rows without a key; vectors of different lengths are never compared.
    Exact repeats of a row count once, and a query is never its own neighbour. Queries go to the
    tasks in blocks of bounded size, one scan for each block; each task returns its ``k`` best.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null")
    queries = rows.where(is_query(F.col("id")))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    results = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().toArrow()
        kept, values = scaled(part["v"].combine_chunks(), scale)
        sent = spark.sparkContext.broadcast((np.asarray(part["id"])[kept] if len(kept) else np.zeros(0, np.int64), values))

        def search(batches, sent=sent):
            query_ids, queries = sent.value
            by_length = {}
            for q, v in enumerate(queries):
                by_length.setdefault(len(v), []).append(q)
            for batch in batches:
                at, found = scaled(batch.column(1), scale)
                ids, lengths = np.asarray(batch.column(0))[at] if len(at) else at, np.array([len(v) for v in found])
                out = []
                for length in by_length.keys() & set(lengths.tolist()):
                    mine, own = np.flatnonzero(lengths == length), by_length[length]
                    near = best_of_block(np.array([queries[q] for q in own]).reshape(len(own), length), query_ids[own],
                                         np.array([found[i] for i in mine]).reshape(len(mine), length), ids[mine], k)
                    out += [(int(query_ids[own[q]]), i, s) for q, i, s in near]
                yield pa.RecordBatch.from_pydict({n: pa.array([r[c] for r in out], pa.int64()) for c, n in enumerate(("query_id", "vec_id", "score"))})

        results.append(rows.mapInArrow(search, "query_id long, vec_id long, score long"))
    found = results[0]
    for other in results[1:]:
        found = found.unionAll(other)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
