"""Predict a text's language from its character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed n-grams, fitted with
follow-the-regularised-leader updates under L1 and L2 penalties; a temperature fitted on rows
kept aside makes its scores honest probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import send_few_rows, ship_package, with_results

BITS = 14
SIZES = (1, 2, 3)
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters stands in the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    state, counts = codes * np.uint32(0x9E3779B1), 0
    for n in SIZES:
        if n > 1:
            state = (state[:-1] ^ (state[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1:] * np.uint32(0x9E3779B1)
        spread = (state ^ (state >> np.uint32(16))) * np.uint32(0xC2B2AE35)
        counts = counts + np.bincount(spread >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts and, for each n-gram bucket, of the texts that hold it."""
    def count(batches):
        import pyarrow as pa

        total, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                total += gram_counts(t or "") > 0
                n += 1
        if n:
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.append(buckets, -1), pa.int32()), "n": pa.array(np.append(total[buckets], n), pa.int64())})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text)).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << BITS, np.int64)
    n = 0
    for bucket, k in rows:
        if bucket < 0:
            n = k
        else:
            counts[bucket] = k
    return n, counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF weights of unit length."""
    at = np.flatnonzero(counts)
    weights = (1 + np.log(counts[at])) * idf[at]
    return at, weights / (np.linalg.norm(weights) or 1.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = 4, alpha: float = 0.5,
                beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights per bucket and class; L1 leaves most of them at exactly 0."""
    z, n = np.zeros((1 << BITS, n_classes)), np.zeros((1 << BITS, n_classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x, y = rows[k]
            w = weights(z[at], n[at])
            p = softmax(x @ w)
            p[y] -= 1
            g = np.outer(x, p)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that took no part in the fit."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 120)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def identify_language(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang", key: str = "doc_id",
                      rows_per_language: int = 500) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    The model learns from rows where ``labelled`` is true and ``lang`` is not null; n-gram
    statistics cover all of them, the fit itself about ``rows_per_language`` rows of each
    language, picked by a hash of ``key`` and the text. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing can be learned. Repeated rows are
    alike; other columns stay.
    """
    send_few_rows(docs.sparkSession)
    known = docs.where(labelled & F.col(lang).isNotNull() & F.col(text).isNotNull())
    per_language = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    languages = sorted(per_language)
    n, counts = document_frequencies(known, text)
    idf = np.log((1 + n) / (1 + counts)) + 0.1

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / per_language[k])])[F.col(lang)] if languages else F.lit(0.0)
    picked = known.where((F.xxhash64(F.col(key), F.col(text)).bitwiseAND(F.lit((1 << 40) - 1)) / F.lit(float(1 << 40))) < share)

    def features(texts):
        out = []
        for t in texts:
            at, x = weigh(gram_counts(t), idf)
            out.append({"at": at.astype("<u2").tobytes(), "x": x.astype("<f4").tobytes()})
        return out

    sample = with_results(picked.select(F.col(text), F.col(lang).alias("label")), [F.col(text)], "at binary, x binary",
                          lambda: features).select("label", "at", "x").collect() if languages else []
    rows = [(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["x"], "<f4"), languages.index(r["label"])) for r in sample]
    rows.sort(key=lambda r: (r[2], r[1].tobytes()))
    aside = rows[::5] if len(rows) >= 50 else []
    weights = fit_weights([r for k, r in enumerate(rows) if k % 5 or not aside], max(1, len(languages)))
    heat = fit_temperature(np.array([x @ weights[at] for at, x, _ in aside]), np.array([y for *_, y in aside], int))
    model = docs.sparkSession.sparkContext.broadcast((idf, weights / heat, languages if rows else []))

    def make():
        idf, weights, languages = model.value

        def run(texts, has_letters):
            out = []
            for t, letters in zip(texts, has_letters):
                if not letters or not languages:
                    out.append({"lang_pred": UNKNOWN, "score": 0.0})
                    continue
                at, x = weigh(gram_counts(t), idf)
                p = softmax(x @ weights[at])
                out.append({"lang_pred": languages[int(p.argmax())], "score": float(p.max())})
            return out
        return run

    return with_results(docs, [F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))], "lang_pred string, score double", make)
