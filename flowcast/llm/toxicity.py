"""Score texts for toxicity from the character n-grams of their words.

Each word is the mean of the embeddings of its n-grams, so a misspelt word stays close to the
known one. Means over short windows of words go through a linear softmax; a text scores as its
most toxic window, so one insult in a long text counts. Embeddings and softmax are fitted
together by gradient descent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import with_results
from flowcast.llm.words import plain_words

BITS = 18
SIZES = (3, 4, 5, 6)
DIMENSION = 8
WINDOW = 3
CACHED_WORDS = 700_000


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``<word>``, and the index of the word that each belongs to."""
    joined = np.frombuffer(b"".join([b"<" + w + b">" for w in words]), np.uint8).astype(np.uint32)
    sizes = np.array([len(w) + 2 for w in words])
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(len(joined))
    buckets, owners = [], []
    for n in SIZES:
        total = np.zeros(max(0, len(joined) - n + 1), np.uint32)
        for k in range(n):
            total = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B) + joined[k:len(joined) - n + 1 + k] + np.uint32(n)
        total = (total ^ (total >> np.uint32(16))) * np.uint32(0xC2B2AE35)
        whole = place[:len(total)] + n <= ends[:len(total)]
        buckets.append((total >> np.uint32(32 - BITS))[whole])
        owners.append(owner[:len(total)][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


class SubwordModel:
    """Embeddings of n-gram buckets and a softmax over two classes, fitted together."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.1, (1 << BITS, DIMENSION)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, (DIMENSION, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[list[bytes]], labels: list[int], epochs: int = 12, rate: float = 0.5) -> None:
        """Learn from whole texts: first from means over all words, then from each text's most toxic windows."""
        vocabulary = sorted({w for t in texts for w in t})
        if not vocabulary:
            return
        number = {w: k for k, w in enumerate(vocabulary)}
        buckets, owner = subwords(vocabulary)
        order = np.argsort(owner, kind="stable")
        buckets, starts = buckets[order], np.searchsorted(owner[order], np.arange(len(vocabulary) + 1))
        rows = [np.array([number[w] for w in t]) for t in texts]
        rng = np.random.default_rng(1)
        share = max(0.02, min(0.98, float(np.mean(labels))))
        for epoch in range(epochs):
            scores = self.word_scores(vocabulary) if epoch >= 2 else None
            step = rate * (1 - epoch / epochs)
            for k in rng.permutation(len(rows)):
                words, y = rows[k], labels[k]
                if not len(words):
                    continue
                if scores is None:
                    bags = [np.unique(words)]
                else:
                    means = window_means(scores[words])
                    top = [int(means.argmax())] + ([int(rng.integers(len(means)))] if not y else [])
                    bags = [words[t:t + WINDOW] for t in top]
                for bag in bags:
                    self.step(bag, buckets, starts, y, step * (0.5 / share if y else 0.5 / (1 - share)))

    def step(self, bag: np.ndarray, buckets: np.ndarray, starts: np.ndarray, y: int, rate: float) -> None:
        sizes = starts[bag + 1] - starts[bag]
        at = np.concatenate([buckets[starts[w]:starts[w + 1]] for w in bag])
        part = np.repeat(1 / (sizes * len(bag)), sizes).astype(np.float32)[:, None]
        mean = (self.embeddings[at] * part).sum(0)
        logits = mean @ self.weights + self.bias
        p = np.exp(logits - logits.max())
        p /= p.sum()
        p[y] -= 1
        np.add.at(self.embeddings, at, -rate * 20 * part * (self.weights @ p))
        self.weights -= rate * 0.1 * np.outer(mean, p)
        self.bias -= rate * 0.1 * p

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """How much each word speaks for the second class."""
        line = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        buckets, owner = subwords(words)
        return np.bincount(owner, line[buckets], len(words)) / np.bincount(owner, minlength=len(words))


def window_means(scores: np.ndarray) -> np.ndarray:
    """Means of ``WINDOW`` scores in a row; of all if there are fewer."""
    size = min(WINDOW, len(scores))
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return (sums[size:] - sums[:-size]) / size


class Scorer:
    """Scores texts with a fitted model, keeping the scores of words it has seen."""

    def __init__(self, line: np.ndarray, bias: float):
        self.line, self.bias, self.known = line, bias, {}

    def learn(self, texts: list[list[bytes]]) -> None:
        """Score all words of a batch that are not known yet, together."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        for k in range(0, len(new), 50_000):
            words = new[k:k + 50_000]
            buckets, owner = subwords(words)
            values = np.bincount(owner, self.line[buckets], len(words)) / np.bincount(owner, minlength=len(words))
            self.known.update(zip(words, values.tolist()))

    def score(self, texts: list[list[bytes]]) -> list[float]:
        """Probability of the second class for each text's most toxic window; 0 without words."""
        self.learn(texts)
        scores = []
        for words in texts:
            top = window_means(np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))).max() if words else -np.inf
            scores.append(float(1 / (1 + np.exp(-np.clip(top + self.bias, -50, 50)))) if words else 0.0)
        return scores


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Callable[[Column], Column], text: str = "text",
                   key: str = "doc_id", label: str = "toxic", rows_per_class: tuple[int, int] = (1600, 800),
                   longest: int = 100_000) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5) for every whole text.

    The model learns from about ``rows_per_class`` labelled rows (not toxic, toxic) of at most
    ``longest`` characters whose key passes ``may_learn``; a key with several labels counts as
    toxic if one of them says so. Texts without words score 0, and all do if either class has
    no rows. Repeated rows are alike; other columns stay.
    """
    marked = (labels.where(F.col(label).isin(0, 1) & may_learn(F.col(key))).groupBy(key).agg(F.max(label).alias("__label")))
    counts = {r[0]: r[1] for r in marked.groupBy("__label").count().collect()}
    share = F.when(F.col("__label") == 1, rows_per_class[1] / max(1, counts.get(1, 0))).otherwise(rows_per_class[0] / max(1, counts.get(0, 0)))
    picked = marked.where(F.xxhash64(key).bitwiseAND(F.lit((1 << 40) - 1)) / F.lit(float(1 << 40)) < share)
    sample = (docs.select(key, F.col(text).alias("__text")).where(F.length("__text") <= longest)
              .join(F.broadcast(picked), key).select("__text", "__label").distinct().collect())
    rows = sorted((r[0], r[1]) for r in sample)
    fitted = len({y for _, y in rows}) == 2
    model = SubwordModel()
    if fitted:
        model.fit([plain_words(t) for t, _ in rows], [y for _, y in rows])
    line = (model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])).astype(np.float32)
    sent = docs.sparkSession.sparkContext.broadcast((line, float(model.bias[1] - model.bias[0])))

    def make():
        scorer = Scorer(*sent.value)

        def run(texts):
            scores = scorer.score([plain_words(t) for t in texts]) if fitted else [0.0] * len(texts)
            return [{"score": s, "predicted": int(s >= 0.5)} for s in scores]
        return run

    return with_results(docs, [F.col(text)], "score double, predicted int", make)
