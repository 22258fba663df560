"""Operators that compare rows with each other, against brute force on small tables."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from flowcast.llm import near_duplicates
from flowcast.llm.decontamination import find_benchmark_items
from flowcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from flowcast.llm.repeated_passages import remove_repeats
from flowcast.llm.vector_search import nearest_vectors
from flowcast.llm.words import WordHashes


def near_copies(seed=1, groups=6, copies=25):
    """Texts with many changed copies, so that some are linked only through others."""
    rng = random.Random(seed)
    texts = [None, "", "one", "one", "Two words", "two  WORDS"]
    for _ in range(groups):
        first = [f"w{rng.randrange(5000)}" for _ in range(60)]
        for _ in range(copies):
            words = list(first)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(60)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


def test_near_duplicate_components_equal_brute_force(spark):
    texts = near_copies()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set())
    root = list(range(len(texts)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[max(top(a), top(b))] = min(top(a), top(b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = near_duplicate_groups(docs, size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {k: (len(s), top(k), top(k) == k) for k, s in enumerate(sets)}


def test_dropping_near_duplicates_keeps_columns_and_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, "z"), (None, "a b c d e f", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_send_few_whole_texts_to_python_at_a_time(spark, monkeypatch):
    seen = []

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    def watched(function):
        def run(texts, *args):
            seen.append(max(r.n for r in texts.mapInArrow(sizes, "n long").collect()))
            return function(texts, *args)
        return run

    for name in ("describe", "sets_of"):
        monkeypatch.setattr(near_duplicates, name, watched(getattr(near_duplicates, name)))
    docs = spark.range(0, 6000, 1, 1).selectExpr("id as doc_id", "concat('one two three four five six ', id div 2) as text")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert near_duplicate_groups(docs, percent=60).where("kept").count() == 3000
    assert len(seen) == 2 and max(seen) <= 200


def test_a_task_remembers_a_bounded_number_of_words():
    hashes = WordHashes()
    hashes.of([b"%d" % k for k in range(250_000)])
    assert len(hashes) <= 100_001 and hashes[b"7"] == WordHashes()[b"7"]


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("flowcast.llm.repeated_passages.COPIES", 2)
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdefé \n") for _ in range(rng.randint(300, 900))) for _ in range(5)]
    texts = [None, "", "short", "x" * 900, "ab" * 300, *[passages[0]] * 9]
    for _ in range(40):
        texts.append("".join(rng.choice(passages)[rng.randrange(200):] if rng.random() < 0.4 else "".join(rng.choice("ghijk") for _ in range(rng.randrange(300))) for _ in range(4)))
    raws, seen = [(t or "").encode() for t in texts], {}
    for r in raws:
        for k in range(len(r) - 399):
            seen[r[k:k + 400]] = seen.get(r[k:k + 400], 0) + 1
    expected = {}
    for i, r in enumerate(raws):
        gone = np.zeros(len(r), bool)
        for k in range(len(r) - 399):
            if seen[r[k:k + 400]] > 1:
                gone[k:k + 400] = True
        expected[i] = len(r), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(r, np.uint8)[~gone].tobytes()
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    assert {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(400, 8)).round(1))] + [(k, [0.5] * 8) for k in range(400, 500)]
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [1.0]), (None, [9.0] * 8), (7, rows[7][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), k) for k, s in enumerate(scores) if k != q)[:10]
        expected |= {(q, r + 1, k, -s) for r, (s, k) in enumerate(best)}
    assert {tuple(r) for r in nearest_vectors(vectors, lambda key: key % 50 == 0).collect()} == expected
    assert nearest_vectors(vectors.limit(0), lambda key: key % 50 == 0).count() == 0


def test_repeated_vectors_leave_room_for_other_neighbours(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [50.0, 0.0])] * 12 + [(k, [float(50 - k), 1.0]) for k in range(2, 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = nearest_vectors(vectors, lambda key: key == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


def test_benchmark_items_exact_and_changed(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.sample(words, rng.randint(40, 70)))) for k in range(30)] + [(98, "too short"), (99, None)]
    docs = [(0, None, "a"), (1, "", "a"), (2, " ".join(rng.sample(words, 400)), "a")]
    for k in range(30):
        item = items[k][1].upper().split()
        if k % 2:
            item[0] = "other"  # one changed word at the edge costs one shingle of the item
        docs.append((10 + k, " ".join(rng.sample(words, 100) + item + rng.sample(words, 100)), "a"))
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10 + k, k) for k in range(30)}
    assert find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string, item_id string").limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_items_listed_twice_or_in_blocks_are_found_alike(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(3000)]
    item = rng.sample(words, 59)
    near = [[*item[:5 + k], f"own{k}", *item[6 + k:]] for k in range(4)]  # items that differ in one word
    items = [(k, " ".join(item)) for k in range(5)] + [(10 + k, " ".join(n)) for k, n in enumerate(near)]
    copy = [*item[:40], "changed", *item[41:]]
    docs = spark.createDataFrame([(1, " ".join(rng.sample(words, 80) + copy + rng.sample(words, 80)))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    twice = {r.item_id: r.similarity for r in find_benchmark_items(docs, benchmark.where("item_id < 5")).collect()}
    assert twice.keys() == set(range(5)) and all(abs(s - 50 / 60) < 1e-6 for s in twice.values())
    whole = sorted(find_benchmark_items(docs, benchmark).collect())
    assert {r.item_id for r in whole} >= set(range(5))
    monkeypatch.setattr("flowcast.llm.decontamination.ITEMS_AT_ONCE", 3)
    assert sorted(find_benchmark_items(docs, benchmark).collect()) == whole


def test_short_items_are_found_in_documents_that_say_nothing_else(spark):
    docs = spark.createDataFrame([(1, "Who, me?"), (2, "who me too"), (3, "he asked who me and left"), (4, "?"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "who me"), (8, "WHO ME"), (9, ""), (10, "!")], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(docs, items).collect()} == {(1, 7, 1.0, 0), (1, 8, 1.0, 0)}


def test_items_near_the_limit_do_not_depend_on_their_block(spark, monkeypatch):
    rng = random.Random(12)
    words = [f"w{k}" for k in range(900)]
    template = rng.sample(words, 20)  # all items begin alike, so most of them share shingles
    texts = [template + rng.sample(words, 40) for _ in range(60)]
    docs = []
    for k, t in enumerate(texts):
        changed = list(t)
        for _ in range(1 + k % 3):
            changed[rng.randrange(60)] = "changed"
        docs.append((k, " ".join(rng.sample(words, 50) + changed + rng.sample(words, 50))))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "item_id long, text string")
    whole = sorted(find_benchmark_items(docs, items).collect())
    assert {(k, k) for k in range(0, 60, 3)} <= {(r.doc_id, r.item_id) for r in whole}
    monkeypatch.setattr("flowcast.llm.decontamination.ITEMS_AT_ONCE", 13)
    assert sorted(find_benchmark_items(docs, items).collect()) == whole


def test_texts_shorter_than_the_item_are_found(spark):
    words = [f"w{k}" for k in range(59)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[3:])), (3, " ".join(words[:30]))], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.similarity, 4) for r in found} == {1: round(54 / 55, 4), 2: round(52 / 55, 4)}
