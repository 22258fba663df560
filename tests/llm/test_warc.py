"""Web archives: round trips, and reading on after damage. Pages and damage are made up for these tests."""

import gzip
import random
from collections import Counter
from hashlib import sha256

from flowcast.llm.warc import read_archives, write_archives

SCHEMA = "record_id long, url string, html string"


def pages(n=200):
    rng = random.Random(3)
    rows = [(k, f"https://a.example/{k}?q=ü", "".join(rng.choice("abcdé <>\r\n") for _ in range(rng.randint(0, 3000)))) for k in range(n)]
    rows += [(n + k, None, rows[7 + k % 2][2]) for k in range(40)]
    return rows + [(1000, "x", None), (1001, "x", ""), (1002, "x\r\ny", "short"), (1003, "x", "short"), (None, "x", rows[7][2]), (None, None, None),
                   (1004, "x", "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9), (1005, "x", "long " * 700_000)]


def written(spark, tmp_path, rows):
    return write_archives(spark.createDataFrame(rows, SCHEMA), f"file://{tmp_path}", archive_bytes=20_000)


def test_round_trip(spark, tmp_path):
    rows = pages()
    archives = written(spark, tmp_path, rows)
    first = {}
    for k, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html, k)
    want = Counter()
    for k, _, html in rows:
        data = (html or "").encode()
        other = first[html] if len(data) >= 100 and first[html] != k else None
        want[k, len(data), sha256(data).hexdigest(), other, None if other is not None else data] += 1

    def number(name):
        return int(name[9:]) if name and name.startswith("urn:page:") else None

    found = read_archives(archives).collect()
    assert Counter((number(r.record_id), r.payload_bytes, r.payload_digest, number(r.refers_to), None if r.payload is None else bytes(r.payload)) for r in found) == want
    assert {r.problem for r in found} == {None} and {r.record_type for r in found} == {"response", "revisit"}
    assert sum(r.records for r in archives.collect()) == len(rows)


def test_no_rows(spark, tmp_path):
    archives = written(spark, tmp_path, [])
    assert archives.count() == 0 and read_archives(archives).count() == 0


def test_reading_on_after_damage(spark, tmp_path):
    archive = max(written(spark, tmp_path / "a", pages()[:60]).collect(), key=lambda r: r.records)
    data = open(archive.archive.removeprefix("file://"), "rb").read()
    places = sorted((r.start, r.end) for r in read_archives(spark.createDataFrame([(archive.archive,)], "archive string")).collect())
    assert len(places) > 6 and places[0][0] == 0 and places[-1][1] == len(data)

    def read(name, changed):
        (tmp_path / name).write_bytes(changed)
        rows = sorted(read_archives(spark.createDataFrame([(str(tmp_path / name),)], "archive string")).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == [0, *(r.end for r in rows[:-1])] and rows[-1].end == len(changed)
        return [(r.start, r.end) for r in rows if r.problem], [r for r in rows if not r.problem]

    start, end = places[2]
    middle = (start + end) // 2
    gaps, found = read("flipped", data[:middle] + bytes([data[middle] ^ 255]) + data[middle + 1:])
    assert gaps == [(start, end)] and len(found) == len(places) - 1
    gaps, found = read("two", data[:start] + b"?" * (places[3][1] - start) + data[places[3][1]:])
    assert gaps == [(start, places[3][1])] and len(found) == len(places) - 2
    gaps, found = read("cut", data[:-5])
    assert gaps == [(places[-1][0], len(data) - 5)]
    gaps, found = read("inserted", b"junk" + data)
    assert gaps == [(0, 4)] and len(found) == len(places)

    records = [gzip.decompress(data[a:b]) for a, b in places]
    gaps, found = read("plain", b"".join(records))
    assert not gaps and len(found) == len(places)
    wrong = records[1].replace(b"Content-Length: ", b"Content-Length: 9")
    gaps, found = read("length", records[0] + wrong + b"".join(records[2:]))
    assert gaps == [(len(records[0]), len(records[0]) + len(wrong))] and len(found) == len(places) - 1
    altered = records[1][:-9] + b"~" + records[1][-8:]
    gaps, found = read("digest", records[0] + altered + b"".join(records[2:]))
    assert gaps == [(len(records[0]), len(records[0]) + len(altered))] and len(found) == len(places) - 1
