"""Find licence notices with a positional index of their rarest words."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import ship_package, with_results
from flowcast.llm.words import plain_words


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its usual wording, and the phrase that must stand in it word for word."""

    label: str
    wording: str
    phrase: str
    base: bool = False


#: Phrases that name a licence by themselves, then the usual notices of common licences.
NOTICES = (
    Notice("mit", "under the mit license", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "free software foundation either version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "free software foundation either version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc0", "creative commons zero public domain dedication cc0 1 0 universal", "cc0 1 0 universal"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
)
#: Words of a phrase that are looked up by their places.
RARE_WORDS = 3
#: Words that a copy of a notice may have more or fewer before a given word.
SLACK = 3
#: Least weight of a notice's words, by rarity, that must stand in place around its phrase.
LEAST_SHARE = 0.5


def count_notice_words(docs: DataFrame, text: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of texts, and for each word of the notices in how many of them it stands.

    Each task sends one row per word of the notices, so the result does not grow with the texts.
    """
    known = {w for n in NOTICES for w in n.wording.encode().split()}

    def count(batches):
        import pyarrow as pa

        total, n = defaultdict(int), 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                n += 1
                for w in known.intersection(plain_words(t)):
                    total[w] += 1
        yield pa.RecordBatch.from_pydict({"word": ["", *(w.decode() for w in total)], "n": pa.array([n, *total.values()], pa.int64())})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text)).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"].encode(): r["n"] for r in rows}
    return counts.pop(b"", 0), counts


class NoticeIndex:
    """For every notice, the rarest words of its mandatory phrase with their places in it, rarest first."""

    def __init__(self, n_texts: int, counts: dict[bytes, int]):
        words = {w for n in NOTICES for w in n.wording.encode().split()}
        self.idf = {w: math.log((1 + n_texts) / (1 + counts.get(w, 0))) + 1e-6 for w in words}
        self.notices = []
        for n in NOTICES:
            wording, phrase = n.wording.encode().split(), n.phrase.encode().split()
            at = next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase)
            rare = sorted(range(len(phrase)), key=lambda i: (-self.idf[phrase[i]], i))[:RARE_WORDS]
            self.notices.append((n, wording, phrase, at, sum(self.idf[w] for w in wording), [(phrase[i], i) for i in rare]))
        self.rarest = {rare[0][0] for *_, rare in self.notices}
        self.indexed = {w for *_, rare in self.notices for w, _ in rare}

    def places(self, words: list[bytes]) -> list[tuple[int, Notice, float]]:
        """``(first word, notice, share)`` wherever a notice's phrase stands and enough of its words are in place.

        The places of the rare words, each moved back by its place in the phrase, meet where the
        phrase may start; only there is it compared word for word.
        """
        if self.rarest.isdisjoint(words):
            return []
        where, found = defaultdict(list), []
        for i, word in enumerate(words):
            if word in self.indexed:
                where[word].append(i)
        for notice, wording, phrase, at, weight, rare in self.notices:
            starts = {i - rare[0][1] for i in where.get(rare[0][0], ())}
            for word, offset in rare[1:]:
                starts = starts and starts.intersection([i - offset for i in where.get(word, ())])
            for start in starts:
                if start < 0 or words[start:start + len(phrase)] != phrase:
                    continue
                share = 1.0
                if len(wording) > len(phrase):
                    near = ((w, start - at + p) for p, w in enumerate(wording))
                    share = sum(self.idf[w] for w, p in near if w in words[max(0, p - SLACK):max(0, p + SLACK + 1)]) / weight
                if share >= LEAST_SHARE:
                    found.append((start, notice, min(share, 1.0)))
        return sorted(found, key=lambda f: (f[0], NOTICES.index(f[1])))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence notices of each whole text.

    ``n_words``; ``places``, an array of ``(start, length, label, base, share)`` in words from 0;
    rarity comes from all texts of ``docs``. Null and empty texts have no words and no places;
    repeated rows are alike.
    """
    index = NoticeIndex(*count_notice_words(docs, text))

    def make():
        def run(texts):
            rows = []
            for t in texts:
                words = plain_words(t)
                rows.append({"n_words": len(words), "places": [
                    {"start": s, "length": len(n.phrase.split()), "label": n.label, "base": n.base, "share": share}
                    for s, n, share in index.places(words)]})
            return rows
        return run

    return with_results(docs, [F.col(text)],
                        "n_words bigint, places array<struct<start:bigint,length:int,label:string,base:boolean,share:double>>", make)
