"""Find secrets: known forms, and strings whose characters look random."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import with_results

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes with the least entropy in bits of a random-looking window. One in 200 windows of random
#: characters has less: over 32 letters and digits of one case, over 62 of both cases, and over the 64 of base64.
CLASSES = ((re.compile(r"[0-9a-fA-F]{20,}"), 3.0), (re.compile(r"[0-9a-z]{20,}"), 3.28), (re.compile(r"[0-9A-Z]{20,}"), 3.28),
           (re.compile(r"[A-Za-z0-9]{20,}"), 3.58), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.62))
HEX_CLASS = CLASSES[0][0]
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: A word or words in camel case, digits after them, or a number.
WORD = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+|[A-Z]?[a-z]{2,}(?:[0-9]{0,2}[A-Z][a-z]{2,})+)[0-9]{0,15}|[0-9]{1,15})"
NAME = rf"(?>[+_=-]*{WORD}(?:[+_=-]+{WORD})*(?![A-Za-z0-9])|[A-Za-z0-9]{{1,7}})"
#: Whole forms that look random but are no secrets: UUIDs, and names or paths of words, numbers and short codes.
ALLOWED = re.compile(rf"[+/_=-]*(?:{UUID}|{NAME}(?:/+{NAME})*)[+/_=-]*")
PLACEHOLDER = re.compile(r"example|xxxx|0123456789|abcdefgh", re.I)
#: The first label of a host after "://", unless a user name or token stands there.
HOST = re.compile(r"(?![^\s/?#@]*@)[A-Za-z0-9_-]*")
#: c * log2(c) for the counts in a window.
TERMS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_runs(text: str, least_bits: float) -> list[tuple[int, int]]:
    """Stretches covered by windows of ``WINDOW`` characters with at least so much Shannon entropy.

    One pass: each step counts one character in and one out.
    """
    counts: dict[str, int] = {}
    runs: list[tuple[int, int]] = []
    total = 0.0
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += TERMS[n + 1] - TERMS[n]
        counts[char] = n + 1
        if end >= WINDOW:
            start = end - WINDOW
            if math.log2(WINDOW) - total / WINDOW >= least_bits - 1e-9:
                if runs and start <= runs[-1][1]:
                    runs[-1] = runs[-1][0], end
                else:
                    runs.append((start, end))
            old = text[start]
            n = counts[old]
            total += TERMS[n - 1] - TERMS[n]
            counts[old] = n - 1
    return runs


def is_mixed(text: str) -> bool:
    """Whether a text has digits and letters."""
    return bool(re.search(r"[0-9]", text) and re.search(r"[A-Za-z]", text))


def random_spans(text: str, first: int, last: int) -> list[tuple[int, int]]:
    """Random-looking stretches of a candidate by any character class, joined where they overlap."""
    joined: list[tuple[int, int]] = []
    spans = [(r.start() + a, r.start() + b) for form, bits in CLASSES for r in form.finditer(text, first, last)
             if form is HEX_CLASS or is_mixed(r[0]) for a, b in random_runs(r[0], bits)]
    for start, end in sorted(s for s in spans if not PLACEHOLDER.search(text, *s)):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind; positions count code points."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= WINDOW:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)] + [(*m.span(), "hex") for m in HEX.finditer(text)]
        known = list(found)
        for m in CANDIDATE.finditer(text):
            first = m.start()
            if text[max(0, first - 1):first + 2] == "://" and (host := HOST.match(text, first + 2)):
                first = host.end()
            if m.end() - first < WINDOW or not is_mixed(text[first:m.end()]) or ALLOWED.fullmatch(text, first, m.end()):
                continue
            for start, end in random_spans(text, first, m.end()):
                if not any(s <= start and end <= e for s, e, _ in known):
                    found.append((start, end, "entropy"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, end, kind)`` over each whole text.

    Kinds ``assign`` (a value given to a password, token or key), ``access`` (cloud access keys)
    and ``hex`` (long hexadecimal strings) follow fixed forms; ``entropy`` marks other strings of
    letters and digits whose sliding windows have high entropy for their alphabet, unless an allowed
    form explains them as a whole or another span holds them. Null and empty texts have none;
    repeated rows are alike.
    """
    def make():
        return lambda texts: [{"secrets": [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t or "")]} for t in texts]

    return with_results(docs, [F.col(text)], "secrets array<struct<start:int,end:int,kind:string>>", make)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; other texts stay as they are."""
    def cut(t: str | None) -> str | None:
        out, done = [], 0
        for start, end, _ in find_secrets(t or ""):
            if start >= done:
                out += [t[done:start], mark]
            done = max(done, end)
        return "".join([*out, t[done:]]) if out else t

    result = with_results(docs, [F.col(text)], "__clean string", lambda: lambda texts: [{"__clean": cut(t)} for t in texts])
    return result.withColumn(text, F.col("__clean")).select(*docs.columns)
