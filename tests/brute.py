"""Plain-Python restatements of the corpus rules, used as test oracles.

They follow the definitions directly (character classes, line rules,
formulas) on small inputs, independently of the Spark expressions.
"""

from __future__ import annotations

import gzip
import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import lru_cache

TOUCHING_SPACE = " \t\x0b\x0c"


def _starts_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def _continues_word(ch: str) -> bool:
    return _starts_word(ch) or unicodedata.category(ch) == "Mn"


@lru_cache(maxsize=None)
def tokenize_line(line: str) -> list[str]:
    pieces: list[tuple[bool, str]] = []
    i, n = 0, len(line)
    while i < n:
        j = i + 1
        if _starts_word(line[i]):
            while j < n and _continues_word(line[j]):
                j += 1
            pieces.append((True, line[i:j]))
        else:
            while j < n and not _starts_word(line[j]):
                j += 1
            pieces.append((False, line[i:j]))
        i = j
    out = []
    for k, (is_word, text) in enumerate(pieces):
        if not is_word:
            if k > 0:
                text = text.lstrip(TOUCHING_SPACE)
            if k < len(pieces) - 1:
                text = text.rstrip(TOUCHING_SPACE)
        if text:
            out.append(text)
    return out


def decode(file_name: str, content: bytes) -> str:
    data = bytes(content)
    if file_name.endswith(".gz"):
        data = gzip.decompress(data)
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    return data.decode("utf-8", errors="replace")


def lines(text: str) -> list[str]:
    if text == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)


def corpus(rows) -> dict[str, list[str]]:
    """rows: iterable of (file_id, file_name, content); returns doc_id -> lines."""
    seen = set()
    docs: dict[str, list[str]] = defaultdict(list)
    for file_id, name, content in rows:
        if file_id in seen or name.startswith(("_", ".")):
            continue
        seen.add(file_id)
        docs[name].extend(lines(decode(name, content)))
    return dict(docs)


def counts(docs: dict[str, list[str]]) -> dict[tuple[str, str], int]:
    out: Counter = Counter()
    for doc, ls in docs.items():
        for line in ls:
            for t in tokenize_line(line):
                out[(t, doc)] += 1
    return dict(out)


def index(docs: dict[str, list[str]]) -> dict[tuple[str, str], float]:
    cnt = counts(docs)
    n = len(docs)
    df: Counter = Counter(t for t, _ in cnt)
    return {(t, d): (1 + math.log10(c)) * math.log10(1 + n / df[t]) for (t, d), c in cnt.items()}


def query_tokens(query: str | None) -> Counter:
    if query is None:
        return Counter()
    return Counter(tokenize_line(query.strip()))


def search(idx: dict[tuple[str, str], float], query: str | None) -> dict[str, float]:
    q = query_tokens(query)
    scores: dict[str, float] = defaultdict(float)
    for (t, d), w in idx.items():
        if t in q:
            scores[d] += w * q[t]
    return dict(scores)


def rank(scores: dict[str, float]) -> list[tuple[int, str, float]]:
    order = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))
    return [(i + 1, d, s) for i, (d, s) in enumerate(order)]
