import random
import re
from collections import Counter, defaultdict

from termsift.llm import collocations


def plain(rows, least, first):
    """The best collocations of ``(text, lang)`` rows, by counting every phrase at every place."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    common = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = set()
    for (lang, p), a in common.items():
        parts = {(lang, p[i : i + k]) for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        inside |= {part for part in parts if a >= counts[part]}
    found = defaultdict(list)
    for (lang, p), a in common.items():
        if (lang, p) in inside:
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, (l, r) = min((1000 * a * totals[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, rank): (p.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:first], 1)
    }


def got(df):
    return {(r["lang"], r["rank"]): tuple(r[c] for c in ("phrase", "a", "l", "r", "n", "score")) for r in df.collect()}


def test_equals_counting_every_phrase(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["a", "B", "b", "ça", "\U0001f600", "the", "The", "of", "x#", "\x85", *(f"w{i}" for i in range(300))]
    weights = [40] * 10 + [1] * 300
    fixed = ["New York  City Hall", "one\ttwo three four five six seven", "of the", "b b b b b b b"]

    def text():
        parts = [rng.choice([*fixed, *rng.choices(vocabulary, weights, k=6)]) + rng.choice([" "] * 8 + ["  \t ", ". ", ",", "\n", "\r"]) for _ in range(rng.randrange(90))]
        return "".join(parts)

    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(250)]
    rows += [(None, "en"), ("", "en"), (" \t\n.", "fr"), ("lonely", None), *[("copied words of copies", "es")] * 60]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    want = plain(rows, 20, 40)
    assert len(want) > 100
    mined = lambda: got(collocations.top_collocations(docs, 40, least=20))
    assert mined() == want
    # A table of common words that is nearly full, and sums that leave tasks often, change nothing.
    monkeypatch.setattr(collocations, "TABLE_BITS", 7)
    monkeypatch.setattr(collocations, "COMBINED_BYTES", 500)
    assert mined() == want
    assert got(collocations.top_collocations(docs.limit(0))) == {}
