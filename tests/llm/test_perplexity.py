import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsift.llm import perplexity
from termsift.llm.perplexity import ORDER, POWER, TYPICAL_WORDS, classify, fit, log_probabilities
from termsift.plans.catalog import table


def spelt(word):
    """A word's bytes as the model reads them, with what stands around them."""
    plain = "".join("0" if c in "0123456789" else c.lower() if c.isascii() else c for c in word)
    return b" " * (ORDER - 1) + plain.encode() + b" "


def plain_model(texts):
    """``p(context, byte)`` by interpolated modified Kneser-Ney, from dictionaries."""
    counts = {ORDER: Counter()}
    for text in texts:
        for word in (text or "").split():
            s = spelt(word)
            counts[ORDER].update(s[i - ORDER : i] for i in range(ORDER, len(s) + 1))
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    discounts, after = {}, {k: defaultdict(dict) for k in counts}
    for k, found in counts.items():
        of = Counter(found.values())
        n1, n2, n3, n4 = (of[i] or 1 for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        discounts[k] = [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]
        for gram, n in found.items():
            after[k][gram[:-1]][gram[-1:]] = n

    def p(context, byte):
        k = len(context) + 1
        shorter = p(context[1:], byte) if k > 1 else 1 / 256
        seen = after[k].get(context)
        if not seen:
            return shorter
        off = {b: discounts[k][min(n, 3) - 1] for b, n in seen.items()}
        return (seen.get(byte, 0) - off.get(byte, 0) + sum(off.values()) * shorter) / sum(seen.values())

    return p


WORDS = ["the", "then", "THERE", "cat", "Dog", "x19", "###", "été", "a"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [" ".join(rng.choice(WORDS[:8]) for _ in range(rng.randrange(30))) for _ in range(150)] + [None, "", " \n", "zebra"]


def test_model_equals_a_plain_one(spark, texts):
    model = fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    p = plain_model(texts)
    for context in (b"    ", b"  th", b"ther", b"qqqq", b" \xc3\xa9t"):
        grams = np.array([int.from_bytes(context + bytes([b])) for b in range(256)])
        got = np.exp(log_probabilities(model, grams))
        assert got.sum() == pytest.approx(1)
        assert got == pytest.approx([p(context, bytes([b])) for b in range(256)])


def test_perplexity_is_the_power_mean_over_words(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id int, text string, lang string, id int")
    half = {r[0] for r in docs.where(F.xxhash64(F.lit("half"), "doc_id") % 2 == 0).collect()}
    p = plain_model(t for i, t in enumerate(texts) if i in half)

    def surprise(word):
        s = spelt(word)
        steps = [math.log(p(s[i - ORDER : i - 1], s[i - 1 : i])) for i in range(ORDER, len(s) + 1)]
        return (-sum(steps) / len(steps)) ** POWER

    words = [[surprise(w) for w in (t or "").split()] for t in texts]
    others = [s for i, w in enumerate(words) if i not in half for s in w]
    typical = sum(others) / len(others)
    for r in classify(docs, docs).collect():
        w = words[r["doc_id"]]
        mean = (sum(w) + TYPICAL_WORDS * typical) / (len(w) + TYPICAL_WORDS)
        assert r["n_words"] == len(w)
        assert r["perplexity"] == pytest.approx(math.exp(mean ** (1 / POWER)))


def test_tells_labelled_documents_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = table(spark, folder, "labels")
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0")
    kept = classify(table(spark, folder, "documents"), trusted).select("doc_id", "kept")
    share = F.avg(F.col("kept").cast("int"))
    rates = labels.where("doc_id % 2 = 1").join(kept, "doc_id").groupBy("quality", "toxic").agg(share).collect()
    rates = {(r[0], r[1]): r[2] for r in rates}
    print(rates)
    assert rates[1, 0] > 0.97 and rates[0, 0] < 0.3 and rates[1, 1] < 0.5


def test_a_rare_language_has_its_own_threshold(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "TRUSTED_DOCUMENTS", 200)
    rng = random.Random(8)
    text = lambda lang: " ".join(f"{lang}{rng.randrange(40)}" for _ in range(50))
    langs = ["en"] * 3000 + ["fi"] * 150
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id int, text string, lang string")
    got = classify(docs, docs).groupBy("lang").agg(F.min("threshold"), F.max("threshold"), F.avg(F.col("kept").cast("int"))).collect()
    limits = {r[0]: r[1] for r in got}
    assert all(r[1] == r[2] and r[3] > 0.97 for r in got) and limits["en"] < limits["fi"]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "x", "en"), (1, "x", "en")], "doc_id int, text string, lang string")
    assert [r["kept"] for r in classify(docs, docs.limit(0)).collect()] == [True] * 3
    assert classify(docs.limit(0), docs).count() == 0
