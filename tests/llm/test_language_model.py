import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from termsift.llm.language_model import CLASSES, score_documents, train
from termsift.plans.catalog import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def test_counts_and_held_out_gain(spark, data_dir):
    docs = table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    got = score_documents(docs, held_out="crc32(cast(cast(doc_id as string) as binary)) % 5 = 1").collect()
    texts = {r["doc_id"]: tokens(r["text"]) for r in docs.collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in texts.items() if i not in held for w in t)
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(got) == len(texts)
    for r in got:
        words = texts[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in words))
    unseen = [r for r in got if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen)
    better = np.mean([r["score"] > r["base_score"] for r in unseen])
    print("gain per token", gain, "texts scored higher", better)
    assert gain > 0.02 and better > 0.6


def test_training_finds_the_distribution():
    rng = np.random.default_rng(3)
    triples = rng.integers(0, 5, (20000, 3))
    triples[:, 2] = (triples[:, 1] + (rng.random(20000) < 0.2)) % 5  # mostly a repetition
    codes, counts = np.unique(triples @ [CLASSES**2, CLASSES, 1], return_counts=True)
    table = np.exp(train(codes, counts))
    assert np.allclose(table.sum(1), 1)
    assert all(0.7 < table[a * CLASSES + b, b] < 0.9 for a in range(5) for b in range(5))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "A a", 6)], "doc_id int, text string, n long")
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"]) for r in score_documents(docs).collect())
    assert got == [(0, 3, 3, 5), (1, 1, 1, 5), (1, 1, 1, 5)]
    assert score_documents(docs.limit(0)).count() == 0
    unseen = score_documents(docs, held_out="true").first()
    assert unseen["n_known"] == unseen["train_tokens"] == 0
