import random

import pytest
from pyspark.sql import functions as F

from termsift.llm.fingerprints import add_fingerprints, likeness, near_duplicates, with_next
from tests.llm.test_shingle_join import components, edited, shingle_set


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, "three")]
    for length in (30, 90, 300):
        base = [rng.choice(vocabulary) for _ in range(length)]
        rows += [(len(rows) + i, edited(rng, base, i * length // 200)) for i in range(20)]
        rows += [(len(rows) + i, " ".join(base)) for i in range(3)]
    return rows


def test_likeness_estimates_jaccard(spark, rows):
    docs = add_fingerprints(spark.createDataFrame(rows, "doc_id int, text string").repartition(3))
    pairs = docs.toDF("a", "at", "x").crossJoin(docs.toDF("b", "bt", "y")).select("a", "b", likeness("x", "y").alias("like"))
    sets = {i: shingle_set(t, 5) for i, t in rows}
    errors = []
    for a, b, like in pairs.collect():
        if sets[a] and sets[b]:
            errors.append(like - len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        else:
            assert like == (not sets[a] and not sets[b])
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03


def test_near_duplicates_equal_comparing_all_pairs(spark, rows):
    docs = spark.createDataFrame([*rows, (None, "w")], "doc_id int, text string").repartition(3)
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {(i, c) for i, _, c in components(rows, 5, 80)} | {(None, None)}
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n,pieces", [(0, 3), (1, 4), (7, 1), (500, 9)])
def test_next_row(spark, n, pieces):
    ids = random.Random(n).sample(range(10000), n)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = with_next(docs, "doc_id", pieces).select("row.doc_id", "row.text", F.col("next.text").alias("following")).collect()
    order = sorted(ids, reverse=True)
    assert {tuple(r) for r in got} == {(i, f"t{i}", f"t{j}") for i, j in zip(order, order[1:] + order[:1])}
    assert len(got) == n


def test_rows_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(2, "b"), (None, "none"), (3, "a")], "doc_id long, text string")
    got = {tuple(r) for r in with_next(docs, "doc_id", 2).select("row.text", "next.text").collect()}
    assert got == {("a", "b"), ("b", "none"), ("none", "a")}
