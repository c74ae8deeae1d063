"""The corpus pipeline on the sample tables against the plain-Python rules."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from termsift.operators import retrieval as rt
from termsift.plans import corpus as cp
from termsift.plans import folder as fq
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    t = pq.read_table(f"{folder}/corpus_files.parquet", columns=["file_id", "file_name", "content"])
    rows = zip(t.column("file_id").to_pylist(), t.column("file_name").to_pylist(), t.column("content").to_pylist())
    docs = brute.corpus(rows)
    return docs, brute.counts(docs), brute.index(docs)


def test_read_corpus_lines(spark, folder, expected):
    docs, _, _ = expected
    got = Counter((r.doc_id, r.text) for r in fq.corpus_lines(spark, folder).collect())
    want = Counter()
    for d, ls in docs.items():
        for line in ls or [""]:
            want[(d, line)] += 1
    assert got == want


def test_corpus_size(spark, folder, expected):
    docs, _, _ = expected
    assert fq.corpus_size(spark, folder).collect()[0].n_docs == len(docs)


def test_counts(spark, folder, expected):
    _, counts, _ = expected
    got = {(r.term, r.doc_id): r.cnt for r in fq.word_counts(spark, folder).collect()}
    assert got == counts


def test_index(spark, folder, expected):
    _, _, idx = expected
    got = {(r.term, r.doc_id): r.tfidf for r in fq.tfidf_index(spark, folder).collect()}
    assert got.keys() == idx.keys()
    assert all(math.isclose(got[k], idx[k], rel_tol=1e-12) for k in idx)


def test_tokens_total_equals_count_sum(spark, folder, expected):
    _, counts, _ = expected
    assert fq.tokens(spark, folder).count() == sum(counts.values())


def test_flagship_ranking(spark, folder, expected):
    _, _, idx = expected
    query = fq.most_requested_query(spark, folder)
    want = brute.rank(brute.search(idx, query))
    got = [(r["rank"], r.doc_id, r.score) for r in fq.flagship_ranking(spark, folder).orderBy("rank").collect()]
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(math.isclose(x[2], y[2], rel_tol=1e-9) for x, y in zip(got, want))


def test_rank_top_k_is_prefix(spark, folder):
    index = cp.corpus_index(fq.listing(spark, folder))
    query = fq.most_requested_query(spark, folder)
    scores = rt.search(index, query)
    full = [tuple(r) for r in rt.rank(scores).orderBy("rank").collect()]
    top = [tuple(r) for r in rt.rank_top_k(scores, 7).orderBy("rank").collect()]
    assert top == full[:7]


def test_repeated_files_count_once_without_shuffling_the_others(spark):
    from termsift.sources.corpus import LISTING_COLUMNS, distinct_files

    names = ["a.txt", "b.txt", "c.txt.gz"]
    rows = [(i, i % 3, f"/d/{i}", names[i % 3], 3, None, f"t{i}".encode()) for i in range(5000)]
    rows += [r for r in rows if r[0] % 7 == 0] * 2
    schema = "file_id bigint, collection_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp, content binary"
    listing = spark.createDataFrame(rows, schema).repartition(5)
    got = distinct_files(listing)
    assert tuple(got.columns) == LISTING_COLUMNS
    assert sorted(map(tuple, got.collect())) == sorted(set(rows))
    assert distinct_files(listing.where("file_id = 1")).count() == 1
    assert distinct_files(listing.limit(0)).count() == 0
