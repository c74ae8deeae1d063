"""The removal of collections and the comparison of rankings against plain-Python versions."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from termsift.plans import folder as fq
from termsift.plans import jobs as jb
from termsift.plans.catalog import table
from termsift.session import scratch_location
from termsift.sources import store
from tests import brute


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_retired_collections_leave_listing_and_index(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    files = _rows(folder, "corpus_files")
    retired = {c["collection_id"] for c in _rows(folder, "collections") if c["retired_at"] is not None}
    left = [f for f in files if f["collection_id"] not in retired]
    corpora = [brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in some) for some in (files, left)]
    ids = defaultdict(lambda: (set(), set()))
    for f in files:
        ids[f["file_name"]][f["collection_id"] not in retired].add(f["file_id"])
    terms = [defaultdict(set) for _ in corpora]
    for held, docs in zip(terms, corpora):
        for term, doc in brute.counts(docs):
            held[doc].add(term)
    want = {d: (len(ids[d][0]), len(ids[d][1]), len(terms[0][d] - terms[1][d]), len(terms[1][d])) for d in corpora[0] if ids[d][0]}

    location = scratch_location(spark, "retired")
    columns = ["files_removed", "files_left", "terms_removed", "terms_left"]
    report = jb.retire_collections(location, table(spark, folder, "corpus_files"), table(spark, folder, "collections"))
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in report.collect()} == want
    got = {(r["term"], r["doc_id"]): r["tfidf"] for r in store.read_current(spark, location, "index").collect()}
    index = brute.index(corpora[1])
    assert got.keys() == index.keys() and all(math.isclose(got[k], index[k], rel_tol=1e-9) for k in index)
    remaining = store.read_current(spark, location, "listing")
    assert remaining.count() == len(left)
    assert jb.retire_collections(location, remaining, table(spark, folder, "collections")).count() == 0


def test_both_rankings_per_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    index = brute.index(brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in _rows(folder, "corpus_files")))
    n_docs, df, norms = 0, defaultdict(int), defaultdict(float)
    for (term, doc), weight in index.items():
        df[term] += 1
        norms[doc] += weight * weight
    n_docs = fq.corpus_size(spark, folder).first()[0]
    location = scratch_location(spark, "comparison")
    rows = jb.compare_rankings(location, fq.listing(spark, folder), table(spark, folder, "judgments"), resamples=200).collect()
    quality = {r["topic_text"]: r for r in fq.evaluate_rankings(spark, folder).collect()}
    grades = defaultdict(dict)
    for r in fq.resolve_judgments(spark, folder).collect():
        grades[r["topic_text"]][r["file_name"]] = r["grade"]
    topics = store.read_current(spark, location, "topics").collect()
    assert len(topics) == len(quality)
    for r in topics:
        query = {t: n * math.log10(1 + n_docs / df[t]) for t, n in brute.query_tokens(r["topic_text"]).items() if t in df}
        dots = defaultdict(float)
        for (term, doc), weight in index.items():
            if term in query:
                dots[doc] += weight * query[term]
        length = math.sqrt(sum(w * w for w in query.values()))
        best = brute.rank({d: dot / math.sqrt(norms[d]) / length for d, dot in dots.items()})[:10]
        relevant = sum(grades[r["topic_text"]].get(d, 0) >= 1 for _, d, _ in best)
        assert r["precision_at_10_cosine"] == relevant / 10
        assert r["precision_at_10_sum"] == quality[r["topic_text"]]["precision_at_10"]
        assert r["ndcg_at_10_sum"] == pytest.approx(quality[r["topic_text"]]["ndcg_at_10"])
    assert {r["measure"] for r in rows} == {"precision_at_10", "ndcg_at_10"}
