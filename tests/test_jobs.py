"""Jobs that store outputs: round trips, refusals, restarts and incremental updates."""

import os

import pytest
from pyspark.sql import functions as F
from termsift.plans import corpus as cp
from termsift.plans import jobs as jb
from termsift.plans.catalog import table
from termsift.sources import store


@pytest.fixture(scope="module")
def listing(spark, sf0001):
    return table(spark, sf0001, "corpus_files")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_text_jobs_round_trip(spark, listing, scratch):
    counts = jb.doc_word_count_job(listing, os.path.join(scratch, "counts"), "text")
    assert _rows(counts, ["term", "doc_id", "cnt"]) == _rows(cp.corpus_counts(listing), ["term", "doc_id", "cnt"])
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "counts")).collect()]
    keys = [tuple(line.rsplit("\t", 1)[0].rsplit("#####", 1)) for line in lines]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    tf = jb.tf_job(listing, os.path.join(scratch, "tf"), "text")
    assert _rows(tf, ["term", "doc_id", "tf"]) == _rows(cp.corpus_tf(listing), ["term", "doc_id", "tf"])
    with pytest.raises(store.LocationExistsError):
        jb.tf_job(listing, os.path.join(scratch, "tf"), "text")


def test_rank_job(spark, listing, scratch):
    outs = [os.path.join(scratch, n) for n in ("tf", "index", "scores", "ranking")]
    ranking = jb.rank_job(listing, "ter ka lo ka zzqx", *outs, format="parquet")
    index = cp.corpus_index(listing)
    from termsift.operators import retrieval as rt

    want = rt.rank(rt.search(index, "ter ka lo ka zzqx"))
    assert _rows(ranking, ["rank", "doc_id"]) == _rows(want, ["rank", "doc_id"])
    stored = spark.read.parquet(outs[1])
    assert stored.count() == index.count()


def test_store_index_and_replace(spark, listing, scratch, capsys):
    loc = os.path.join(scratch, "stored")
    got = jb.store_index(listing, loc)
    assert _rows(got, ["term", "doc_id", "tfidf"]) == _rows(cp.corpus_index(listing), ["term", "doc_id", "tfidf"])
    with pytest.raises(store.LocationExistsError):
        jb.store_index(listing, loc)
    again = jb.store_index(listing, loc, replace=True)
    assert again.count() == got.count()
    store.read_current(spark, loc, "index").where(F.col("term") == "ka").explain()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,ka)]" in capsys.readouterr().out


def test_resume_after_stop(spark, listing, scratch):
    root = os.path.join(scratch, "resume")
    tf_location = f"{root}/tf"
    # A stopped run: the tf stage committed, the index stage left a partial folder.
    store.write_version(tf_location, {"tf": cp.corpus_tf(listing)})
    partial = store.new_version_path(f"{root}/index", "index")
    spark.createDataFrame([("junk", "junk", 0.0)], "term string, doc_id string, tfidf double").write.parquet(partial)
    tf_version = store.current_version(spark, tf_location)
    got = jb.resume_index_build(listing, root)
    assert store.current_version(spark, tf_location) == tf_version
    want = _rows(cp.corpus_index(listing), ["term", "doc_id", "tfidf"])
    assert _rows(got, ["term", "doc_id", "tfidf"]) == want
    assert _rows(jb.resume_index_build(listing, root), ["term", "doc_id", "tfidf"]) == want
