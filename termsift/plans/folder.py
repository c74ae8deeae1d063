"""Queries over a folder of tables, each a function of ``(spark, folder)``.

The folder holds ``corpus_files`` (the listing with raw bytes),
``search_requests`` (the query log) and the other tables by name.  Queries
that need a keyword query use the log's most requested text, so they follow
what users actually ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.text import split_lines
from termsift.operators import answers as an
from termsift.operators import approx as ap
from termsift.operators import authority as au
from termsift.operators import changes as ch
from termsift.operators import collections as co
from termsift.operators import cooccurrence as oc
from termsift.operators import documents as dm
from termsift.operators import expressions as ex
from termsift.operators import history as hs
from termsift.operators import index as ix
from termsift.operators import judgments as jd
from termsift.operators import learning as lr
from termsift.operators import pages as pg
from termsift.operators import phrases as ph
from termsift.operators import proximity as px
from termsift.operators import requests as rq
from termsift.operators import retrieval as rt
from termsift.operators import revisions as rv
from termsift.operators import similarity as sim
from termsift.operators import spelling as sp
from termsift.operators import trends as tr
from termsift.operators import vocabulary as vb
from termsift.operators import wildcards as wc
from termsift.operators.ranking import top_rows
from termsift.plans import corpus as cp
from termsift.plans import jobs as jb
from termsift.plans.catalog import table
from termsift.session import scratch_location, stored
from termsift.sources import corpus as src
from termsift.sources import results as rs


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return src.spread_small_input(table(spark, folder, "corpus_files"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "search_requests")


def most_requested_query(spark: SparkSession, folder: str) -> str | None:
    """The query text asked most often in the request log."""
    return rq.most_requested_text(requests(spark, folder))


# -- corpus and index ---------------------------------------------------------


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as ``(doc_id, text)`` lines."""
    return src.read_corpus(listing(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``n_docs``."""
    return cp.corpus_n_docs(listing(spark, folder))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, term)`` per token occurrence."""
    return cp.corpus_tokens(listing(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, cnt)``."""
    return cp.corpus_counts(listing(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, tf)``."""
    return cp.corpus_tf(listing(spark, folder))


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df)``."""
    return ix.document_frequency(cp.corpus_counts(listing(spark, folder)))


def inverse_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, idf)``."""
    return cp.corpus_idf(listing(spark, folder))


def tfidf_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, tfidf)``: the index."""
    return cp.corpus_index(listing(spark, folder))


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, postings)``."""
    return ix.inverted_index(cp.corpus_tf(listing(spark, folder)))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, total_cnt, df, idf, max_cnt)``."""
    files = listing(spark, folder)
    return ix.term_statistics(cp.corpus_counts(files), cp.corpus_n_docs(files))


def top_terms_by_df(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``(rank, term, df)``: the ``k`` terms found in most documents."""
    df = document_frequencies(spark, folder)
    return top_rows(df, [F.col("df").desc(), F.col("term").asc()], k).select("rank", "term", "df")


# -- search for the most requested query --------------------------------------


def match_popular_query(spark: SparkSession, folder: str) -> DataFrame:
    """Index rows matching the most requested query."""
    return rt.match_terms(tfidf_index(spark, folder), most_requested_query(spark, folder))


def search_popular_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the most requested query."""
    return rt.search(tfidf_index(spark, folder), most_requested_query(spark, folder))


def rank_popular_query(spark: SparkSession, folder: str) -> DataFrame:
    """Full ranking for the most requested query."""
    return rt.rank(search_popular_query(spark, folder))


def top_ten_popular_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """First ``k`` ranks for the most requested query."""
    return rt.rank_top_k(search_popular_query(spark, folder), k)


def flagship_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus ranked for the most requested query, with that text on each row."""
    query = most_requested_query(spark, folder)
    ranked = rt.rank(rt.search(tfidf_index(spark, folder), query))
    return ranked.select(F.lit(query).cast("string").alias("query_text"), "rank", "doc_id", "score")


def popular_queries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(rank, query_text, n_requests, n_sessions)``."""
    return rq.popular_queries(requests(spark, folder), k)


def query_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct terms of the most requested query each match holds."""
    return rt.query_term_coverage(tfidf_index(spark, folder), most_requested_query(spark, folder))



# -- documents and vocabulary -------------------------------------------------


def _real_lines(files: DataFrame) -> DataFrame:
    """``(doc_id, text)`` lines of file content, without the row given to silent documents."""
    return src.file_texts(files).select("doc_id", F.explode(split_lines("text")).alias("text"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_lines, n_tokens, n_terms)`` for every document."""
    files = listing(spark, folder)
    return dm.document_lengths(_real_lines(files), cp.corpus_counts(files), src.corpus_documents(files))


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: documents, files, tokens, terms, index entries and empty documents."""
    files = listing(spark, folder)
    counts = cp.corpus_counts(files)
    docs = src.corpus_documents(files).agg(F.count(F.lit(1)).alias("n_docs"))
    n_files = files.where(~src.is_hidden("file_name")).agg(F.countDistinct("file_id").alias("n_files"))
    totals = counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.countDistinct("term").alias("n_terms"),
        F.count(F.lit(1)).alias("n_postings"),
        F.countDistinct("doc_id").alias("docs_with_tokens"),
    )
    return docs.crossJoin(n_files).crossJoin(totals).select(
        "n_docs",
        "n_files",
        "n_tokens",
        "n_terms",
        "n_postings",
        (F.col("n_docs") - F.col("docs_with_tokens")).alias("empty_docs"),
    )


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_terms, weights)``: sparse tf-idf vectors."""
    files = listing(spark, folder)
    return dm.document_vectors(cp.corpus_index(files), src.corpus_documents(files))


def document_vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_terms, norm)``."""
    files = listing(spark, folder)
    return dm.document_vector_norms(cp.corpus_index(files), src.corpus_documents(files))


def top_terms_per_document(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(doc_id, position, term, tfidf)``: keywords of each document."""
    return dm.top_terms_per_document(tfidf_index(spark, folder), k)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, group_id, group_size)`` for documents with identical term counts."""
    return dm.duplicate_documents(word_counts(spark, folder))


def shared_base_names(spark: SparkSession, folder: str) -> DataFrame:
    """Documents assembled from several files sharing one base name."""
    files = src.visible_files(listing(spark, folder))
    return (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.countDistinct("collection_id").alias("n_collections"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .where(F.col("n_files") >= 2)
        .select(F.col("file_name").alias("doc_id"), "n_files", "n_collections", "total_bytes", "first_modified", "last_modified")
    )


def corpus_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report on every listed file, hidden ones included."""
    return src.file_audit(listing(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, n_files, new_terms, cumulative_terms)`` by month of file modification."""
    return vb.vocabulary_growth(listing(spark, folder))


# -- estimates and samples ----------------------------------------------------

SAMPLE_SEED = 42


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df_est, idf_est)`` from per-term sketches."""
    files = listing(spark, folder)
    return ap.approx_document_frequency(cp.corpus_tokens(files), cp.corpus_n_docs(files))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_terms_est, n_tokens)``."""
    return ap.approx_distinct_terms(tokens(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``(rank, term, cnt_est)``: the most frequent terms."""
    totals = cp.corpus_counts(listing(spark, folder)).groupBy("term").agg(F.sum("cnt").alias("cnt_est"))
    return top_rows(totals, [F.col("cnt_est").desc(), F.col("term").asc()], k).select("rank", "term", "cnt_est")


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(p, value)`` of document lengths in tokens."""
    return ap.length_quantiles(document_lengths(spark, folder))


def sample_documents(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """``(doc_id)``: a reproducible sample of documents."""
    return ap.sample_documents(src.corpus_documents(listing(spark, folder)), fraction, seed)


def sampled_idf(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """``(term, idf_est)`` from a document sample; only sampled files are decoded."""
    files = listing(spark, folder).where(ap.in_sample(F.col("file_name"), fraction, seed))
    idf = cp.corpus_idf(files)
    return idf.select("term", F.col("idf").alias("idf_est"))


# -- collections ----------------------------------------------------------------


def corpus_size_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """``(collection_id, n_files, n_docs)``."""
    return co.corpus_size_by_collection(listing(spark, folder), table(spark, folder, "collections"))


def collection_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(collection_id, term, doc_id, tfidf)``: one index per collection."""
    return co.collection_index(listing(spark, folder))


def collection_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(collection_id, position, term, weight)``."""
    return co.collection_top_terms(co.collection_index(listing(spark, folder)), k)


def retire_collections(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when retired collections leave the corpus."""
    return jb.retire_collections(scratch_location(spark, "retired"), listing(spark, folder), table(spark, folder, "collections"))


# -- request log ------------------------------------------------------------------


def tokenize_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, term, qtf)`` of every logged request."""
    return rt.tokenize_queries(requests(spark, folder), "request_id")


def query_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """``(hour_start, n_requests, n_blank, n_late)``."""
    return rq.hourly_volume(requests(spark, folder))


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, rank, doc_id, score)`` for every logged request."""
    return an.answer_search_requests(requests(spark, folder), listing(spark, folder))


def zero_result_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, reason, n_tokens)``."""
    return an.zero_result_requests(requests(spark, folder), listing(spark, folder))


def requests_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """``(collection_id, n_requests, n_texts, n_zero)``."""
    reqs = requests(spark, folder)
    return an.requests_per_collection(reqs, an.zero_result_requests(reqs, listing(spark, folder)))


def query_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, n_requests, total_qtf, df)``."""
    return an.query_term_statistics(requests(spark, folder), listing(spark, folder))


def build_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of every logged text and collection, each with its best line."""
    return pg.build_result_pages(requests(spark, folder), listing(spark, folder))


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """``(query_text, doc_id, n_hits)``: documents that hold a logged text word for word."""
    return ph.phrase_search(requests(spark, folder), src.file_texts(listing(spark, folder)))


def answer_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request answered from the corpus as it stood when it was made."""
    return hs.answer_requests_as_of(requests(spark, folder), listing(spark, folder), changes(spark, folder))


def proximity_search(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for every logged text, by how close together its words stand."""
    return px.proximity_search(requests(spark, folder), listing(spark, folder))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed expressions of the corpus, at their full length."""
    return ex.common_phrases(listing(spark, folder))


def build_query_completions(spark: SparkSession, folder: str) -> DataFrame:
    """``(prefix, position, completion, n_requests)``, stored for lookup by what has been typed."""
    return jb.build_query_completions(requests(spark, folder), scratch_location(spark, "completions"))


def search_index_in_blocks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(query_text, rank, doc_id, score)``: the ``k`` best documents of every logged text, from a stored index in blocks."""
    return jb.search_index_in_blocks(listing(spark, folder), requests(spark, folder), scratch_location(spark, "index-in-blocks"), k)


def wildcard_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(pattern, term, df)``: index terms that fit patterns made from the logged terms."""
    patterns = wc.patterns_of_terms(rt.tokenize_queries(requests(spark, folder), "request_id"))
    return wc.match_wildcards(patterns, document_frequencies(spark, folder)).select("pattern", "term", "df")


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """``(failed_text, next_text, n_times, n_sessions)``."""
    return tr.query_reformulations(requests(spark, folder), listing(spark, folder))


# -- web pages --------------------------------------------------------------------


def page_authority(spark: SparkSession, folder: str) -> DataFrame:
    """``(address, n_inlinks, authority)`` of every page and link target."""
    return au.page_authority(table(spark, folder, "pages"))


# -- judgments --------------------------------------------------------------------


def resolve_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """One grade per (topic_text, file_name)."""
    return jd.resolve_judgments(table(spark, folder, "judgments"))


def evaluate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and nDCG at 10 for every judged topic, searched over the whole corpus."""
    resolved = jd.resolve_judgments(table(spark, folder, "judgments"))
    topics = resolved.select(F.lit(None).cast("bigint").alias("collection_id"), F.col("topic_text").alias("query_text"))
    topics = topics.distinct().withColumn("request_id", F.lit(0).cast("bigint")).withColumn("top_k", F.lit(None))
    texts = an.request_texts(topics).alias("t")
    ranked = an.top_texts(listing(spark, folder), texts, jd.EVAL_DEPTH)
    pairs = resolved.select("topic_text").distinct().select(
        "topic_text", F.when(rq.strip_query("topic_text") != "", rq.strip_query("topic_text")).alias("query_text")
    )
    top = pairs.join(ranked, "query_text").select("topic_text", "rank", "doc_id")
    return jd.evaluate_rankings(resolved, top)


def compare_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Whether cosine ranking beats the plain sum of weights, with bounds for chance."""
    return jb.compare_rankings(scratch_location(spark, "comparison"), listing(spark, folder), table(spark, folder, "judgments"))


# -- change feed --------------------------------------------------------------------


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "file_changes")


def dedup_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change_id."""
    return ch.dedup_file_changes(changes(spark, folder))


def apply_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus listing after the whole change feed, stored as a table."""
    return jb.apply_changes_job(listing(spark, folder), changes(spark, folder), scratch_location(spark, "listing"))


def file_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per changed file: counts, last version and kind, first and last change."""
    return ch.file_change_summary(changes(spark, folder))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes late by more than a day or arriving after a newer version."""
    return ch.late_changes(changes(spark, folder))


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents added, removed or changed by the change feed.

    Only documents named by a changed file (before or after the change) can
    differ, so both corpora are restricted to those names before any file
    is decoded; the unchanged bulk of the corpus is never read twice.
    """
    before = listing(spark, folder)
    feed = ch.dedup_file_changes(changes(spark, folder))
    touched = feed.select("file_id").distinct()
    arriving = ch.winning_changes(feed).where(F.col("change_kind") != "delete").select("file_name")
    names = before.join(touched, "file_id", "left_semi").select("file_name").unionByName(arriving).distinct()
    before = before.join(names, "file_name", "left_semi")
    after = ch.apply_file_changes(before, feed).join(names, "file_name", "left_semi")
    return ch.document_changes(
        _real_lines(before), _real_lines(after), src.corpus_documents(before), src.corpus_documents(after)
    )


def file_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each change added and removed."""
    return rv.file_revisions(listing(spark, folder), changes(spark, folder))


def corpus_as_of_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The listing as it stood halfway through the change feed's event times."""
    feed = changes(spark, folder)
    bounds = feed.agg(F.min("changed_at").alias("lo"), F.max("changed_at").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return ch.apply_file_changes(listing(spark, folder), feed)
    midpoint = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return ch.corpus_as_of(listing(spark, folder), feed, midpoint)


# -- stored results -------------------------------------------------------------------


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored result lines as typed rows."""
    return rs.read_result_lines(table(spark, folder, "result_lines"))


def result_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stored result lines that cannot be parsed, with the reason."""
    return rs.quarantine_lines(table(spark, folder, "result_lines"))


def audit_stored_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of damage per stored run."""
    return rs.audit_runs(table(spark, folder, "result_lines"))


def search_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Search the first stored index run for its three most frequent terms."""
    rows = rs.read_result_lines(table(spark, folder, "result_lines")).where(F.col("kind") == "index")
    first = rows.agg(F.min("run_name").alias("run")).collect()[0]["run"]
    stored = rows.where(F.col("run_name") == F.lit(first)).select("term", "doc_id", F.col("value").alias("tfidf"))
    common = top_rows(
        stored.groupBy("term").agg(F.count(F.lit(1)).alias("n")), [F.col("n").desc(), F.col("term").asc()], 3
    )
    query = " ".join(r["term"] for r in common.collect())
    return rt.search(stored, query)


# -- stored outputs -----------------------------------------------------------------
# These jobs write to fresh locations under the session's checkpoint folder.


def doc_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count terms per document and store the counts as text lines."""
    return jb.doc_word_count_job(listing(spark, folder), scratch_location(spark, "counts"), "text")


def tf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tf per term and document and store it as text lines."""
    return jb.tf_job(listing(spark, folder), scratch_location(spark, "tf"), "text")


def build_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tf table and the index as typed tables; returns the stored index."""
    return jb.build_index_job(listing(spark, folder), scratch_location(spark, "tf"), scratch_location(spark, "index"))


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index the corpus and store the scores of the most requested query."""
    return jb.search_job(
        listing(spark, folder),
        most_requested_query(spark, folder),
        scratch_location(spark, "tf"),
        scratch_location(spark, "index"),
        scratch_location(spark, "scores"),
    )


def rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index, search and store the ranking of the most requested query as text lines."""
    return jb.rank_job(
        listing(spark, folder),
        most_requested_query(spark, folder),
        scratch_location(spark, "tf"),
        scratch_location(spark, "index"),
        scratch_location(spark, "scores"),
        scratch_location(spark, "ranking"),
        "text",
    )


def write_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus index as classic text lines; returns the lines."""
    files = listing(spark, folder)
    rs.reject_ambiguous_names(src.corpus_documents(files))
    return rs.write_results(cp.corpus_index(files), scratch_location(spark, "index-text"), "index", "text", check_names=False)


def store_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index organised by term; returns the stored rows."""
    return jb.store_index(listing(spark, folder), scratch_location(spark, "stored-index"))


def resume_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable index build into a fresh root."""
    return jb.resume_index_build(listing(spark, folder), scratch_location(spark, "resumable"))


def incremental_index_update(spark: SparkSession, folder: str) -> DataFrame:
    """Maintained index of the corpus brought up to date with the whole change feed."""
    location = scratch_location(spark, "maintained")
    jb.build_maintained_index(listing(spark, folder), location)
    return jb.incremental_index_update(location, changes(spark, folder))


def release_index(spark: SparkSession, folder: str) -> DataFrame:
    """Release the index of the changed corpus; returns how each logged text's results differ."""
    location = scratch_location(spark, "released-index")
    jb.store_index(listing(spark, folder), location)
    return jb.release_index(location, listing(spark, folder), changes(spark, folder), requests(spark, folder))


def compare_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that differ between the corpus index and the index after the change feed."""
    return jb.compare_indexes(tfidf_index(spark, folder), incremental_index_update(spark, folder))


# -- other retrieval models -----------------------------------------------------------


def cosine_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank documents by cosine similarity to the most requested query."""
    files = listing(spark, folder)
    index = cp.corpus_index(files)
    norms = dm.document_vector_norms(index, src.corpus_documents(files))
    return rt.cosine_ranked_search(index, cp.corpus_idf(files), norms, most_requested_query(spark, folder))


def pseudo_relevance_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking of the most requested query after two rounds of expansion, over a stored index."""
    return rt.pseudo_relevance_feedback(store_index(spark, folder), most_requested_query(spark, folder))


# -- a table of documents with integer ids --------------------------------------------

# A query with a repeated term and an unknown term, used as the default query
# over the shared documents table.
DOCUMENTS_QUERY = "ther ther tion que zzzz"


def index_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id bigint, tfidf)`` over the ``documents`` table."""
    return ix.weights_index(src.table_texts(src.spread_small_input(table(spark, folder, "documents"))))


def rank_documents_table(spark: SparkSession, folder: str, query: str = DOCUMENTS_QUERY) -> DataFrame:
    """``(rank, doc_id bigint, score)`` of the ``documents`` table for a query."""
    return rt.rank(rt.search(index_documents_table(spark, folder), query))


# Reference SQL (DuckDB) for queries defined in this module.
SHARED_BASE_NAMES_SQL = r"""
WITH f AS (
  SELECT DISTINCT file_id, collection_id, file_name, size_bytes, modified_at FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')))
SELECT file_name AS doc_id, count(*) AS n_files, count(DISTINCT collection_id) AS n_collections,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM f GROUP BY file_name HAVING count(*) >= 2
"""

DOCUMENT_TABLE_RANKING_SQL = (
    "WITH idx AS ("
    + ix.DOCUMENT_TABLE_INDEX_SQL
    + r"""),
q(term, qtf) AS (VALUES ('ther', 2), ('tion', 1), ('que', 1), ('zzzz', 1)),
scores AS (SELECT doc_id, sum(tfidf * qtf) AS score FROM idx JOIN q USING (term) GROUP BY doc_id)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank, doc_id, score FROM scores
"""
)


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, suggestion, distance, df)`` for logged query terms the index lacks."""
    return sp.spelling_suggestions(rt.tokenize_queries(requests(spark, folder), "request_id"), document_frequencies(spark, folder))


# -- models ---------------------------------------------------------------------------


def document_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """``(doc_id, cluster, similarity)``: k-means topics of the corpus."""
    return lr.document_clusters(tfidf_index(spark, folder), k)


def collection_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Collection predicted from term weights, for held-out and unassigned documents."""
    files = listing(spark, folder)
    owned = co.collection_index(files)
    unowned_docs = src.corpus_documents(files.where(F.col("collection_id").isNull()))
    new_index = cp.corpus_index(files).join(unowned_docs, "doc_id", "left_semi")
    return lr.collection_classifier(owned, new_index)


def _asked_index(files: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct terms of ``(query_text)`` rows and the index entries that they match, both stored."""
    terms = stored(rt.tokenize_queries(texts.select("query_text").distinct(), "query_text"), "query-terms")
    return terms, stored(cp.corpus_index_for_terms(files, terms), "asked-index")


def _judged_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every judged pair with its search features, stored.

    Only the judged documents are scored, not all that match a topic.
    """
    resolved = jd.resolve_judgments(table(spark, folder, "judgments"))
    pairs = resolved.select(
        "topic_text", F.col("file_name").alias("doc_id"), "grade", rq.strip_query("topic_text").alias("query_text")
    )
    pairs = stored(pairs, "judged-pairs")
    terms, index = _asked_index(listing(spark, folder), pairs)
    judged = pairs.select("query_text", "doc_id").distinct().join(terms, "query_text")
    features = lr.query_document_features(judged.join(index, ["term", "doc_id"]), lr.known_terms(index, terms))
    examples = lr.zero_features(pairs.join(features, ["query_text", "doc_id"], "left"))
    return stored(examples.withColumn("split", lr.holdout_split(F.col("topic_text"))), "judged-examples")


def train_relevance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Relevance model from judgments: predictions for every judged pair, by split."""
    examples = _judged_examples(spark, folder)
    assembler, model = lr.fit_relevance_model(examples.where(F.col("split") == "train"))
    scored = lr.predict_relevance(assembler, model, examples)
    return scored.select(
        "topic_text", F.col("doc_id").alias("file_name"), "grade", *lr.FEATURES, "model_score", "split"
    )


def rerank_with_model(spark: SparkSession, folder: str, depth: int = 20) -> DataFrame:
    """The first ``depth`` results of every logged query text, re-ordered by the relevance model."""
    assembler, model = lr.fit_relevance_model(_judged_examples(spark, folder))
    terms, index = _asked_index(listing(spark, folder), rq.stripped_texts(requests(spark, folder)))
    known = rt.sent_to_all(stored(lr.known_terms(index, terms), "known-terms"))
    features = lr.query_document_features(rt.matches_in_place(index, terms, ["query_text"]), known)
    first = Window.partitionBy("query_text").orderBy(*rt.ranking_order())
    top = features.withColumn("search_rank", F.row_number().over(first)).where(F.col("search_rank") <= depth)
    scored = lr.predict_relevance(assembler, model, top)
    again = Window.partitionBy("query_text").orderBy(F.col("model_score").desc(), F.col("search_rank").asc())
    return scored.select(
        "query_text",
        F.row_number().over(again).cast("bigint").alias("rank"),
        "doc_id",
        "score",
        "model_score",
        F.col("search_rank").cast("bigint"),
    )


def similar_documents(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``(doc_id, position, other_doc_id, cosine)``: nearest documents by tf-idf cosine."""
    files = listing(spark, folder)
    index = cp.corpus_index(files).checkpoint(eager=True)
    norms = dm.document_vector_norms(index, src.corpus_documents(files))
    return sim.similar_documents(index, norms, k)


def near_duplicate_clusters(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """``(doc_id, cluster_id, cluster_size)``: groups of near-identical documents."""
    files = listing(spark, folder)
    index = cp.corpus_index(files).checkpoint(eager=True)
    norms = dm.document_vector_norms(index, src.corpus_documents(files))
    return sim.near_duplicate_clusters(index, norms, threshold)


def term_cooccurrence(spark: SparkSession, folder: str, min_docs: int = 100) -> DataFrame:
    """``(term_a, term_b, n_docs, df_a, df_b)`` for term pairs sharing many documents."""
    return oc.term_cooccurrence(word_counts(spark, folder).checkpoint(eager=True), min_docs)
