"""Whole jobs that read a corpus listing and store their outputs.

Each job computes its table, stores it at a new location, and returns the
stored rows read back, so what a caller gets is exactly what later jobs
will read.  Text outputs use the classic line layouts of
``termsift.sources.results``; typed outputs are Parquet.  Any failing stage
raises, and no later stage runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.operators import blocks as bl
from termsift.operators import changes as ch
from termsift.operators import completions as cm
from termsift.operators import index as ix
from termsift.operators import judgments as jd
from termsift.operators import retrieval as rt
from termsift.operators.requests import stripped_texts
from termsift.plans import corpus as cp
from termsift.session import stored
from termsift.sources import results as rs
from termsift.sources import store
from termsift.functions.text import strip_query, token_pieces
from termsift.sources.corpus import corpus_documents, file_texts, is_hidden


def _refuse_existing(spark, *paths: str) -> None:
    for p in paths:
        if p and store.path_exists(spark, p):
            raise store.LocationExistsError(f"output location {p} already exists")


def _check_names(listing: DataFrame, format: str) -> None:
    if format == "text":
        rs.reject_ambiguous_names(corpus_documents(listing))


def doc_word_count_job(listing: DataFrame, out: str, format: str = "text") -> DataFrame:
    """Count terms per document and store the counts; returns the stored rows."""
    spark = listing.sparkSession
    _refuse_existing(spark, out)
    _check_names(listing, format)
    rs.write_results(cp.corpus_counts(listing), out, "counts", format, check_names=False)
    return rs.read_results(spark, out, "counts", format)


def tf_job(listing: DataFrame, out: str, format: str = "text") -> DataFrame:
    """Compute ``tf = 1 + log10(cnt)`` per term and document and store it."""
    spark = listing.sparkSession
    _refuse_existing(spark, out)
    _check_names(listing, format)
    rs.write_results(cp.corpus_tf(listing), out, "tf", format, check_names=False)
    return rs.read_results(spark, out, "tf", format)


def build_index_job(listing: DataFrame, tf_out: str, index_out: str, format: str = "parquet") -> DataFrame:
    """Store the tf table and the tf-idf index; returns the stored index.

    The index is computed from the stored tf table, so the corpus is decoded
    and tokenized once.
    """
    spark = listing.sparkSession
    _refuse_existing(spark, tf_out, index_out)
    _check_names(listing, format)
    rs.write_results(cp.corpus_tf(listing), tf_out, "tf", format, check_names=False)
    tf = rs.read_results(spark, tf_out, "tf", format)
    idf = ix.inverse_document_frequency(ix.document_frequency(tf), cp.corpus_n_docs(listing))
    rs.write_results(ix.tfidf(tf, idf), index_out, "index", format, check_names=False)
    return rs.read_results(spark, index_out, "index", format)


def search_job(
    listing: DataFrame, query: str | None, tf_out: str, index_out: str, scores_out: str, format: str = "parquet"
) -> DataFrame:
    """Index the corpus, score documents for ``query`` and store the scores."""
    spark = listing.sparkSession
    _refuse_existing(spark, tf_out, index_out, scores_out)
    index = build_index_job(listing, tf_out, index_out, format)
    rs.write_results(rt.search(index, query), scores_out, "scores", format, check_names=False)
    return rs.read_results(spark, scores_out, "scores", format)


def rank_job(
    listing: DataFrame,
    query: str | None,
    tf_out: str,
    index_out: str,
    scores_out: str,
    rank_out: str,
    format: str = "parquet",
) -> DataFrame:
    """Index, search and store the full descending ranking for ``query``."""
    spark = listing.sparkSession
    _refuse_existing(spark, tf_out, index_out, scores_out, rank_out)
    scores = search_job(listing, query, tf_out, index_out, scores_out, format)
    ranking = rt.rank(scores)
    rs.write_results(ranking, rank_out, "ranking", format, check_names=False)
    if format == "parquet":
        return spark.read.parquet(rank_out).select("rank", "doc_id", "score")
    return ranking


def store_index(listing: DataFrame, location: str, replace: bool = False) -> DataFrame:
    """Store the tf-idf index organised by term; returns the stored rows.

    Rows are range-partitioned and sorted by ``(term, doc_id)``, so each file
    and row group covers a narrow term range and a lookup of a few terms
    reads only the row groups whose statistics admit them.
    """
    spark = listing.sparkSession
    store.write_version(location, {"index": cp.corpus_index(listing)}, replace, {"index": ["term", "doc_id"]})
    return store.read_current(spark, location, "index")


def _stage(location: str, name: str, build) -> DataFrame:
    """Reuse the complete output of a stage, or build and commit it."""
    first = build()
    spark = first.sparkSession
    if store.current_version(spark, location) is None:
        store.write_version(location, {name: first})
    return store.read_current(spark, location, name)


def resume_index_build(listing: DataFrame, root: str) -> DataFrame:
    """Index build that restarts without redoing finished stages.

    Stages ``tf`` and ``index`` each commit a versioned output under
    ``root``; a rerun reuses every committed stage and rebuilds the rest.
    Uncommitted (partial) folders of a stopped run are never read.
    """
    base = root.rstrip("/")
    tf = _stage(f"{base}/tf", "tf", lambda: cp.corpus_tf(listing))
    return _stage(
        f"{base}/index",
        "index",
        lambda: ix.tfidf(tf, ix.inverse_document_frequency(ix.document_frequency(tf), cp.corpus_n_docs(listing))),
    )


# -- incremental maintenance -------------------------------------------------

_META = ("file_id", "collection_id", "path", "file_name", "size_bytes", "modified_at", "version", "changed_at", "change_id", "deleted")


def _file_counts(files: DataFrame) -> DataFrame:
    """``(file_id, doc_id, term, cnt)`` of the readable files of a listing."""
    return ix.counts_of_rows(file_texts(files), ["file_id", "doc_id"])


def _store_maintained(location: str, meta: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Store the next version of a maintained index from its listing and per-file counts; returns the index.

    Every table is written once, and the next is computed from its stored rows. As
    these have a known size, idf is sent to the counts where it is small.
    """
    spark = meta.sparkSession
    paths = {name: store.new_version_path(location, name) for name in ("meta", "file_counts", "index")}
    meta.write.parquet(paths["meta"])
    file_counts.write.parquet(paths["file_counts"])
    present = spark.read.parquet(paths["meta"]).where(~F.col("deleted"))
    documents = present.select(F.col("file_name").alias("doc_id"))
    tf = ix.log_tf(ix.counts_of_documents(spark.read.parquet(paths["file_counts"]), documents, ["doc_id"]))
    n_docs = ix.corpus_size(corpus_documents(present))
    idf = stored(ix.inverse_document_frequency(ix.document_frequency(tf), n_docs), "idf")
    index = ix.tfidf(tf, idf).repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id")
    index.write.parquet(paths["index"])
    store.commit_version(spark, location, paths)
    return store.read_current(spark, location, "index")


def build_maintained_index(listing: DataFrame, location: str, replace: bool = False) -> DataFrame:
    """Store an index that ``incremental_index_update`` can bring up to date.

    Besides the index, the version keeps the file listing without contents
    and the per-file term counts, so later updates decode and tokenize only
    the files that changed.
    """
    if not replace:
        store.refuse_complete(listing.sparkSession, location)
    state = ch.listing_state(listing)
    return _store_maintained(location, state.select(*_META), _file_counts(state))


def incremental_index_update(location: str, changes: DataFrame) -> DataFrame:
    """Apply a batch of file changes to a maintained index and commit a new version.

    Only files whose winning change is newer than the stored version are
    decoded and tokenized; their old per-file counts are replaced, then
    document counts, ``N``, df and every weight are recomputed from the
    stored counts.  Applying the same batch again changes nothing.
    """
    spark = changes.sparkSession
    meta = store.read_current(spark, location, "meta")
    old_counts = store.read_current(spark, location, "file_counts")
    state = meta.withColumn("content", F.lit(None).cast("binary"))
    # The merged listing feeds several outputs; storing it once merges the change batch only once.
    merged = stored(ch.merge_changes(state, ch.dedup_file_changes(changes)), "merged-listing")
    before = meta.select("file_id", F.col("version").alias("old_version"), F.col("change_id").alias("old_change"))
    touched = merged.join(before, "file_id", "left").where(
        F.col("old_version").isNull()
        | (F.col("version") != F.col("old_version"))
        | ~F.col("change_id").eqNullSafe(F.col("old_change"))
    )
    fresh = _file_counts(touched.where(~F.col("deleted")).select(*ch.LISTING_OUTPUT))
    # Few ids of known size are sent to the old counts, which then stay where they are.
    kept = old_counts.join(stored(touched.select("file_id"), "touched-files"), "file_id", "left_anti")
    return _store_maintained(location, merged.select(*_META), kept.unionByName(fresh))


def apply_changes_job(listing: DataFrame, changes: DataFrame, location: str) -> DataFrame:
    """Store the listing merged with the change feed at ``location``; returns the stored rows."""
    store.write_version(location, {"listing": ch.apply_file_changes(listing, changes)}, replace=True)
    return store.read_current(listing.sparkSession, location, "listing")


def _first_results(index: DataFrame, terms: DataFrame, suffix: str) -> DataFrame:
    """``(query_text, n_<suffix>, first_<suffix>, best_<suffix>)``: size, first and ten best documents of each ranking."""
    scores = rt.score_queries(index, terms, ["query_text"])
    place = F.row_number().over(Window.partitionBy("query_text").orderBy(*rt.ranking_order()))
    best = scores.withColumn("place", place).where("place <= 10").groupBy("query_text").agg(
        F.min_by("doc_id", "place").alias(f"first_{suffix}"), F.collect_list("doc_id").alias(f"best_{suffix}")
    )
    return scores.groupBy("query_text").agg(F.count(F.lit(1)).alias(f"n_{suffix}")).join(best, "query_text")


def compare_results(before: DataFrame, after: DataFrame, requests: DataFrame) -> DataFrame:
    """How the ranking of every distinct logged text differs between two indexes.

    ``(query_text, n_before, n_after, first_before, first_after, kept_at_10)``;
    texts that match nothing have a row too.
    """
    texts = requests.select(strip_query("query_text").alias("query_text")).where("query_text != ''").distinct()
    terms = stored(rt.tokenize_queries(texts, "query_text"), "query-terms")
    report = texts.join(_first_results(before, terms, "before"), "query_text", "left")
    report = report.join(_first_results(after, terms, "after"), "query_text", "left")
    kept = F.coalesce(F.size(F.array_intersect("best_before", "best_after")), F.lit(0))
    return report.select(
        "query_text",
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_before", "n_after")),
        "first_before",
        "first_after",
        F.greatest(kept, F.lit(0)).cast("bigint").alias("kept_at_10"),
    )


def release_index(location: str, listing: DataFrame, changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Bring the index at ``location`` (see ``store_index``) up to the change feed, with a report.

    Writes the merged listing, the new index and the report of
    ``compare_results`` beside the current index, and makes them current in one
    commit at the end.  After a failure the old index is still the current one.
    """
    spark = listing.sparkSession
    paths = {name: store.new_version_path(location, name) for name in ("listing", "index", "report")}
    ch.apply_file_changes(listing, changes).write.parquet(paths["listing"])
    index = cp.corpus_index(spark.read.parquet(paths["listing"]))
    index.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.parquet(paths["index"])
    old, new = store.read_current(spark, location, "index"), spark.read.parquet(paths["index"])
    compare_results(old, new, requests).write.parquet(paths["report"])
    store.commit_version(spark, location, paths)
    return store.read_current(spark, location, "report")


def build_query_completions(requests: DataFrame, location: str, k: int = 10) -> DataFrame:
    """Store the completions of everything that can be typed, organised by prefix; returns the stored rows."""
    table = cm.query_completions(requests, k)
    store.write_version(location, {"completions": table}, sort_by={"completions": ["prefix", "position"]})
    return store.read_current(requests.sparkSession, location, "completions")


def store_index_in_blocks(listing: DataFrame, location: str) -> None:
    """Store the index with its documents in blocks, and the highest weight of each term and block."""
    spark = listing.sparkSession
    store.refuse_complete(spark, location)
    paths = {name: store.new_version_path(location, name) for name in ("postings", "bounds")}
    # The weights of documents and their rows both come from the index, which is computed once.
    postings = bl.index_in_blocks(stored(cp.corpus_index(listing), "index"))
    postings.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(paths["postings"])
    bounds = bl.block_bounds(spark.read.parquet(paths["postings"]))
    bounds.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(paths["bounds"])
    store.commit_version(spark, location, paths)


def search_index_in_blocks(listing: DataFrame, requests: DataFrame, location: str, k: int = 10) -> DataFrame:
    """Store an index in blocks at ``location``, then find the ``k`` best documents of every distinct logged text."""
    spark = listing.sparkSession
    store_index_in_blocks(listing, location)
    terms = rt.tokenize_queries(stripped_texts(requests).select("query_text").distinct(), "query_text").checkpoint(eager=True)
    return bl.search_blocks(store.read_current(spark, location, "postings"), store.read_current(spark, location, "bounds"), terms, k)


def retire_collections(location: str, listing: DataFrame, collections: DataFrame) -> DataFrame:
    """Take retired collections out of a corpus and its index; returns what each document lost.

    ``(doc_id, files_removed, files_left, terms_removed, terms_left)`` per document
    that lost a file.  Writes the remaining listing, its index and the report
    beside what is current at ``location``, checks that nothing of the removed
    files is left, and makes all three current in one commit.
    """
    spark = listing.sparkSession
    retired = collections.where("retired_at is not null").select("collection_id").distinct()
    paths = {name: store.new_version_path(location, name) for name in ("listing", "index", "report")}
    listing.join(retired, "collection_id", "left_anti").select(listing.columns).write.parquet(paths["listing"])
    remaining = spark.read.parquet(paths["listing"])
    index = cp.corpus_index(remaining)
    index.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.parquet(paths["index"])

    gone = retired.withColumn("gone", F.lit(True))
    visible = listing.where(~is_hidden("file_name")).join(gone, "collection_id", "left").withColumn("kept", F.col("gone").isNull())
    files = visible.select(F.col("file_name").alias("doc_id"), "file_id", "kept").distinct()
    counted = files.groupBy("doc_id").agg(F.count_if(~F.col("kept")).alias("files_removed"), F.count_if("kept").alias("files_left"))
    touched = counted.where("files_removed > 0").checkpoint(eager=True)
    # Only documents that lost a file are tokenized again.
    texts = file_texts(listing.join(touched.select(F.col("doc_id").alias("file_name")), "file_name", "left_semi"))
    texts = texts.join(gone, "collection_id", "left").select("doc_id", F.col("gone").isNull().alias("kept"), F.explode(token_pieces("text")).alias("term"))
    terms = texts.where("term != ''").groupBy("doc_id", "term").agg(F.max("kept").alias("kept")).checkpoint(eager=True)
    sizes = terms.groupBy("doc_id").agg(F.count_if(~F.col("kept")).alias("terms_removed"), F.count_if("kept").alias("terms_left"))
    report = touched.join(sizes, "doc_id", "left").fillna(0, ["terms_removed", "terms_left"])
    report.write.parquet(paths["report"])

    stale = spark.read.parquet(paths["index"]).join(terms.where(~F.col("kept")), ["doc_id", "term"], "left_semi")
    if not remaining.join(retired, "collection_id", "left_semi").isEmpty() or not stale.isEmpty():
        raise RuntimeError(f"files of retired collections are still in the new listing or index of {location}")
    store.commit_version(spark, location, paths)
    return store.read_current(spark, location, "report")


def compare_rankings(location: str, listing: DataFrame, judgments: DataFrame, resamples: int = 4000, seed: int = 1) -> DataFrame:
    """Whether cosine ranking beats the plain sum of weights by the judgments; stores and returns the comparison.

    The measures of both rankings per topic are stored too, as ``topics``.  See
    ``judgments.compare_measures`` for the columns.
    """
    spark = listing.sparkSession
    resolved = jd.resolve_judgments(judgments).checkpoint(eager=True)
    topics = resolved.select("topic_text", strip_query("topic_text").alias("query_text")).distinct()
    index = cp.corpus_index(listing).checkpoint(eager=True)
    idf = ix.inverse_document_frequency(ix.document_frequency(index.withColumnRenamed("tfidf", "tf")), cp.corpus_n_docs(listing))
    terms = rt.tokenize_queries(topics.select("query_text").distinct(), "query_text")
    scores = rt.score_both_ways(index, idf, terms).checkpoint(eager=True)
    measured = []
    for ranking in ("sum", "cosine"):
        place = F.row_number().over(Window.partitionBy("query_text").orderBy(*rt.ranking_order(ranking)))
        top = scores.withColumn("rank", place).where(F.col("rank") <= jd.EVAL_DEPTH).join(topics, "query_text")
        quality = jd.evaluate_rankings(resolved, top.select("topic_text", "rank", "doc_id"))
        measured.append(quality.select("topic_text", *(F.col(m).alias(f"{m}_{ranking}") for m in jd.MEASURES)))
    paths = {name: store.new_version_path(location, name) for name in ("topics", "comparison")}
    measured[0].join(measured[1], "topic_text").write.parquet(paths["topics"])
    jd.compare_measures(spark.read.parquet(paths["topics"]), resamples, seed).write.parquet(paths["comparison"])
    store.commit_version(spark, location, paths)
    return store.read_current(spark, location, "comparison")


def compare_indexes(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """``(term, doc_id, status, tfidf_a, tfidf_b)`` for entries that differ."""
    j = a.select("term", "doc_id", F.col("tfidf").alias("tfidf_a")).join(
        b.select("term", "doc_id", F.col("tfidf").alias("tfidf_b")), ["term", "doc_id"], "full_outer"
    )
    differs = F.abs(F.col("tfidf_a") - F.col("tfidf_b")) > F.lit(rel_tol) * F.greatest(
        F.abs("tfidf_a"), F.abs("tfidf_b")
    )
    status = (
        F.when(F.col("tfidf_b").isNull(), "only_a").when(F.col("tfidf_a").isNull(), "only_b").when(differs, "changed")
    )
    return j.select("term", "doc_id", status.alias("status"), "tfidf_a", "tfidf_b").where(F.col("status").isNotNull())
