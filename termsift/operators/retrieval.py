"""Keyword search over a tf-idf index: matching, scoring and ranking.

A query is stripped of surrounding whitespace and tokenized as one line with
the corpus tokenizer.  Each distinct token carries its repeat count ``qtf``;
a document's score is the sum of ``tfidf * qtf`` over the query terms it
holds, so a term given twice counts twice and unknown terms add nothing.

A single query's terms are computed once and become literals, so the term
filter reaches the index scan (a stored index sorted by term skips row
groups; an index computed from the corpus only aggregates the query terms).
Many queries at once (a request log) are a join of a query-term table with
the index instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions.text import strip_query, token_pieces
from termsift.operators.ranking import number_rows, top_rows


def query_terms(spark: SparkSession, query: str | None) -> list[tuple[str, int]]:
    """Distinct tokens of one query with their repeat counts, sorted by term."""
    if query is None:
        return []
    one = spark.range(1).select(F.lit(query).alias("q"))
    tokens = one.select(F.explode(token_pieces(strip_query("q"))).alias("term")).where(F.col("term") != "")
    return sorted((r["term"], r["qtf"]) for r in tokens.groupBy("term").agg(F.count(F.lit(1)).alias("qtf")).collect())


def tokenize_queries(queries: DataFrame, key: Sequence[str] | str, text: str = "query_text") -> DataFrame:
    """``(key..., term, qtf)``: the distinct tokens of every query text.

    Null, empty and blank texts give no rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tokens = queries.where(F.col(text).isNotNull()).select(
        *keys, F.explode(token_pieces(strip_query(text))).alias("term")
    )
    return tokens.where(F.col("term") != "").groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("qtf"))


def _terms_filter(index: DataFrame, terms: list[tuple[str, int]]) -> tuple[DataFrame, Column]:
    if not terms:
        return index.where(F.lit(False)), F.lit(None).cast("bigint")
    qtf = F.create_map(*[x for t, n in terms for x in (F.lit(t), F.lit(n))])
    return index.where(F.col("term").isin([t for t, _ in terms])), qtf[F.col("term")].cast("bigint")


def match_terms(index: DataFrame, query: str | None) -> DataFrame:
    """``(term, doc_id, tfidf, qtf)``: index rows whose term is a query token."""
    return match_term_counts(index, query_terms(index.sparkSession, query))


def match_term_counts(index: DataFrame, terms: list[tuple[str, int]]) -> DataFrame:
    """``match_terms`` for an already tokenized query given as ``(term, qtf)`` pairs."""
    matched, qtf = _terms_filter(index, terms)
    return matched.select("term", "doc_id", "tfidf", qtf.alias("qtf"))


def search(index: DataFrame, query: str | None) -> DataFrame:
    """``(doc_id, score)`` for every document holding at least one query token."""
    return score_matches(match_terms(index, query))


def score_matches(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``tfidf * qtf`` per document (and per query key)."""
    return matches.groupBy(*keys, "doc_id").agg(F.sum(F.col("tfidf") * F.col("qtf")).alias("score"))


def ranking_order(score: str = "score", doc_id: str = "doc_id") -> list[Column]:
    """Score rounded to 6 decimals descending, then ``doc_id`` ascending.

    Rounding keeps documents that tie in exact arithmetic tied even when the
    floating-point sums differ in the last bits.
    """
    return [F.round(F.col(score), 6).desc(), F.col(doc_id).asc()]


def rank(scores: DataFrame, keys: Sequence[str] = (), score: str = "score") -> DataFrame:
    """``(keys..., rank, doc_id, score)``: every scored document, numbered from 1.

    Tied documents all stay, ordered by ``doc_id``.
    """
    numbered = number_rows(scores, ranking_order(score), group_by=keys, name="rank")
    return numbered.select(*keys, "rank", "doc_id", score)


def rank_top_k(scores: DataFrame, k: int, score: str = "score") -> DataFrame:
    """The first ``k`` rows of ``rank`` (ties at position ``k`` cut by ``doc_id``)."""
    return top_rows(scores, ranking_order(score), k, name="rank").select("rank", "doc_id", score)


def match_many(index: DataFrame, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., term, doc_id, tfidf, qtf)`` for a table of query terms.

    ``terms`` holds ``(keys..., term, qtf)``; extra join columns present in
    both (such as a collection scope) are matched null-safely.
    """
    shared = [c for c in terms.columns if c in index.columns and c not in ("term",)]
    cond = [index["term"] == terms["term"]] + [index[c].eqNullSafe(terms[c]) for c in shared]
    joined = index.join(terms, cond, "inner")
    extra = [terms[c] for c in keys]
    return joined.select(*extra, index["term"], index["doc_id"], index["tfidf"], terms["qtf"])


# Matches that one task adds up, and the most query terms that are sent to every task.
TASK_MATCHES = 8_000_000
SENT_TERMS = 5_000_000


def documents_together(rows: DataFrame, terms: DataFrame, shared: Sequence[str] = ("term",)) -> DataFrame:
    """The ``rows`` that match ``terms`` on the ``shared`` columns, those of a document in one task.

    There are as many tasks as it takes for each to meet ``TASK_MATCHES`` matches or so.
    """
    asked = terms.groupBy(*shared).agg(F.count(F.lit(1)).alias("n_asked")).alias("a")
    wanted = rows.alias("i").join(asked, [F.col(f"i.{c}").eqNullSafe(F.col(f"a.{c}")) for c in shared])
    n_matches = wanted.agg(F.sum("n_asked")).first()[0] or 0
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.select("i.*").repartition(max(least, n_matches // TASK_MATCHES + 1), "doc_id")


def sent_to_all(terms: DataFrame) -> DataFrame:
    """Mark a stored table of query terms to be sent to every task, unless it is very large."""
    return F.broadcast(terms) if terms.count() <= SENT_TERMS else terms


def matches_in_place(index: DataFrame, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., term, doc_id, tfidf, qtf)`` for many queries at once; ``index`` and ``terms`` are stored tables.

    Queries match far more rows than the index holds.  So the rows of a document
    come together in one task and the query terms are sent to all tasks: matches
    can be added up where they arise.
    """
    shared = [c for c in terms.columns if c in index.columns]
    placed, sent = documents_together(index, terms, shared).alias("p"), sent_to_all(terms).alias("q")
    matches = placed.join(sent, [F.col(f"p.{c}").eqNullSafe(F.col(f"q.{c}")) for c in shared])
    return matches.select(*(f"q.{k}" for k in keys), "p.term", "p.doc_id", "p.tfidf", "q.qtf")


def score_queries(index: DataFrame, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., doc_id, score)`` for many queries at once; ``index`` and ``terms`` are stored tables.

    Only what a caller keeps of the scores moves (see ``matches_in_place``).
    """
    return score_matches(matches_in_place(index, terms, keys), keys)


def best_per_query(scores: DataFrame, k: int, key: str) -> DataFrame:
    """``(<key>, rank, doc_id, score)`` for ranks 1..``k`` of every query.

    The ``row_number <= k`` filter keeps ``k`` rows per query in every task
    before the shuffle, so a query matching most documents costs ``k`` rows
    per task.
    """
    w = Window.partitionBy(key).orderBy(*ranking_order())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "doc_id", "score")


def query_term_coverage(index: DataFrame, query: str | None) -> DataFrame:
    """``(doc_id, matched_terms, query_terms, score)`` for every matching document."""
    terms = query_terms(index.sparkSession, query)
    matched = match_terms(index, query)
    return matched.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched_terms"),
        F.lit(len(terms)).cast("bigint").alias("query_terms"),
        F.sum(F.col("tfidf") * F.col("qtf")).alias("score"),
    )


def cosine_ranked_search(index: DataFrame, idf: DataFrame, norms: DataFrame, query: str | None) -> DataFrame:
    """``(rank, doc_id, cosine)``: documents ranked by cosine of tf-idf vectors.

    The query vector weighs each distinct known token ``qtf * idf``; unknown
    tokens are ignored.  ``norms`` holds ``(doc_id, norm)``.
    """
    spark = index.sparkSession
    terms = query_terms(spark, query)
    known, qtf = _terms_filter(idf, terms)
    qvec = known.select("term", (qtf * F.col("idf")).alias("qweight"))
    qnorm = qvec.agg(F.sqrt(F.sum(F.col("qweight") * F.col("qweight"))).alias("qnorm"))
    matched, _ = _terms_filter(index, terms)
    dots = (
        matched.join(F.broadcast(qvec), "term")
        .groupBy("doc_id")
        .agg(F.sum(F.col("tfidf") * F.col("qweight")).alias("dot"))
    )
    cos = (
        dots.join(norms.select("doc_id", "norm"), "doc_id")
        .crossJoin(F.broadcast(qnorm))
        .select("doc_id", (F.col("dot") / (F.col("norm") * F.col("qnorm"))).alias("cosine"))
    )
    return rank(cos, score="cosine").select("rank", "doc_id", "cosine")


def score_both_ways(index: DataFrame, idf: DataFrame, terms: DataFrame) -> DataFrame:
    """``(query_text, doc_id, sum, cosine)``: scores of ``search`` and ``cosine_ranked_search`` for many queries.

    ``terms`` holds ``(query_text, term, qtf)``.
    """
    norms = index.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    known = terms.join(idf.select("term", "idf"), "term").withColumn("weight", F.col("qtf") * F.col("idf"))
    lengths = known.groupBy("query_text").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    sums = index.join(known, "term").groupBy("query_text", "doc_id").agg(
        F.sum(F.col("tfidf") * F.col("qtf")).alias("sum"), F.sum(F.col("tfidf") * F.col("weight")).alias("dot")
    )
    cosine = F.col("dot") / (F.col("norm") * F.col("length"))
    return sums.join(norms, "doc_id").join(lengths, "query_text").select("query_text", "doc_id", "sum", cosine.alias("cosine"))


def pseudo_relevance_feedback(
    index: DataFrame, query: str | None, rounds: int = 2, m: int = 10, e: int = 5
) -> DataFrame:
    """``(rank, doc_id, score, n_query_tokens)`` after ``rounds`` of query expansion.

    Each round takes the ``m`` best documents of the previous ranking, sums
    the tf-idf of their terms, and appends the ``e`` heaviest terms not yet
    among the tokens (once each).  Only ``m`` document ids and ``e`` terms per
    round reach the driver.
    """
    spark = index.sparkSession
    terms = dict(query_terms(spark, query))
    for _ in range(rounds):
        if not terms:
            break
        scores = score_matches(match_term_counts(index, sorted(terms.items())))
        best = [r["doc_id"] for r in top_rows(scores, ranking_order(), m).select("doc_id").collect()]
        if not best:
            break
        weights = (
            index.where(F.col("doc_id").isin(best))
            .where(~F.col("term").isin(list(terms)))
            .groupBy("term")
            .agg(F.sum("tfidf").alias("w"))
        )
        for r in top_rows(weights, [F.col("w").desc(), F.col("term").asc()], e).select("term").collect():
            terms[r["term"]] = 1
    n_tokens = sum(terms.values())
    scores = score_matches(match_term_counts(index, sorted(terms.items())))
    return rank(scores).withColumn("n_query_tokens", F.lit(n_tokens).cast("bigint"))


# Reference SQL (DuckDB) for tokenize_queries over the request log.
QUERY_TOKENS_SQL = r"""
WITH q AS (
  SELECT request_id,
         regexp_replace(query_text, '^[\s\x0B\x1c-\x1f\x85\p{Z}]+|[\s\x0B\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS q
  FROM search_requests WHERE query_text IS NOT NULL),
p AS (
  SELECT request_id, unnest(regexp_split_to_array(regexp_replace(q,
    '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'), '[\r\n]')) AS term
  FROM q)
SELECT request_id, term, count(*) AS qtf FROM p WHERE term <> '' GROUP BY request_id, term
"""
