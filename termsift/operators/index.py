"""From texts to term weights: tokens, counts, tf, df, idf and the tf-idf index.

Quantities (base-10 logarithms, no length normalisation):

* ``cnt(t, d)``   occurrences of term ``t`` in document ``d``
* ``tf(t, d)``    ``1 + log10(cnt)``
* ``N``           number of documents, empty ones included
* ``df(t)``       number of documents containing ``t``
* ``idf(t)``      ``log10(1 + N / df)`` with real division
* ``tfidf(t, d)`` ``tf * idf``

Plan notes.  Counting groups by ``(term, doc_id)`` with map-side partial
aggregation, so the shuffle carries at most one row per pair and map task,
and neither a very common term nor a document made of many files lands in one
task.  ``df`` is a second aggregate over the counts; attaching it back to the
postings is a join on ``term`` rather than a window over ``term``: a window
would put all postings of the most common term (``.`` is in almost every
document) into one task, while the join is split by adaptive skew handling or
becomes a broadcast when the vocabulary is small.  ``N`` is a one-row
aggregate, broadcast to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import token_pieces
from termsift.session import stored


def tokenize(docs: DataFrame) -> DataFrame:
    """One ``(doc_id, term)`` row per token occurrence of ``(doc_id, text)`` rows.

    ``text`` may be a line or a whole multi-line text; tokens never cross a
    line break either way.
    """
    return docs.select("doc_id", F.explode(token_pieces("text")).alias("term")).where(F.col("term") != F.lit(""))


def doc_word_count(tokens: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)``: occurrences of each term in each document."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("cnt"))


def counts_of_rows(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., term, cnt)``: the terms of each row's ``text``, counted within the row and so without a shuffle."""
    held = texts.select(*keys, F.sort_array(token_pieces("text")).alias("held"))
    places = F.sequence(F.lit(0), F.size("held") - 1)
    firsts = F.filter(places, lambda at: ~F.get("held", at).eqNullSafe(F.get("held", at - 1)))
    held = held.select("*", firsts.alias("firsts"))

    def run(at: Column, i: Column) -> Column:
        end = F.coalesce(F.get("firsts", i + 1), F.size("held"))
        return F.struct(F.get("held", at).alias("term"), (end - at).cast("bigint").alias("cnt"))

    return held.select(*keys, F.inline(F.transform("firsts", run))).where(F.col("term") != F.lit(""))


def counts_of_documents(file_counts: DataFrame, files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., term, cnt)``: the stored counts of files, added up per document.

    ``keys`` name a document; ``files`` has them once for each file.  Most documents
    are one file, whose counts stay where they are; only the others are shuffled.
    """
    several = files.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    several = stored(several, "documents-of-several-files")
    columns = [*keys, "term", "cnt"]
    parts = file_counts.join(several, list(keys), "left_semi").groupBy(*keys, "term").agg(F.sum("cnt").alias("cnt"))
    return file_counts.join(several, list(keys), "left_anti").select(columns).unionByName(parts)


def log_tf(counts: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)`` with ``tf = 1 + log10(cnt)``."""
    return counts.select("term", "doc_id", (F.lit(1.0) + F.log10(F.col("cnt"))).alias("tf"))


def corpus_size(doc_ids: DataFrame) -> DataFrame:
    """One row ``n_docs``: distinct ``doc_id`` values, empty documents included."""
    return doc_ids.agg(F.countDistinct("doc_id").alias("n_docs"))


def document_frequency(weights: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term.

    ``weights`` is the counts or the tf table (one row per term and document).
    Counting a column the index keeps (rather than ``*``) lets the plan share
    the counting shuffle with the tf branch instead of tokenizing twice.
    """
    value = "tf" if "tf" in weights.columns else "cnt"
    return weights.groupBy("term").agg(F.count(value).alias("df"))


def inverse_document_frequency(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, df, idf)`` with ``idf = log10(1 + N / df)``."""
    return df.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term",
        "df",
        F.log10(F.lit(1.0) + F.col("n_docs").cast("double") / F.col("df")).alias("idf"),
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(term, doc_id, tfidf)``: the index that search and ranking read.

    Every term of ``tf`` has an idf, so a left join equals an inner one; it
    also means only the idf side can ever be broadcast, never the postings.
    """
    return tf.join(idf.select("term", "idf"), "term", "left").select(
        "term", "doc_id", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def weights_index(docs: DataFrame, doc_ids: DataFrame | None = None) -> DataFrame:
    """tf-idf index of ``(doc_id, text)`` rows.

    ``doc_ids`` lists every document for ``N``; by default the distinct ids of
    ``docs`` (documents with no token still count).
    """
    tf = log_tf(doc_word_count(tokenize(docs)))
    n_docs = corpus_size(doc_ids if doc_ids is not None else docs.select("doc_id"))
    return tfidf(tf, inverse_document_frequency(document_frequency(tf), n_docs))


def inverted_index(tf: DataFrame) -> DataFrame:
    """``(term, df, postings)``: each term's ``(doc_id, tf)`` list sorted by ``doc_id``.

    This is an export format: one row holds a whole posting list, so the most
    common terms make the largest rows.  Scoring never reads it.
    """
    return tf.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    ).select("term", F.size("postings").cast("bigint").alias("df"), "postings")


def term_statistics(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, total_cnt, df, idf, max_cnt)``: the vocabulary table."""
    per_term = counts.groupBy("term").agg(
        F.sum("cnt").alias("total_cnt"), F.count("cnt").alias("df"), F.max("cnt").alias("max_cnt")
    )
    return per_term.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term",
        "total_cnt",
        "df",
        F.log10(F.lit(1.0) + F.col("n_docs").cast("double") / F.col("df")).alias("idf"),
        "max_cnt",
    )


# Reference SQL (DuckDB) for the index of the shared documents table.
DOCUMENT_TABLE_INDEX_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents WHERE doc_id IS NOT NULL),
pieces AS (
  SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(text,
    '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'), '[\r\n]')) AS term
  FROM docs),
counts AS (SELECT term, doc_id, count(*) AS cnt FROM pieces WHERE term <> '' GROUP BY term, doc_id),
n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM docs),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + n.n_docs::DOUBLE / d.df) AS tfidf
FROM counts c JOIN dfs d USING (term) CROSS JOIN n
"""
