"""Estimates that avoid exact counting on very large corpora, and sampling.

* document frequency from per-term HLL sketches built map-side, so the
  ``(term, doc_id)`` pairs never have to be shuffled;
* vocabulary size from one HLL sketch;
* length quantiles from ``percentile_approx``;
* a document sample decided by a seeded hash of the name, so it is
  reproducible whatever the partitioning, and can be applied before any file
  is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets): 2^12 buckets give about 1.6% relative
# standard error; small cardinalities are kept exactly in the sketch's list mode.
DF_SKETCH_LG_K = 12
VOCABULARY_SKETCH_LG_K = 16


def approx_document_frequency(tokens: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, df_est, idf_est)`` with exact ``N``."""
    sketches = tokens.groupBy("term").agg(F.hll_sketch_agg("doc_id", DF_SKETCH_LG_K).alias("sk"))
    est = sketches.crossJoin(F.broadcast(n_docs.select("n_docs"))).select(
        "term",
        F.least(F.greatest(F.round(F.hll_sketch_estimate("sk")), F.lit(1)), F.col("n_docs")).cast("bigint").alias("df_est"),
        "n_docs",
    )
    return est.select(
        "term", "df_est", F.log10(F.lit(1.0) + F.col("n_docs").cast("double") / F.col("df_est")).alias("idf_est")
    )


def approx_distinct_terms(tokens: DataFrame) -> DataFrame:
    """One row ``(n_terms_est, n_tokens)``."""
    return tokens.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", VOCABULARY_SKETCH_LG_K)).cast("bigint").alias("n_terms_est"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def length_quantiles(lengths: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """``(p, value)``: approximate quantiles of ``n_tokens`` (rank error about N/accuracy)."""
    q = lengths.agg(F.percentile_approx("n_tokens", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("pq")).select(
        F.col("pq.p").alias("p"), F.col("pq.value").cast("bigint").alias("value")
    )


def sample_key(doc_id: Column, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the document name and the seed."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), doc_id.cast("string"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def in_sample(doc_id: Column, fraction: float, seed: int) -> Column:
    """True for the documents kept by a sample with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return sample_key(doc_id, seed) < F.lit(fraction)


def sample_documents(documents: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``(doc_id)``: each document kept independently with probability ``fraction``."""
    return documents.where(in_sample(F.col("doc_id"), fraction, seed)).select("doc_id")
