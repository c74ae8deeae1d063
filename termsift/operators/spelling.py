"""Spelling suggestions for query terms the index does not know.

Candidates come from symmetric deletion: two strings within edit distance 2
always share a string reachable from each by deleting at most two
characters.  Both the unknown query terms and the index vocabulary are
expanded into such deletion keys; an equi-join on the keys yields every
candidate pair (and only pairs sharing a key), and Spark's ``levenshtein``
with a threshold then keeps the exact distances of at most 2.  The query
side is small (it grows with the request log, not the corpus), and index
terms whose deletion keys no query term shares are dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def _deletions(term: Column) -> Column:
    """Array of ``term`` with 0, 1 or 2 code points removed (duplicates possible)."""
    chars = F.split(term, "")
    n = F.size(chars)
    # An empty term splits into [""]; it has no characters to delete.
    length = F.when(term == "", F.lit(0)).otherwise(n)
    positions = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)))

    def without(i: Column) -> Column:
        return F.array_join(F.filter(chars, lambda _, k: k != i), "")

    def without_two(i: Column, j: Column) -> Column:
        return F.array_join(F.filter(chars, lambda _, k: (k != i) & (k != j)), "")

    one = F.transform(positions, without)
    two = F.flatten(
        F.transform(positions, lambda i: F.transform(F.filter(positions, lambda j: j > i), lambda j: without_two(i, j)))
    )
    return F.when(length == 0, F.array(term)).otherwise(F.concat(F.array(term), one, two))


def _keys(terms: DataFrame) -> DataFrame:
    return terms.select("term", F.explode(F.array_distinct(_deletions(F.col("term")))).alias("key"))


def spelling_suggestions(query_terms: DataFrame, document_frequency: DataFrame) -> DataFrame:
    """``(term, suggestion, distance, df)`` for unknown query terms holding a letter.

    ``query_terms`` has a ``term`` column; ``document_frequency`` is
    ``(term, df)`` of the index.  Ties: greater df, then suggestion.
    """
    unknown = (
        query_terms.select("term")
        .distinct()
        .where(F.col("term").rlike(r"\p{L}"))
        .join(document_frequency.select("term"), "term", "left_anti")
    )
    lengths = unknown.select(F.length("term").alias("len")).distinct()
    lo_hi = lengths.agg(F.min("len").alias("lo"), F.max("len").alias("hi"))
    vocab = (
        document_frequency.crossJoin(F.broadcast(lo_hi))
        .where(F.length("term").between(F.col("lo") - MAX_DISTANCE, F.col("hi") + MAX_DISTANCE))
        .select("term", "df")
    )
    unknown_keys = _keys(unknown).withColumnRenamed("term", "u")
    vocab_keys = _keys(vocab.select("term")).join(unknown_keys.select("key").distinct(), "key", "left_semi")
    pairs = (
        unknown_keys.join(vocab_keys.withColumnRenamed("term", "v"), "key")
        .select("u", "v")
        .distinct()
        .withColumn("distance", F.levenshtein("u", "v", MAX_DISTANCE))
        .where((F.col("distance") >= 0) & (F.col("distance") <= MAX_DISTANCE))
        .join(vocab.withColumnRenamed("term", "v"), "v")
    )
    best = Window.partitionBy("u").orderBy(F.col("distance").asc(), F.col("df").desc(), F.col("v").asc())
    return (
        pairs.withColumn("pos", F.row_number().over(best))
        .where(F.col("pos") == 1)
        .select(F.col("u").alias("term"), F.col("v").alias("suggestion"), F.col("distance").cast("int"), "df")
    )
