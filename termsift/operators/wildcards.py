"""Index terms that fit patterns such as ``ther*n``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These mark both ends of a term, so that a pattern's first and last part are found there.
_FIRST, _LAST = "\x02", "\x03"
LONGEST_GRAM = 3


def _grams(text: Column, n: int) -> Column:
    """All runs of ``n`` code points of a text."""
    places = F.sequence(F.lit(1), F.length(text) - (n - 1))
    return F.when(F.length(text) >= n, F.transform(places, lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array())


def _all_grams(text: Column) -> Column:
    return F.concat(*(_grams(text, n) for n in range(1, LONGEST_GRAM + 1)))


def match_wildcards(patterns: DataFrame, terms: DataFrame) -> DataFrame:
    """``(pattern, ...)`` and the row of ``terms`` for every ``term`` that fits the whole ``pattern``.

    ``*`` stands for any run of characters, also none; all others stand for
    themselves.  Each pattern is compared only with the terms that hold the
    rarest run of up to three characters that its parts require.
    """
    framed = F.concat(F.lit(_FIRST), F.col("term"), F.lit(_LAST))
    held = terms.select("term", F.explode(F.array_distinct(_all_grams(framed))).alias("gram")).checkpoint(eager=True)
    parts = F.split(F.concat(F.lit(_FIRST), F.col("pattern"), F.lit(_LAST)), r"\*")
    needed = patterns.select("pattern").distinct().select("pattern", F.explode(F.flatten(F.transform(parts, _all_grams))).alias("gram"))
    sizes = held.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rarest = needed.join(sizes, "gram", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("best"))
    met = rarest.select("pattern", F.col("best.gram").alias("gram")).join(held, "gram")
    escaped = F.regexp_replace("pattern", r"([\\%_])", r"\\$1")
    fitting = met.withColumn("like", F.replace(escaped, F.lit("*"), F.lit("%"))).where("term like like")
    return fitting.select("pattern", "term").join(terms, "term")


def patterns_of_terms(terms: DataFrame) -> DataFrame:
    """Two patterns for each word of five characters or more: its ends, and what is between them."""
    words = terms.where(F.col("term").rlike(r"^\p{L}") & (F.length("term") >= 5))
    ends = F.concat(F.left("term", F.lit(2)), F.lit("*"), F.right("term", F.lit(1)))
    middle = F.concat(F.lit("*"), F.substring("term", F.lit(2), F.length("term") - 2), F.lit("*"))
    return words.select(F.explode(F.array(ends, middle)).alias("pattern")).distinct()
