"""Documents that hold a query word for word, as a phrase.

Every query is cut into pieces of at most ``PIECE`` tokens; the corpus offers
its runs of that many tokens as join keys.  A query of one piece occurs
wherever its key does.  A longer one occurs where all its pieces are met at
their distances, so no text is carried through the join and phrases of any
length are found exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import split_lines, strip_query, tokens_of

PIECE = 4


def _run(tokens: Column, start: Column, size: int | Column) -> Column:
    """The tokens from ``start`` (1-based) as one key; a token never holds a line break."""
    return F.array_join(F.slice(tokens, start, size), "\n")


def query_pieces(requests: DataFrame) -> DataFrame:
    """``(query_text, n_pieces, offset, piece)`` for every distinct text of two tokens or more."""
    texts = requests.select(strip_query("query_text").alias("query_text")).where("query_text != ''").distinct()
    texts = texts.select("query_text", tokens_of("query_text").alias("tokens")).where(F.size("tokens") >= 2)
    last = F.greatest(F.size("tokens") - F.lit(PIECE), F.lit(0))
    # The last piece may overlap the one before it.
    offsets = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(PIECE)), F.array(last)))
    texts = texts.withColumn("offsets", offsets)
    pieces = texts.select("query_text", "tokens", F.size("offsets").alias("n_pieces"), F.explode("offsets").alias("offset"))
    return pieces.select("query_text", "n_pieces", "offset", _run(F.col("tokens"), F.col("offset") + 1, PIECE).alias("piece"))


def token_runs(texts: DataFrame) -> DataFrame:
    """``(doc_id, file_id, line_no, start, piece)``: all runs of 2 to ``PIECE`` tokens of each line."""
    lines = texts.select("doc_id", "file_id", F.posexplode(split_lines("text")).alias("line_no", "line"))
    lines = lines.select("doc_id", "file_id", "line_no", tokens_of("line").alias("tokens")).where(F.size("tokens") >= 2)

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - size + 1, F.lit(1)))
        found = F.transform(starts, lambda at: F.struct(at.alias("start"), _run(F.col("tokens"), at, size).alias("piece")))
        return F.when(F.size("tokens") >= size, found).otherwise(F.slice(found, 1, 0))

    every = F.flatten(F.array(*(runs(size) for size in range(2, PIECE + 1))))
    return lines.select("doc_id", "file_id", "line_no", F.explode(every).alias("run")).select(
        "doc_id", "file_id", "line_no", "run.start", "run.piece"
    )


def phrase_search(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """``(query_text, doc_id, n_hits)`` for every logged text and document that holds it as a phrase.

    ``texts`` are decoded files ``(doc_id, file_id, text)``.  ``n_hits`` counts
    starting positions, overlapping ones included.
    """
    met = token_runs(texts).join(query_pieces(requests), "piece")
    # One-piece queries add up per document at once; only longer ones need places.
    long = F.col("n_pieces") > 1
    place = F.when(long, F.struct("file_id", "line_no", (F.col("start") - F.col("offset")).alias("start")))
    places = met.groupBy("query_text", "doc_id", "n_pieces", place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    hits = F.when(F.col("n_pieces") == 1, F.col("n")).when(F.col("n") == F.col("n_pieces"), 1).otherwise(0)
    found = places.groupBy("query_text", "doc_id").agg(F.sum(hits).alias("n_hits"))
    return found.where("n_hits > 0")
