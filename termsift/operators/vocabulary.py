"""How the vocabulary grows with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import token_pieces, utc_month
from termsift.sources.corpus import file_texts


def vocabulary_growth(listing: DataFrame) -> DataFrame:
    """``(month, n_files, new_terms, cumulative_terms)``.

    A term's first month is the UTC month of the earliest ``modified_at``
    among the readable files containing it.  The earliest month per term is a
    ``min`` combined map-side; the per-month table is small (one row per
    month) and is accumulated in order.
    """
    texts = file_texts(listing).select("file_id", utc_month("modified_at").alias("month"), "text")
    first_month = (
        texts.select("month", F.explode(token_pieces("text")).alias("term"))
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(F.min("month").alias("month"))
    )
    new_terms = first_month.groupBy("month").agg(F.count(F.lit(1)).alias("new_terms"))
    n_files = texts.groupBy("month").agg(F.countDistinct("file_id").alias("n_files"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        n_files.join(new_terms, "month", "left")
        .select("month", "n_files", F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"))
        .withColumn("cumulative_terms", F.sum("new_terms").over(running).cast("bigint"))
    )
