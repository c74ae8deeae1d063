"""Completions of a query while it is being typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.operators.ranking import number_rows
from termsift.operators.requests import stripped_texts


def common_prefix_length(a: Column, b: Column) -> Column:
    """How many code points two texts have in common at their beginning."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.length(a))


def query_completions(requests: DataFrame, k: int = 10) -> DataFrame:
    """``(prefix, position, completion, n_requests)``: the ``k`` most requested texts for what has been typed.

    A prefix has rows only if its completions are not those of the prefix one code
    point shorter.  In sorted order a text shares most with one of its neighbours,
    so longer prefixes than that, which lead to it alone, are never formed.
    """
    texts = stripped_texts(requests).groupBy("query_text").agg(F.count(F.lit(1)).alias("n_requests"))
    numbered = number_rows(texts, [F.col("query_text")], name="place").checkpoint(eager=True)
    before = numbered.select((F.col("place") + 1).alias("place"), F.col("query_text").alias("before"))
    shared = numbered.join(before, "place").select("place", common_prefix_length(F.col("query_text"), F.col("before")).alias("shared"))
    both = shared.unionByName(shared.withColumn("place", F.col("place") - 1)).groupBy("place").agg(F.max("shared").alias("shared"))
    reach = F.least(F.length("query_text"), F.coalesce("shared", F.lit(0)) + 1)
    grown = numbered.join(both, "place", "left").select("query_text", "n_requests", F.explode(F.sequence(F.lit(1), reach.cast("int"))).alias("length"))
    grown = grown.select(F.left("query_text", F.col("length")).alias("prefix"), "query_text", "n_requests")

    sizes = grown.groupBy("prefix").agg(F.count(F.lit(1)).alias("size"))
    shorter = sizes.select(F.col("prefix").alias("shorter"), F.col("size").alias("shorter_size"))
    parent = F.expr("left(prefix, length(prefix) - 1)")
    kept = sizes.withColumn("shorter", parent).join(shorter, "shorter", "left").where("shorter_size is null or shorter_size > size")
    order = Window.partitionBy("prefix").orderBy(F.col("n_requests").desc(), F.col("query_text"))
    best = grown.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= k)
    return best.join(kept, "prefix", "left_semi").select("prefix", "position", F.col("query_text").alias("completion"), "n_requests")
