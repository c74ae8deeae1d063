import time

from termsift.functions.text import strip_query, tokens_of


def test_long_runs_of_spaces_take_linear_time(spark):
    gap = " " * 100_000
    docs = spark.createDataFrame([(f"a{gap}.{gap}b{gap}(",)], "text string")
    began = time.time()
    row = docs.select(tokens_of("text").alias("tokens"), strip_query("text").alias("query")).first()
    assert row["tokens"] == ["a", ".", "b", "("]
    assert row["query"] == f"a{gap}.{gap}b{gap}("
    assert time.time() - began < 20
