from termsift.plans.jobs import _first_results
from termsift.session import stored


def test_scores_of_the_report_are_not_stored(spark, capsys):
    index = spark.createDataFrame([("a", "x", 0.5), ("a", "y", 1.5)], "term string, doc_id string, tfidf double")
    terms = spark.createDataFrame([("a", "a", 1)], "query_text string, term string, qtf long")
    found = _first_results(stored(index, "index"), stored(terms, "terms"), "before")
    assert list(map(tuple, found.collect())) == [("a", 2, "y", ["y", "x"])]
    capsys.readouterr()
    found.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
