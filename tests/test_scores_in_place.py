from termsift.operators.retrieval import score_queries
from termsift.session import stored


def test_matches_are_added_up_without_a_shuffle(spark, capsys):
    index = spark.createDataFrame([(t, d, 0.5) for t in "ab" for d in ("x", "y")] + [("c", "z", 2.0)], "term string, doc_id string, tfidf double")
    terms = spark.createDataFrame([(n, t, 2) for n in range(50) for t in "ab"], "text long, term string, qtf long")
    scores = score_queries(stored(index, "index"), stored(terms, "terms"), ["text"])
    assert sorted(map(tuple, scores.collect())) == [(n, d, 2.0) for n in range(50) for d in "xy"]
    capsys.readouterr()
    scores.explain()
    plan = capsys.readouterr().out
    assert plan.index("HashAggregate") < plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(doc_id")
