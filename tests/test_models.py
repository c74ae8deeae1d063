from pyspark.sql import functions as F
from termsift.operators import retrieval as rt
from termsift.plans import folder as fq


def test_training_reads_stored_examples(spark, sf0001):
    files = fq._judged_examples(spark, sf0001).inputFiles()
    assert files and all("judged-examples" in f for f in files)


def test_reranking_keeps_the_first_results(spark, sf0001, capsys):
    ranked = fq.rerank_with_model(spark, sf0001, depth=5)
    text = fq.most_requested_query(spark, sf0001)
    want = {r["doc_id"]: (r["rank"], round(r["score"], 9)) for r in rt.rank_top_k(rt.search(fq.tfidf_index(spark, sf0001), text), 5).collect()}
    got = ranked.where(F.col("query_text") == text).collect()
    assert {r["doc_id"]: (r["search_rank"], round(r["score"], 9)) for r in got} == want
    capsys.readouterr()
    ranked.explain()
    plan = capsys.readouterr().out
    # Only the first results of each task are moved, not every match.
    assert plan.index("Exchange hashpartitioning(query_text") < plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(query_text"))
    assert plan.count("hashpartitioning(query_text") == 1
