from collections import Counter

from termsift.functions.text import token_pieces
from termsift.operators.index import counts_of_documents, counts_of_rows
from termsift.session import stored


def test_counts_of_rows_need_no_shuffle(spark, capsys):
    texts = ["b a b\nc, b", "", " \n", "a", "...\t..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts = counts_of_rows(docs, ["doc_id"])
    pieces = docs.select("doc_id", token_pieces("text").alias("pieces")).collect()
    want = Counter((r["doc_id"], p) for r in pieces for p in r["pieces"] if p)
    assert {(r["doc_id"], r["term"]): r["cnt"] for r in counts.collect()} == want and want[0, "b"] == 3
    capsys.readouterr()
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_documents_of_several_files_are_added_up(spark):
    counts = [("x", "a", 1), ("x", "a", 2), ("x", "b", 1), ("y", "a", 4)]
    file_counts = stored(spark.createDataFrame(counts, "doc_id string, term string, cnt long"), "counts")
    files = spark.createDataFrame([("x",), ("x",), ("y",), ("empty",)], "doc_id string")
    got = sorted(map(tuple, counts_of_documents(file_counts, files, ["doc_id"]).collect()))
    assert got == [("x", "a", 3), ("x", "b", 1), ("y", "a", 4)]
