"""Small hand-built corpora with known answers."""

import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from termsift.operators import index as ix
from termsift.operators import retrieval as rt
from termsift.sources import corpus as src
from tests import brute

TWO_DOCS = [("file1.txt", "Spark is yellow Spark"), ("file2.txt", "yellow Spark is an engine")]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, text string")


def _index(spark, rows):
    return ix.weights_index(src.table_texts(_docs(spark, rows)))


def test_two_document_weights(spark):
    got = {(r.term, r.doc_id): round(r.tfidf, 6) for r in _index(spark, TWO_DOCS).collect()}
    assert got == {
        ("Spark", "file1.txt"): 0.391649,
        ("Spark", "file2.txt"): 0.30103,
        ("an", "file2.txt"): 0.477121,
        ("engine", "file2.txt"): 0.477121,
        ("is", "file1.txt"): 0.30103,
        ("is", "file2.txt"): 0.30103,
        ("yellow", "file1.txt"): 0.30103,
        ("yellow", "file2.txt"): 0.30103,
    }


@pytest.mark.parametrize(
    "query, expected",
    [
        ("Spark engine", [("file2.txt", 0.778151), ("file1.txt", 0.391649)]),
        ("yellow is", [("file1.txt", 0.60206), ("file2.txt", 0.60206)]),
        ("engine engine", [("file2.txt", 0.954243)]),
        ("engine zzzz", [("file2.txt", 0.477121)]),
        ("spark", []),
        ("", []),
        ("   ", []),
        (None, []),
    ],
)
def test_two_document_queries(spark, query, expected):
    ranked = rt.rank(rt.search(_index(spark, TWO_DOCS), query)).orderBy("rank").collect()
    assert [(r.doc_id, round(r.score, 6)) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))


TOKEN_CASES = [
    ("Spark spark", ["Spark", "spark"]),
    ("a, b", ["a", ",", "b"]),
    ("a , b", ["a", ",", "b"]),
    ("don't", ["don", "'", "t"]),
    ("3.14 x_y", ["3", ".", "14", "x_y"]),
    ("wait...", ["wait", "..."]),
    ("a. (b", ["a", ". (", "b"]),
    ("end. ", ["end", ". "]),
    ("  - x", ["  -", "x"]),
    ("  x  ", ["x"]),
    ("   ", ["   "]),
    ("", []),
    ("a.\n(b", ["a", ".", "(", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("größe été", ["größe", "été"]),
    ("a\u00a0b", ["a", "\u00a0", "b"]),
    ("e\u0301t", ["e\u0301t"]),
    ("ét", ["ét"]),
    ("a b", ["a", " ", "b"]),
    ("C# #####", ["C", "# #####"]),
    ("\tx\x0b\x0cy\t", ["x", "y"]),
    ("_a 9b", ["_a", "9b"]),
    ("\u0301a", ["\u0301", "a"]),
    ("中文 字", ["中文", "字"]),
]


def test_tokenizer_cases(spark):
    rows = [(str(i), text) for i, (text, _) in enumerate(TOKEN_CASES)]
    got = {}
    for r in ix.tokenize(_docs(spark, rows)).groupBy("doc_id").agg(F.collect_list("term").alias("t")).collect():
        got[int(r.doc_id)] = r.t
    for i, (text, tokens) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == tokens, text
        if "\n" not in text and "\r" not in text:
            assert brute.tokenize_line(text) == tokens, text


def test_tokens_keep_order_within_text(spark):
    rows = [("d", "b a b")]
    assert [r.term for r in ix.tokenize(_docs(spark, rows)).collect()] == ["b", "a", "b"]


def test_empty_documents_count(spark):
    rows = TWO_DOCS + [("empty.txt", "")]
    got = {(r.term, r.doc_id): round(r.tfidf, 6) for r in _index(spark, rows).collect()}
    assert len(got) == 8
    assert got[("Spark", "file2.txt")] == 0.39794
    assert got[("an", "file2.txt")] == 0.60206
    nulls = spark.createDataFrame(TWO_DOCS + [("empty.txt", None), (None, "ignored words")], "doc_id string, text string")
    got_null = {(r.term, r.doc_id): round(r.tfidf, 6) for r in ix.weights_index(src.table_texts(nulls)).collect()}
    assert got_null == got
    none = spark.createDataFrame([], "doc_id string, text string")
    assert ix.corpus_size(none).collect()[0].n_docs == 0
    assert ix.weights_index(none).count() == 0


def _listing(spark, files):
    rows = [(i + 1, None, f"/c/{n}", n, len(c), None, bytearray(c)) for i, (n, c) in enumerate(files)]
    return spark.createDataFrame(
        rows,
        "file_id bigint, collection_id bigint, path string, file_name string, size_bytes bigint, "
        "modified_at timestamp, content binary",
    )


def test_listing_rules(spark):
    files = [
        ("a.txt", b"x\r\ny\rz\n"),
        ("empty.txt", b""),
        ("my f+1.txt", b"sp"),
        ("bom.txt", b"\xef\xbb\xbfbom"),
        ("bad.txt", b"a\xffb"),
        ("z.txt.gz", gzip.compress(b"gz\n")),
        ("_h.txt", b"hidden"),
        (".d.txt", b"dot"),
        ("a.txt", b"\n\nlast"),
        ("blank.txt", b"\n"),
        ("twice.txt", b"a\n\n"),
        ("crlf.txt", b"b\r\n\r\n"),
    ]
    listing = _listing(spark, files)
    lines = sorted((r.doc_id, r.text) for r in src.read_corpus(listing).collect())
    assert lines == sorted(
        [
            ("a.txt", "x"), ("a.txt", "y"), ("a.txt", "z"), ("a.txt", ""), ("a.txt", ""), ("a.txt", "last"),
            ("empty.txt", ""), ("my f+1.txt", "sp"), ("bom.txt", "bom"), ("bad.txt", "a�b"),
            ("z.txt.gz", "gz"), ("blank.txt", ""), ("twice.txt", "a"), ("twice.txt", ""),
            ("crlf.txt", "b"), ("crlf.txt", ""),
        ]
    )
    assert ix.corpus_size(src.corpus_documents(listing)).collect()[0].n_docs == 9
    audit = {r.file_name: r for r in src.file_audit(listing).collect()}
    assert audit["bom.txt"].has_bom and audit["bad.txt"].invalid_bytes == 1
    assert audit["z.txt.gz"].decoded_bytes == 3 and audit["z.txt.gz"].compressed
    assert audit["_h.txt"].hidden and audit["blank.txt"].lines == 1 and audit["empty.txt"].lines == 0
    assert audit["twice.txt"].lines == 2 and audit["crlf.txt"].lines == 2


def test_directory_listing(spark, scratch):
    root = os.path.join(scratch, "corpus")
    os.makedirs(os.path.join(root, "sub"))
    content = {
        "a.txt": b"x\r\ny\rz\n",
        "empty.txt": b"",
        "my f+1.txt": b"sp",
        "bom.txt": b"\xef\xbb\xbfbom",
        "bad.txt": b"a\xffb",
        "z.txt.gz": gzip.compress(b"gz"),
        "p%20q.txt": b"",
        "_h.txt": b"h",
        ".d.txt": b"d",
        "sub/a.txt": b"more",
    }
    for name, data in content.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    listing = src.list_directory(spark, [root])
    names = sorted(r.file_name for r in listing.collect())
    assert names == sorted(["a.txt", "empty.txt", "my f+1.txt", "bom.txt", "bad.txt", "z.txt.gz", "p%20q.txt"])
    assert ix.corpus_size(src.corpus_documents(listing)).collect()[0].n_docs == 7
    both = src.list_directory(spark, [root, os.path.join(root, "sub")])
    assert ix.corpus_size(src.corpus_documents(both)).collect()[0].n_docs == 7
    lines = sorted(r.text for r in src.read_corpus(both).where(F.col("doc_id") == "a.txt").collect())
    assert lines == ["more", "x", "y", "z"]
    assert [r.text for r in src.read_corpus(listing).where(F.col("doc_id") == "z.txt.gz").collect()] == ["gz"]
