"""Newer search features on the sample tables against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from termsift.operators.retrieval import tokenize_queries
from termsift.plans import folder as fq
from tests import brute


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder):
    return brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in _rows(folder, "corpus_files"))


@pytest.fixture(scope="module")
def postings(docs):
    found = defaultdict(dict)
    for (term, doc), weight in brute.index(docs).items():
        found[term][doc] = weight
    return found


@pytest.fixture(scope="module")
def texts(folder):
    found = Counter((r["query_text"] or "").strip() for r in _rows(folder, "search_requests"))
    return Counter({text: n for text, n in found.items() if text})


def scores(postings, text):
    found = defaultdict(float)
    for term, n in brute.query_tokens(text).items():
        for doc, weight in postings.get(term, {}).items():
            found[doc] += n * weight
    return found


def span(tokens, wanted):
    """Length of the shortest run of ``tokens`` that holds all ``wanted``, by trying every start."""
    best = None
    for i, token in enumerate(tokens):
        left = set(wanted)
        if token in left:
            for j in range(i, len(tokens)):
                left.discard(tokens[j])
                if not left:
                    best = min(best or len(tokens), j - i + 1)
                    break
    return best


def test_proximity(spark, folder, docs, postings, texts):
    lines = {doc: [brute.tokenize_line(line) for line in held] for doc, held in docs.items()}
    sets = {doc: [set(tokens) for tokens in held] for doc, held in lines.items()}
    want = {}
    for text in texts:
        wanted = set(brute.query_tokens(text))
        if len(wanted) < 2:
            continue
        found = []
        for doc, score in scores(postings, text).items():
            spans = [span(tokens, wanted) for tokens, held in zip(lines[doc], sets[doc]) if wanted <= held]
            if spans:
                found.append((min(spans), -round(score, 6), doc))
        want |= {(text, i): (doc, near) for i, (near, _, doc) in enumerate(sorted(found), 1)}
    got = {(r["query_text"], r["rank"]): (r["doc_id"], r["span"]) for r in fq.proximity_search(spark, folder).collect()}
    assert want and got == want


def test_completions(spark, folder, texts):
    holding = defaultdict(set)
    for text in texts:
        for n in range(1, len(text) + 1):
            holding[text[:n]].add(text)
    want = {}
    for prefix, found in holding.items():
        if len(prefix) == 1 or holding[prefix[:-1]] != found:
            best = sorted(found, key=lambda t: (-texts[t], t))[:10]
            want |= {(prefix, i): (text, texts[text]) for i, text in enumerate(best, 1)}
    rows = fq.build_query_completions(spark, folder).collect()
    assert {(r["prefix"], r["position"]): (r["completion"], r["n_requests"]) for r in rows} == want


def test_blocks_give_the_same_best_documents(spark, folder, postings, texts):
    want = {}
    for text in texts:
        best = sorted(scores(postings, text).items(), key=lambda s: (-round(s[1], 6), s[0]))[:10]
        want |= {(text, i): doc for i, (doc, _) in enumerate(best, 1)}
    got = {(r["query_text"], r["rank"]): r["doc_id"] for r in fq.search_index_in_blocks(spark, folder).collect()}
    assert got == want


def surfed(links, addresses):
    """Long-run visits by following every step of the surfer for all addresses."""
    visits = dict.fromkeys(addresses, 1 / len(addresses))
    for _ in range(200):
        idle = sum(v for a, v in visits.items() if not links.get(a))
        later = dict.fromkeys(addresses, (1 - 0.85 * (1 - idle)) / len(addresses))
        for source, targets in links.items():
            for target in targets:
                later[target] += 0.85 * visits[source] / len(targets)
        visits = later
    return visits
