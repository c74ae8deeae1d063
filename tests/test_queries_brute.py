"""Registered queries on the sample tables against plain-Python versions."""

import gzip
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termsift.plans import folder as fq
from tests import brute


def _rows(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def files(folder):
    return _rows(folder, "corpus_files")


@pytest.fixture(scope="module")
def docs(files):
    return brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in files)


@pytest.fixture(scope="module")
def counts(docs):
    return brute.counts(docs)


@pytest.fixture(scope="module")
def index(docs):
    return brute.index(docs)


def _close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_document_lengths(spark, folder, docs, counts):
    got = {r.doc_id: (r.n_lines, r.n_tokens, r.n_terms) for r in fq.document_lengths(spark, folder).collect()}
    toks, terms = Counter(), Counter()
    for (t, d), c in counts.items():
        toks[d] += c
        terms[d] += 1
    assert got == {d: (len(ls), toks[d], terms[d]) for d, ls in docs.items()}


def test_corpus_statistics(spark, folder, docs, counts, files):
    r = fq.corpus_statistics(spark, folder).collect()[0]
    with_tokens = {d for _, d in counts}
    visible = {f["file_id"] for f in files if not f["file_name"].startswith(("_", "."))}
    assert (r.n_docs, r.n_files, r.n_tokens, r.n_terms, r.n_postings, r.empty_docs) == (
        len(docs),
        len(visible),
        sum(counts.values()),
        len({t for t, _ in counts}),
        len(counts),
        len(docs) - len(with_tokens),
    )


def test_term_statistics_and_top_df(spark, folder, docs, counts):
    total, df, mx = Counter(), Counter(), Counter()
    for (t, d), c in counts.items():
        total[t] += c
        df[t] += 1
        mx[t] = max(mx[t], c)
    got = {r.term: (r.total_cnt, r.df, r.idf, r.max_cnt) for r in fq.vocabulary(spark, folder).collect()}
    n = len(docs)
    assert got.keys() == total.keys()
    for t in total:
        assert got[t][:2] == (total[t], df[t]) and got[t][3] == mx[t]
        assert _close(got[t][2], math.log10(1 + n / df[t]))
    top = [(r["rank"], r.term, r.df) for r in fq.top_terms_by_df(spark, folder).orderBy("rank").collect()]
    want = sorted(df.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert top == [(i + 1, t, c) for i, (t, c) in enumerate(want)]


def test_inverted_index(spark, folder, counts):
    got = {r.term: (r.df, [(p.doc_id, p.tf) for p in r.postings]) for r in fq.posting_lists(spark, folder).collect()}
    want = defaultdict(list)
    for (t, d), c in sorted(counts.items()):
        want[t].append((d, 1 + math.log10(c)))
    assert got.keys() == want.keys()
    for t, posts in want.items():
        assert got[t][0] == len(posts)
        assert [d for d, _ in got[t][1]] == [d for d, _ in posts]
        assert all(_close(a, b) for (_, a), (_, b) in zip(got[t][1], posts))


def test_vectors_norms_keywords(spark, folder, docs, index):
    per_doc = defaultdict(dict)
    for (t, d), w in index.items():
        per_doc[d][t] = w
    norms = {r.doc_id: (r.n_terms, r.norm) for r in fq.document_vector_norms(spark, folder).collect()}
    assert norms.keys() == docs.keys()
    for d in docs:
        ws = per_doc.get(d, {})
        assert norms[d][0] == len(ws) and _close(norms[d][1], math.sqrt(sum(w * w for w in ws.values())))
    vecs = {r.doc_id: [x.term for x in r.weights] for r in fq.document_vectors(spark, folder).collect()}
    assert vecs == {d: sorted(per_doc.get(d, {})) for d in docs}
    kw = defaultdict(list)
    for r in fq.top_terms_per_document(spark, folder).orderBy("doc_id", "position").collect():
        kw[r.doc_id].append(r.term)
    want = {d: [t for t, _ in sorted(ws.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:10]] for d, ws in per_doc.items()}
    assert dict(kw) == want


def test_duplicate_documents(spark, folder, counts):
    sets = defaultdict(set)
    for (t, d), c in counts.items():
        sets[d].add((t, c))
    groups = defaultdict(list)
    for d, s in sets.items():
        groups[frozenset(s)].append(d)
    want = {d: (min(g), len(g)) for g in groups.values() if len(g) > 1 for d in g}
    got = {r.doc_id: (r.group_id, r.group_size) for r in fq.duplicate_documents(spark, folder).collect()}
    assert got == want


def test_shared_base_names(spark, folder, files):
    seen, by_name = set(), defaultdict(list)
    for f in files:
        if f["file_name"].startswith(("_", ".")) or f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        by_name[f["file_name"]].append(f)
    want = {}
    for name, fs in by_name.items():
        if len(fs) >= 2:
            want[name] = (
                len(fs),
                len({f["collection_id"] for f in fs if f["collection_id"] is not None}),
                sum(f["size_bytes"] for f in fs),
            )
    got = {r.doc_id: (r.n_files, r.n_collections, r.total_bytes) for r in fq.shared_base_names(spark, folder).collect()}
    assert got == want


def test_corpus_file_audit(spark, folder, files):
    listed = Counter(f["file_id"] for f in files)
    want = {}
    for f in files:
        data = bytes(f["content"])
        if f["file_name"].endswith(".gz"):
            data = gzip.decompress(data)
        bom = data.startswith(b"\xef\xbb\xbf")
        text = (data[3:] if bom else data).decode("utf-8", errors="replace")
        want[f["file_id"]] = (
            listed[f["file_id"]],
            f["file_name"].startswith(("_", ".")),
            f["file_name"].endswith(".gz"),
            len(data),
            bom,
            text.count("�"),
            len(brute.lines(text)),
        )
    got = {
        r.file_id: (r.listed, r.hidden, r.compressed, r.decoded_bytes, r.has_bom, r.invalid_bytes, r.lines)
        for r in fq.corpus_file_audit(spark, folder).collect()
    }
    assert got == want


def test_popular_queries_and_tokens(spark, folder):
    reqs = _rows(folder, "search_requests")
    per_text, sessions = Counter(), defaultdict(set)
    for r in reqs:
        q = (r["query_text"] or "").strip()
        if q:
            per_text[q] += 1
            if r["session_key"] is not None:
                sessions[q].add(r["session_key"])
    want = sorted(per_text.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["rank"], r.query_text, r.n_requests, r.n_sessions) for r in fq.popular_queries(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, q, n, len(sessions[q])) for i, (q, n) in enumerate(want)]
    toks = {(r.request_id, r.term): r.qtf for r in fq.tokenize_query(spark, folder).collect()}
    want_toks = {}
    for r in reqs:
        for t, n in brute.query_tokens(r["query_text"]).items():
            want_toks[(r["request_id"], t)] = n
    assert toks == want_toks


def test_resolve_judgments(spark, folder):
    rows = _rows(folder, "judgments")
    pairs = defaultdict(list)
    for r in rows:
        pairs[(r["topic_text"], r["file_name"])].append(r)
    want = {}
    for k, rs in pairs.items():
        graded = [r for r in rs if r["grade"] is not None]
        if graded:
            best = max(graded, key=lambda r: (r["judged_at"], r["judgment_id"]))
            want[k] = (best["grade"], len(rs), len({r["assessor"] for r in rs}))
    got = {(r.topic_text, r.file_name): (r.grade, r.n_judgments, r.n_assessors) for r in fq.resolve_judgments(spark, folder).collect()}
    assert got == want


def _apply(files, changes):
    state = {}
    for f in files:
        state.setdefault(f["file_id"], dict(f, version=1))
    best = {}
    for c in changes:
        k = (c["version"], c["changed_at"], c["change_id"])
        if c["file_id"] not in best or k > best[c["file_id"]][0]:
            best[c["file_id"]] = (k, c)
    for fid, (_, c) in best.items():
        if c["change_kind"] == "delete":
            state.pop(fid, None)
        else:
            old = state.get(fid, {})
            state[fid] = dict(
                file_id=fid,
                collection_id=old.get("collection_id"),
                path=c["path"],
                file_name=c["file_name"],
                size_bytes=None if c["content"] is None else len(c["content"]),
                modified_at=c["changed_at"],
                content=c["content"],
                version=c["version"],
            )
    return state


def test_change_feed(spark, folder, files):
    changes = _rows(folder, "file_changes")
    distinct = {c["change_id"]: c for c in changes}
    assert {r.change_id for r in fq.dedup_file_changes(spark, folder).collect()} == set(distinct)
    want = _apply(files, distinct.values())
    got = {r.file_id: r.asDict() for r in fq.apply_file_changes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for fid, row in want.items():
        g = got[fid]
        assert (g["path"], g["file_name"], g["size_bytes"], g["content"], g["version"], g["collection_id"]) == (
            row["path"], row["file_name"], row["size_bytes"], row["content"], row["version"], row["collection_id"],
        )
    summary = {r.file_id: (r.n_changes, r.deliveries, r.last_version, r.last_kind) for r in fq.file_change_summary(spark, folder).collect()}
    per_file = defaultdict(list)
    for c in distinct.values():
        per_file[c["file_id"]].append(c)
    deliveries = Counter(c["file_id"] for c in changes)
    want_summary = {
        fid: (len(cs), deliveries[fid], max(c["version"] for c in cs),
              max(cs, key=lambda c: (c["version"], c["changed_at"], c["change_id"]))["change_kind"])
        for fid, cs in per_file.items()
    }
    assert summary == want_summary
    late = {r.change_id: (r.delay_seconds, r.late, r.out_of_order) for r in fq.late_changes(spark, folder).collect()}
    want_late = {}
    for c in distinct.values():
        delay = c["received_at"] - c["changed_at"]
        is_late = delay.total_seconds() > 86400
        ooo = any(o["version"] > c["version"] and o["received_at"] < c["received_at"] for o in per_file[c["file_id"]])
        if is_late or ooo:
            want_late[c["change_id"]] = (math.floor(delay.total_seconds()), is_late, ooo)
    assert late == want_late


def test_document_changes(spark, folder, files):
    changes = list({c["change_id"]: c for c in _rows(folder, "file_changes")}.values())
    after = _apply(files, changes)
    before_docs = brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in files)
    after_docs = brute.corpus((f["file_id"], f["file_name"], f["content"] or b"") for f in after.values())
    want = {}
    for d in set(before_docs) | set(after_docs):
        b, a = before_docs.get(d), after_docs.get(d)
        if b is None:
            want[d] = ("added", 0, len(a))
        elif a is None:
            want[d] = ("removed", len(b), 0)
        elif Counter(a) != Counter(b):
            want[d] = ("changed", len(b), len(a))
    got = {r.doc_id: (r.status, r.lines_before, r.lines_after) for r in fq.document_changes(spark, folder).collect()}
    assert got == want


def test_result_lines(spark, folder):
    import re

    rows = _rows(folder, "result_lines")
    number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    integer = re.compile(r"[+-]?[0-9]+")
    valid, bad = {}, {}
    for r in rows:
        line, kind = r["line"], r["kind"]
        if "\t" not in line:
            bad[r["line_id"]] = "no_tab"
            continue
        key, value = line.rsplit("\t", 1)
        keyed = kind in ("counts", "tf", "index")
        if keyed and "#####" not in key:
            bad[r["line_id"]] = "no_delimiter"
            continue
        pattern = integer if kind == "counts" else number
        if not pattern.fullmatch(value):
            bad[r["line_id"]] = "bad_value"
            continue
        if keyed:
            term, doc = key.rsplit("#####", 1)
        else:
            term, doc = None, key
        valid[(r["run_name"], r["part_file"], r["line_no"])] = (term, doc, float(value))
    got = {(r.run_name, r.part_file, r.line_no): (r.term, r.doc_id, r.value) for r in fq.read_results(spark, folder).collect()}
    assert got == valid
    q = {r.line_id: r.reason for r in fq.result_line_quarantine(spark, folder).collect()}
    assert q == bad


def test_collections(spark, folder, files):
    colls = _rows(folder, "collections")
    seen, visible = set(), []
    for f in files:
        if f["file_name"].startswith(("_", ".")) or f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        visible.append(f)
    sizes = {}
    for cid in [c["collection_id"] for c in colls] + ([None] if any(f["collection_id"] is None for f in visible) else []):
        fs = [f for f in visible if f["collection_id"] == cid]
        sizes[cid] = (len(fs), len({f["file_name"] for f in fs}))
    got = {r.collection_id: (r.n_files, r.n_docs) for r in fq.corpus_size_by_collection(spark, folder).collect()}
    assert got == sizes
    want = {}
    for cid in {f["collection_id"] for f in visible if f["collection_id"] is not None}:
        docs = brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in visible if f["collection_id"] == cid)
        for (t, d), w in brute.index(docs).items():
            want[(cid, t, d)] = w
    got_idx = {(r.collection_id, r.term, r.doc_id): r.tfidf for r in fq.collection_index(spark, folder).collect()}
    assert got_idx.keys() == want.keys()
    assert all(_close(got_idx[k], want[k]) for k in want)


def test_answer_search_requests(spark, folder, files, index):
    reqs = _rows(folder, "search_requests")
    seen, visible = set(), []
    for f in files:
        if f["file_name"].startswith(("_", ".")) or f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        visible.append(f)
    coll_index = {}
    for cid in {f["collection_id"] for f in visible if f["collection_id"] is not None}:
        docs = brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in visible if f["collection_id"] == cid)
        coll_index[cid] = brute.index(docs)
    want, zero = {}, {}
    for r in reqs:
        idx = index if r["collection_id"] is None else coll_index.get(r["collection_id"], {})
        text = (r["query_text"] or "").strip()
        ranked = brute.rank(brute.search(idx, text)) if text else []
        if r["top_k"] is not None:
            ranked = ranked[: r["top_k"]]
        for rank, d, s in ranked:
            want[(r["request_id"], rank)] = (d, s)
        if not ranked:
            zero[r["request_id"]] = ("no_text", 0) if not text else ("no_match", sum(brute.query_tokens(text).values()))
    got = {(r.request_id, r["rank"]): (r.doc_id, r.score) for r in fq.answer_search_requests(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and _close(got[k][1], want[k][1]) for k in want)
    got_zero = {r.request_id: (r.reason, r.n_tokens) for r in fq.zero_result_requests(spark, folder).collect()}
    assert got_zero == zero


def _levenshtein(a, b, cap=2):
    if abs(len(a) - len(b)) > cap:
        return cap + 1
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        if min(cur) > cap:
            return cap + 1
        prev = cur
    return prev[-1]


def test_spelling_suggestions(spark, data_dir, index):
    import unicodedata

    folder = f"{data_dir}/sf0.001"
    t = pq.read_table(f"{folder}/corpus_files.parquet", columns=["file_id", "file_name", "content"])
    docs = brute.corpus(zip(t.column("file_id").to_pylist(), t.column("file_name").to_pylist(), t.column("content").to_pylist()))
    df = Counter(term for term, _ in brute.counts(docs))
    asked = set()
    for r in _rows(folder, "search_requests"):
        asked |= set(brute.query_tokens(r["query_text"]))
    want = {}
    for u in asked:
        if u in df or not any(unicodedata.category(ch).startswith("L") for ch in u):
            continue
        best = None
        for v, n in df.items():
            d = _levenshtein(u, v)
            if d <= 2:
                key = (d, -n, v)
                if best is None or key < best:
                    best = key
        if best:
            want[u] = (best[2], best[0], -best[1])
    got = {r.term: (r.suggestion, r.distance, r.df) for r in fq.spelling_suggestions(spark, folder).collect()}
    assert got == want


def test_vocabulary_growth(spark, folder, files):
    from datetime import timezone

    seen, first, n_files = set(), {}, defaultdict(set)
    for f in files:
        if f["file_name"].startswith(("_", ".")) or f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        ts = f["modified_at"].astimezone(timezone.utc)
        month = ts.date().replace(day=1)
        n_files[month].add(f["file_id"])
        for line in brute.lines(brute.decode(f["file_name"], f["content"])):
            for t in brute.tokenize_line(line):
                if t not in first or month < first[t]:
                    first[t] = month
    new = Counter(first.values())
    total, want = 0, {}
    for m in sorted(n_files):
        total += new[m]
        want[m] = (len(n_files[m]), new[m], total)
    got = {r.month: (r.n_files, r.new_terms, r.cumulative_terms) for r in fq.vocabulary_growth(spark, folder).collect()}
    assert got == want


def test_request_log_reports(spark, folder, counts):
    reqs = _rows(folder, "search_requests")
    zero = {r.request_id for r in fq.zero_result_requests(spark, folder).collect()}
    per = defaultdict(lambda: [0, set(), 0])
    for r in reqs:
        p = per[r["collection_id"]]
        p[0] += 1
        text = (r["query_text"] or "").strip()
        if text:
            p[1].add(text)
        p[2] += r["request_id"] in zero
    want = {c: (n, len(t), z) for c, (n, t, z) in per.items()}
    got = {r.collection_id: (r.n_requests, r.n_texts, r.n_zero) for r in fq.requests_per_collection(spark, folder).collect()}
    assert got == want
    df = Counter(t for t, _ in counts)
    stats = defaultdict(lambda: [0, 0])
    for r in reqs:
        for t, n in brute.query_tokens(r["query_text"]).items():
            stats[t][0] += 1
            stats[t][1] += n
    want_terms = {t: (a, b, df.get(t, 0)) for t, (a, b) in stats.items()}
    got_terms = {r.term: (r.n_requests, r.total_qtf, r.df) for r in fq.query_term_statistics(spark, folder).collect()}
    assert got_terms == want_terms


def test_evaluate_rankings(spark, folder, index):
    rows = _rows(folder, "judgments")
    pairs = defaultdict(list)
    for r in rows:
        pairs[(r["topic_text"], r["file_name"])].append(r)
    grades = defaultdict(dict)
    for (topic, doc), rs in pairs.items():
        graded = [r for r in rs if r["grade"] is not None]
        if graded:
            grades[topic][doc] = max(graded, key=lambda r: (r["judged_at"], r["judgment_id"]))["grade"]
    want = {}
    for topic, g in grades.items():
        top = brute.rank(brute.search(index, topic.strip()))[:10]
        rel = sum(1 for _, d, _ in top if g.get(d, 0) >= 1)
        judged = sum(1 for _, d, _ in top if d in g)
        dcg = sum((2 ** g.get(d, 0) - 1) / math.log2(rank + 1) for rank, d, _ in top)
        ideal = sorted(g.values(), reverse=True)[:10]
        idcg = sum((2 ** v - 1) / math.log2(i + 2) for i, v in enumerate(ideal))
        ndcg = dcg / idcg if idcg > 0 else None
        want[topic] = (sum(1 for v in g.values() if v >= 1), rel / 10, judged / 10, ndcg)
    got = {r.topic_text: (r.n_relevant, r.precision_at_10, r.judged_at_10, r.ndcg_at_10) for r in fq.evaluate_rankings(spark, folder).collect()}
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:3] == want[t][:3]
        assert _close(got[t][3], want[t][3])


def test_estimates_within_bounds(spark, folder, counts, docs):
    df = Counter(t for t, _ in counts)
    est = {r.term: r.df_est for r in fq.approx_document_frequency(spark, folder).collect()}
    assert est.keys() == df.keys()
    errors = [abs(est[t] - df[t]) / df[t] for t in df]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.2
    assert all(1 <= est[t] <= len(docs) for t in est)
    r = fq.approx_distinct_terms(spark, folder).collect()[0]
    assert abs(r.n_terms_est - len(df)) <= 0.03 * len(df) and r.n_tokens == sum(counts.values())
    sample = [x.doc_id for x in fq.sample_documents(spark, folder).collect()]
    n, f = len(docs), 0.1
    assert len(set(sample)) == len(sample) and set(sample) <= set(docs)
    assert abs(len(sample) - f * n) <= 4 * math.sqrt(f * (1 - f) * n)


def _popular(folder):
    per_text = Counter()
    for r in _rows(folder, "search_requests"):
        q = (r["query_text"] or "").strip()
        if q:
            per_text[q] += 1
    return sorted(per_text.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def test_query_views(spark, folder, index, docs):
    query = _popular(folder)
    q = brute.query_tokens(query)
    per_doc = defaultdict(dict)
    for (t, d), w in index.items():
        per_doc[d][t] = w
    cover = {}
    for d, ws in per_doc.items():
        hit = [t for t in q if t in ws]
        if hit:
            cover[d] = (len(hit), len(q), sum(ws[t] * q[t] for t in hit))
    got = {r.doc_id: (r.matched_terms, r.query_terms, r.score) for r in fq.query_term_coverage(spark, folder).collect()}
    assert got.keys() == cover.keys()
    assert all(got[d][:2] == cover[d][:2] and _close(got[d][2], cover[d][2]) for d in cover)
    n = len(docs)
    df = Counter(t for t, _ in index)
    qvec = {t: c * math.log10(1 + n / df[t]) for t, c in q.items() if t in df}
    qnorm = math.sqrt(sum(v * v for v in qvec.values()))
    cos = {}
    for d, ws in per_doc.items():
        dot = sum(ws[t] * v for t, v in qvec.items() if t in ws)
        if dot > 0:
            cos[d] = dot / (math.sqrt(sum(w * w for w in ws.values())) * qnorm)
    want = [(i + 1, d) for i, (d, _) in enumerate(sorted(cos.items(), key=lambda kv: (-round(kv[1], 6), kv[0])))]
    got_cos = [(r["rank"], r.doc_id) for r in fq.cosine_ranked_search(spark, folder).orderBy("rank").collect()]
    assert got_cos == want


def test_pseudo_relevance_feedback(spark, folder, index):
    terms = dict(brute.query_tokens(_popular(folder)))
    per_doc = defaultdict(dict)
    for (t, d), w in index.items():
        per_doc[d][t] = w
    for _ in range(2):
        ranked = brute.rank(brute.search(index, None) if not terms else _search_terms(index, terms))
        best = [d for _, d, _ in ranked[:10]]
        if not best:
            break
        weight = Counter()
        for d in best:
            for t, w in per_doc[d].items():
                if t not in terms:
                    weight[t] += w
        for t, _ in sorted(weight.items(), key=lambda kv: (-kv[1], kv[0]))[:5]:
            terms[t] = 1
    want = [(r, d) for r, d, _ in brute.rank(_search_terms(index, terms))]
    rows = fq.pseudo_relevance_feedback(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in rows] == want
    assert all(r.n_query_tokens == sum(terms.values()) for r in rows)


def _search_terms(index, terms):
    scores = defaultdict(float)
    for (t, d), w in index.items():
        if t in terms:
            scores[d] += w * terms[t]
    return dict(scores)


def test_collection_top_terms(spark, folder, files):
    seen, visible = set(), []
    for f in files:
        if f["file_name"].startswith(("_", ".")) or f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        visible.append(f)
    want = {}
    for cid in {f["collection_id"] for f in visible if f["collection_id"] is not None}:
        docs = brute.corpus((f["file_id"], f["file_name"], f["content"]) for f in visible if f["collection_id"] == cid)
        weight = Counter()
        for (t, _), w in brute.index(docs).items():
            weight[t] += w
        for i, (t, w) in enumerate(sorted(weight.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:20]):
            want[(cid, i + 1)] = t
    got = {(r.collection_id, r.position): r.term for r in fq.collection_top_terms(spark, folder).collect()}
    assert got == want


def test_length_quantiles_and_sampled_idf(spark, folder, docs, counts):
    lengths = Counter()
    for (t, d), c in counts.items():
        lengths[d] += c
    values = sorted(lengths.get(d, 0) for d in docs)
    n = len(values)
    for r in fq.approx_length_quantiles(spark, folder).collect():
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        # Some rank of the returned value lies within 1% of N of p * N.
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
    # The estimate is exactly the idf of the sampled documents.
    sample = {r.doc_id for r in fq.sample_documents(spark, folder).collect()}
    sampled_counts = {(t, d): c for (t, d), c in counts.items() if d in sample}
    df_s = Counter(t for t, _ in sampled_counts)
    want = {t: math.log10(1 + len(sample) / c) for t, c in df_s.items()}
    est = {r.term: r.idf_est for r in fq.sampled_idf(spark, folder).collect()}
    assert est.keys() == want.keys()
    assert all(_close(est[t], want[t]) for t in want)


def test_search_stored_index(spark, folder):
    rows = [r for r in _rows(folder, "result_lines") if r["kind"] == "index"]
    valid = {(r.run_name, r.part_file, r.line_no): r for r in fq.read_results(spark, folder).collect() if r.kind == "index"}
    first = min(r["run_name"] for r in rows if (r["run_name"], r["part_file"], r["line_no"]) in valid)
    stored = [v for k, v in valid.items() if k[0] == first]
    per_term = Counter(v.term for v in stored)
    top = sorted(per_term.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    q = brute.query_tokens(" ".join(t for t, _ in top))
    want = defaultdict(float)
    for v in stored:
        if v.term in q:
            want[v.doc_id] += v.value * q[v.term]
    got = {r.doc_id: r.score for r in fq.search_stored_index(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[d], want[d]) for d in want)


def test_corpus_as_of(spark, folder, files):
    changes = list({c["change_id"]: c for c in _rows(folder, "file_changes")}.values())
    times = sorted(c["changed_at"] for c in changes)
    midpoint = times[0] + (times[-1] - times[0]) / 2
    want = _apply(files, [c for c in changes if c["changed_at"] <= midpoint])
    got = {r.file_id: (r.version, r.path) for r in fq.corpus_as_of_midpoint(spark, folder).collect()}
    assert got == {fid: (row["version"], row["path"]) for fid, row in want.items()}
