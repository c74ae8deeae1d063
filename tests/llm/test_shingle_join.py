import random
import re

import pytest

from termsift.llm.shingle_join import SizeWindows, link_similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, k):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows, k, percent):
    """Every pair compared; smallest id reachable."""
    sets = [(i, shingle_set(t, k)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (a, s) in enumerate(sets):
        for b, t in sets[:n]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {(i, len(s), find(i)) for i, s in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("k,percent", [(4, 85), (5, 80)])
def test_same_components_as_comparing_all_pairs(spark, k, percent):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE two"), (5, "one two three"), (6, "é\x0bß É")]
    for length in (6, 9, 14, 25, 60, 150, 400):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for copies in range(12):
            rows.append((len(rows), edited(rng, base, rng.randrange(1 + max(1, length // 40)))))
        rows += [(len(rows), " ".join(base).upper()), (len(rows) + 1, " ".join(base))]
    # A large group of near copies, and unlike texts around one passage.
    base = [rng.choice(vocabulary) for _ in range(80)]
    rows += [(len(rows) + i, edited(rng, base, 1)) for i in range(40)]
    rows += [(len(rows) + i, " ".join(passage + [rng.choice(vocabulary) for _ in range(20)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = link_similar_documents(docs, words=k, percent=percent).collect()
    assert {tuple(r) for r in got} == components(rows, k, percent)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert link_similar_documents(empty).count() == 0
    docs = spark.createDataFrame(
        [(1, "a b c d e f", "x", 9), (1, "a b c d e f", "x", 9), (None, "a b c d e f", None, 1)],
        "doc_id long, text string, id string, set_id long",
    )
    got = link_similar_documents(docs).select("doc_id", "component_id").collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, None), (1, 1), (1, 1)]


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sizes_share_a_window(percent):
    windows = SizeWindows(percent)
    for n in range(1, 400):
        mine = dict(windows.of(n))
        for m in range(n, 100 * n // percent + 1):
            shared = mine.keys() & dict(windows.of(m)).keys()
            assert shared
            most = (n + m) * (100 - percent) // (100 + percent)
            assert all(mine[w] >= most for w in shared)
