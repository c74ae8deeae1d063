import random
import re
from itertools import permutations

import pyarrow as pa

from termsift.llm.filter_audit import TextCounter, audit_filter_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def counted(text):
    words = WORD.findall(text or "")
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text or "")),
        len(re.findall(r"[#$%&*|]", text or "")),
        len(text or ""),
    )


def test_counts_equal_plain_python():
    rng = random.Random(5)
    long = ["x" * n + tail for n in (7, 8, 15, 16, 17, 23, 24, 25, 40, 90) for tail in ("a", "b", "")]
    long += [w[:9] + "é" + w[9:] for w in long] + [w[: len(w) // 2] + "y" + w[len(w) // 2 :] for w in long]
    texts = [None, "", " ", "a", "\n\tab ab\x0bAB\r\x85  ", "é\U0001f600|#É", "Zz" * 700000, "one two " * 200000]
    texts += [" ".join(rng.choices(long, k=rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(50))) for _ in range(60)]
    counts = TextCounter()(pa.array(texts, pa.string()))
    got = list(zip(*(counts[c].tolist() for c in ("words", "distinct", "capitals", "symbols", "characters"))))
    assert got == [counted(t) for t in texts]
    assert all(len(c) == 0 for c in TextCounter()(pa.array([], pa.string())).values())


def plain_audit(docs, labels):
    """The audit of (id, text, part) rows by running every order over them."""
    fails = []
    for i, text, part in docs:
        words, distinct, capitals, symbols, characters = counted(text)
        copy = any((t or "") == (text or "") and j is not None and (i is None or j < i) for j, t, _ in docs)
        flags = (words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * characters, symbols > 0, copy)
        good, toxic = labels.get(i, (0, 0))
        fails.append((part or "", {f for f, bad in zip("ABCDE", flags) if bad}, good == 1, toxic == 1))
    out, shapley = {}, {}
    for part in {p for p, *_ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            all_rows = left
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = sum(name in f[1] for f in all_rows)
                out[part, order, step] = (
                    len(left),
                    len(removed),
                    failing - len(removed),
                    sum(f[1] == {name} for f in all_rows),
                    sum(f[2] for f in removed),
                    sum(f[3] for f in removed),
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    bases = [" ".join(rng.sample(words, n)) for n in (10, 199, 200, 250, 300)]
    bases += [" ".join(rng.choices(words[:90], k=260)), "ABC " * 300, bases[3] + " #", bases[4].upper(), "", None]
    docs = [(i, rng.choice(bases), rng.choice(["en", "de", None, ""])) for i in range(150)]
    docs += [(None, bases[3], "en"), (None, "only without an id", "en"), (None, "only without an id", "en"), docs[7], docs[7]]
    labels = {i: (rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, lang string, good string, n int")
    marks = [(i, *v) for i, v in labels.items()]
    labelled = spark.createDataFrame(marks + marks[:3], "doc_id bigint, quality int, toxic int")
    rows = audit_filter_orders(table, labelled).collect()
    got = {(r["part"], r["filter_order"], r["step"]): (*(r[c] for c in COLUMNS), r["shapley"]) for r in rows}
    assert len(rows) == len(got) == 3 * 120 * 5
    assert got == plain_audit(docs, labels)
    assert audit_filter_orders(table.limit(0), labelled).count() == 0
