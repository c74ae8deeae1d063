import random
import re

from termsift.llm.quality_rules import RULES, ablations, keep_good_documents, mask, passes, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measurements_equal_plain_python(spark):
    rng = random.Random(3)
    phrase = "one two three four five six seven eight nine"
    texts = [None, "", " \t ", "a", "\n\na b\na b\n\x0b\n a b", f"{phrase} x {phrase}", "ab " * 300, "é\U0001f600 #|$ <b>\r\nÀ" * 9]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    texts += [f"{phrase}\x85{phrase} {phrase} {phrase}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in rule_ledger(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablations(spark):
    good = "\n".join(f"The {i} quick brown foxes jump over {i} lazy dogs today" for i in range(9))
    texts = {1: good, 2: "short", 3: good.replace("quick", "#|#|#"), 4: good.upper(), 5: "###", 6: None}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id int, text string, n_words int, row string")
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(1, good, 0, "x")]
    ledger = rule_ledger(docs)
    assert {r["doc_id"] for r in ledger.where(passes("base")).collect()} == {1, 3, 4}
    rows = [r["failed_rules"] & mask("v1") for r in ledger.collect()]
    want = {
        name: (sum(bool(f >> i & 1) for f in rows), rows.count(1 << i), sum(not f & ~(1 << i) for f in rows))
        for i, (name, _) in enumerate(RULES)
    }
    assert {r[0]: tuple(r[1:]) for r in ablations(ledger).collect()} == want
    assert rule_ledger(docs.limit(0)).count() == 0


def test_filters_on_the_ledger_do_not_measure_texts_again(spark, capsys):
    docs = spark.createDataFrame([(i, f"word {i} " * 2000) for i in range(40)], "doc_id int, text string")
    rule_ledger(docs).where(passes()).explain("simple")
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("split(" in line for line in filters)
    assert keep_good_documents(docs).count() == 0
