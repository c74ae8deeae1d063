"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy is only a mask: applying a
new version, or asking what a rule alone rejects, reads the narrow ledger and
never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.text_columns import WORD_CHARACTER, count_matches, words

WINDOW = 8

# Name and failure condition of each rule; the position is the rule's bit, so
# new rules go to the end.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("capitals", "2 * n_capitals > word_chars"),
]
BASE_RULES = ("few_words", "repeated_words")

# Versioned policies: the rules that reject a document.
POLICIES = {"base": BASE_RULES, "v1": tuple(name for name, _ in RULES)}


def mask(policy: str) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _words_in_repeated_windows(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(sorted_windows: Column) -> Column:
        rest = F.size(sorted_windows) - 1
        neighbours = F.arrays_zip(
            F.slice(sorted_windows, 1, rest).alias("x"), F.slice(sorted_windows, 2, rest).alias("y")
        )
        equal = F.filter(neighbours, lambda p: p["x"]["h"] == p["y"]["h"])
        starts = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["x"]["i"], p["y"]["i"])))))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda acc, s: F.struct(
                (s + WINDOW).alias("end"), (acc["total"] + s + WINDOW - F.greatest(acc["end"], s)).alias("total")
            ),
            lambda acc: acc["total"],
        )

    # One pass over a single-element array names the sorted windows, so they are sorted once.
    return F.element_at(F.transform(F.array(ordered), covered), 1)


def rule_ledger(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, every measurement, and ``failed_rules`` (one bit per rule) for each row.

    Counts are of type long.  A null text counts as empty: it has no words and
    fails the rule on few words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = [F.col(c) for c in keep]
    split = docs.select(*own, text.alias("_text"), words(text).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD_CHARACTER))
    starts = F.sequence(F.lit(1), F.size("_words") - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    measured = split.select(
        *own,
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        count_matches(F.col("_text"), r"[#*$%&|<>]").alias("n_symbols"),
        count_matches(F.col("_text"), r"\p{Lu}").alias("n_capitals"),
        lines.alias("_lines"),
        F.when(F.size("_words") >= WINDOW, windows).alias("_windows"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(repeats, _words_in_repeated_windows(F.col("_windows"))).otherwise(0),
    }
    ledger = measured.select(*own, *(c.cast("bigint").alias(name) for name, c in counts.items()))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    failed = reduce(Column.bitwiseOR, bits).cast("bigint")
    # Always true. A filter on the ledger stays above a column made with row
    # numbers; pushed below it, the filter would split the text anew per window.
    return ledger.withColumn("failed_rules", F.when(F.monotonically_increasing_id() >= 0, failed))


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """``(rule, n_failed, n_only, n_kept_without)`` for each rule of a policy.

    ``n_only`` documents are rejected by this rule alone; ``n_kept_without``
    would be kept by the policy without it.  Documents are first counted by
    their failure bits, so the work after that does not depend on their number.
    """
    spark = ledger.sparkSession
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    each = F.broadcast(spark.createDataFrame(rules, "rule string, bit bigint"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return (
        patterns.crossJoin(each)
        .groupBy("rule")
        .agg(
            total(F.col("failed").bitwiseAND(F.col("bit")) != 0)("n_failed"),
            total(F.col("failed") == F.col("bit"))("n_only"),
            total(F.col("failed").bitwiseAND(F.bitwise_not("bit")) == 0)("n_kept_without"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, unchanged."""
    columns = docs.columns
    row = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))
    return rule_ledger(row, keep=("row",)).where(passes(policy)).select("row.*")
