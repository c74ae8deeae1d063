"""A quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated n-gram model of characters (UTF-8 bytes) within
words, with modified Kneser-Ney smoothing.  It counts every n-gram of the
trusted text, and no word is unknown to it: a new word built like trusted ones
costs little, and one that is spelt differently, such as an insult, costs much.
A document's perplexity is a power mean over its words, so a few odd words in a
long text still show.  A document is kept if its perplexity is not above a high
quantile of the trusted documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.words import WordHasher
from termsift.session import stored

# Longest n-gram, in bytes.  Up to seven fit into one integer.
ORDER = 5
# Stands before and after each word; no word holds it.
BORDER = 0x20

# Trusted documents to learn from at most, chosen by a hash of their id.  This
# bounds the model, which every task holds.
TRUSTED_DOCUMENTS = 20_000
# The higher, the more a document's oddest words decide.
POWER = 3
# A short text's perplexity says little: it is averaged with this many words
# of typical trusted text.
TYPICAL_WORDS = 20

# One order of the model: its n-grams and their log-probabilities, then the
# contexts seen and the logarithms of what they leave to shorter n-grams.
Order = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class WordGrams:
    """The distinct words of texts as runs of n-grams; one instance serves one task."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.lower = np.arange(256)
        self.lower[65:91] += 32
        self.lower[48:58] = 48  # numbers differ without being odd

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(grams, starts, word, row offsets)`` per chunk of rows.

        The n-grams of distinct word ``i`` begin at ``grams[starts[i]]``, one for
        each of its bytes and one for its end.  ``word`` has the number of the
        distinct word at each place of the text.
        """
        for _, hashes, offsets in self.hasher.chunks(texts):
            _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            begins = self.hasher.starts[first]
            sizes = self.hasher.ends[first] - begins + 1
            starts = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            at = np.repeat(begins, sizes) + place
            last = np.repeat(sizes, sizes) - 1
            data = np.append(self.lower[self.hasher.data], BORDER)
            grams = np.zeros(len(at), np.int64)
            for back in range(ORDER - 1, -1, -1):
                inside = (place >= back) & (place - back < last)
                grams = grams << 8 | np.where(inside, data[np.maximum(at - back, 0)], BORDER)
            yield grams, starts, word, offsets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    to_grams = WordGrams()
    for batch in batches:
        for grams, starts, word, _ in to_grams(batch.column(0)):
            times = np.repeat(np.bincount(word, minlength=len(starts)), np.diff(np.append(starts, len(grams))))
            distinct, at = np.unique(grams, return_inverse=True)
            counts = np.bincount(at, times, len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], ["gram", "n"])


def _discounts(of_counts: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    n = [of_counts.get(i, 0) or 1 for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 0.9) for i in range(3)]


def _smoothed(counts: DataFrame) -> DataFrame:
    """Discounted shares of the n-grams in their contexts, and ``rest``, the share set free there."""
    few = {r["n"]: r["count"] for r in counts.where("n < 5").groupBy("n").count().collect()}
    discount = F.element_at(F.array(*map(F.lit, _discounts(few))), F.least("n", F.lit(3)).cast("int"))
    counts = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("discount", discount)
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("free"))
    share = (F.col("n") - F.col("discount")) / F.col("total")
    return counts.join(totals, "context").select("gram", "context", share.alias("share"), (F.col("free") / F.col("total")).alias("rest"))


def fit(texts: DataFrame) -> list[Order]:
    """The model learned from the column ``text``, shortest n-grams first.

    The longest n-grams count how often they occur, shorter ones how many
    different bytes they follow.  Each order's counts are joined with the
    probabilities of the order below, shard by shard.
    """
    grams = texts.select("text").mapInArrow(_count_grams, "gram bigint, n bigint")
    counts = [stored(grams.groupBy("gram").agg(F.sum("n").alias("n")), "character-grams")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")
        counts.append(counts[-1].select(shorter).groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
    orders, below = [], None
    for size, count in enumerate(reversed(counts), 1):
        shares = _smoothed(count)
        if below is None:
            known = shares.withColumn("p", F.col("share") + F.col("rest") / 256)
        else:
            shares = shares.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1))
            known = shares.join(below, "shorter").withColumn("p", F.col("share") + F.col("rest") * F.col("below"))
        known = stored(known.select("gram", "context", "rest", "p"), "character-model")
        below = known.select(F.col("gram").alias("shorter"), F.col("p").alias("below"))
        found = known.toPandas().sort_values("gram")
        contexts = found.drop_duplicates("context")
        orders.append((found["gram"].to_numpy(), np.log(found["p"].to_numpy()), contexts["context"].to_numpy(), np.log(contexts["rest"].to_numpy())))
    return orders


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is there, and its value or any other."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def log_probabilities(model: list[Order], grams: np.ndarray) -> np.ndarray:
    """Natural log-probability of each n-gram's last byte after the others."""
    grams, place = np.unique(grams, return_inverse=True)
    result = np.full(len(grams), -np.log(256))
    for size, (known, values, contexts, rests) in enumerate(model, 1):
        wanted = grams & ((1 << 8 * size) - 1)
        seen, value = _find(known, values, wanted)
        open_, rest = _find(contexts, rests, wanted >> 8)
        result = np.where(seen, value, result + np.where(open_, rest, 0))
    return result[place]


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_grams = WordGrams()
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for grams, starts, word, offsets in to_grams(batch.column("_text")):
                total = np.zeros(len(word) + 1)
                if len(word):
                    surprise = -np.add.reduceat(log_probabilities(model.value, grams), starts)
                    surprise /= np.diff(np.append(starts, len(grams)))
                    np.cumsum(surprise[word] ** POWER, out=total[1:])
                sums.append(np.diff(total[offsets]))
                sizes.append(np.diff(offsets))
            own = [batch.column(c) for c in ("id", "lang")]
            columns = [*own, pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "n_words", "surprise"])

    return run


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``(<id_col>, lang, n_words, perplexity, threshold, kept)`` for every row of ``docs``.

    ``perplexity`` is per byte: the exponential of the power mean, over all
    words, of a word's mean surprise.

    ``trusted`` has the ids of trusted documents, in a column named like
    ``id_col``; one half of them, but at most ``TRUSTED_DOCUMENTS``, is used to
    learn from and all others for the thresholds.  A threshold is the ``quantile`` of
    the perplexities in the same language, or in all languages where there are
    fewer than 50 documents (or no language is known).  A text without
    words has the perplexity of typical trusted text.  Without any trusted
    document, every document is kept and thresholds are null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("_text"))
    chosen = stored(trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct(), "trusted-ids")
    to_learn = chosen.where(F.xxhash64(F.lit("half"), "id") % 2 == 0).orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCUMENTS)
    to_learn = F.broadcast(stored(to_learn, "ids-to-learn-from"))
    learned = rows.join(to_learn, "id").select(F.col("_text").alias("text"))
    model = spark.sparkContext.broadcast(fit(learned))
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(_score(model), f"id {id_type}, lang string, n_words bigint, surprise double")
    scored = stored(scored, "document-scores")

    good = stored(scored.join(chosen.join(to_learn, "id", "left_anti"), "id"), "trusted-scores")
    typical = good.agg(F.try_divide(F.sum("surprise"), F.sum("n_words"))).first()[0] or 0.0
    mean = (F.col("surprise") + TYPICAL_WORDS * typical) / (F.col("n_words") + TYPICAL_WORDS)
    perplexity = F.exp(F.pow(mean, F.lit(1 / POWER))).alias("perplexity")
    limit = F.percentile_approx(perplexity, quantile, 10_000)
    overall = good.agg(limit).first()[0]
    limits = good.where("lang is not null").groupBy("lang").agg(limit.alias("threshold"), F.count(F.lit(1)).alias("n"))
    limits = stored(limits.where("n >= 50").drop("n"), "language-thresholds")
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return scored.join(limits, "lang", "left").select(
        F.col("id").alias(id_col),
        "lang",
        "n_words",
        perplexity,
        threshold.alias("threshold"),
        F.coalesce(perplexity <= threshold, F.lit(True)).alias("kept"),
    )
