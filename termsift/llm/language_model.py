"""Scoring texts with a log-bilinear language model trained on the corpus itself.

The model predicts the class of each word from the classes of the two words
before it: their vectors, each through its own matrix, add up to a context
vector whose products with all class vectors are the scores.  It is trained by
noise-contrastive estimation on the counts of class triples over the whole
training part.  Classes are few, so one batch of matrix products normalises
every context there is; a word's share of its class comes from its count.

Word counts grow with the corpus.  Common words (a fixed number) are looked up
inside the tasks, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.words import WordHasher
from termsift.session import stored

# Classes: each of the commonest words, and the endings of all others.
OWN_CLASS = 48
ENDINGS = 48
CLASSES = OWN_CLASS + ENDINGS
# Words whose counts every task holds.
COMMON_WORDS = 200_000
END = 0  # stands for the end of a text; its class is an ending's like any other

DIMENSIONS = 32
NOISE = 10  # noise samples for each observed one
STEPS = 1000
BATCH = 2048
RATE = 0.02


class Tokens:
    """Word hashes and endings of texts, each text closed by ``END``; one instance serves one task."""

    def __init__(self) -> None:
        self.hasher = WordHasher()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(first row, words, endings, row offsets)`` per chunk."""
        for first, hashes, offsets in self.hasher.chunks(texts):
            h = self.hasher
            last = h.data[h.ends - 1].astype(np.int64) if len(hashes) else np.zeros(0, np.int64)
            before = h.data[np.maximum(h.ends - 2, h.starts)] if len(hashes) else last
            ending = ((last | 32) * 31 + (before | 32) * 17) % ENDINGS
            n = np.arange(len(offsets))
            words = np.full(len(hashes) + len(offsets) - 1, END, np.int64)
            endings = np.zeros(len(words), np.int64)
            at = np.arange(len(hashes)) + np.repeat(n[:-1], np.diff(offsets))
            words[at], endings[at] = hashes.view(np.int64), ending
            yield first, words, endings, offsets + n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = Tokens()
    for batch in batches:
        parts = [(w, e) for _, w, e, _ in tokens(batch.column(0))]
        if parts:
            words, endings = map(np.concatenate, zip(*parts))
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            columns = [pa.array(words), pa.array(endings[first]), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """The commonest words by hash, with count and class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(place, known, class)`` of each word."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool), OWN_CLASS + endings
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return at, known, np.where(known, self.classes[at], OWN_CLASS + endings)


def contexts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of each token's context: the classes of the two tokens before it.

    Before a text stand two ends.
    """
    end = OWN_CLASS
    one, two = np.full(len(classes), end), np.full(len(classes), end)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    starts = offsets[:-1]
    one[starts] = two[starts] = end
    second = starts[np.diff(offsets) > 1] + 1
    two[second] = end
    return two * CLASSES + one


def _count_triples(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens()
        for batch in batches:
            total = np.zeros(CLASSES**3, np.int64)
            for _, words, endings, offsets in tokens(batch.column(0)):
                _, _, classes = vocabulary.value.find(words, endings)
                triples, counts = np.unique(contexts(classes, offsets) * CLASSES + classes, return_counts=True)
                total[triples] += counts
            triples = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(total[triples])], ["triple", "n"])

    return run


def train(triples: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Normalised log-probabilities, contexts by classes, learned from counted class triples."""
    rng = np.random.default_rng(seed)
    first, second, word = triples // CLASSES**2, triples // CLASSES % CLASSES, triples % CLASSES
    share = np.bincount(word, counts, CLASSES) + 0.5
    noise = share / share.sum()
    log_noise = np.log(noise * NOISE)
    weights = {
        "far": rng.normal(0, 0.1, (CLASSES, DIMENSIONS)),
        "near": rng.normal(0, 0.1, (CLASSES, DIMENSIONS)),
        "far_map": np.eye(DIMENSIONS),
        "near_map": np.eye(DIMENSIONS),
        "word": rng.normal(0, 0.1, (CLASSES, DIMENSIONS)),
        "bias": np.log(noise),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    ends, noise_ends = np.cumsum(counts), np.cumsum(noise)
    one_hot = np.eye(CLASSES)
    for step in range(1, STEPS + 1 if len(triples) else 0):
        pick = np.searchsorted(ends, rng.integers(0, ends[-1], BATCH), "right")
        a, b = one_hot[first[pick]], one_hot[second[pick]]
        far, near = a @ weights["far"], b @ weights["near"]
        context = far @ weights["far_map"] + near @ weights["near_map"]
        # All noise samples of one example, counted by class.
        drawn = np.minimum(np.searchsorted(noise_ends, rng.random((BATCH, NOISE))), CLASSES - 1)
        fake = np.zeros((BATCH, CLASSES))
        np.add.at(fake, (np.arange(BATCH)[:, None], drawn), 1)
        real = one_hot[word[pick]]
        scores = context @ weights["word"].T + weights["bias"]
        data = 1 / (1 + np.exp(np.clip(log_noise - scores, -50, 50)))
        slope = (real * (1 - data) - fake * data) / BATCH
        back = slope @ weights["word"]
        slopes = {
            "word": slope.T @ context,
            "bias": slope.sum(0),
            "far_map": far.T @ back,
            "near_map": near.T @ back,
            "far": a.T @ (back @ weights["far_map"].T),
            "near": b.T @ (back @ weights["near_map"].T),
        }
        rate = RATE * (1 - step / (STEPS + 1))
        for name, g in slopes.items():
            m, v = moments[name]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            weights[name] += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    far, near = weights["far"] @ weights["far_map"], weights["near"] @ weights["near_map"]
    context = (far[:, None] + near[None]).reshape(-1, DIMENSIONS)
    scores = context @ weights["word"].T + weights["bias"]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _score(shared):
    """One row per text with what its common words add, and one per other word in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table, base, within = shared.value
        tokens = Tokens()
        for batch in batches:
            own = batch.column("row").to_numpy()
            for first, words, endings, offsets in tokens(batch.column("text")):
                at, known, classes = vocabulary.find(words, endings)
                step = table[contexts(classes, offsets), classes].astype(np.float64)
                fixed = np.zeros(len(words))
                if len(vocabulary.words):
                    fixed[known] = base[at[known]]
                    step[known] += within[at[known]]
                starts = offsets[:-1]
                row = np.repeat(np.arange(len(starts)), np.diff(offsets))
                rare = np.flatnonzero(~known)
                order = rare[np.lexsort((words[rare], row[rare]))]
                new = np.r_[True, (words[order[1:]] != words[order[:-1]]) | (row[order[1:]] != row[order[:-1]])][: len(order)]
                heads = np.flatnonzero(new)
                times = np.diff(np.r_[heads, len(order)])
                head = order[heads]
                n, zeros = len(starts), np.zeros(len(head))
                columns = {
                    "row": np.r_[own[first : first + n], own[first + row[head]]],
                    # Rows of texts get words of their own, so that they spread over the join.
                    "word": np.r_[own[first : first + n], words[head]],
                    "class": np.r_[np.full(n, -1), classes[head]],
                    "times": np.r_[np.zeros(n, np.int64), times],
                    "n_tokens": np.r_[np.diff(offsets), zeros.astype(np.int64)],
                    "n_known": np.r_[np.add.reduceat(known.astype(np.int64), starts), zeros.astype(np.int64)],
                    "base_score": np.r_[np.add.reduceat(fixed, starts), zeros],
                    "score": np.r_[np.add.reduceat(step, starts), zeros],
                }
                named = [batch.column(c) for c in ("id", "held_out")]
                named = [pa.concat_arrays([c.slice(first, n), pa.nulls(len(head), c.type)]) for c in named]
                names = ["id", "held_out", *columns]
                yield pa.RecordBatch.from_arrays([*named, *map(pa.array, columns.values())], names)

    return run


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: str = "false") -> DataFrame:
    """Score every text with a model learned from the rows for which ``held_out`` is false.

    Returns ``(<id_col>, held_out, n_tokens, n_known, train_tokens, base_score,
    score)`` per row: tokens are the words and one end per text, ``n_known`` of
    them occur in the training rows, which have ``train_tokens``.  Both scores
    are log10 probabilities of the text, ``base_score`` from smoothed word
    counts alone, ``score`` from the model.  ``held_out`` is an SQL condition on
    the columns of ``docs``; null counts as false.  A null text is empty: only
    its end is scored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.col(text_col).cast("string").alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    training = rows.where("not held_out").select("text")
    counts = training.mapInArrow(_count_words, "word bigint, ending bigint, n bigint")
    counts = stored(counts.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    common = counts.orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).toPandas()
    classes = np.where(np.arange(len(common)) < OWN_CLASS, np.arange(len(common)), OWN_CLASS + common["ending"])
    classes[common["word"] == END] = OWN_CLASS
    order = np.argsort(common["word"].to_numpy())
    vocabulary = Vocabulary(common["word"].to_numpy()[order], common["n"].to_numpy()[order], classes[order].astype(np.int64))

    triples = training.mapInArrow(_count_triples(spark.sparkContext.broadcast(vocabulary)), "triple bigint, n bigint")
    triples = triples.groupBy("triple").agg(F.sum("n").alias("n")).orderBy("triple").toPandas()
    table = train(triples["triple"].to_numpy(np.int64), triples["n"].to_numpy(np.int64))

    # Counts by class, for the words' shares of their classes.
    size, different = np.zeros(CLASSES), np.zeros(CLASSES)
    own = vocabulary.classes < OWN_CLASS
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    for r in by_ending:
        size[OWN_CLASS + r["ending"]], different[OWN_CLASS + r["ending"]] = r["n"], r["words"]
    total, distinct = int(size.sum()), int(different.sum())
    for word_class, ending, n in zip(classes, common["ending"], common["n"]):
        if word_class < OWN_CLASS:
            size[OWN_CLASS + ending] -= n
            different[OWN_CLASS + ending] -= 1
    # One more word stands for all unknown ones of a class.
    room = np.log10(size + 0.5 * (different + 1))
    flat = np.log10(total + 0.5 * (distinct + 1))
    within = np.where(own, 0.0, np.log10(vocabulary.counts + 0.5) - room[vocabulary.classes])
    base = np.log10(vocabulary.counts + 0.5) - flat
    shared = spark.sparkContext.broadcast((vocabulary, (table / np.log(10)).astype(np.float32), base, within))

    schema = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, "
    schema += "row bigint, word bigint, class bigint, times bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    parts = rows.mapInArrow(_score(shared), schema)
    parts = parts.join(counts.select("word", "n"), "word", "left")
    rare = F.col("class") >= 0
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    class_room = F.element_at(F.array(*map(F.lit, room.tolist())), (F.greatest("class", F.lit(0)) + 1).cast("int"))
    add = lambda name, value: F.sum(F.col(name) + F.when(rare, F.col("times") * value).otherwise(0)).alias(name)
    scores = parts.groupBy("row").agg(
        F.max("id").alias(id_col),
        F.max("held_out").alias("held_out"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("n_tokens").alias("n_tokens"),
        add("n_known", F.when(F.col("n").isNotNull(), 1).otherwise(0)),
        add("base_score", log_count - flat),
        add("score", log_count - class_room),
    )
    return scores.select(id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
