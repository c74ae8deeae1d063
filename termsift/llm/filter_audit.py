"""How document filters interact: what each removes alone, after others, and in any order.

Texts are read once.  A table of byte classes drives a two-state automaton
over their UTF-8 bytes, which counts words, capitals, code points and symbols
and marks where words begin and end; the words go into a hash table that
compares their bytes, so distinct words are exact.  What is left of a document
is one bit for each filter that it fails.  Documents with the same bits behave
alike in every order of the filters, so only the counts of such patterns meet
the orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.words import mix, text_bytes

# The filters in the order of their bits, each with what makes a document fail.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of its words are distinct",
    "C": "more than 3% of its characters are A-Z",
    "D": "holds one of # $ % & * |",
    "E": "a document with a smaller id has the same text",
}
COPY = 1 << 4  # the bit of E

# What a byte is to the automaton.
WORD, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8
# Bytes read at a time, which bounds memory; a longer text is read alone.
CHUNK_BYTES = 1 << 20


def _byte_classes() -> np.ndarray:
    """Classes of each byte value: part of a word, capital, symbol, first byte of a character."""
    byte = np.arange(256)
    gap = np.isin(byte, [9, 10, 11, 12, 13, 32])
    classes = np.where(gap, 0, WORD) | np.where((byte >= 65) & (byte <= 90), CAPITAL, 0)
    classes |= np.where(np.isin(byte, list(b"#$%&*|")), SYMBOL, 0) | np.where(byte & 0xC0 != 0x80, CHARACTER, 0)
    return classes.astype(np.uint8)


class TextCounter:
    """Counts over text columns; one instance serves one task."""

    def __init__(self) -> None:
        self.classes = _byte_classes()
        self.value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """``words``, ``distinct``, ``capitals``, ``symbols`` and ``characters`` of every text."""
        data, offsets = text_bytes(texts)
        parts, row = [], 0
        while row < len(offsets) - 1:
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, row + 1), len(offsets) - 1)
            parts.append(self._count(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]))
            row = end
        names = ("words", "distinct", "capitals", "symbols", "characters")
        return {name: np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i, name in enumerate(names)}

    def _count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        classes = self.classes[data]

        def per_text(marks: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(marks, out=sums[1:])
            return np.diff(sums[offsets])

        # The automaton is inside a word exactly after a word byte of the same text.
        inside = np.zeros(len(data) + 1, bool)
        inside[1:] = classes & WORD
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[:-1]))
        ends = np.flatnonzero(inside[1:] & (~np.append(inside[2:], False) | cut[1:])) + 1
        text_of = np.searchsorted(offsets, starts, "right") - 1
        new = self._first_of_its_kind(data, starts, ends, text_of)
        n = len(offsets) - 1
        return (
            np.bincount(text_of, minlength=n),
            np.bincount(text_of[new], minlength=n),
            *(per_text(classes & kind != 0) for kind in (CAPITAL, SYMBOL, CHARACTER)),
        )

    def _first_of_its_kind(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Which words enter the hash table; the others equal one of the same text that is there.

        All words try their places at once.  A word that finds another one there
        moves on to the next place, and so do its repetitions with it.
        """
        sizes = ends - starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from every place on
        mask = np.append(np.uint64(0), np.uint64(2**64 - 1) >> np.arange(56, -8, -8, dtype=np.uint64))
        head = eight[starts] & mask[np.minimum(sizes, 8)]
        tail = eight[np.maximum(ends - 8, starts)] & mask[np.minimum(sizes, 8)]
        place = mix(head + mix(tail + sizes.astype(np.uint64)) + mix(text_of.astype(np.uint64)))
        slots = 1 << (2 * len(starts)).bit_length()
        place = (place & np.uint64(slots - 1)).astype(np.int64)
        table = np.full(slots, -1, np.int64)
        new = np.zeros(len(starts), bool)
        left = np.arange(len(starts))
        while len(left):
            at = place[left]
            free = table[at] < 0
            table[at[free]] = left[free]
            held = table[at]
            entered = held == left
            new[left[entered]] = True
            same = (text_of[held] == text_of[left]) & (sizes[held] == sizes[left]) & (head[held] == head[left]) & (tail[held] == tail[left])
            # Heads and tails cover words of up to 16 bytes; the middle of longer ones is compared too.
            long = np.flatnonzero(same & ~entered & (sizes[left] > 16))
            step = 8
            while len(long):
                a, b = held[long], left[long]
                equal = eight[np.minimum(starts[a] + step, ends[a] - 8)] == eight[np.minimum(starts[b] + step, ends[b] - 8)]
                same[long[~equal]] = False
                step += 8
                long = long[equal & (sizes[b] > step + 8)]
            left = left[~(entered | same)]
            place[left] = (place[left] + 1) & (slots - 1)
        return new


def _failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One bit for each of the filters A to D that a text fails."""
    fails = (
        counts["words"] < 200,
        100 * counts["distinct"] < 50 * counts["words"],
        100 * counts["capitals"] > 3 * counts["characters"],
        counts["symbols"] > 0,
    )
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(id, part, failed, digest)`` per row: a bit for each of the filters A to D that it fails.

    A null text is empty.  A null part is the empty string.  ``digest`` is 128
    bits long and the same for equal texts.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TextCounter()
        for batch in batches:
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [batch.column("id"), batch.column("part"), pa.array(_failed(count(texts)), pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "failed", "digest"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, part string, failed int, digest binary")


def failure_patterns(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: how many documents fail exactly the filters ``failed``, E included.

    ``labels`` holds ``(doc_id, quality, toxic)``; repeated ids count as
    labelled if any of their rows is.  A row without an id is a copy of every
    row that has one.  Rows of one id are not copies of each other.
    """
    per_id = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed.join(per_id, "id", "left")
    kind = ["digest", "part", "failed", "good", "toxic"]
    # Large groups of copies are counted before they meet under their digest.
    alike = marked.groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
    alike = alike.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("id").alias("id"), F.min_by("n", "id").alias("n_of_id"))
    first = F.min("id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first").isNull(), F.col("n")).when(F.col("id") == F.col("first"), F.col("n_of_id")).otherwise(0)
    split = alike.withColumn("first", first).withColumn("originals", originals)
    both = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    rows = split.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return rows.groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        *(F.coalesce(F.sum(F.when(F.col(label), F.col("n"))), F.lit(0)).alias(label) for label in ("good", "toxic")),
    )


def audit_filter_orders(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part.

    ``(part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley)``: documents left after the step, removed
    in it, failing its filter but removed before, failing no other filter,
    removed though labelled good or because toxic, and the filter's removals
    summed over all orders.  Without documents there are no rows.
    """
    patterns = failure_patterns(failed_filters(docs, id_col, text_col, part_col), labels)
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    orders = [
        ("".join(order), step + 1, name, bit[name], sum(bit[n] for n in order[:step]))
        for order in permutations(FILTERS)
        for step, name in enumerate(order)
    ]
    steps = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, bit int, earlier int")
    failed = F.col("failed")
    fails = failed.bitwiseAND(F.col("bit")) != 0
    gone = failed.bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, what="n": F.coalesce(F.sum(F.when(condition, F.col(what))), F.lit(0)).cast("bigint").alias
    counted = (
        patterns.crossJoin(F.broadcast(steps))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            total(~fails & ~gone)("kept"),
            total(fails & ~gone)("removed"),
            total(fails & gone)("redundant"),
            total(failed == F.col("bit"))("unique_fails"),
            total(fails & ~gone, "good")("good_lost"),
            total(fails & ~gone, "toxic")("toxic_lost"),
        )
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
