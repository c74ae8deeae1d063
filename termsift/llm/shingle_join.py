"""Exact similarity join of documents on their word shingles, by parity sketches.

Every shingle of a document flips one bit of a bit sketch, so the Hamming
distance of two sketches is at most the number of shingles only one of the
documents has.  Linked documents are of similar size and differ in at most
``d`` shingles, so of any ``d + 1 + spare`` parts of their sketches at least
``spare + 1`` agree: a join on (size window, part, 64 bits) meets every link.
In a part, a shingle flips the bits of its own hash, so only sets with the same
shingles there agree.  One-bit sketches are compared by Hamming distance before
the shingle sets themselves decide.

Documents with equal sets are one node from the start.  Parts that many
documents share (common passages, large groups of near copies) do not make
all pairs: their members are compared with one of them, and only documents
that have more such parts than the spare ones are compared further, across
the components found until then.  No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.words import WordHasher, mix, shingles
from termsift.operators.components import connected_components
from termsift.session import stored

# A part shared by more distinct sets than this is compared star-wise, so that
# pairs grow with the members of a part and not with their square.
SMALL_GROUP = 2
# Below this similarity, sketches cut for the worst case have too many empty parts.
LEAST_PERCENT = 78
# Join keys made before they are handed on; bounds a task's memory.
KEYS_AT_ONCE = 1 << 20
SKETCH = [f"s{i}" for i in range(4)]


class SizeWindows:
    """Overlapping windows of set sizes: any two linked sets share one.

    Window ``w`` spans the sizes ``start[w] .. start[w + 2] - 1``; a set of
    cell ``c`` is in the windows ``c - 1`` and ``c``.
    """

    def __init__(self, percent: int, largest: int = 1 << 40) -> None:
        self.percent = percent
        self.start = [1, 2]
        while self.start[-1] <= largest:
            last = self.start[-1]
            self.start.append(max(last + 1, 100 * (last - 1) // percent + 1))

    def of(self, size: int) -> Iterator[tuple[int, int]]:
        """``(window, d)`` for a set's windows; ``d`` is the most shingles two linked sets there differ in."""
        cell = int(np.searchsorted(self.start, size, "right")) - 1
        for window in (cell - 1, cell):
            if 0 <= window < len(self.start) - 2:
                top = self.start[window + 2] - 1
                yield window, 2 * top * (100 - self.percent) // (100 + self.percent)


def _sets(texts: pa.Array, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    for _, hashes, offsets in hasher.chunks(texts):
        values, at = shingles(hashes, offsets, words)
        for i in range(len(at) - 1):
            yield np.unique(values[at[i] : at[i + 1]])


def _set_id(s: np.ndarray) -> int:
    """One 64-bit name for equal sets."""
    return int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def _parity(cells: np.ndarray, words: int) -> np.ndarray:
    """64-bit words in which bit ``c`` tells whether ``c`` occurs an odd number of times."""
    return np.packbits((np.bincount(cells, minlength=64 * words) & 1).astype(bool)).view(np.int64)


def _describe(words: int):
    """Per document: shingle count, set name and a 256-bit sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = np.zeros((batch.num_rows, 6), np.int64)
            for row, s in zip(rows, _sets(batch.column(1), hasher, words), strict=True):
                if len(s):
                    row[0], row[1] = len(s), _set_id(s)
                    row[2:] = _parity((s & np.uint64(255)).astype(np.int64), 4)
            columns = [batch.column(0), *(pa.array(c) for c in rows.T)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id", *SKETCH])

    return run


def _least_shingles(percent: int) -> int:
    """How many shingles a part needs to be a join key.

    A single shingle is often a common one, so two are better; but the lower the
    similarity, the more parts there are and the fewer shingles each has.
    """
    per_part = (percent / 100) ** 2 * (100 + percent) / (2 * (100 - percent)) * 6 / 7
    return 2 if per_part >= 3 else 1


def _part_keys(s: np.ndarray, parts: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts with at least ``least`` of the sorted hashes, and the XOR of what these hash to."""
    part = ((s >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    full = np.diff(np.r_[starts, len(s)]) >= least
    return part[starts][full], np.bitwise_xor.reduceat(mix(s), starts)[full]


def _parts(words: int, percent: int):
    """The join keys of each distinct set: one per part of its sketch.

    Parts with too few shingles are left out.  A set with more of those than
    spare parts also deals its shingles over the parts in other ways, until one
    leaves enough; its partners meet it there or earlier.
    """
    least = _least_shingles(percent) if percent < 100 else 1

    def batch_of(out: list) -> pa.RecordBatch:
        sizes = [len(x[0]) for x in out]
        keys = np.concatenate([x[0] for x in out]) if out else np.zeros(0, np.int64)
        rest = [np.repeat(np.array([x[i] for x in out], t), sizes) for i, t in ((1, np.int64), (2, np.int32), (3, np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, rest)], ["key", "set_id", "deal", "left"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, windows = WordHasher(), SizeWindows(percent)
        for batch in batches:
            seen, out, waiting = set(), [], 0
            for s in _sets(batch.column(0), hasher, words):
                if not len(s) or (name := _set_id(s)) in seen:
                    continue
                seen.add(name)
                for window, d in windows.of(len(s)):
                    spare = max(1, d // 6)
                    for deal in range(64 if d else 0):
                        dealt = np.sort(mix(s + np.uint64(deal))) if deal else s
                        part, bits = _part_keys(dealt, d + 1 + spare, least)
                        place = mix(np.uint64((window << 40) + (deal << 32)) + part)
                        left = len(part) - d - 1
                        out.append((mix(bits + place).view(np.int64), name, window * 64 + deal, left))
                        waiting += len(part)
                        if left >= 0:
                            break
                if waiting > KEYS_AT_ONCE:
                    yield batch_of(out)
                    out, waiting = [], 0
            yield batch_of(out)

    return run


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by key and set.

    A key with up to ``SMALL_GROUP`` sets gives all their pairs, with the larger
    ``left`` of the two.  A larger one gives a row for each set with the key's
    first set, and keeps key, deal and left for later; rows stream, so no group
    is held whole.
    """
    names = ["key", "set_id", "deal", "left"]

    def pairs(rows: np.ndarray) -> np.ndarray:
        """Rows ``a, b, key, deal, left, common`` of complete groups."""
        if not len(rows):
            return np.zeros((0, 6), np.int64)
        first = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
        size = np.diff(np.r_[first, len(rows)])
        group, sizes = np.repeat(np.arange(len(first)), size), np.repeat(size, size)
        out = []
        for gap in range(1, min(SMALL_GROUP, int(size.max()))):
            at = np.flatnonzero((group[gap:] == group[:-gap]) & (sizes[gap:] <= SMALL_GROUP))
            left = np.maximum(rows[at, 3], rows[at + gap, 3])
            none = np.zeros(len(at), np.int64)
            out.append(np.column_stack([rows[at, 1], rows[at + gap, 1], none, rows[at, 2], left, none]))
        large = np.flatnonzero(sizes > SMALL_GROUP)
        out.append(star(rows[large], rows[first[group[large]], 1]))
        return np.concatenate(out)

    def star(rows: np.ndarray, centre) -> np.ndarray:
        ends = np.broadcast_to(centre, len(rows))
        return np.column_stack([ends, rows[:, 1], rows[:, 0], rows[:, 2:], np.ones(len(rows), np.int64)])

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], ["a", "b", "key", "deal", "left", "common"])

    held, centre = np.zeros((0, 4), np.int64), None
    for batch in batches:
        rows = np.column_stack([batch.column(n).to_numpy().astype(np.int64) for n in names])
        if centre is not None:  # the rest of a large group that has begun
            end = int(np.searchsorted(rows[:, 0], centre[0], "right"))
            again = rows[:end]
            again = again[np.r_[True, again[1:, 1] != again[:-1, 1]][: len(again)]]
            yield batch_of(star(again, centre[1]))
            if end == len(rows):
                continue
            rows, centre = rows[end:], None
        rows = np.concatenate([held, rows])
        rows = rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)][: len(rows)]]
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0], "left")) if len(rows) else 0
        held = rows[last:]
        if len(held) > SMALL_GROUP:
            centre, last, held = (held[0, 0], held[0, 1]), len(rows), held[:0]
        yield batch_of(pairs(rows[:last]))
    yield batch_of(pairs(held))


def _shingle_arrays(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [s.view(np.int64) for s in _sets(batch.column(1), hasher, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    return run


class _Verifier:
    """Keeps the candidate pairs whose shingle sets are similar enough."""

    def __init__(self, texts: DataFrame, sets: DataFrame, words: int, percent: int) -> None:
        self.texts, self.sets, self.words, self.percent = texts, sets, words, percent

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` is ``(a, b)`` of set names; returns the linked ones, stored."""
        p = self.percent
        for end in "ab":
            own = [F.col(c).alias(f"{end}_{c}") for c in ("id", "n_shingles", *SKETCH)]
            pairs = pairs.join(self.sets.select(F.col("set_id").alias(end), *own), end)
        near = stored(pairs.where(maybe_linked(p, "a_", "b_")).select("a", "b", "a_id", "b_id"), "near-pairs")
        return verified_links(near, self.texts, self.words, p)


def verified_links(near: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' shingle sets are similar enough, stored.

    ``near`` is ``(a, b, a_id, b_id)``, where the ids name rows of ``texts``, ``(id, text)``.
    """
    ends = near.select("a_id", "a").union(near.select("b_id", "b")).toDF("id", "set_id")
    wanted = stored(ends.distinct(), "near-sets")
    shingled = texts.join(wanted, "id").select("set_id", "text").dropDuplicates(["set_id"])
    arrays = stored(shingled.mapInArrow(_shingle_arrays(words), "set_id bigint, shingles array<bigint>"), "shingle-sets")
    sides = near.select("a", "b")
    for end in "ab":
        sides = sides.join(arrays.toDF(end, f"{end}_set"), end)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return stored(sides.where(100 * shared >= percent * union).select("a", "b"), "links")


def often_met(met: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that agree in as many parts as linked sets must.

    Linked sets agree in more parts than ``left``, the spare ones less those
    left out.  Some of these may be common parts, where not all pairs met.
    """
    common = met.where("common = 1").groupBy("b", "deal").agg(F.count(F.lit(1)).alias("n"))
    pairs = met.where("common = 0").groupBy("a", "b", "deal").agg(F.count(F.lit(1)).alias("times"), F.max("left").alias("left"))
    pairs = pairs.where("left >= 0")
    short = pairs.where("times <= left")
    for end in "ab":
        unseen = common.toDF("set_id", "in_deal", "n")
        met_elsewhere = (F.col(end) == F.col("set_id")) & (F.col("deal") == F.col("in_deal")) & (F.col("times") + F.col("n") > F.col("left"))
        short = short.join(unseen, met_elsewhere).select(*pairs.columns)
    pairs = pairs.where("times > left").union(short)
    return pairs.select("a", "b").union(met.where("common = 1 and a != b").select("a", "b")).distinct()


def maybe_linked(percent: int, a: str, b: str) -> Column:
    """Whether two sets' sizes and sketches allow a link; ``a`` and ``b`` are column prefixes."""
    apart = sum((F.bit_count(F.col(a + c).bitwiseXOR(F.col(b + c))) for c in SKETCH), F.lit(0))
    x, y = F.col(a + "n_shingles"), F.col(b + "n_shingles")
    near = (100 + percent) * apart <= (100 - percent) * (x + y)
    return near & (100 * F.least(x, y) >= percent * F.greatest(x, y))


def further_pairs(common: DataFrame, labels: DataFrame, sets: DataFrame, near: Column) -> DataFrame:
    """Pairs that may be linked only through parts that many sets share.

    Those are pairs of sets that both have more common parts than spare ones.
    They agree in more parts than either can spare, so each set leaves out as many
    of its commonest parts; the rarest part that two share is always kept.
    Sets of one component need no comparison.  ``sets`` describes the sets, and
    ``near`` is a condition on the descriptions of two, prefixed ``a_`` and
    ``b_``; pairs that fail it are never put out.
    """
    over = common.groupBy("b", "deal").agg(F.count(F.lit(1)).alias("n"), F.min("left").alias("left")).where("n > left")
    sizes = common.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    commonest = Window.partitionBy("b", "deal").orderBy(F.col("size").desc(), "key")
    rows = common.join(over.select("b", "deal"), ["b", "deal"], "left_semi").join(sizes, "key").withColumn("place", F.row_number().over(commonest))
    rows = rows.where(F.col("place") > F.col("left")).select("key", F.col("b").alias("set_id"))
    rows = rows.join(labels.toDF("set_id", "label"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = rows.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("key")
    rows = rows.join(mixed, "key", "left_semi")
    rows = rows.join(sets, "set_id")
    side = lambda end: rows.select("key", *(F.col(c).alias(f"{end}_{c}") for c in rows.columns if c != "key"))
    other = side("b").withColumnRenamed("key", "b_key")
    across = (F.col("key") == F.col("b_key")) & (F.col("a_set_id") < F.col("b_set_id")) & (F.col("a_label") != F.col("b_label"))
    return side("a").join(other, across & near).select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()


def link_similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a component is what links
    reach, named by its smallest id.  A text with fewer words has one shingle,
    the whole text; a text without words (or null) has none and stands alone.
    Rows that repeat an id are kept.  A row without an id is counted but not
    compared; its component is null.  ``percent`` is at least ``LEAST_PERCENT``.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    columns = "n_shingles bigint, set_id bigint, " + ", ".join(f"{c} bigint" for c in SKETCH)
    described = stored(texts.mapInArrow(_describe(words), f"id {id_type}, {columns}"), "described")
    sets = described.where("n_shingles > 0 and id is not null").groupBy("set_id")
    sets = stored(sets.agg(F.min("id").alias("id"), *(F.max(c).alias(c) for c in ("n_shingles", *SKETCH))), "sets")

    known = texts.where("id is not null")
    keyed = known.select("text").mapInArrow(_parts(words, percent), "key bigint, set_id bigint, deal int, left int")
    met = keyed.repartition("key").sortWithinPartitions("key", "set_id")
    schema = "a bigint, b bigint, key bigint, deal bigint, left bigint, common bigint"
    met = stored(met.mapInArrow(meet, schema), "met")

    verified = _Verifier(known, sets, words, percent)
    links = verified(often_met(met))
    labels = connected_components(links)
    common = met.where("common = 1")
    if not common.isEmpty():
        further = stored(further_pairs(common, labels, sets.drop("id"), maybe_linked(percent, "a_", "b_")), "further-pairs")
        if not further.isEmpty():
            labels = connected_components(links.unionByName(verified(further)))

    named = sets.select("set_id", "id").join(labels.toDF("set_id", "label"), "set_id", "left")
    named = named.withColumn("label", F.coalesce("label", "set_id"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "label").select("set_id", "component_id")
    alone = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return described.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", alone.alias("component_id")
    )
