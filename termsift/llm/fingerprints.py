"""MinHash fingerprints of documents, their likeness, and near duplicates by signature bands.

Each of many universal hash functions permutes a document's five-word
shingles; the fingerprint keeps 16 bits of the smallest value under each.
The share of equal positions of two fingerprints estimates the Jaccard
similarity of the shingle sets, with a standard error of at most 0.045.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsift.llm.shingle_join import further_pairs, meet, verified_links
from termsift.llm.words import WordHasher, mix, shingles
from termsift.operators.components import connected_components
from termsift.session import stored

WORDS = 5
PERMUTATIONS = 128
BAND = 4  # positions of a fingerprint that must agree for a pair to be compared


class MinHasher:
    """Fingerprints text columns; one instance serves one task."""

    def __init__(self) -> None:
        numbers = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
        self.factors, self.terms = numbers[:PERMUTATIONS] | np.uint64(1), numbers[PERMUTATIONS:]
        self.hasher = WordHasher()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """One row of ``PERMUTATIONS`` 16-bit values per text; without words, all bits are set."""
        out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
        for first, hashes, offsets in self.hasher.chunks(texts):
            values, at = shingles(hashes, offsets, WORDS)
            rows = np.flatnonzero(np.diff(at))
            if not len(rows):
                continue
            values, starts = values >> np.uint64(32), at[rows]
            work = np.empty_like(values)
            for i, (factor, term) in enumerate(zip(self.factors, self.terms)):
                np.multiply(values, factor, out=work)
                np.add(work, term, out=work)
                smallest = np.minimum.reduceat(work, starts)
                out[first + rows, i] = (smallest >> np.uint64(32)).astype(np.uint16)
        return out


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the binary fingerprint of a text column.

    A null text counts as empty.  A text of one to four words has one shingle.
    An existing column of that name is replaced.
    """
    docs = docs.drop(name) if name != text_col else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for batch in batches:
            prints = _binary(hasher(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    schema = docs.withColumn(name, F.lit(b"").cast("binary")).schema
    return docs.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal positions of two binary fingerprints, 0 to 1."""
    x, y = (np.frombuffer(b"".join(c), np.uint16).reshape(-1, PERMUTATIONS) for c in (a, b))
    return pd.Series((x == y).mean(1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``(<id_col>, component_id)``: documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Ids are integers.  Documents meet if some band of their fingerprints
    agrees, which misses a pair at 0.8 about once in ten million times; their
    shingle sets decide.  Equal texts are one node.  A text without words
    stands alone; a row without an id is not compared and has no component.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    printed = add_fingerprints(texts).select("id", "fingerprint", F.xxhash64("text").alias("copy"), F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")).alias("full"))
    printed = stored(printed, "fingerprints")
    nodes = printed.where("full and id is not null").groupBy("copy").agg(F.min("id").alias("id"), F.max("fingerprint").alias("fingerprint"))
    nodes = stored(nodes, "distinct-fingerprints")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring(F.hex("fingerprint"), i * (4 * BAND) + 1, F.lit(4 * BAND))),
    )
    keyed = nodes.select(F.explode(bands).alias("key"), F.col("id").alias("set_id"), F.lit(0).alias("deal"), F.lit(-1).alias("left"))
    met = keyed.repartition("key").sortWithinPartitions("key", "set_id")
    met = stored(met.mapInArrow(meet, "a bigint, b bigint, key bigint, deal bigint, left bigint, common bigint"), "met")

    def verified(pairs: DataFrame) -> DataFrame:
        near = pairs.select("a", "b", F.col("a").alias("a_id"), F.col("b").alias("b_id"))
        return verified_links(near, texts.where("id is not null"), WORDS, percent)

    links = verified(met.where("a != b").select("a", "b").distinct())
    labels = connected_components(links)
    common = met.where("common = 1")
    if not common.isEmpty():
        prints = nodes.select(F.col("id").alias("set_id"), "fingerprint")
        links = links.unionByName(verified(further_pairs(common, labels, prints, likeness("a_fingerprint", "b_fingerprint") >= 0.5)))
        labels = connected_components(links)
    named = nodes.join(labels.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("copy", F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    return printed.join(named, "copy", "left").select(F.col("id").alias(id_col), own)


def with_next(docs: DataFrame, id_col: str, pieces: int, ids: DataFrame | None = None) -> DataFrame:
    """``(row, next)``: each row with the one of the next smaller id, the smallest with the largest.

    Ids are integers; rows without one come last.  Rows are dealt out by ranges of ids, so no
    task sees them all; the first row of a range is also sent to the range
    before it.  ``ids`` is a table with the same ids that is cheaper to read.
    """
    share = [i / pieces for i in range(1, pieces)]
    ids = (docs if ids is None else ids).agg(F.percentile_approx(id_col, share or [1.0]).alias("cuts"), F.max(id_col).alias("last")).first()
    ends = np.array(sorted({*(ids["cuts"] or []), ids["last"] or 0}), np.int64)
    columns = docs.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(id_col).fill_null(np.iinfo(np.int64).min).to_numpy().astype(np.int64)
            piece = np.searchsorted(ends, own)
            first = np.flatnonzero(ends[piece] == own)
            guests = batch.take(pa.array(first))
            for part, at, guest in ((batch, piece, False), (guests, (piece[first] + 1) % len(ends), True)):
                extra = [pa.array(at, pa.int64()), pa.array(np.full(len(at), guest))]
                yield pa.RecordBatch.from_arrays([*part.columns, *extra], [*part.schema.names, "_piece", "_guest"])

    dealt = docs.mapInArrow(deal, docs.withColumn("_piece", F.lit(0).cast("bigint")).withColumn("_guest", F.lit(True)).schema)
    order = Window.partitionBy("_piece").orderBy("_guest", F.col(id_col).desc())
    row = F.struct(*columns)
    return dealt.select("_guest", row.alias("row"), F.lead(row).over(order).alias("next")).where(~F.col("_guest")).drop("_guest")
