"""Collocations: phrases whose words stand together more often than chance explains.

The corpus is one weighted de Bruijn graph for each language.  An edge is a run
of ``LONGEST`` words; it leads from the node of its first words to that of its
last ones, and weighs as much as it occurs.  Every place of the corpus adds one
edge, cut short where its piece of text ends.  What flows out of a node, plus
what ends there, is how often the node's own phrase occurs, so all shorter
counts follow from the edges.  A node with a single edge that carries its whole
flow lies on a path without branches and is merged into the longer phrase.

A phrase can't be more common than its rarest word or pair of neighbours.  Edges
therefore also end where the next pair is too rare.  Tables of fixed size tell
which words and pairs are; where they err, edges are longer than needed, and the
counts stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.words import WordHasher, mix
from termsift.session import stored

LONGEST = 5
# Words of a longest phrase that decide where its counts are added up.
ROUTE = 3
# The tables of common words and pairs have 2 to this power bits each.
TABLE_BITS = 25
# Bytes of text whose edges are added up before they leave a task.
COMBINED_BYTES = 1 << 23


def _pieces(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, seed, text)``: texts whose words are parted by single spaces."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    text = F.col(text_col).cast("string")
    text = F.when(text.contains("  ") | text.contains("\t"), F.regexp_replace(text, "[ \t]+", " ")).otherwise(text)
    return docs.select(lang.alias("lang"), text.alias("text")).where("text != ''").select("lang", F.xxhash64("lang").alias("seed"), "text")


class PieceReader:
    """Words of text columns with their bytes, pieces and language; one instance serves one task."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.stop = np.zeros(256, bool)
        self.stop[[*b".,;:!?", 10, 11, 12, 13]] = True
        self.hasher.space[self.stop] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def __call__(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(row, key, left)`` of the words of a run of rows.

        ``key`` is a hash of language and word, ``left`` the number of words up to
        the end of the piece, this one included.
        """
        seeds = batch.column("seed").to_numpy().astype(np.uint64)
        for first, hashes, offsets in self.hasher.chunks(batch.column("text")):
            n = len(hashes)
            if not n:
                continue
            row = first + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            stops = np.zeros(len(self.hasher.data) + 1, np.int64)
            np.cumsum(self.stop[self.hasher.data], out=stops[1:])
            last = np.ones(n, bool)
            last[:-1] = (stops[self.hasher.starts[1:]] != stops[self.hasher.ends[:-1]]) | (row[1:] != row[:-1])
            yield row, mix(hashes ^ seeds[row]), run_lengths(last)

    def phrases(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """The bytes, in lower case, of ``words`` words from each place ``first`` on."""
        starts, ends = self.hasher.starts[first], self.hasher.ends[first + words - 1]
        offsets = np.zeros(len(first) + 1, np.int64)
        np.cumsum(ends - starts, out=offsets[1:])
        at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
        data = self.lower[self.hasher.data[at]]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))


def run_lengths(last: np.ndarray) -> np.ndarray:
    """For each place, how many there are up to the next marked one, both included."""
    ends = np.flatnonzero(last)
    return ends[np.searchsorted(ends, np.arange(len(last)))] - np.arange(len(last)) + 1


def _added(tables: list[pa.Table]) -> pa.Table:
    """Equal rows become one; the last column counts them."""
    table = pa.concat_tables(tables)
    *keys, n = table.column_names
    table = table.group_by(keys, use_threads=False).aggregate([(n, "sum")])
    return table.select([*keys, f"{n}_sum"]).rename_columns([*keys, n])


def _combined(tables: Iterator[tuple[int, pa.Table]]) -> Iterator[pa.RecordBatch]:
    """Adds up what about ``COMBINED_BYTES`` of text at a time hold; each table comes with its bytes of text."""
    held, size = [], 0
    for more, table in tables:
        held.append(_added([table]))
        size += more
        if size > COMBINED_BYTES:
            yield from _added(held).to_batches()
            held, size = [], 0
    if held:
        yield from _added(held).to_batches()


def _places(reader: PieceReader, batch: pa.RecordBatch, row: np.ndarray, first: np.ndarray, words: np.ndarray, **others: np.ndarray) -> tuple[int, pa.Table]:
    """One row, counted once, for the phrase at each of the places ``first``."""
    columns = {"lang": batch.column("lang").take(pa.array(row[first])), "phrase": reader.phrases(first, words).cast(pa.string())}
    columns |= {name: pa.array(values) for name, values in others.items()}
    return len(reader.hasher.data), pa.table({**columns, "n": pa.array(np.ones(len(first), np.int64))})


def count_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, slot, n)``: how often each word occurs, and its place in the table of common words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PieceReader()

        def words() -> Iterator[tuple[int, pa.Table]]:
            for batch in batches:
                for row, key, _ in reader(batch):
                    every = np.arange(len(row))
                    yield _places(reader, batch, row, every, np.ones_like(every), slot=_slots(key))

        yield from _combined(words())

    counted = _pieces(docs, text_col, lang_col).mapInArrow(run, "lang string, phrase string, slot bigint, n bigint")
    return counted.groupBy("lang", "phrase", "slot").agg(F.sum("n").alias("n"))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = _slots(keys)
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1


def _table_of_common(common: DataFrame) -> np.ndarray:
    """A bit for each slot that a row has; at most ``2 ** TABLE_BITS`` bits."""
    bits = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))")
    rows = common.groupBy(F.expr("slot div 64").alias("at")).agg(bits.alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _pairs(key: np.ndarray) -> np.ndarray:
    """A hash of each word and the one after it; the last is alone."""
    return mix(key + np.append(mix(key[1:]), np.uint64(0)))


def count_pairs(docs: DataFrame, common: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(pair, slot, n)``: how often two words that may be common stand together, by a hash of both.

    ``common`` holds the ``slot`` of every common word.
    """
    held = docs.sparkSession.sparkContext.broadcast(_table_of_common(common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, table = PieceReader(), held.value

        def pairs() -> Iterator[tuple[int, pa.Table]]:
            for batch in batches:
                for _, key, left in reader(batch):
                    known = _in_table(table, key)
                    both = (left > 1) & known & np.append(known[1:], False)
                    kinds, counts = np.unique(_pairs(key)[both], return_counts=True)
                    yield len(reader.hasher.data), pa.table({"pair": kinds.astype(np.int64), "n": counts})

        yield from _combined(pairs())

    found = _pieces(docs, text_col, lang_col).mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.select("pair", F.shiftrightunsigned("pair", 64 - TABLE_BITS).alias("slot"), "n")


def count_edges(docs: DataFrame, common: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, route, phrase, size, n)``: the runs of two to ``LONGEST`` words that start at each place.

    ``common`` holds the ``slot`` of every common pair.  A run is shorter than
    ``LONGEST`` only where a piece or the common pairs end.  Rows are dealt out by
    ``route``, the run's first words, and not yet added up.
    """
    held = docs.sparkSession.sparkContext.broadcast(_table_of_common(common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, table = PieceReader(), held.value

        def edges() -> Iterator[tuple[int, pa.Table]]:
            for batch in batches:
                for row, key, left in reader(batch):
                    rare = ~_in_table(table, _pairs(key)) | (left == 1)
                    rare[-1] = True
                    words = np.minimum(run_lengths(rare), LONGEST)
                    first = np.flatnonzero(words > 1)
                    yield _places(reader, batch, row, first, words[first], size=words[first].astype(np.int32))

        yield from _combined(edges())

    found = _pieces(docs, text_col, lang_col).mapInArrow(run, "lang string, phrase string, size int, n bigint")
    return found.select("lang", F.substring_index("phrase", " ", ROUTE).alias("route"), "phrase", "size", "n").repartition("lang", "route")


def _words_of(phrase: str, k: Column | int) -> Column:
    """The first ``k`` words of a phrase, or the last ``-k``."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.lit(k) if isinstance(k, int) else k)


def _flows(edges: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, a)``: phrases of two words or more that occur ``least`` times.

    A phrase's count is what flows out of its node, which are the edges that begin
    with it, plus what ends there.  The edges of a node of ``ROUTE`` words or more
    are in one partition; only those of shorter nodes meet in a second exchange.
    """
    edges = edges.groupBy("lang", "route", "phrase", "size").agg(F.sum("n").alias("n"))
    nodes = F.transform(F.sequence(F.lit(2), "size"), lambda k: F.struct(_words_of("phrase", k).alias("node"), k.alias("words")))
    flows = edges.select("lang", "route", F.inline(nodes), "n").groupBy("lang", "route", "node", "words").agg(F.sum("n").alias("a"))
    flows = flows.where((F.col("a") >= least) | (F.col("words") < ROUTE))
    return flows.groupBy("lang", F.col("node").alias("phrase")).agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)``: phrases of 2 to ``LONGEST`` words that occur ``least`` times.

    ``a`` is how often the phrase occurs and ``n`` the number of words of its
    language.  Cut in two, its parts occur ``l`` and ``r`` times; the score is
    1000 times how much more often they meet than if words were shuffled, at the
    cut where that is lowest (ties: the first).  A phrase that only occurs inside
    one longer phrase is left out.

    A-Z count as a-z.  Words are parted by spaces and tabs; phrases don't cross
    ``. , ; : ! ?`` or line breaks.  A null text is empty, a null language is
    ``und``.
    """
    words = stored(count_words(docs, text_col, lang_col), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.where(F.col("n") >= least)
    pairs = count_pairs(docs, common, text_col, lang_col).where(F.col("n") >= least)
    phrases = stored(_flows(count_edges(docs, pairs, text_col, lang_col), least), "common-phrases")

    size = F.size(F.split("phrase", " "))
    ends = F.array(_words_of("phrase", size - 1), _words_of("phrase", 1 - size))
    longer = phrases.select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    parts = phrases.unionByName(common.select("lang", "phrase", F.col("n").alias("a")))
    cut = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("*", _words_of("phrase", F.col("k")).alias("head"), _words_of("phrase", F.col("k") - size).alias("tail"))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    whole = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"cast(1000 * {whole('a')} * {whole('n')} as decimal(38, 0)) div ({whole('l')} * {whole('r')})")
    scored = cut.join(totals, "lang").withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(weakest.alias("at"))
    return best.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def top_collocations(docs: DataFrame, first: int = 2000, **options: str | int) -> DataFrame:
    """Each language's ``first`` collocations by score, then count, then phrase, with their ``rank``.

    ``options`` are those of ``mine_collocations``.
    """
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = mine_collocations(docs, **options).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
