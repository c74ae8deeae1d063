"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a reproducible random order, a source
whose target exceeds its size once more behind the first time.  Documents are
served in parts of at most ``PART_WORDS`` words.  A part's virtual finish time is
the number of its source's words up to and including it, divided by the source's
target: sources that should be heavier run faster.  All parts are sorted by that
time, and the mix ends where the total budget is spent.  Each source is then
within a few parts of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.text_columns import SPACES, words
from termsift.session import stored

# Each queue is cut into this many pieces by hash, so that the running sums of
# one very large source are computed in many tasks.
PIECES = 4096
# Long documents are served in parts, so that none takes a small source's
# turn for long.
PART_WORDS = 100


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, repeats: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``budget`` times the total size.  No target exceeds ``repeats`` times its
    source's size; what is above is shared again by weight among the others.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = repeats * F.col("source_size")
    weighted = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("total", budget * F.sum("source_size").over(everything))
    )
    # In this order, a source reaches its cap only after all before it have.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    full = before + F.col("cap") / F.col("weight") * rest <= F.col("total")
    level = weighted.withColumn("full", full)
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * (F.col("total") - spent) / open_weight)
    return level.select("source", "source_size", target.alias("target"))


def _serve(queued: DataFrame, budget: int, repeats: int) -> DataFrame:
    """``(row, turns)`` for the documents served before ``budget`` words are spent.

    Only the slice of the order in which the budget ends is summed word by word;
    slices before it are served whole.
    """
    place = F.col("ahead") + F.col("turn") * F.col("source_size") + F.col("first")
    parts = (
        queued.where("size > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"))
        .select("*", F.explode(F.expr(f"sequence(0L, size - 1, {PART_WORDS}L)")).alias("first"))
        .withColumn("words", F.least(F.lit(PART_WORDS), F.col("size") - F.col("first")))
        .select("row", "turn", "words", "source", place.alias("place"), ((place + F.col("words")) / F.col("target")).alias("finish"))
    )
    order = [F.col("finish"), F.col("source").asc_nulls_last(), F.col("place")]
    parts = stored(parts.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "parts-by-finish-time")
    slices = parts.groupBy("slice").agg(F.sum("words").alias("slice_words"))
    slices = slices.withColumn("spent", F.sum("slice_words").over(Window.orderBy("slice")) - F.col("slice_words"))
    parts = parts.join(slices.where(F.col("spent") < budget), "slice")

    whole = F.col("spent") + F.col("slice_words") <= budget
    spent = F.col("spent") + F.sum("words").over(Window.partitionBy("slice").orderBy(*order)) - F.col("words")
    last = parts.where(~whole).withColumn("words", F.least("words", F.lit(budget) - spent)).where("words > 0")
    served = parts.where(whole).unionByName(last)

    of_turn = lambda n, c: F.when(F.col("turn") == n, F.col(c))
    sums = [f(of_turn(n, c)).alias(f"{c}{n}") for n in range(repeats) for f, c in ((F.max, "finish"), (F.sum, "words"))]
    turns = F.array(*(F.struct(F.col(f"finish{n}").alias("finish"), F.col(f"words{n}").alias("words")) for n in range(repeats)))
    return served.groupBy("row").agg(*sums).select("row", F.filter(turns, lambda t: t["words"] > 0).alias("turns"))


def _content_keys(id_col: str, text_col: str) -> list:
    """Two hashes that rows share only if they are equal in id and text."""
    row = [F.col(id_col), F.col(text_col)]
    return [F.xxhash64(*row).alias("_key"), F.hash(*row).alias("_key2")]


def schedule(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document.

    Returns ``(<id_col>, source, size, source_size, target, turns, taken)`` for
    every row, and two hashes of its id and text.  ``turns`` has an entry
    ``(finish, words)`` for each time the document is served: the virtual finish
    time of its last part served, and how many of its first words are taken, all
    but for documents in service when the budget runs out.
    Sizes are in words; a null text has none and is never served, a null source
    is a source of its own.  The same rows give the same result on every run,
    whatever their partitioning; rows equal in id and size may change places.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.size(words(F.col(text_col).cast("string"))), F.lit(0)).cast("bigint").alias("size"),
            *_content_keys(id_col, text_col),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("size", F.greatest("size", F.lit(0)))
        .withColumn("place", F.xxhash64(F.lit(seed), "id"))
        .withColumn("piece", F.pmod(F.shiftright("place", 40), F.lit(PIECES)).cast("int")),
        "document-sizes",
    )
    pieces = sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    sources = source_targets(pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")), weights, budget, repeats)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)))
    pieces = pieces.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source"))
    pieces = stored(pieces.select("p.source", "piece", "before", "piece_size", "source_size", "target"), "queue-pieces")
    everything = pieces.agg(F.sum("piece_size")).first()[0] or 0

    queue = Window.partitionBy("source", "piece").orderBy("place", "id", "size", "_key")
    ahead = F.coalesce(F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    queued = sized.withColumn("ahead", ahead).alias("d")
    queued = queued.join(pieces.alias("p"), F.expr("d.piece = p.piece and d.source <=> p.source"))
    queued = queued.withColumn("ahead", F.col("before") + F.col("ahead"))
    queued = stored(queued.select("row", "id", "d.source", "size", "source_size", "target", "ahead", "_key", "_key2"), "queued-documents")

    served = queued.join(_serve(queued, int(min(budget, repeats) * everything), repeats), "row", "left")
    taken = F.aggregate("turns", F.lit(0).cast("bigint"), lambda total, t: total + t["words"])
    return served.select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("turns", F.array().cast("array<struct<finish:double,words:bigint>>")).alias("turns"),
        F.coalesce(taken, F.lit(0)).alias("taken"),
        "_key",
        "_key2",
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` in the order they are served.

    Options are those of :func:`schedule`.  A document served twice comes
    twice; the text of one cut off by the budget ends after the words taken.
    Rows equal in id and text are each served; their other columns then all
    come from one of them.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    columns, keys = docs.columns, ["_key", "_key2"]
    turns = schedule(docs, **options).select(*keys, "size", F.explode("turns").alias("turn"))
    rows = docs.select(F.struct(*columns).alias("row"), *_content_keys(id_col, text_col))
    copies = Window.partitionBy(*keys).orderBy(*keys)
    rows = rows.withColumn("earlier", F.lag(F.lit(1)).over(copies)).where("earlier is null")
    served = rows.join(turns, keys)
    # Pieces that end where a word begins put the text together again.
    parts = F.split(F.col(f"row.{text_col}"), rf"(?<={SPACES[:-1]})(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col(f"row.{text_col}").rlike(rf"^{SPACES}"), 1).otherwise(0)
    cut = F.array_join(F.slice(parts, F.lit(1), (F.col("turn.words") + leading).cast("int")), "")
    text = F.when(F.col("turn.words") < F.col("size"), cut).otherwise(F.col(f"row.{text_col}"))
    own = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    return served.orderBy("turn.finish", "_key").select(*own)
