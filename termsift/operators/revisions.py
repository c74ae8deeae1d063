"""How much each change of a file altered its lines."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsift.functions.text import decode_utf8, split_lines
from termsift.operators.changes import dedup_file_changes
from termsift.sources.corpus import decompressed, distinct_files


def common_lines(old: list[str], new: list[str]) -> int:
    """Length of the longest common subsequence of two lists of lines.

    The table of the usual method is kept as one bit per old line, so a new line
    costs a few operations on long integers.
    """
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    end = 0
    while end < min(len(old), len(new)) - start and old[-1 - end] == new[-1 - end]:
        end += 1
    old, new = old[start : len(old) - end], new[start : len(new) - end]
    places: dict[str, int] = {}
    for i, line in enumerate(old):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(old)) - 1
    open_ = every
    for line in new:
        met = open_ & places.get(line, 0)
        open_ = ((open_ + met) | (open_ - met)) & every
    return start + end + len(old) - open_.bit_count()


@F.pandas_udf(T.LongType())
def lines_in_common(old: pd.Series, new: pd.Series) -> pd.Series:
    """``common_lines`` for columns of line lists (Arrow-batched)."""
    return pd.Series([common_lines(list(a), list(b)) for a, b in zip(old, new)], dtype="int64")


def file_revisions(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """``(change_id, file_id, version, lines_before, lines_after, lines_added, lines_removed)`` per distinct change.

    A file's changes follow one another by version, time and id, after its row in
    the listing.  Added and removed lines are the fewest that turn one sequence of
    lines into the next.  Deleted and empty files have no lines.
    """
    feed = dedup_file_changes(changes).select("file_id", "file_name", "content", "change_id", "version", "changed_at", F.lit(1).alias("listed"))
    before = distinct_files(listing.join(feed.select("file_id").distinct(), "file_id", "left_semi").select("file_id", "file_name", "content"))
    before = before.select("*", *(F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in ("change_id", "version", "changed_at")), F.lit(0).alias("listed"))
    texts = decompressed(before.unionByName(feed)).withColumn("lines", split_lines(decode_utf8(F.coalesce("content", F.lit(bytearray())))))
    order = Window.partitionBy("file_id").orderBy("listed", "version", "changed_at", "change_id")
    none = F.array().cast("array<string>")
    pairs = texts.drop("content").withColumn("old", F.coalesce(F.lag("lines").over(order), none)).where("listed = 1")
    size = lambda lines: F.size(lines).cast("bigint")
    counted = pairs.select("change_id", "file_id", "version", size("old").alias("lines_before"), size("lines").alias("lines_after"), lines_in_common("old", "lines").alias("common"))
    added, removed = F.col("lines_after") - F.col("common"), F.col("lines_before") - F.col("common")
    return counted.withColumn("lines_added", added).withColumn("lines_removed", removed).drop("common")


# Workers may run the functions above without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
