"""Versioned table locations: complete-or-invisible outputs without deleting data.

A location holds immutable versions, each written to its own new folder,
and a small marker table ``_versions`` whose rows name the complete
versions.  A version becomes visible only when its marker row is committed,
after every table of the version has been written, so a stopped or failed
run never exposes a partial output: readers see the previous version (or
nothing).  Replacing a location adds a version; nothing is overwritten or
removed.  Restarted jobs find completed stages through the markers and reuse
them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_versions"


class LocationExistsError(FileExistsError):
    """The output location already holds a complete version."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder, on any Hadoop file system)."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return False
        raise


def current_version(spark: SparkSession, location: str) -> dict | None:
    """The latest complete version of ``location`` as ``{table: path}``, or None."""
    marker = f"{location.rstrip('/')}/{MARKERS}"
    if not path_exists(spark, marker):
        return None
    rows = spark.read.parquet(marker).orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
    if not rows:
        return None
    return dict(zip(rows[0]["tables"], rows[0]["paths"]))


def read_current(spark: SparkSession, location: str, table: str = "data") -> DataFrame:
    """Read one table of the latest complete version of ``location``."""
    version = current_version(spark, location)
    if version is None or table not in version:
        raise FileNotFoundError(f"no complete version of {table!r} at {location}")
    return spark.read.parquet(version[table])


def new_version_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}-{uuid.uuid4().hex}"


def refuse_complete(spark: SparkSession, location: str) -> None:
    """Raise an error if ``location`` already has a complete version."""
    if current_version(spark, location) is not None:
        raise LocationExistsError(f"{location} already holds a complete output")


def commit_version(spark: SparkSession, location: str, paths: dict[str, str]) -> None:
    """Make the tables at ``paths`` the current version of ``location`` in one commit."""
    tables = sorted(paths)
    row = [(uuid.uuid4().hex, int(time.time() * 1_000_000), tables, [paths[t] for t in tables])]
    marker = spark.createDataFrame(row, "version string, committed_at bigint, tables array<string>, paths array<string>")
    marker.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{MARKERS}")


def write_version(
    location: str, tables: dict[str, DataFrame], replace: bool = False, sort_by: dict[str, list[str]] | None = None
) -> dict[str, str]:
    """Write ``tables`` as a new version of ``location`` and commit it.

    Without ``replace``, a location that already has a complete version is
    refused before anything is written.  ``sort_by`` names the columns each
    table is range-partitioned and sorted by, so lookups can skip files and
    row groups.
    """
    spark = next(iter(tables.values())).sparkSession
    if not replace:
        refuse_complete(spark, location)
    paths = {}
    for name, df in tables.items():
        keys = (sort_by or {}).get(name)
        if keys:
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        path = new_version_path(location, name)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    commit_version(spark, location, paths)
    return paths
