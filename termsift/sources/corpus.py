"""Corpus listings and decoded documents.

A *listing* is one row per file as a binary file read gives it::

    file_id bigint, collection_id bigint, path string, file_name string,
    size_bytes bigint, modified_at timestamp, content binary

It can come from a table (the usual case) or from a directory of files
(``list_directory``).  A file's base name is its document name: all files with
one base name form one document.  Hidden and marker files (names starting
with ``_`` or ``.``) are never read, repeated listing rows of one ``file_id``
count once, ``.gz`` files are decompressed, one leading byte-order mark is
dropped and invalid bytes become U+FFFD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import decode_utf8, gunzip, split_lines

LISTING_COLUMNS = ("file_id", "collection_id", "path", "file_name", "size_bytes", "modified_at", "content")


def is_hidden(file_name: Column | str = "file_name") -> Column:
    """Hidden and marker files, such as ``_SUCCESS`` or ``.draft.txt``."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.startswith("_") | name.startswith(".")


def is_compressed(file_name: Column | str = "file_name") -> Column:
    """Files stored gzip-compressed, recognised by a ``.gz`` suffix."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.endswith(".gz")


# Bitmaps for repeated ids, each of 32,768 bits (the length that Spark gives them).
ID_BITMAPS = 1024
BITMAP_BITS = 32_768


def _marked_repeats(listing: DataFrame) -> DataFrame:
    """``listing`` with ``_repeats``: whether a row's ``file_id`` is listed more than once.

    Ids are looked up by a hash in bitmaps of a fixed total size (4 MB), so a few
    others are marked too, more of them the more ids repeat.
    """
    slot = F.pmod(F.xxhash64("file_id"), F.lit(ID_BITMAPS * BITMAP_BITS))
    at, in_map = F.shiftright(slot, 15), F.pmod(slot, F.lit(BITMAP_BITS))
    repeated = listing.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    maps = repeated.groupBy(at.alias("_at")).agg(F.bitmap_construct_agg(in_map).alias("_bits"))
    byte = F.substring("_bits", F.shiftright(in_map, 3).cast("int") + 1, F.lit(1))
    bit = F.call_function("shiftright", F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(slot, F.lit(8)).cast("int"))
    marked = listing.join(F.broadcast(maps), at == F.col("_at"), "left")
    return marked.select(*listing.columns, F.coalesce(bit.bitwiseAND(1) == 1, F.lit(False)).alias("_repeats"))


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per ``file_id``; repeated listing rows are identical copies.

    Only files that may be listed again are shuffled with their contents.
    """
    marked = _marked_repeats(listing)
    # Unlike dropDuplicates(), this lets a plan that forks later share the shuffle of what follows.
    others = [F.any_value(c).alias(c) for c in listing.columns if c != "file_id"]
    once = marked.where("_repeats").groupBy("file_id").agg(*others)
    return marked.where("not _repeats").select(once.columns).unionByName(once).select(listing.columns)


def visible_files(listing: DataFrame) -> DataFrame:
    """Distinct files that are read as part of the corpus (not hidden)."""
    return distinct_files(listing.where(~is_hidden("file_name")))


def decompressed(files: DataFrame) -> DataFrame:
    """Replace the content of ``.gz`` files by their decompressed bytes.

    Only the compressed files pass through Python (an Arrow-batched pandas
    UDF); all other rows stay in the JVM, so the common case is not slowed by
    the rare one.
    """
    plain = files.where(~is_compressed("file_name"))
    packed = files.where(is_compressed("file_name")).withColumn("content", gunzip(F.col("content")))
    return plain.unionByName(packed)


def file_text_parts(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded texts of readable files, as (plain files, gzip files).

    Columns: ``file_id, collection_id, doc_id, modified_at, text``.  All files
    of one document share its base name, so a document is either wholly in
    the plain part or wholly in the gzip part.  Jobs that aggregate per
    document can therefore aggregate each part on its own and union the
    results: the plain part, which carries almost all data, then contains no
    Python step and Spark can reuse its shuffles when a plan forks.
    """
    files = visible_files(listing).select("file_id", "collection_id", "file_name", "modified_at", "content")
    plain = files.where(~is_compressed("file_name"))
    packed = files.where(is_compressed("file_name")).withColumn("content", gunzip(F.col("content")))

    def decode(part: DataFrame) -> DataFrame:
        return part.select(
            "file_id",
            "collection_id",
            F.col("file_name").alias("doc_id"),
            "modified_at",
            decode_utf8(F.coalesce(F.col("content"), F.lit(bytearray()))).alias("text"),
        )

    return decode(plain), decode(packed)


def file_texts(listing: DataFrame) -> DataFrame:
    """Decoded text of every readable file.

    Columns: ``file_id, collection_id, doc_id, modified_at, text``; one row per
    distinct, non-hidden file.
    """
    plain, packed = file_text_parts(listing)
    return plain.unionByName(packed)


def per_document_parts(listing: DataFrame, build) -> DataFrame:
    """``build`` applied to the plain and the gzip texts, results unioned.

    ``build`` must produce rows keyed by document (such as term counts per
    document), so the two parts never share a key.
    """
    plain, packed = file_text_parts(listing)
    return build(plain).unionByName(build(packed))


def corpus_documents(listing: DataFrame) -> DataFrame:
    """The document names of the corpus, one row each (``doc_id``).

    Reads only names, never file contents: every non-hidden file makes its
    base name a document, whether or not it holds text.
    """
    return listing.where(~is_hidden("file_name")).select(F.col("file_name").alias("doc_id")).distinct()


def lines_of(texts: DataFrame) -> DataFrame:
    """Split ``(doc_id, text)`` rows into ``(doc_id, text)`` lines.

    A document whose texts yield no line at all keeps exactly one row with
    text ``''``, so every document stays visible downstream.
    """
    lines = texts.select("doc_id", F.explode(split_lines("text")).alias("text"))
    silent = (
        texts.groupBy("doc_id")
        .agg(F.max(F.col("text") != F.lit("")).alias("has_line"))
        .where(~F.col("has_line"))
        .select("doc_id", F.lit("").alias("text"))
    )
    return lines.unionByName(silent)


def read_corpus(listing: DataFrame) -> DataFrame:
    """The corpus as ``(doc_id string, text string)`` lines, ready for tokenizing."""
    return lines_of(file_texts(listing).select("doc_id", "text"))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a source read in fewer splits than the cluster has task slots.

    A small table stored as one row group is read by one task, and every
    row-wise step after it (decoding, tokenizing) would run in that task.
    Large sources already come in many splits and pass through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def table_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A table of documents as ``(doc_id, text)`` rows.

    Rows with a null id are dropped; a null text is an empty document that
    still counts; repeated ids form one document.
    """
    return documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )


def list_directory(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Listing of the files under one or more paths, read as binary files.

    Spark's file index already skips names starting with ``_`` or ``.``.
    ``file_id`` is a hash of the full path, and ``file_name`` its base name
    exactly, so ``my f+1.txt`` keeps its space and plus sign.  The paths
    of zero-byte files come from the file index, which Spark keeps on the
    driver in any case.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(list(paths)).select("path", "length", "modificationTime", "content")
    # Zero-byte files are listed by the file index but produce no scan row;
    # add them back with empty content so they still count as documents.
    # The file index gives URL-encoded URIs; the scan gives decoded paths.
    listed = spark.createDataFrame([(p,) for p in raw.inputFiles()], "path string").select(
        F.url_decode(
            F.replace(F.regexp_replace("path", "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/"), F.lit("+"), F.lit("%2B"))
        ).alias("path")
    )
    empty = listed.join(raw.select("path"), "path", "left_anti").select(
        "path",
        F.lit(0).cast("bigint").alias("length"),
        F.lit(None).cast("timestamp").alias("modificationTime"),
        F.lit(bytearray()).alias("content"),
    )
    raw = raw.unionByName(empty)
    path = F.col("path")
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    return raw.select(
        F.xxhash64(path).alias("file_id"),
        F.lit(None).cast("bigint").alias("collection_id"),
        path.alias("path"),
        file_name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )

def file_audit(listing: DataFrame) -> DataFrame:
    """Validation report per distinct ``file_id``, hidden files included.

    Columns: ``file_id, file_name, listed, hidden, compressed,
    decoded_bytes, has_bom, invalid_bytes, lines``.
    """
    from termsift.functions.text import has_bom, invalid_byte_count, line_count

    per_file = listing.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.any_value("file_name").alias("file_name"),
        F.any_value("content").alias("content"),
    )
    raw = decompressed(per_file)
    return raw.select(
        "file_id",
        "file_name",
        "listed",
        is_hidden("file_name").alias("hidden"),
        is_compressed("file_name").alias("compressed"),
        F.length("content").cast("bigint").alias("decoded_bytes"),
        has_bom("content").alias("has_bom"),
        invalid_byte_count("content").alias("invalid_bytes"),
        line_count(decode_utf8("content")).alias("lines"),
    )
