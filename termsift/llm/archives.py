"""Web archives: writing WARC files, reading them back, and one index over all of them.

Pages are written as WARC 1.1 records; a page whose payload is already in the
archives becomes a revisit record that names the first.  Each archive yields a
run of index entries sorted by URL key and time.  The runs are dealt out by
ranges of that order and merged with a loser tree, which gives the capture
history of every URL in one global order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.session import stored


# Payload bytes per archive file, about: a reader holds one file at a time.
ARCHIVE_BYTES = 16 << 20
# Shorter payloads are always stored.
MIN_REVISIT_BYTES = 100

_RECORD = "urn:termsift:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIELDS = (
    "url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, record_offset bigint"
)
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` to new WARC files in ``folder``.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one
    with the smallest id is a response and the others are revisits of it.
    ``captured_at`` is a time or the name of a column of times.  A null payload
    is empty; a row without an id is stored whole and never revisited; a null
    URL is left out of the record.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    when = F.col(captured_at) if captured_at in pages.columns else F.lit(captured_at)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), when.cast("string").alias("at"), payload.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    known = rows.where((F.col("size") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest")
    first = known.agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("digest", "first")
    # Stored, so that few repeated payloads are broadcast and no page moves.
    rows = rows.join(stored(first, "repeated-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    uri = lambda page: F.concat(F.lit(f"<{_RECORD}"), page.cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(uri(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.col("at")),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Payload-Length", F.col("size")),
        F.when(revisit, field("WARC-Refers-To", uri(F.col("first")))),
        F.when(revisit, field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")) + len(_HTTP)),
    )
    record = F.concat(header, F.lit("\r\n\r\n" + _HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    per_file = max(1, int(sizes["n"] * ARCHIVE_BYTES // max(1, sizes["bytes"] or 0)))
    # Two line breaks end a record, as a line break ends a line of text.
    writer = rows.select(record.alias("value")).write.option("maxRecordsPerFile", per_file)
    writer.option("lineSep", "\r\n\r\n").text(folder)


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """``(offset, header fields, payload)`` of each record of an archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        begin, length = end + 4, int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", begin) + 4
        yield at, fields, view[body : begin + length]
        at = begin + length + 4


def url_key(url: str) -> str:
    """A URL with its host reversed, so that pages of a domain sort together."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(uri: str | None) -> int | None:
    return int(uri[len(_RECORD) + 1 : -1]) if uri and uri.startswith(f"<{_RECORD}") else None


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


_TYPES = [pa.int64() if f.endswith("bigint") else pa.string() for f in _FIELDS.split(", ")]


def read_index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The index entries of every archive in ``folder``; ``place`` is an entry's position in its archive's sorted run.

    A response's size and digest are those of the payload as read; a revisit
    has those of the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for offset, fields, payload in records(content.as_py()):
                    kind, size = fields["WARC-Type"], int(fields["WARC-Payload-Length"])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response":
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    key, page = url_key(fields.get("WARC-Target-URI", "")), _page(fields["WARC-Record-ID"])
                    refers = _page(fields.get("WARC-Refers-To"))
                    rows.append((key, fields["WARC-Date"], page, kind, refers, size, digest, path.as_py(), offset))
                rows.sort(key=lambda r: (r[0], r[1], r[2] is not None, r[2]))
                yield _batch([(*r, i) for i, r in enumerate(rows)], [*_NAMES, "place"], [*_TYPES, pa.int64()])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, f"{_FIELDS}, place bigint")


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists of rows by their first three fields with a loser tree.

    Each inner node keeps the loser of the match between its two sides, so the
    next row costs one comparison per level.
    """
    runs = [iter(r) for r in runs]
    k, end = len(runs), (1,)

    def head(i: int) -> tuple:
        row = next(runs[i], None)
        # An empty run loses against every row; a missing id comes first.
        return end if row is None else (0, row[0], row[1], row[2] is not None, row[2] or 0, i, row)

    heads = [head(i) for i in range(k)]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not end:
        yield heads[best][-1]
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(row[7], []).append(row[:-1])
    merged = merge_runs(runs.values())
    while rows := [row for _, row in zip(range(10_000), merged)]:
        yield _batch(rows, _NAMES, _TYPES)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, in global order of URL key, time and page.

    Each task merges the parts of all runs that fall into its range.  Ranges
    also cut by time and page, so one very common URL is spread over tasks.
    """
    runs = stored(read_index_runs(spark, folder), "index-runs")
    dealt = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("archive", "place")
    return dealt.mapInArrow(_merge, _FIELDS)
