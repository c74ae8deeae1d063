"""Text expressions: decoding raw bytes, splitting lines, and the tokenizer.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; only gzip decompression needs Python (see ``gunzip``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsift.functions.gzip_bytes import gunzip_series

# A word is a run that starts with a Unicode letter, decimal digit or '_' and
# continues with letters, decimal digits, nonspacing marks or '_'.  Spaces,
# tabs, vertical tabs and form feeds that touch a word are absorbed into the
# match so that they vanish from the stretch of text between two words.  A run
# of spaces is tried from its beginning only, so long ones take linear time.
WORD_PATTERN = r"(?:(?<![ \t\x0B\f])[ \t\x0B\f]++)?+([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*+)[ \t\x0B\f]*+"

# Every word is put on a line of its own; the text between words stays on the
# lines in between.  Splitting on line breaks then yields words and the
# stretches between them; empty pieces are dropped by the caller.
_WORD_ON_OWN_LINE = "\n$1\n"

# A line ends at LF, CRLF or a lone CR.
LINE_BREAK = "\r\n|\r|\n"
# \z is the very end of the text (``$`` would also match before a last line break).
_FINAL_LINE_BREAK = "(\r\n|\r|\n)\\z"

BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"


def token_pieces(text: Column | str) -> Column:
    """Array of token candidates of ``text``; empty strings must be filtered out.

    ``text`` may hold several lines: tokens never cross a line break because
    neither the word pattern nor the pieces between words keep one.
    """
    marked = F.regexp_replace(_col(text), F.lit(WORD_PATTERN), F.lit(_WORD_ON_OWN_LINE))
    return F.split(marked, "[\r\n]")


def tokens_of(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order, empty pieces removed."""
    return F.filter(token_pieces(text), lambda piece: piece != F.lit(""))


def strip_query(text: Column | str) -> Column:
    """Remove leading and trailing whitespace of a query text.

    Whitespace is ASCII white space, the separators U+001C to U+001F, U+0085
    and every Unicode space separator; queries are tokenized after stripping.
    """
    return F.regexp_replace(_col(text), r"^[\s\x1c-\x1f\x85\p{Z}]++|(?<![\s\x1c-\x1f\x85\p{Z}])[\s\x1c-\x1f\x85\p{Z}]++\z", "")


def split_lines(text: Column | str) -> Column:
    """Lines of a decoded file: breaks at LF, CRLF or CR, no empty last line.

    An empty text has no lines; a text that is a single line break has one
    empty line.
    """
    c = _col(text)
    body = F.regexp_replace(c, _FINAL_LINE_BREAK, "")
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def line_count(text: Column | str) -> Column:
    """Number of lines of a decoded file, as ``split_lines`` would give."""
    return F.size(split_lines(text)).cast("bigint")


def decode_utf8(raw: Column | str) -> Column:
    """Decode UTF-8 bytes: drop one leading byte-order mark, replace each
    invalid byte with U+FFFD."""
    text = F.make_valid_utf8(_col(raw).cast("string"))
    return F.when(text.startswith(F.lit(BYTE_ORDER_MARK)), F.substring(text, 2, 2147483647)).otherwise(text)


def has_bom(raw: Column | str) -> Column:
    """True when the bytes start with EF BB BF."""
    return F.substring(_col(raw), 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))


def invalid_byte_count(raw: Column | str) -> Column:
    """Number of U+FFFD characters produced by decoding the bytes after the mark."""
    decoded = decode_utf8(raw)
    return (F.length(decoded) - F.length(F.replace(decoded, F.lit(REPLACEMENT_CHARACTER), F.lit("")))).cast("bigint")


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (Arrow-batched; applied only to ``.gz`` files)."""
    return gunzip_series(content)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour_us).cast("bigint") * hour_us)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


__all__ = [
    "WORD_PATTERN",
    "LINE_BREAK",
    "token_pieces",
    "tokens_of",
    "strip_query",
    "split_lines",
    "line_count",
    "decode_utf8",
    "has_bom",
    "invalid_byte_count",
    "gunzip",
]
