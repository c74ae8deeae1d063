"""Gzip decompression of binary cells, the one step Spark has no expression for.

This module depends only on the standard library and is pickled by value,
so Python workers can run it without the package installed on them.
"""

from __future__ import annotations

import sys
import zlib

from pyspark import cloudpickle


def gunzip_bytes(data: bytes | None) -> bytes | None:
    """Decompress gzip bytes, including several concatenated members.

    Data that end before a member does are an error, not a shorter text.
    """
    if data is None:
        return None
    out = []
    rest = bytes(data)
    while rest:
        # 16 + MAX_WBITS: expect a gzip header and trailer.
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        out.append(d.decompress(rest))
        out.append(d.flush())
        if not d.eof:
            raise EOFError(f"gzip data of {len(data)} bytes end early")
        rest = d.unused_data
    return b"".join(out)


def gunzip_series(content):
    """Apply ``gunzip_bytes`` to a pandas Series of bytes."""
    return content.map(gunzip_bytes)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
