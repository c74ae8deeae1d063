"""Exact byte-level BPE encoding and decoding with a public vocabulary.

A rank file lists the tokens by merge priority.  Encoding a piece of text does
not run its merges: it takes the longest token at each position and steps back
to shorter ones where two neighbours are not what the merges would leave side
by side.  Whether two tokens are compatible is decided once and remembered,
so long pieces take linear time and the result equals that of the merges.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same, with the commonest pieces first, and without the four control
# characters that Python's \s has besides Unicode's white space.
_PIECES = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Pieces and token pairs remembered by a task; beyond that it starts afresh.
REMEMBERED = 1_000_000
NEVER = 1 << 60


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file at ``path``, which may be in any store that Spark reads."""
    return b"\n".join(bytes(r[0], "ascii") for r in spark.read.text(path, wholetext=True).collect())


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary; ``ranks`` is the content of its rank file."""

    def __init__(self, ranks: bytes) -> None:
        tokens = [line.split() for line in ranks.splitlines() if line]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in tokens}
        self.token = {rank: token for token, rank in self.rank.items()}
        # A character for each byte value lets the automaton work on bytes.
        self.longest = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.reach = max(map(len, self.rank))
        self.pieces = regex.compile(_PIECES).findall
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.shorter: dict[int, int | None] = {}
        self.known: dict[str, bytes] = {}

    def _merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Merge the bytes of a short string until ``down_to`` tokens are left, or as far as it goes."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is merged, each with the rank of the merge that ends it."""
        edge = self.edges[side].get(token)
        if edge is None:
            part, until, edge = self.token[token], NEVER, []
            while part:
                edge.append((part, until))
                until = self.rank[part]
                part = self._merge(part, 2)[side] if len(part) > 1 else b""
            self.edges[side][token] = edge = edge[::-1]
        return edge

    def _compatible(self, left: int | None, right: int) -> bool:
        """Whether the merges leave ``right`` as a token after ``left`` (or at the start)."""
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            if left is None:
                known = len(self._merge(self.token[right])) == 1
            else:
                known = self._compatible(None, right) and not self._joined(self._edge(left, 1), self._edge(right, 0))
            self.pairs[pair] = known
        return known

    def _joined(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        """Whether some merge across the boundary comes before those within the two tokens."""
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            across = self.rank.get(x + y, NEVER)
            if across < x_until and across <= y_until and across != NEVER:
                return True
            if x_until == y_until == NEVER:
                return False
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _shorter(self, token: int) -> int | None:
        """The longest token that ``token`` begins with, other than itself."""
        if token not in self.shorter:
            data = self.token[token]
            heads = (self.rank.get(data[:n]) for n in range(len(data) - 1, 0, -1))
            self.shorter[token] = next((t for t in heads if t is not None), None)
        return self.shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        if data in self.rank:
            return [self.rank[data]]
        text, size, known = data.decode("latin-1"), self.token, self.pairs
        dead = bytearray(len(data) + 1)  # places from which the rest can't be encoded
        ids: list[int] = []
        at, last = 0, None
        while at < len(data):
            token = next(self.longest.iter_long(text[at : at + self.reach]))[1]
            while True:
                while token is not None:
                    end = at + len(size[token])
                    fits = known.get((last, token))
                    if not dead[end] and (self._compatible(last, token) if fits is None else fits):
                        break
                    token = self._shorter(token)
                if token is not None:
                    break
                dead[at] = 1
                taken = ids.pop()
                at -= len(size[taken])
                last, token = ids[-1] if ids else None, self._shorter(taken)
            ids.append(token)
            at, last = end, token
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.pieces(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        return b"".join([known[piece] for piece in pieces])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _shared(spark: SparkSession, rank_file: str):
    """The vocabulary (at most a few MB) for all tasks, and a function that gives a task its coder.

    What a worker process has learned about pieces and pairs serves its later tasks too.
    """
    held = spark.sparkContext.broadcast({"ranks": read_ranks(spark, rank_file)})

    def coder() -> BytePairCoder:
        if "coder" not in held.value:
            held.value["coder"] = BytePairCoder(held.value["ranks"])
        return held.value["coder"]

    return coder


def _encode(coder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder().encode
        for batch in batches:
            ids = [encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"])

    return run


def _round_trip(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _columns(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows, f"id {rows.schema['id'].dataType.simpleString()}"


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, token_ids)`` for every row: ids as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  A null text is empty and has no ids.
    """
    rows, id_type = _columns(docs, id_col, text_col)
    return rows.mapInArrow(_encode(_shared(docs.sparkSession, rank_file)), f"{id_type}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the text that the ids stand for; null ids give an empty text."""
    shared = _shared(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared().decode
        for batch in batches:
            texts = [decode(i.as_py() or b"").decode(errors="replace") for i in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded_text", T.StringType())]))


def round_trips(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return the number of ids and digests of both.

    ``decoded_sha256`` equals the digest of the text exactly if nothing was lost.
    """
    rows, id_type = _columns(docs, id_col, text_col)
    schema = f"{id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(_round_trip(_shared(docs.sparkSession, rank_file)), schema).withColumnRenamed("id", id_col)
