"""Conversations as token sequences with a mask of what a model learns to say.

A whole conversation is rendered as one text, in which control tokens mark
where turns begin and end, and encoded once.  Tokens have known lengths, so
each has its place in the rendering; the places of the answers are found among
them by binary search, which gives the mask.  Control tokens stand directly
around each text, so a token never reaches from one turn into another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm.byte_pairs import BytePairCoder, read_ranks

# A turn is <turn>role<says>text</turn>.
BEGIN, SAYS, END = "<turn>", "<says>", "</turn>"
_CONTROL = re.compile(r"(</?turn>|<says>)")
_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>", re.DOTALL)
# Texts that look like control tokens get a backslash more, and lose it again.
_LIKE_CONTROL = re.compile(r"<(\\*)(/?turn|says)>")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn|says)>")

# Longer conversations are split after that many turn numbers or characters.
PART_TURNS = 1000
PART_CHARS = 1 << 22
# Rows that go to the JVM together hold about that many bytes.
BATCH_BYTES = 1 << 22


def escape(text: str) -> str:
    """A text without control tokens, from which ``unescape`` gets it back."""
    return _LIKE_CONTROL.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2>", text)


def render(turns: list[tuple[str, str]], learned: tuple[str, ...] = ("assistant",)) -> tuple[str, np.ndarray]:
    """The text of ``(role, text)`` turns, and first and last byte of each text of a learned role."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{BEGIN}{escape(role)}{SAYS}", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role in learned:
            spans.append((start, at))
        parts += head, body, END
        at += len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


class ChatCoder:
    """Encodes renderings; control tokens have the ids after those of the vocabulary."""

    def __init__(self, ranks: bytes) -> None:
        self.coder = BytePairCoder(ranks)
        first = max(self.coder.token) + 1
        for i, token in enumerate((BEGIN, SAYS, END)):
            self.coder.token[first + i] = token.encode()
        self.control = {self.coder.token[first + i].decode(): np.array([first + i], "<u4").tobytes() for i in range(3)}
        self.sizes = np.zeros(first + 3, np.int64)
        for token, data in self.coder.token.items():
            self.sizes[token] = len(data)

    def encode(self, rendering: str) -> np.ndarray:
        """Token ids of a rendering."""
        parts = _CONTROL.split(rendering)
        ids = (self.control[p] if i % 2 else self.coder.encode(p) for i, p in enumerate(parts) if p)
        return np.frombuffer(b"".join(ids), "<u4")

    def mask(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """1 for each token inside one of the sorted byte spans, 0 for the others."""
        ends = np.cumsum(self.sizes[ids])
        first, last = (np.searchsorted(ends, spans[:, side], "right") for side in (0, 1))
        change = np.zeros(len(ids) + 1, np.int8)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        return np.cumsum(change[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        return self.coder.decode(ids.astype("<u4").tobytes()).decode()


def _shared_coder(spark: SparkSession, rank_file: str) -> Callable[[], ChatCoder]:
    """Sends the vocabulary (at most a few MB) to all tasks; gives a task its worker's coder."""
    held = spark.sparkContext.broadcast({"ranks": read_ranks(spark, rank_file)})

    def coder() -> ChatCoder:
        if "coder" not in held.value:
            held.value["coder"] = ChatCoder(held.value["ranks"])
        return held.value["coder"]

    return coder


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_conversations(turns: DataFrame, rank_file: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``(conv_id, block, part, whole, n_turns, token_ids, loss_mask)`` from ``(conv_id, turn, role, text)``.

    ``token_ids`` are little-endian unsigned 32-bit integers; ``loss_mask`` has
    a byte for each, 1 inside the texts of ``learned`` roles.  Turns are taken
    by number, those without one last; ties by role, then text.  Null roles
    and texts are empty.  Rows without ``conv_id`` are one conversation.

    A conversation is one row, and ``whole`` is true.  One with turn numbers
    of ``PART_TURNS`` or more, or very long texts, has several rows; in the
    order of ``(block, part)`` their ids are those of the whole conversation.
    """
    block = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("bigint")
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", block.alias("block"), F.lit(False).alias("note"), F.col("turn").cast("bigint").alias("turn"), empty("role"), empty("text"))
    # The first block is told, by a row before its turns, that the conversation has others.
    more = rows.where("block != 0").select("conv_id").distinct()
    notes = more.select("conv_id", F.lit(0).alias("block"), F.lit(True).alias("note"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    order = [F.col("conv_id"), F.col("block"), F.col("note").desc(), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    dealt = rows.unionByName(notes).repartition("conv_id", "block").sortWithinPartitions(*order)
    shared = _shared_coder(turns.sparkSession, rank_file)
    id_type = turns.select("conv_id").schema[0].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        coder, key, part, size, split, said = shared(), None, 0, 0, False, []

        def row(whole: bool) -> tuple:
            text, spans = render(said, learned)
            ids = coder.encode(text)
            return (*key, part, whole, len(said), ids.tobytes(), coder.mask(ids, spans).tobytes())

        for conversation, number, note, _, role, text in _rows(batches):
            if key != (conversation, number):
                if said:
                    yield row(not split)
                key, part, size, split, said = (conversation, number), 0, 0, number != 0, []
            if note:
                split = True
                continue
            if size > PART_CHARS:
                yield row(False)
                part, size, split, said = part + 1, 0, True, []
            said.append((role, text))
            size += len(text)
        if said:
            yield row(not split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
            names = ["conv_id", "block", "part", "whole", "n_turns", "token_ids", "loss_mask"]
            chained = (b for part in ([first], batches) for b in part)
            yield from _batches(encoded(chained), pa.schema(zip(names, types)))

    return dealt.mapInArrow(run, f"conv_id {id_type}, block bigint, part bigint, whole boolean, n_turns bigint, token_ids binary, loss_mask binary")


def _read(coder: ChatCoder, ids: bytes, mask: bytes) -> tuple[str, int, str, str]:
    """The turns, their number, the learned texts and the rendering that ids and mask hold."""
    ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8)
    rendering = coder.decode(ids)
    turns = [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendering)]
    edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
    learned = [unescape(coder.decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2])]
    return "".join(f"{role}\n{text}\n" for role, text in turns), len(turns), "".join(learned), rendering


def read_conversations(formatted: DataFrame, rank_file: str) -> DataFrame:
    """What the rows of ``format_conversations`` hold when decoded, one row for each conversation.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``: digests of role and text of every turn, a line break
    after each, and of the texts under the mask; code points of these and of the
    whole rendering.  Only conversations of several rows send texts on; a task
    reads them row by row, as a digest has to.
    """
    shared = _shared_coder(formatted.sparkSession, rank_file)
    id_type = formatted.select("conv_id").schema[0].dataType.simpleString()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    counts = "n_turns bigint, loss_chars bigint, formatted_chars bigint"

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        coder = shared()
        for conversation, block, part, whole, ids, mask in _rows(batches):
            turns, n, learned, rendering = _read(coder, ids, mask)
            texts = (turns.encode(), learned.encode())
            held = (*map(digest, texts), None, None) if whole else (None, None, *texts)
            yield (conversation, block, part, n, len(learned), len(rendering), *held)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, sums, hashes = None, None, None
        for conversation, n, learned, rendering, turns_sha, loss_sha, turns, loss in _rows(batches):
            if turns_sha is not None:
                yield conversation, n, learned, rendering, turns_sha, loss_sha
                continue
            if key != (conversation,):
                if key:
                    yield (*key, *sums, *(h.hexdigest() for h in hashes))
                key, sums, hashes = (conversation,), [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
            sums = [a + b for a, b in zip(sums, (n, learned, rendering))]
            hashes[0].update(turns)
            hashes[1].update(loss)
        if key:
            yield (*key, *sums, *(h.hexdigest() for h in hashes))

    def runner(rows, fields: list[tuple[str, pa.DataType]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                chained = (b for part in ([first], batches) for b in part)
                yield from _batches(rows(chained), pa.schema([("conv_id", first.schema.field(0).type), *fields]))

        return run

    number, text, data = pa.int64(), pa.string(), pa.binary()
    sums = [(name, number) for name in ("n_turns", "loss_chars", "formatted_chars")]
    digests = [("turns_sha256", text), ("loss_sha256", text)]
    read = formatted.select("conv_id", "block", "part", "whole", "token_ids", "loss_mask").mapInArrow(
        runner(decoded, [("block", number), ("part", number), *sums, *digests, ("turns", data), ("loss", data)]),
        f"conv_id {id_type}, block bigint, part bigint, {counts}, turns_sha256 string, loss_sha256 string, turns binary, loss binary",
    )
    in_order = read.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part").drop("block", "part")
    out = in_order.mapInArrow(runner(joined, [*sums, *digests]), f"conv_id {id_type}, {counts}, turns_sha256 string, loss_sha256 string")
    return out.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
