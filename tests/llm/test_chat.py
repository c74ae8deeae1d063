"""Formatted conversations against the public tokenizer library and plain Python. All turns are made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from termsift.llm import chat
from termsift.llm.byte_pairs import PATTERN

ODD = [
    "", None, " ", "\\", "<", "<turn>", "</turn>", r"<\turn>", r"<\\/turn> <says>", "<<turn>>", r"\### Assistant: </turn> ok",
    "Hello  there,\n\n  it's 12345 o'clock!\t", "é\U0001f600 ça va <says", "/turn>", "日本語のテキスト", "\r\n\r\n", "x" * 5000 + " ",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    own = {token: len(ranks) + i for i, token in enumerate((chat.BEGIN, chat.SAYS, chat.END))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=own)


def plain(turns):
    """What is read back of one conversation's ``(role, text)`` turns."""
    turns = [(role or "", text or "") for role, text in turns]
    said = "".join(text for role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    formatted = sum(len(f"<turn>{chat.escape(role)}<says>{chat.escape(text)}</turn>") for role, text in turns)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha(whole), len(said), sha(said), formatted


def in_order(rows):
    return sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))


def test_escaping_is_reversible():
    rng = random.Random(1)
    texts = ["".join(rng.choices(["<", "\\", "turn>", "/", "says>", "a", " "], k=rng.randrange(12))) for _ in range(5000)]
    for text in texts + [t for t in ODD if t]:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(token in chat.escape(text) for token in (chat.BEGIN, chat.SAYS, chat.END))


def test_tokens_and_mask_equal_the_library(spark, rank_file, library):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(ODD)) for c in range(30) for t in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, part string")
    got = {r["conv_id"]: r for r in chat.format_conversations(turns, rank_file).collect()}
    assert len(got) == 30 and all(r["whole"] for r in got.values())
    for c, row in got.items():
        ids, mask = [], []
        for _, _, role, text in in_order(r for r in rows if r[0] == c):
            head = library.encode(f"<turn>{chat.escape(role)}<says>", allowed_special="all")
            body = library.encode_ordinary(chat.escape(text or ""))
            ids += head + body + library.encode("</turn>", allowed_special="all")
            mask += [0] * len(head) + [int(role == "assistant")] * len(body) + [0]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert list(row["loss_mask"]) == mask
        assert ids == library.encode(library.decode(ids), allowed_special="all")


def test_conversations_read_back_whole(spark, rank_file, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 2000)
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", None]
    rows = [(c, t, rng.choice(roles), rng.choice(ODD)) for c in (None, 1, 2, 3) for t in range(20)]
    rows += [(7, t, rng.choice(roles), rng.choice(ODD)) for t in range(0, 9000, 11)]  # many blocks
    rows += [(8, t, "assistant", f"late {t}") for t in (-5, 4000, 4001)] + [(9, 5000, "user", "only late")]
    rows += [(2, None, "user", "no number"), (2, 3, "user", "tie"), (2, 3, "user", "tie"), (2, 3, "assistant", "tie")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(turns, rank_file)
    assert formatted.where("conv_id = 7").count() > 9
    got = {r[0]: tuple(r[1:]) for r in chat.read_conversations(formatted, rank_file).collect()}
    want = {c: plain([r[2:] for r in in_order(r for r in rows if r[0] == c)]) for c in {r[0] for r in rows}}
    assert got == {c: (n, sha, chars, loss, whole) for c, (n, sha, chars, loss, whole) in want.items()}
    assert chat.read_conversations(chat.format_conversations(turns.limit(0), rank_file), rank_file).count() == 0
