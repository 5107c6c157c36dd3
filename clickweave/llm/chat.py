"""Chat formatting with loss masks that follow the text of assistant turns exactly.

A conversation is rendered as ``<mark>role<mark>text`` for each turn and a last mark. The mark is
the vocabulary's special token, so no token reaches over the edge of a text; marks inside texts
are escaped reversibly. The whole conversation is encoded once, and the spans of the assistant
turns are looked up among the token offsets by binary search.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.packing import END_OF_TEXT, encode, load_encoder

MARK = next(iter(END_OF_TEXT))
LEARNT = "assistant"


def escape(text: str) -> str:
    """``text`` without the start of a mark: a backslash goes between ``<`` and ``|``, after which
    come the backslashes that were there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the byte spans of its assistant texts, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        at += len(head.encode())
        end = at + len(body.encode())
        if role == LEARNT:
            spans.append((at, end))
        parts += [head, body]
        at = end
    return "".join([*parts, MARK]), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    parts = [unescape(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def format_conversations(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``tokens`` and ``in_loss`` (one 0 or 1 a token).

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn`` (nulls first), ties by role and text; repeated rows are turns of their
    own. A null role or text is empty. Rows with a null ``conv_id`` are one conversation.
    ``tokenizers`` is the folder of the vocabulary, by default that in ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(folder)
        sizes = np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.n_vocab)])
        for frame in frames:
            rows = []
            for conv_id, roles, texts in zip(frame["conv_id"], frame["roles"], frame["texts"]):
                formatted, spans = render(list(zip(roles, texts)))
                tokens = np.array(encode(encoder, folder, formatted), np.int32)
                starts = np.cumsum(sizes[tokens]) - sizes[tokens]
                in_loss = np.zeros(len(tokens), np.int8)
                for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
                    in_loss[first:last] = 1
                rows.append((conv_id, formatted, tokens, in_loss))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "tokens", "in_loss"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    listed = turns.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    return listed.mapInPandas(encoded, f"conv_id {kind}, formatted string, tokens array<int>, in_loss array<tinyint>")


def formatted_digests(formatted: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Turns and learnt text read back from ``format_conversations``, as counts and hashes.

    The learnt text is decoded from the tokens under the mask, so equal hashes show that the mask
    covers the assistant texts and nothing else.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(folder)
        for frame in frames:
            rows = []
            for conv_id, text, tokens, in_loss in frame[["conv_id", "formatted", "tokens", "in_loss"]].itertuples(index=False):
                turns = read_turns(text)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], in_loss, [0])))).reshape(-1, 2)
                learnt = "".join(unescape(encoder.decode_bytes(tokens[a:b].tolist()).decode()) for a, b in edges)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
                rows.append((conv_id, len(turns), sha(whole), len(learnt), sha(learnt), len(text)))
            yield pd.DataFrame(rows, columns=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    types = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(read, types)
