"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised once. The histogram of piece lengths is then packed instead of the
pieces: equally full sequences are one entry of the plan, so planning costs the same for
any number of documents. Pieces take their places by joining the plan on length and rank.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.common import stored, table

SEQUENCE_TOKENS = 1024
#: Split pattern, special token and its id of the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
END_ID = 2
PLACES = "length int, first_rank long, end_rank long, per_sequence int, first_sequence long, first_offset int"


def load_encoder(folder: str):
    """Encoder of ``byte_bpe_50k`` in ``folder``, from its rank file, which gives the same ids as
    the ``tokenizers`` file and is several times faster."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def encode(encoder, folder: str, text: str) -> list[int]:
    """Ids of ``text``; those of the ``tokenizers`` file where the pattern search of ``encoder`` gives up,
    as it does on runs of a million white-space characters."""
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def tokenised_pieces(documents: DataFrame, tokenizers: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, each document closed by ``END_ID``.

    Only longer documents are cut; the first piece then takes the remainder. ``tokens`` holds
    little-endian unsigned 32-bit ids. ``task`` and ``turn`` number a task's pieces of one length.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, seen = load_encoder(tokenizers), TaskContext.get().partitionId(), Counter()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array(encode(encoder, tokenizers, text or "") + [END_ID], "<u4")
                start, end = 0, len(ids) % size or size
                for piece in range(-(-len(ids) // size)):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), part.tobytes(), task, seen[len(part)]))
                    seen[len(part)] += 1
                    start, end = end, end + size
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens", "task", "turn"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length int, tokens binary, task int, turn long"
    return documents.select("doc_id", "text").mapInPandas(pieces, columns)


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces by length); rows of ``PLACES``.

    Sequences with equal room left are kept as ranges. Each length, longest first, goes to the
    ranges with the least sufficient room, as many pieces a sequence as fit, then to new ones.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number of them)
    order: list[int] = []
    total = 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in rooms:
                order.insert(bisect_left(order, room), room)
            rooms.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                room = order[at]
                first, n = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[at]
            else:
                room, first, n = size, total, -(-left // (size // length))
                total += n
            each = room // length
            full = min(n, left // each)
            used = full * each
            if full:
                rows.append((length, rank, rank + used, each, first, size - room))
                leave(room - each * length, first, full)
            rank, left = rank + used, left - used
            if full < n:
                some = min(left, each - 1)
                if some:
                    rows.append((length, rank, rank + some, some, first + full, size - room))
                    rank, left = rank + some, left - some
                    leave(room - some * length, first + full, 1)
                leave(room, first + full + bool(some), n - full - bool(some))
    return rows


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (their place in it) instead of ``task`` and ``turn``.

    ``pieces`` must be stored, so that a piece keeps its task and turn. Every sequence is filled
    without gaps from 0. A table without rows gives none.
    """
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # At most one row per length and sequence size, however large the table.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_best_fit(counts, size), PLACES)
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("turn"))
    place = F.col("rank") - F.col("first_rank")
    slot = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "plan_length")), (F.col("length") == F.col("plan_length")) & slot)
    sequence = F.col("first_sequence") + F.floor(place / F.col("per_sequence"))
    offset = F.col("first_offset") + place % F.col("per_sequence") * F.col("length")
    names = [c for c in pieces.columns if c not in ("task", "turn")]
    return placed.select(*names, sequence.alias("sequence_id"), offset.cast("long").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its ``tokens``, pieces in place."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda acc, x: F.concat(acc, x["tokens"]))
    return packed.groupBy("sequence_id").agg(joined.alias("tokens"))


def pack_documents(documents: DataFrame, tokenizers: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of ``documents`` goes, with a CRC-32 of its ids.

    ``documents`` needs ``doc_id`` and ``text``. A null text is empty and gives one piece that
    holds the closing id alone. Rows are packed as they come: repeated rows and null ids are
    documents of their own. ``tokenizers`` is the folder of the vocabulary, by default that in
    the environment variable ``TOKENIZER_DIR``.
    """
    pieces = stored(tokenised_pieces(documents, tokenizers or os.environ["TOKENIZER_DIR"], size), "pieces")
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(digests, size).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of the ``documents`` table into sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
