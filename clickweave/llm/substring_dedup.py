"""Removal of repeated byte strings, by a radix sort of text windows that stops at their length.

A byte goes if it lies in a window of ``WINDOW`` bytes that also starts earlier in the corpus.
Windows are told apart digit by digit, and each pass looks only at what the last one left open:

1. The first digit of a window is its least ``GRAM``-byte string by hash. Neighbouring windows
   share it, so they are sorted together, as one segment of text.
2. The second digit is the rest of the segment. Equal segments hold equal windows: all but the
   first segment go. A first digit that one segment alone has is unique, and its windows stay.
3. Segments that share the first digit but not the second may still share windows. Those reach
   at least ``SIDE`` bytes beyond the first digit on one side, so the next digit is the first one
   with as many bytes before or after it. Segments with no repeated one stay.
4. What is left is split into windows, whose last digit is the whole window. Equal groups are
   then exactly the repeated windows.

Every pass is an aggregation that keeps the first place of a key, so copies are reduced before
the shuffle and no group is ever gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import held, stored, table

WINDOW = 100
GRAM = 32
SIDE = (WINDOW - GRAM) // 2
#: Windows treated at once, to bound memory for very long texts.
BLOCK = 1 << 19
#: A segment is stored in one number: its start, 7 bits of size, and a bit for each side on which a
#: longer digit is repeated, which leaves its windows that reach further on that side open.
SIZE_BITS = 9
BEFORE, AFTER = 1, 2

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, made once in a process."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(BLOCK + 2 * WINDOW, base, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps))
    return _powers[0], _powers[1]


class _Hashes:
    """Hashes of any strings within ``data``, each in constant time."""

    def __init__(self, data: np.ndarray, salt: int = 0):
        power, self.inverse = _power()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[salt][data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        """``start`` and ``end``: slices or arrays of places."""
        found = self.sums[end] - self.sums[start]
        found *= self.inverse[: len(found)] if isinstance(start, slice) and not start.start else self.inverse[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(29)
        return found


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows and the digits of the segments of ``data`` (at most a block).

    The digits are the first, the second and those with more bytes before and after the first, 0
    where no window of the segment reaches that far.
    """
    hashes = _Hashes(data)
    n, reach = len(data) - WINDOW + 1, WINDOW - GRAM + 1
    grams = hashes(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    # Hash first, then place: the leftmost of equal strings, which is the same in equal windows.
    place = np.uint64(20)
    least = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    start = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
    end = np.append(start[1:], n)
    at, last = anchor[start], end - 1 + WINDOW
    reached = (at - SIDE >= start, at + GRAM + SIDE <= last)
    sides = (np.where(reached[0], at - SIDE, at), np.where(reached[1], at, at - SIDE).clip(0))
    near = [np.where(r, (hashes(x, x + GRAM + SIDE) >> np.uint64(32)).astype(np.uint32) | np.uint32(1), 0) for r, x in zip(reached, sides)]
    digits = (grams[at].view(np.int64), hashes(start, last).view(np.int64), *(x.astype(np.uint32).view(np.int32) for x in near))
    return start, end - start, *digits


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows, parts = [], []
        for row, text in enumerate(frame["text"]):
            data = _bytes(text)
            for at in range(0, len(data) - WINDOW + 1, BLOCK):
                start, size, *digits = segments(data[at : at + BLOCK + WINDOW - 1])
                rows.append(np.full(len(start), row))
                parts.append((((start + at) << SIZE_BITS) + 4 * size, *digits))
        if parts:
            ids = frame["doc_id"].take(np.concatenate(rows)).reset_index(drop=True)
            columns = ("place", "first", "second", "before", "after")
            yield pd.DataFrame({"doc_id": ids} | {c: np.concatenate(p) for c, p in zip(columns, zip(*parts))})


def _windows(places: np.ndarray) -> np.ndarray:
    """All windows of segments, by their starts."""
    size = places >> 2 & 127
    return np.repeat((places >> SIZE_BITS) - np.cumsum(size) + size, size) + np.arange(size.sum())


def _open_windows(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Windows of open segments that reach ``SIDE`` bytes beyond the first digit on a repeated side."""
    found = []
    for at in range(0, len(data) - WINDOW + 1, BLOCK):
        own = places[(places >> SIZE_BITS >= at) & (places >> SIZE_BITS < at + BLOCK)]
        if len(own):
            part = data[at : at + BLOCK + WINDOW - 1]
            grams = _Hashes(part)(slice(0, len(part) - GRAM + 1), slice(GRAM, None)) >> np.uint64(20)
            start = (own >> SIZE_BITS) - at
            anchor = start + grams[start[:, None] + np.arange(WINDOW - GRAM + 1)].argmin(1)
            windows = _windows(own)
            middle, side = (np.repeat(x, own >> 2 & 127) for x in (anchor + at - SIDE, own & 3))
            found.append(windows[((windows <= middle) & (side & BEFORE > 0)) | ((windows >= middle) & (side & AFTER > 0))])
    return np.concatenate(found)


def _digest(data: np.ndarray, repeated: np.ndarray) -> tuple[int, int, int, str]:
    """Bytes, removed bytes, removed runs and the hash of what is left; ``repeated``: window starts."""
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, repeated, 1)
    np.subtract.at(edges, repeated + WINDOW, 1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()


RESULT = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
RESULT_TYPES = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results of documents without open segments; the others with their packed text and open places."""
    for frame in frames:
        rows = []
        for doc_id, text, firsts in zip(frame["doc_id"], frame["text"], frame["firsts"]):
            data = _bytes(text)
            places = np.array(firsts if firsts is not None else [], np.int64)
            places = places[(places >> SIZE_BITS) + (places >> 2 & 127) <= len(data) - WINDOW + 1]
            places, still = places[places & 3 == 0], np.sort(places[places & 3 > 0])
            repeated = np.ones(max(0, len(data) - WINDOW + 1), bool)
            repeated[_windows(places)] = False
            if len(still):
                rows.append((doc_id, None, None, None, None, zstandard.compress(data.tobytes()), still, np.packbits(repeated).tobytes()))
            else:
                rows.append((doc_id, *_digest(data, np.flatnonzero(repeated)), None, None, None))
        out = pd.DataFrame(rows, columns=["doc_id", *RESULT, "text", "still", "repeated"])
        yield out.astype(dict.fromkeys(RESULT[:3], "Int64"))


def _last_digits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows, parts = [], []
        for row, (text, still) in enumerate(zip(frame["text"], frame["still"])):
            data = np.frombuffer(zstandard.decompress(text), np.uint8)
            windows = _open_windows(data, np.asarray(still, np.int64))
            for at in range(0, len(data) - WINDOW + 1, BLOCK):
                own = windows[(windows >= at) & (windows < at + BLOCK)] if len(data) > BLOCK else windows
                part = data[at : at + BLOCK + WINDOW - 1]
                rows.append(np.full(len(own), row))
                parts.append((own, *(_Hashes(part, salt)(own - at, own - at + WINDOW).view(np.int64) for salt in (0, 1))))
        if parts:
            ids = frame["doc_id"].take(np.concatenate(rows)).reset_index(drop=True)
            yield pd.DataFrame({"doc_id": ids} | {c: np.concatenate(p) for c, p in zip(("place", "first", "second"), zip(*parts))})


def _finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, still, packed, firsts in frame[["doc_id", "text", "still", "repeated", "firsts"]].itertuples(index=False):
            data = np.frombuffer(zstandard.decompress(text), np.uint8)
            repeated = np.unpackbits(np.frombuffer(packed, np.uint8), count=len(data) - WINDOW + 1).astype(bool)
            repeated[_open_windows(data, np.asarray(still, np.int64))] = True
            firsts = np.array(firsts if firsts is not None else [], np.int64)
            repeated[firsts[firsts < len(repeated)]] = False
            rows.append((doc_id, *_digest(data, np.flatnonzero(repeated))))
        yield pd.DataFrame(rows, columns=["doc_id", *RESULT])


def _attach(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``documents`` with the array ``firsts`` of their ``place`` values."""
    own = places.groupBy("doc_id").agg(F.collect_list("place").alias("firsts")).withColumnRenamed("doc_id", "__id")
    return documents.join(own, documents["doc_id"].eqNullSafe(own["__id"]), "left").drop("__id")


def _marks(found: DataFrame) -> DataFrame:
    """Places of all first segments, and again, with their repeated sides, of those that may share windows."""
    shared = found.groupBy("first").count().filter("count > 1").select("first")
    side = lambda bit, name: F.struct(F.lit(bit).alias("side"), F.col(name).alias("digit"))
    sides = F.array(side(BEFORE, "before"), side(AFTER, "after"))
    near = found.join(shared, "first", "left_semi").select("first", "doc_id", "place", F.inline(sides)).filter("digit <> 0")
    near = stored(near, "substring-sides")
    keys = ["first", "side", "digit"]
    repeated = near.groupBy(*keys).count().filter("count > 1").select(*keys)
    still = near.join(repeated, keys, "left_semi").groupBy("doc_id", "place").agg(F.sum("side").alias("sides"))
    return found.select("doc_id", "place").union(still.select("doc_id", F.col("place") + F.col("sides")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document once repeated windows are removed.

    ``documents`` needs ``doc_id`` and ``text`` (null: empty). Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. The first place is that
    with the smallest ``doc_id``, then the smallest start; a null id comes before all others. Rows
    with the same id count as one document, whose text they should share, and return one by one. Texts shorter than a window
    stay whole.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    digits = f"doc_id {kind}, place long, first long, second long"
    texts = documents.select("doc_id", "text")
    found = texts.mapInPandas(_segments, f"{digits}, before int, after int").groupBy("first", "second")
    found = found.agg(F.min(F.struct("doc_id", "place", "before", "after")).alias("at"))
    with held(found.select("first", "at.*"), "substring-segments") as found:
        marks = stored(_marks(found), "substring-places")
    resolved = _attach(texts, marks).mapInPandas(
        _resolve, f"doc_id {kind}, {RESULT_TYPES}, text binary, still array<long>, repeated binary"
    )
    resolved = stored(resolved, "substring-passes")
    still = resolved.filter("still is not null").select("doc_id", "text", "still", "repeated")
    windows = still.mapInPandas(_last_digits, digits).groupBy("first", "second")
    windows = windows.agg(F.min(F.struct("doc_id", "place")).alias("at")).select("at.*")
    last = _attach(still, windows).mapInPandas(_finish, f"doc_id {kind}, {RESULT_TYPES}")
    return resolved.filter("still is null").select("doc_id", *RESULT).union(last)


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Removal of strings of 100 bytes that occur earlier in the ``documents`` table."""
    return remove_repeats(table(spark, folder, "documents"))
