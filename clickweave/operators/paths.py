"""Page paths that many sessions share, however long a session is.

A path can only be common if enough sessions are as long as it is, which bounds the length ``k`` of all common
paths. Steps of a session that no path of up to ``k`` steps depends on are left out, so that a session with a
large share of all events shrinks to a short sequence, piece by piece in many tasks. The short sequences of all
sessions then go through prefix-projected pattern growth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.events import lowercase
from clickweave.operators.sessions import with_event_time
from clickweave.workspace import checkpointed

#: A path is common if one in so many sessions contains it.
ONE_IN = 20
#: Steps of a session that a task holds before it leaves out those that do not matter.
BLOCK = 2048


def essential_steps(steps: list[int], kinds: int, longest: int) -> list[int]:
    """``steps`` without those that no path of up to ``longest`` steps depends on.

    ``kinds`` is the number of different steps. A step is reached from either end by jumping to the next
    step of some kind, again and again; it matters only if the fewest jumps from both ends together are at
    most ``longest + 1``. Sequences shortened this way may be joined and shortened again.
    """
    jumps, from_start = np.ones(kinds, np.int64), []
    for step in steps:
        from_start.append(here := int(jumps[step]))
        np.minimum(jumps, here + 1, out=jumps)
        jumps[step] = here + 1
    jumps, kept = np.ones(kinds, np.int64), []
    for step, before in zip(reversed(steps), reversed(from_start)):
        here = int(jumps[step])
        if before + here <= longest + 1:
            kept.append(step)
            np.minimum(jumps, here + 1, out=jumps)
            jumps[step] = here + 1
    return kept[::-1]


def changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; missing values are equal."""
    here, before = column.slice(1), column.slice(0, len(column) - 1)
    differ = pc.coalesce(pc.not_equal(here, before), pc.xor(pc.is_null(here), pc.is_null(before)))
    return differ.to_numpy(zero_copy_only=False)


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str | None, list[int]]]:
    """Sorted events as ``part``, the session that begins (None if the last one goes on) and up to ``BLOCK`` steps.

    Copies of an event have the same time and stand next to each other; they count once.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if last is None else pa.concat_batches([last, batch])
        begins = changes(rows["session_id"])
        differs = begins | changes(rows["event_time"]) | changes(rows["event_id"])
        if last is None:
            begins, differs = np.append(True, begins), np.append(True, differs)
        last = batch.slice(batch.num_rows - 1)
        part, steps = batch["part"][0].as_py(), batch["step"].to_numpy()[differs].tolist()
        starts = np.flatnonzero(begins[differs]).tolist()
        sessions = batch["session_id"].take(pa.array(np.flatnonzero(begins))).to_pylist()
        for session, start, end in zip([None, *sessions], [0, *starts], [*starts, len(steps)]):
            for at in range(start, end, BLOCK):
                yield part, session if at == start else None, steps[at : min(at + BLOCK, end)]


def session_sequences(steps: DataFrame, kinds: int, longest: int) -> DataFrame:
    """``session_id`` and its ``steps`` in order, without those that do not matter for paths up to ``longest``.

    ``steps`` has ``session_id``, ``event_time``, ``event_id`` and the number ``step``, below ``kinds``. Ranges of
    sessions and times are spread over the tasks, so several tasks share a session with very many events.
    """
    schema = pa.schema([("session_id", pa.string()), ("part", pa.int32()), ("nth", pa.int32()), ("steps", pa.list_(pa.int32()))])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        session, part, nth, held = None, None, 0, []
        for part, begun, more in stretches(batches):
            if begun is not None:
                if held:
                    yield session, part, nth, held
                session, nth, held = begun, 0, []
            held += more
            if len(held) > BLOCK:
                held = essential_steps(held, kinds, longest)
            if len(held) > BLOCK:
                yield session, part, nth, held
                nth, held = nth + 1, []
        if held:
            yield session, part, nth, held

    def shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = parts(batches)
        while some := list(islice(found, 1024)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    @F.pandas_udf("array<int>")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(lambda own: essential_steps(list(own), kinds, longest) if len(own) > BLOCK else own)

    order = ["session_id", "event_time", "event_id"]
    ranged = steps.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = ranged.select("session_id", F.spark_partition_id().alias("part"), "event_time", "event_id", "step")
    pieces = columns.mapInArrow(shortened, "session_id string, part int, nth int, steps array<int>")
    # Ranges ascend with their numbers; a session has one entry per task that met it.
    course = F.array_sort(F.collect_list(F.struct("part", "nth", "steps")))
    whole = pieces.groupBy("session_id").agg(F.flatten(F.transform(course, lambda p: p["steps"])).alias("steps"))
    return whole.select("session_id", joined("steps").alias("steps"))


def frequent_page_sequences(events: DataFrame) -> DataFrame:
    """Ordered paths of page categories that at least one in ``ONE_IN`` sessions contain, other steps in between allowed.

    A session's events are ordered by time, then ``event_id``, and copies count once. Events without a session
    or a valid time are left out; a missing category is ``unknown``. No such event gives no rows.
    """
    timed = with_event_time(events).where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    category = F.coalesce(lowercase("page_category"), F.lit("unknown"))
    steps = checkpointed(timed.select("session_id", "event_time", "event_id", category.alias("category")))
    seen = checkpointed(steps.groupBy("session_id", "category").agg(F.count(F.lit(1)).alias("n")))
    sessions = seen.agg(F.count_distinct("session_id")).first()[0]
    least = -(-sessions // ONE_IN)
    # At most ONE_IN times as many as a session has on average.
    common = seen.groupBy("category").count().where(F.col("count") >= least).orderBy("category")
    names = [r["category"] for r in common.collect()] if sessions else []
    if not names:
        return events.sparkSession.createDataFrame([], "path array<string>, sessions bigint, support double")
    known = F.array(*map(F.lit, names))
    lengths = seen.where(F.array_contains(known, F.col("category"))).groupBy("session_id").agg(F.sum("n").alias("length"))
    # One row per different length; copies of events only make the bound looser.
    by_length = lengths.groupBy("length").count().withColumn("as_long", F.sum("count").over(Window.orderBy(F.desc("length"))))
    used, longest = by_length.agg(F.sum("count"), F.max(F.when(F.col("as_long") >= least, F.col("length")))).first()
    numbered = steps.withColumn("step", F.array_position(known, F.col("category")).cast("int") - 1).where("step >= 0")
    sequences = session_sequences(numbered.drop("category"), len(names), longest)
    # Half a session less than the least number, since the share is not exact as a fraction.
    growth = PrefixSpan(minSupport=(least - 0.5) / used, maxPatternLength=longest, sequenceCol="sequence")
    # Kept, since pattern growth reads the sequences several times.
    sequences = checkpointed(sequences.select(F.transform("steps", lambda s: F.array(s)).alias("sequence")))
    found = growth.findFrequentSequentialPatterns(sequences)
    path = F.transform("sequence", lambda s: F.get(known, s[0]))
    return found.select(path.alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / sessions).alias("support"))
