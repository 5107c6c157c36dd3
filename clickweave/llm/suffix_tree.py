"""Scores texts with a probabilistic suffix tree over bytes, beside a plain word model.

A text is read as a space and each of its lower-cased words in turn, then a line feed that ends it. The
contexts of the tree are the last bytes before a symbol, up to ``DEPTH`` of them and never from beyond the
start of a text. A context keeps a distribution of its own if the symbols after it diverge enough from
those after the next shorter context; the distribution is smoothed with that context's. Every symbol is
scored by the longest context that ends right before it.

Counts of words and of byte sequences cover all texts to learn from and are summed in Spark. Only contexts
that make up ``LEAST_SHARE`` of all symbols enter the tree, so there are at most ``DEPTH / LEAST_SHARE`` of them
however large the corpus, and tasks can hold the tree as a table of states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.llm.common import SPACES, stored, table

DEPTH = 5
LEAST_SHARE = 1e-5
END = ord("\n")
#: Bytes of text that are worked on together, to count sequences and to list words, and the most texts among them.
COUNTED_BYTES, LISTED_BYTES, SLICE_TEXTS = 1 << 21, 1 << 23, 1 << 16
#: Different byte sequences that a task counts before it hands them to Spark.
GRAMS_AT_ONCE = 1 << 21
#: Symbols that are scored one after another; all stretches of this length in a slice advance together.
STRETCH = 2048

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32
PLAIN[[ord(c) for c in SPACES]] = ord(" ")


class Tree(NamedTuple):
    """``columns`` numbers the bytes; the other two have a row for each context and a column for each number."""

    columns: np.ndarray
    log_probability: np.ndarray
    next_context: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batches`` with about ``size`` bytes of text each, or a single longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            room = size + (sizes[first - 1] if first else 0)
            last = min(max(int(np.searchsorted(sizes, room, "right")), first + 1), first + SLICE_TEXTS - 1)
            yield batch.slice(first, last - first)
            first = last


def words_of(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of every text; none for a null."""
    whole = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    _, offsets, data = whole.buffers()
    plain = PLAIN[np.frombuffer(data or b"", np.uint8)]
    parts = pc.split_pattern(pa.StringArray.from_buffers(len(whole), offsets, pa.py_buffer(plain)), " ")
    words, starts = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    real = pc.not_equal(words, "")
    counts = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return pa.ListArray.from_arrays(pa.array(counts[starts], pa.int32()), words.filter(real))


def symbols_of(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, one after another, and where each text starts."""
    texts = pc.binary_join_element_wise(" ", pc.binary_join(words, " "), "\n", "")
    whole = pa.concat_arrays([texts.cast(pa.string())])
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(whole) + 1]
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets[:-1]


def grams_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol (lowest byte) with the ``DEPTH`` symbols before it, nearest first, and how often that occurs.

    Places before the start of a text are 0.
    """
    grams, inside = symbols.astype(np.int64), np.ones(len(symbols), bool)
    past = np.concatenate((np.zeros(DEPTH - 1, np.uint8), [END], symbols)).astype(np.int64)
    for i in range(1, DEPTH + 1):
        before = past[DEPTH - i : DEPTH - i + len(symbols)] * inside
        grams |= before << 8 * i
        inside &= (before != END) & (before != 0)
    return np.unique(grams, return_counts=True)


def count_grams(documents: DataFrame) -> DataFrame:
    """``gram`` and ``n`` over all texts of ``documents``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches, COUNTED_BYTES):
            new, n = grams_of(symbols_of(words_of(batch["text"]))[0])
            grams, places = np.unique(np.concatenate((grams, new)), return_inverse=True)
            counts = np.bincount(places, np.concatenate((counts, n)), len(grams)).astype(np.int64)
            if len(grams) > GRAMS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])
                grams, counts = grams[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])

    # Sequences with the same last symbols are kept together, so that shorter ones can be summed where they are.
    end = F.col("gram").bitwiseAND(F.lit((1 << 24) - 1)).alias("end")
    found = documents.select("text").mapInArrow(counted, "gram long, n long").select(end, "gram", "n").repartition("end")
    return found.groupBy("end", "gram").agg(F.sum("n").alias("n")).drop("end")


def frequent_contexts(grams: DataFrame) -> DataFrame:
    """Contexts of every depth with at least ``LEAST_SHARE`` of all symbols, and the counts of what follows them."""
    depths = []
    for depth in range(DEPTH + 1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        real = (F.shiftright("gram", 8 * depth).bitwiseAND(F.lit(255)) != 0) | F.lit(depth == 0)
        depths.append(F.when(real, gram.bitwiseOR(F.lit(depth << 56))))
    each = grams.select(F.explode(F.array_compact(F.array(*depths))).alias("gram"), "n")
    sums = each.groupBy("gram").agg(F.sum("n").alias("n"))
    context = F.shiftright("gram", 8)
    follower = F.struct(F.col("gram").bitwiseAND(F.lit(255)).cast("int").alias("symbol"), "n")
    contexts = sums.groupBy(context.alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(follower).alias("followers")  # at most one for each byte
    )
    frequent = contexts.where(F.col("total") >= grams.agg(F.sum("n")).scalar() * LEAST_SHARE)
    depth = F.shiftright("context", 48)
    return frequent.select(depth.alias("depth"), (F.col("context") - F.shiftleft(depth, 48)).alias("context"), "total", "followers")


def build_tree(contexts: pa.Table) -> Tree:
    """Tree from ``frequent_contexts``: distributions where they diverge, and the context after each symbol."""
    contexts = contexts.sort_by([("depth", "ascending"), ("context", "ascending")]).combine_chunks()
    depth, context, total = (contexts[c].to_numpy() for c in ("depth", "context", "total"))
    lists = contexts["followers"].combine_chunks() if len(contexts) else pa.array([], contexts.schema.field("followers").type)
    followers = lists.flatten()
    symbol, n = (followers.field(i).to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(len(contexts)), pc.list_value_length(lists).to_numpy())

    seen = np.unique(symbol)
    columns = np.full(256, len(seen), np.uint16)  # all other bytes share the last column
    columns[seen] = np.arange(len(seen))
    chance = np.full((max(len(contexts), 1), len(seen) + 1), 1 / 256)
    after = np.zeros(chance.shape, np.int32)
    edges = np.searchsorted(depth, np.arange(DEPTH + 2))

    def find(keys: np.ndarray, d: int) -> np.ndarray:
        """Rows of the contexts ``keys`` of depth ``d``; -1 where there is none."""
        known = context[edges[d] : edges[d + 1]]
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        return np.where(known[at] == keys, at + edges[d], -1) if len(known) else np.full(keys.shape, -1)

    for d in range(DEPTH + 1):
        rows = np.arange(edges[d], edges[d + 1])
        if not len(rows):
            break
        shorter = find(context[rows] & ((1 << 8 * (d - 1)) - 1), d - 1) if d else np.zeros(1, np.int64)
        usual = chance[shorter]
        mine = slice(*np.searchsorted(row, [rows[0], rows[-1] + 1]))
        at, column, count = row[mine] - rows[0], columns[symbol[mine]], n[mine]
        kinds = np.bincount(at, minlength=len(rows))
        own = usual * (kinds / (total[rows] + kinds))[:, None]
        own[at, column] += count / (total[rows] + kinds)[at]
        gain = np.bincount(at, count * np.log(count / total[rows][at] / usual[at, column]), len(rows))
        diverges = 2 * gain > kinds * np.log(total[rows])
        chance[rows] = np.where(diverges[:, None] | (d == 0), own, usual)
        after[rows] = after[shorter]
        if d < DEPTH:
            longer = find(context[rows][:, None] << 8 | seen[None, :].astype(np.int64), d + 1)
            after[rows, :-1] = np.where(longer >= 0, longer, after[rows, :-1])
    return Tree(columns, np.log10(chance).astype(np.float32), after)


def score_symbols(tree: Tree, symbols: np.ndarray) -> np.ndarray:
    """Log10 probability of every symbol.

    The symbols are cut into stretches that advance side by side. Each starts ``DEPTH`` symbols early,
    which is enough to find its context.
    """
    width = tree.log_probability.shape[1]
    n = -(-len(symbols) // STRETCH)
    padded = np.full(DEPTH + n * STRETCH, tree.columns[END])
    padded[DEPTH : DEPTH + len(symbols)] = tree.columns[symbols]
    steps = np.lib.stride_tricks.sliding_window_view(padded, DEPTH + STRETCH)[::STRETCH].T.copy()
    scores, context = np.empty((STRETCH, n), np.float32), np.zeros(n, np.int64)
    for i, column in enumerate(steps):
        cell = context * width + column
        if i >= DEPTH:
            tree.log_probability.take(cell, out=scores[i - DEPTH], mode="clip")
        context = tree.next_context.take(cell).astype(np.int64)
    return scores.T.reshape(-1)[: len(symbols)]


#: Rows of a slice: one for each different word (``code`` to ``learnt``), one for each text (``place`` on), and one that
#: holds for all words, in order of their codes, how often they occur (``sizes``) and in which texts (``places``).
LISTED = (
    "slice long, code int, word string, learnt long, sizes binary, places binary, "
    "place int, held_out boolean, n_tokens long, score double"
)


def list_words(documents: DataFrame, tree) -> DataFrame:
    """Rows of ``LISTED`` for ``documents`` (``doc_id``, ``text``, ``held_out``); texts are scored with the broadcast ``tree``."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, LISTED_BYTES), task):

            def rows(n: int, **columns) -> pa.RecordBatch:
                whole = {"slice": np.full(n, number), **columns}
                return pa.RecordBatch.from_arrays([pa.array(whole[f.name], f.type) if f.name in whole else pa.nulls(n, f.type) for f in schema], schema=schema)

            words, size = words_of(batch["text"]), len(batch)
            symbols, starts = symbols_of(words)
            scores = np.add.reduceat(score_symbols(tree.value, symbols), starts, dtype=np.float64)
            lengths = words.value_lengths().to_numpy()
            coded = pc.dictionary_encode(words.flatten())
            kinds = len(coded.dictionary) + 1  # the last one is the end of a text
            codes = np.concatenate((coded.indices.to_numpy(), np.full(size, kinds - 1, np.int32)))
            texts = np.concatenate((np.repeat(np.arange(size, dtype="<u2"), lengths), np.arange(size, dtype="<u2")))
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            yield rows(
                kinds,
                code=np.arange(kinds),
                word=pa.concat_arrays([coded.dictionary, pa.array(["\n"])]),
                learnt=np.bincount(codes[~held_out[texts]], minlength=kinds),
            )
            sizes = np.bincount(codes, minlength=kinds).astype("<i4")
            yield rows(1, sizes=[sizes.tobytes()], places=[texts[np.argsort(codes, kind="stable")].tobytes()])
            yield rows(
                size,
                place=np.arange(size),
                held_out=batch["held_out"],
                n_tokens=lengths.astype(np.int64) + 1,
                score=scores,
                doc_id=batch["doc_id"],
            )

    columns = f"{LISTED}, doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return documents.select("doc_id", "text", "held_out").mapInArrow(listed, columns)


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under the tree (``score``) and under the word model (``base_score``).

    ``documents`` has ``doc_id``, ``text`` and ``held_out``; rows held out are scored, not learnt from. A null text is
    empty and has one token, its end. Repeated rows and null ids are texts of their own. The word model
    adds half an occurrence to every word and to one unknown word. Further columns: ``n_tokens``, ``n_known`` (tokens
    that occur in the texts to learn from) and ``train_tokens`` (tokens there). With nothing to learn
    from, all bytes are equally likely. A table without rows gives none.
    """
    spark = documents.sparkSession
    grams = stored(count_grams(documents.where(~F.col("held_out"))), "grams")
    tree = spark.sparkContext.broadcast(build_tree(frequent_contexts(grams).toArrow()))
    rows = stored(list_words(documents, tree), "words")
    word = Window.partitionBy("word")
    words = rows.where(F.col("word").isNotNull()).select(
        "slice", "code", F.sum("learnt").over(word).alias("n"), (F.min("slice").over(word) == F.col("slice")).alias("first")
    )
    words = stored(words.where("n > 0"), "counts")
    once = words.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)))
    learnt, kinds = once.first()
    unit = np.log10(learnt + 0.5 * (kinds + 1))

    def summed(part: pa.Table) -> pa.Table:
        """Word scores of the texts of a slice."""
        texts = part.filter(pc.is_valid(part["place"])).sort_by("place")
        whole, counted = (part.filter(pc.is_valid(part[column])) for column in ("places", "code"))
        each, places = (np.frombuffer(whole[column][0].as_py(), kind) for column, kind in (("sizes", "<i4"), ("places", "<u2")))
        n = np.zeros(len(each), np.int64)
        n[counted["code"].to_numpy()] = counted["n"].to_numpy()
        known = np.bincount(places, np.repeat(n > 0, each), len(texts)).astype(np.int64)
        base = np.bincount(places, np.repeat(np.log10(n + 0.5) - unit, each), len(texts))
        return pa.table({
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": texts["n_tokens"],
            "n_known": known,
            "train_tokens": np.full(len(texts), learnt),
            "base_score": base,
            "score": texts["score"],
        })

    texts = rows.where(F.col("word").isNull()).drop("code", "word", "learnt")
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return words.drop("first").unionByName(texts, allowMissingColumns=True).groupBy("slice").applyInArrow(summed, columns)


def probability_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table; a fifth of it, by a hash of the id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_documents(table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold == 1, F.lit(False))))
