"""Benchmark decontamination: every passage of the corpus queries an index of test items.

Items are scored with BM25, as the share of an item's own BM25 weight whose words a passage
holds. The index prunes as block-max WAND does: a passage is skipped if it has none of the words
without which no item reaches the threshold, then blocks of items whose summed block maxima stay
below it, and only the rest is scored. Retrieved items count as leaked once their question and
answer are verified in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import stored, table, without

LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
#: Blocks of one index, and about how many different item texts it holds; more take further passes.
BLOCKS = 32
INDEX_ITEMS = 20_000
#: Shortest step between passages, in words; a passage has two steps.
LEAST_STEP = 64
#: Letters of scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, kana, Han); each counts as a word.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
SENTENCE = re.compile(r"(?<=[.?!])\s+|\n+")
FOUND = "score double, question_overlap double, answer_overlap double, first_word long"


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of ``text`` up to its last sentence or line, and of that; one sentence or
    a text too short for a shingle is all question."""
    parts = [w for part in SENTENCE.split(text) if (w := WORD.findall(part.lower()))]
    if sum(map(len, parts)) < SHINGLE_WORDS:
        return [w for part in parts for w in part], []
    return [w for part in parts[: max(1, len(parts) - 1)] for w in part], parts[-1] if len(parts) > 1 else []


def _windows(words: list, size: int) -> set[tuple]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


class ItemIndex:
    """Postings of a set of items by word, with the weight of each word in each item."""

    def __init__(self, items: list[tuple], frequency: dict[str, int], total: int, mean_words: float):
        """``items``: id, question words and answer words; ``frequency``: items that hold a word."""
        self.items = items
        self.words: dict[str, int] = {}
        self.step = max([LEAST_STEP, *(len(q) + len(a) for _, q, a in items)])
        rows = []
        needed = set()
        for k, (_, question, answer) in enumerate(items):
            words = question + answer
            counts = {w: words.count(w) for w in set(words)} if len(words) < 200 else pd.Series(words).value_counts().to_dict()
            norm = K1 * (1 - B + B * len(words) / mean_words)
            idf = lambda w: np.log(1 + (total - frequency[w] + 0.5) / (frequency[w] + 0.5))
            weights = {w: idf(w) * n * (K1 + 1) / (n + norm) for w, n in counts.items()}
            mass = sum(weights.values())
            light = 0.0
            # Shortest words first, so that the words that a passage needs are long, and rare in any text.
            for w in sorted(weights, key=lambda w: (len(w), w)):
                at = self.words.setdefault(w, len(self.words))
                rows.append((at, k, weights[w] / mass))
                light += weights[w] / mass
                if light >= LEAST_SCORE - 1e-9:  # the shorter words alone can't reach the threshold
                    needed.add(at)
        self.needed = np.zeros(len(self.words) + 1, bool)
        self.needed[list(needed)] = True
        rows.sort()
        self.term, self.item = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        self.weight = np.array([r[2] for r in rows])
        self.first = np.searchsorted(self.term, np.arange(len(self.words) + 1))
        self.block = np.arange(len(items)) * BLOCKS // len(items)
        self.most = np.zeros((len(self.words), BLOCKS), np.float32)
        np.maximum.at(self.most, (self.term, self.block[self.item]), self.weight)

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least ``LEAST_SCORE`` for the distinct word numbers ``terms``."""
        live = self.most[terms].sum(0) >= LEAST_SCORE - 1e-3
        if not live.any():
            return []
        sizes = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = at[live[self.block[self.item[at]]]]
        scores = np.bincount(self.item[at], self.weight[at])
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= LEAST_SCORE - 1e-9)]

    def search(self, text: str) -> Iterator[tuple]:
        """Leaked items of ``text``: id, score, overlap of question and answer, first word."""
        words = WORD.findall(text.lower())
        number = self.words.get
        numbers = np.array([number(w, -1) for w in words], np.int64)
        marks = np.flatnonzero(self.needed[numbers])
        last = max(0, -(-len(words) // self.step) - 2)
        turns = np.unique(np.concatenate((marks // self.step, marks // self.step - 1)))
        best: dict[int, tuple] = {}
        for turn in np.unique(np.clip(turns, 0, last)).tolist():
            start, end = turn * self.step, (turn + 2) * self.step
            terms = np.unique(numbers[start:end])
            for k, value in self.retrieve(terms[terms >= 0]):
                item, question, answer = self.items[k]
                passage = words[start:end]
                size = min(SHINGLE_WORDS, len(question))
                asked = _windows(question, size)
                asked_share = len(asked & _windows(passage, size)) / len(asked)
                answer_share = len(set(answer) & set(passage)) / len(set(answer)) if answer else asked_share
                if min(asked_share, answer_share) >= LEAST_OVERLAP and (k not in best or best[k][1] < value):
                    best[k] = (item, value, asked_share, answer_share, start)
        yield from best.values()


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a ``benchmark`` item (``item_id``, ``text``) that it contains.

    Items with the same words are searched once, and each of them is returned. Returns ``doc_id``, ``item_id``,
    ``score``, ``question_overlap``, ``answer_overlap`` and ``first_word``, the word at which the best passage begins.
    Items under five words are found as a whole, word for word; leave out those too common to be evidence.
    Items without words are never found. A letter of a script without spaces is a word; null texts are
    empty; repeated documents are searched one by one.
    """
    items = _split_items(benchmark)
    found = _leaked_texts(documents, items)
    return found.join(items.select("item_id", "item_text"), "item_text").select("doc_id", "item_id", *found.columns[2:])


def _split_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of the items to search; ``item_text`` is the same for the same words."""
    item_kind = benchmark.schema["item_id"].dataType.simpleString()

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [question_and_answer(t or "") for t in frame["text"]]
            yield pd.DataFrame({"item_id": frame["item_id"], "question": [q for q, _ in parts], "answer": [a for _, a in parts]})

    items = benchmark.select("item_id", "text").mapInPandas(split, f"item_id {item_kind}, question array<string>, answer array<string>")
    items = items.filter(F.size("question") > 0)
    joined = F.concat_ws("\n", F.concat_ws(" ", "question"), F.concat_ws(" ", "answer"))
    return stored(items.withColumn("item_text", F.sha2(joined, 256)), "benchmark-items")


def _leaked_texts(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an ``item_text`` that it contains.

    Different texts are indexed ``INDEX_ITEMS`` at a time with word frequencies of all items, and
    the documents are read once for each index.
    """
    spark = documents.sparkSession
    id_kind = documents.schema["doc_id"].dataType.simpleString()
    words = F.concat("question", "answer")
    texts = stored(items.drop("item_id").dropDuplicates(["item_text"]), "benchmark-texts")
    total, mean_words = items.agg(F.count("*"), F.coalesce(F.avg(F.size(words)), F.lit(1.0))).first()
    frequency = items.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count()
    columns = f"doc_id {id_kind}, item_text string, {FOUND}"
    found = spark.createDataFrame([], columns)
    passes = -(-texts.count() // INDEX_ITEMS)
    for k in range(passes):
        own = texts.filter(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == k)
        rows = sorted((r["item_text"], r["question"], r["answer"]) for r in own.collect())
        used = own.select(F.explode(words).alias("word")).distinct()
        counts = {r["word"]: r["count"] for r in frequency.join(used, "word").collect()}
        if rows:
            index = spark.sparkContext.broadcast(ItemIndex(rows, counts, total, mean_words))
            found = found.union(_search(documents, index, columns))
    return found


def _search(documents: DataFrame, index, columns: str) -> DataFrame:
    names = [c.split(" ")[0] for c in columns.split(", ")]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, *hit) for i, t in zip(frame["doc_id"], frame["text"]) if t for hit in index.value.search(t)]
            yield pd.DataFrame(rows, columns=names)

    return documents.select("doc_id", "text").mapInPandas(search, columns)


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain an item of ``benchmark``."""
    leaked = stored(_leaked_texts(documents, _split_items(benchmark)).select("doc_id").distinct(), "leaked-ids")
    return without(documents, leaked, "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in the ``documents`` table."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
