"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text, so a document is judged in the task that
reads it, without a shuffle or Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import SPACES, let, table

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by at this are an a from or "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des en un une du que est pour dans qui sur pas au ce il avec "
    "el los las y que de en un una por con no para es se del al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie within ``low`` and ``high``, for texts of at least ``words`` words."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    words: int = 0


#: Measures are listed in ``measures``; shares are of words, characters or lines as named there.
RULES = (
    Rule("word_length", "mean_word_length", 2, 14),
    Rule("symbols", "symbols_per_word", high=0.3),
    Rule("exclamations", "exclamations_per_word", high=0.3),
    Rule("capitals", "capital_share", high=0.5, words=20),
    Rule("stop_words", "stop_words", low=1, words=50),
    Rule("repeated_lines", "repeated_line_share", high=0.4),
    Rule("ellipsis_lines", "ellipsis_line_share", high=0.5),
)


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    """Words of ``text``, separated by ASCII white space."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """Number of words within windows of ``WINDOW`` words that occur at least twice."""

    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = lambda x, k, step: F.coalesce(F.get(p, k + step)["h"] == x["h"], F.lit(False))
            twice = F.filter(p, lambda x, k: same(x, k, -1) | same(x, k, 1))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        begin = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last"))
        return F.aggregate(let(placed, starts), begin, step, lambda acc: acc["n"])

    def count(w: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window)
        some = lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g))
        return F.when(F.size(w) < WINDOW, 0).otherwise(let(grams, some))

    return let(words, count)


def measures(text: Column) -> dict[str, Column]:
    """Counts of a non-null text, by name; all are 0 for an empty text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    stops = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    chars = F.char_length(text)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_intersect(w, stops)).alias("stop_words"),
        )

    def of_lines(x: Column) -> Column:
        ellipsis = F.filter(x, lambda line: F.btrim(line, F.lit(SPACES)).endswith("...") | F.btrim(line, F.lit(SPACES)).endswith("…"))
        return F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            F.size(ellipsis).alias("n_ellipsis_lines"),
        )

    return {
        "words": let(words_of(text), of_words),
        "lines": let(lines, of_lines),
        "word_chars": _without(text, SPACES),
        "n_symbols": chars - _without(text, SYMBOLS),
        "n_exclamations": chars - _without(text, "!"),
        "n_capitals": chars - _without(text, CAPITALS),
    }


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, failed rules and verdict of every row of ``documents`` (``doc_id`` and ``text``).

    A null or empty text has no words and fails the base rule (under 10 words, or over a fifth of
    the words in repeated windows). Rows are judged one by one: repeated rows and null ids are
    returned as they come, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.struct(*[c.alias(n) for n, c in measures(text).items()]).alias("m"))
    n_words, n_lines = F.col("m.words.n_words"), F.col("m.lines.n_lines")
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count), of), F.lit(0.0))
    value = {
        "mean_word_length": per("m.word_chars", n_words),
        "symbols_per_word": per("m.n_symbols", n_words),
        "exclamations_per_word": per("m.n_exclamations", n_words),
        "capital_share": per("m.n_capitals", F.col("m.word_chars")),
        "stop_words": F.col("m.words.stop_words"),
        "repeated_line_share": per("m.lines.n_dup_lines", n_lines),
        "ellipsis_line_share": per("m.lines.n_ellipsis_lines", n_lines),
    }
    failed = [
        F.when((n_words >= r.words) & ~value[r.measure].between(r.low, r.high), F.lit(r.name)) for r in rules
    ]
    repeats = F.col("m.words.n_repeat_words")
    base_failed = (n_words < 10) | (100 * repeats.cast("long") > 20 * n_words.cast("long"))
    return found.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        F.col("m.word_chars").cast("long").alias("word_chars"),
        F.col("m.n_symbols").cast("long").alias("n_symbols"),
        F.col("m.lines.n_dup_lines").cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*failed)).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every row of the ``documents`` table."""
    return judge(table(spark, folder, "documents"))
