"""Secret scanner: a trigram index proposes documents, regular expressions find the spans.

Each rule's pattern gives a Boolean query over trigrams (``trigrams.trigram_query``). Postings of
the queried trigrams are intersected by aggregation, and only documents that satisfy a rule's
query are scanned by its pattern. A rule whose matches need no trigram scans every document.
Everything is built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import let, table
from clickweave.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The first three kinds are the general ones; the others are published formats of credentials.
#: Patterns mean the same in Java and in Python.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``kinds``: the indexed rules whose trigram query the document satisfies.

    ``documents`` has ``doc_id`` and ``text``. Documents that satisfy none are left out.
    """
    queries = {r.kind: trigram_query(r.pattern) or [] for r in rules}
    clauses = [(kind, n, t, len(c)) for kind, q in queries.items() for n, c in enumerate(q) for t in sorted(c)]
    grams = sorted({t for _, _, t, _ in clauses})
    text = F.lower("text")
    has = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in grams]))
    postings = documents.select("doc_id", F.explode(F.array_distinct(has)).alias("gram")).distinct()
    wanted = documents.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, size int")
    # The queries come from the rules, not from the data: a few dozen rows.
    met = postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "clause", "size").count()
    return met.filter("count = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Accepted matches of ``rule`` in ``text``, leftmost first, with their places in code points.

    Splitting at the pattern gives the text between matches, so adding up the lengths of both
    gives the places.
    """

    def placed(found: Column) -> Column:
        start = lambda acc, x: acc["at"] + x["gap"]
        end = lambda acc, x: start(acc, x) + x["length"]
        span = lambda acc, x: F.array(
            F.struct(start(acc, x).alias("start"), F.lit(rank).alias("rank"), end(acc, x).alias("end"), F.lit(rule.kind).alias("kind"))
        )
        step = lambda acc, x: F.struct(
            end(acc, x).alias("at"),
            F.when(x["kept"], F.concat(acc["spans"], span(acc, x))).otherwise(acc["spans"]).alias("spans"),
        )
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(found, begin, step, lambda acc: acc["spans"])

    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    group = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), group.alias("part"), F.split(text, rule.pattern).alias("gap")),
        lambda x: F.struct(
            F.char_length(x["gap"]).alias("gap"),
            F.coalesce(F.char_length(x["whole"]), F.lit(0)).alias("length"),
            F.coalesce(F.char_length(x["part"]) >= rule.least, F.lit(False)).alias("kept"),
        ),
    )
    return F.when(F.rlike(text, pattern), placed(found)).otherwise(F.array().cast(SPAN))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with the column ``secret_spans``, sorted by start and order of the rules.

    A span has ``start`` and ``end`` (exclusive) in code points and the rule's ``kind``; spans of
    different rules may overlap. ``documents`` needs ``doc_id`` and ``text``; all its rows and
    columns return (a column ``secret_spans`` of its own is replaced). A null or empty text has
    no spans. Rows with the same id, null included, share the index entry, which only decides
    what is scanned.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    index = candidates(documents.select("doc_id", "text"), rules).toDF("__id", "__kinds")
    text = F.coalesce("text", F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        found = _spans(text, rule, rank)
        if rule.kind in indexed:
            found = F.when(F.array_contains("__kinds", rule.kind), found).otherwise(F.array().cast(SPAN))
        spans.append(found)
    joined = documents.join(index, documents["doc_id"].eqNullSafe(index["__id"]), "left")
    return joined.withColumn("secret_spans", F.array_sort(F.concat(*spans))).drop("__id", "__kinds")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[secret]``; ``n_chars`` follows."""

    def masked(spans: Column) -> Column:
        text = F.col("text")
        tail = lambda at: F.substring(text, at + 1, F.char_length(text))
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        step = lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("[secret]")))
            .alias("out"),
        )
        return F.aggregate(spans, begin, step, lambda acc: F.concat(acc["out"], tail(acc["at"])))

    found = find_secrets(documents)
    hit = F.size("secret_spans") > 0
    found = found.withColumn("text", F.when(hit, masked(F.col("secret_spans"))).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(hit, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(*documents.columns)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts of the base kinds, a digest of their spans, all spans."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secret_spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )
