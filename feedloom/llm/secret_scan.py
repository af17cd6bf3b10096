"""Secrets in documents, with the parts of a credential linked where they stand together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import stored

#: Kinds by rank: pattern, and the least length of the match (for ``assign``, of the value in group 2).
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {"assign": (ASSIGN, 12), "access": (r"AKIA[A-Z0-9]{14,}", 18), "hex": (r"[0-9a-f]{16,}", 16)}
#: Parts that mean little alone.
WEAK = {
    "secret": r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "identifier": r"""(?:(?i)client_id|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}|A(?:SIA|IDA|ROA)[A-Z0-9]{16}""",
    "endpoint": r"""(?i)(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""",
}
KINDS = [*BASE, *WEAK]
#: What each kind is in a credential.
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: kind for kind in WEAK}
#: Code points within which parts belong together.
REACH = 300
MASK = "[SECRET]"
#: Code points in each of the pieces that a text is cut into to be masked.
PIECE = 1024
_SPANS = "array<struct<start: int, rank: int, end: int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of non-negative numbers, those up to it combined (a running sum or maximum).

    An array that grows by one is copied each time. So values are combined in blocks of about the square root of their
    number, and then each block with what lies before it: 100,000 values take seconds instead of an hour.
    """
    def extended(so_far: Column, value: Column) -> Column:
        return F.concat(so_far, F.array(combine(F.element_at(so_far, -1), value)))

    def by_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda first: F.slice(values, first, width))
        within = F.transform(blocks, lambda block: F.aggregate(block, F.array(F.lit(0)), extended))  # each begins with a 0
        return _bound(within, joined)

    def joined(within: Column) -> Column:
        before = F.aggregate(within, F.array(F.lit(0)), lambda so_far, block: extended(so_far, F.element_at(block, -1)))
        return F.flatten(F.zip_with(within, F.slice(before, F.lit(1), F.size(within)), lambda block, carried: F.transform(
            F.slice(block, F.lit(2), F.size(block)), lambda value: combine(carried, value))))

    return _bound(values, lambda values: F.when(F.size(values) > 0, by_blocks(values)).otherwise(F.array().cast("array<int>")))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """start, rank and end of the pattern's matches, leftmost first, in code points.

    Places are added up from the lengths of the matches and of what lies between them. The text between is cut out
    only where there is a match.
    """
    def placed(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda part: part["between"] + part["found"]), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda part, end: F.struct(
            (end - part["found"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["valid"].alias("valid")))
        return F.transform(F.filter(spans, lambda span: span["valid"]), lambda span: F.struct(span["start"], span["rank"], span["end"]))

    def measured(part: Column) -> Column:
        valid = F.length(F.regexp_extract(part["found"], ASSIGN, 2)) >= BASE["assign"][1] if kind == "assign" else F.lit(True)
        return F.struct(F.length(part["between"]).alias("between"), F.coalesce(F.length(part["found"]), F.lit(0)).alias("found"),
                        (part["found"].isNotNull() & valid).alias("valid"))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), _bound(F.transform(parts, measured), placed).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def scan(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the arrays ``base`` and ``weak`` of the spans of a text column; a NULL text has none."""
    text = F.coalesce(column, F.lit(""))
    base = [_spans(text, pattern, kind) for kind, (pattern, _) in BASE.items()]
    weak = [_spans(text, pattern, kind) for kind, pattern in WEAK.items()]
    return docs.withColumns({"base": F.sort_array(F.concat(*base)), "weak": F.concat(*weak)})


def linked_parts(scanned: DataFrame, reach: int = REACH) -> DataFrame:
    """(row, linked): the weak spans of each row that stand beside the parts they need.

    A secret needs an identifier within ``reach`` code points, an identifier needs a secret, and an
    endpoint needs both. Parts are joined by row and by every stretch of text that they touch, so only neighbours
    meet, however many a long document holds, and a long part meets those at both of its ends; a weak candidate
    without its complement is dropped.
    """
    role = F.element_at(F.array(*(F.lit(ROLE[kind]) for kind in KINDS)), F.col("rank") + 1)
    weak = scanned.filter(F.size("weak") > 0)
    parts = weak.select("row", F.inline(F.concat("base", "weak"))).withColumn("role", role)
    candidates = parts.filter(F.col("rank") >= len(BASE)).withColumn("stretch", F.explode(F.sequence(
        F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach))))
    others = parts.filter(F.col("role") != "endpoint").select(
        F.col("row").alias("other_row"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
        F.col("role").alias("other_role"),
        F.explode(F.sequence(F.floor(F.col("start") / reach), F.floor(F.col("end") / reach))).alias("other_stretch"))
    near = ((F.col("row") == F.col("other_row")) & (F.col("stretch") == F.col("other_stretch"))
            & (F.col("role") != F.col("other_role"))
            & (F.col("other_start") <= F.col("end") + reach) & (F.col("other_end") >= F.col("start") - reach))
    complements = candidates.join(others, near).groupBy("row", "start", "rank", "end", "role").agg(
        F.count_distinct("other_role").alias("roles"))
    complete = F.col("roles") >= F.when(F.col("role") == "endpoint", 2).otherwise(1)
    return complements.filter(complete).groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked"))


def find_secrets(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every row of ``docs`` with ``base`` spans and ``spans``, those with the linked weak parts.

    Spans are sorted by start and then by kind. Rows are numbered in a stored table, so repeated and missing ids
    don't matter.
    """
    numbered = scan(docs, text).withColumn("row", F.monotonically_increasing_id())
    scanned = stored(numbered.select("row", "base", "weak", *columns), "secret-spans")
    alone = scanned.filter(F.size("weak") == 0).select(*columns, "base", F.col("base").alias("spans"))
    linked = F.coalesce("linked", F.array().cast(_SPANS))
    candidates = scanned.filter(F.size("weak") > 0).join(linked_parts(scanned), "row", "left")
    return alone.unionByName(candidates.select(*columns, "base", F.sort_array(F.concat("base", linked)).alias("spans")))


def _listed(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["rank"] + 1), s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, the number of spans by base kind, a SHA-256 of the base spans, and all spans as text."""
    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, ["doc_id"]).select(
        "doc_id", *map(number, BASE), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``[SECRET]`` in the place of every span; of spans that overlap only the first leaves a mask.

    The text is first cut into pieces of equal length, so that finding a place doesn't mean counting from the start.
    """
    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, start - first * PIECE + 1, end - start)).otherwise("")

    def joined(pieces: Column) -> Column:
        reached = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
        covered = F.concat(F.array(F.lit(0)), reached)  # where the spans before each one end; last, where all of them do
        end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("rank"), F.length(text).alias("end"))
        return F.array_join(F.zip_with(F.concat(spans, F.array(end)), covered, lambda span, covered: F.concat(
            between(pieces, covered, span["start"]), F.when((span["rank"] >= 0) & (span["start"] >= covered), F.lit(MASK)).otherwise(""))), "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _bound(pieces, joined)).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``[SECRET]`` in the place of every span of ``text``."""
    text = masked(F.col("document")["text"], F.col("spans"))
    documents = docs.select(F.struct(*docs.columns).alias("document"))  # so that no column clashes with those of the scan
    return find_secrets(documents, ["document"], "document.text").select(
        *(text.alias("text") if name == "text" else F.col("document")[name].alias(name) for name in docs.columns))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets of every document."""
    return report_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
