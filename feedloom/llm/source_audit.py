"""How far the sources of a language differ in their words, and which words set each source apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.session import stored

GROUP = ["lang", "source"]
#: Shares are whole numbers out of this many.
UNIT = 1_000_000_000
#: Bytes of one text that a task splits at once, and counted terms that it holds before it passes them on.
BYTES_AT_ONCE, TERMS_HELD = 1 << 22, 500_000
#: Terms of a language whose shares one task compares between all sources at once.
TERMS_AT_ONCE = 1000

#: Bytes of a term as they are, A-Z in lower case, all other ASCII signs as a space.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded length: runs of ASCII letters and of signs outside ASCII."""
    data, start = text.encode("utf-8", "replace").translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each group has a term, and in how many documents.

    Tasks add up their own terms first, so a source that fills the corpus sends one row for each task and term.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, in_docs) in seen.items():
                if n:
                    yield pd.DataFrame({"lang": lang, "source": source, "term": [term.decode() for term in n],
                                        "n": list(n.values()), "docs": [in_docs[term] for term in n]})
            seen.clear()

        for batch in batches:
            for lang, source, text in batch.itertuples(index=False):
                n, in_docs = seen.setdefault((lang, source), (Counter(), Counter()))
                distinct: set[bytes] = set()
                for terms in _terms(text):
                    n.update(terms)
                    distinct.update(terms)
                in_docs.update(distinct)
            if sum(len(n) for n, _ in seen.values()) > TERMS_HELD:
                yield from rows()
        yield from rows()

    found = docs.select(*GROUP, "text").mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, smoothing: int) -> F.Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, as an exact whole number from 1."""
    return F.expr(f"1 + (cast({n} + {smoothing} as decimal(20, 0)) * {UNIT}) div ({total} + {smoothing} * terms)")


def _typical_terms(postings: DataFrame, totals: DataFrame, smoothing: int, top: int) -> DataFrame:
    """The ``top`` terms of each group whose share lies most above that of the whole language.

    Terms with the same count in the group and in the language have the same value, so they are one cell. Cells are
    valued and ranked by how many terms lie before them; only terms of cells that reach the top are ranked one by one.
    """
    cells = (postings.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("cell")).join(totals, GROUP)
             .withColumn("value", _share("n", "total", smoothing) - _share("lang_n", "lang_total", smoothing))
             .filter("value > 0"))
    earlier = Window.partitionBy(*GROUP).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (cells.groupBy(*GROUP, "value").agg(F.sum("cell").alias("cell"))
              .withColumn("before", F.coalesce(F.sum("cell").over(earlier), F.lit(0))).filter(F.col("before") < top))
    reached = cells.drop("cell").join(levels.drop("cell"), [*GROUP, "value"]).select(*GROUP, "n", "lang_n", "value", "before")
    order = Window.partitionBy(*GROUP, "value").orderBy("term")
    ranked = postings.join(reached, [*GROUP, "n", "lang_n"]).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
    return (ranked.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= top)
            .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _source_distances(postings: DataFrame, totals: DataFrame, smoothing: int) -> DataFrame:
    """The other sources of each group's language, farthest first, by the sum of all differences between their shares.

    The terms of a language are dealt to blocks. In a block, terms with the same counts in all sources are one cell.
    """
    most = totals.agg(F.max("terms")).first()[0] or 0
    blocks = -(-most // TERMS_AT_ONCE) or 1
    absent = totals.select(*GROUP, F.lit(None).cast("string").alias("term"),
                           F.when(F.col("terms") > 0, _share("0", "total", smoothing)).otherwise(0).alias("share"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    present = (postings.join(totals.select(*GROUP, "total", "terms"), GROUP)
               .select(*GROUP, "term", _share("n", "total", smoothing).alias("share"),
                       F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        without = block[block["term"].isna()].sort_values("source")
        names, found = without["source"].to_numpy(), block[block["term"].notna()]
        rows, terms = pd.factorize(found["term"])
        shares = np.tile(without["share"].to_numpy(np.int64), (len(terms), 1))
        shares[rows, pd.Index(names).get_indexer(found["source"])] = found["share"]
        shares, times = np.unique(shares, axis=0, return_counts=True)
        parts = []
        for i, name in enumerate(names):
            apart = (np.abs(shares - shares[:, i:i + 1]) * times[:, None]).sum(axis=0)
            parts.append(pd.DataFrame({"lang": block["lang"].iloc[0], "source": name, "item": names, "value": apart}).drop(index=i))
        return pd.concat(parts)

    apart = (present.unionByName(absent).groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
             .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return apart.select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value and rank.

    Part ``pair`` lists for every (lang, source) the other sources of the language by the sum of the differences between
    their terms' shares. Part ``term`` lists the ``top`` terms that are more frequent in the source than in the
    language. Terms are runs of letters; a language keeps those found in at least ``min_docs`` of its documents. Shares
    are smoothed, exact whole numbers out of a thousand million. Equal values are ranked by item in UTF-8 order.

    NULL text, lang and source count as empty. Groups without kept terms, or of a language that keeps none, have
    pairs (of value 0 in the latter case) and no terms. Repeated rows count each time. An empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts = stored(term_counts(texts), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= min_docs).drop("docs"))
    postings = stored(counts.join(kept, ["lang", "term"]).select(*GROUP, "term", "n", "lang_n"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sums = postings.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    totals = stored(texts.select(*GROUP).distinct().join(sums, GROUP, "left").join(languages, "lang", "left").na.fill(0), "group-totals")
    return _source_distances(postings, totals, smoothing).unionByName(_typical_terms(postings, totals, smoothing, top))


def run_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
