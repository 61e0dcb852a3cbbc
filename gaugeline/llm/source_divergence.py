"""How far the sources of a language differ in the words they use.

Documents are grouped by language and source. Each language keeps the terms that stand in
enough of its documents. A group gives each kept term a smoothed share of its words, an
integer in billionths, and two reports compare these shares exactly:

- ``pair``: for two sources of a language, the shares' absolute differences summed over all
  kept terms, whether both, one or neither of the sources uses them;
- ``term``: for a source, the terms it uses clearly more than its language on the whole.

Terms are runs of letters A-Z, a-z and characters outside ASCII; only A-Z are lower-cased.

Each group's counts are arrays of (term id, count), sorted by term id and cut into blocks of a
fixed number of ids. For every unordered pair of sources and block, one row holds both arrays.
The shorter array is searched in the longer, so overlaps cost little when one side is small;
terms of one side and of neither are priced by the share of a count of zero. The order of the
two sources doesn't matter, so one comparison serves both.

Null texts, languages and sources count as empty strings. A group without terms takes part
with counts of zero. Repeated rows count each time. An empty table gives no rows. Other columns
are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.ordering import number_rows
from gaugeline.session import materialize

BLOCK_TERMS = 1024       # term ids in a block: bounds the arrays that a task compares at once
PAIR_ROWS = 500          # rows compared at a time
HELD_TERMS = 400_000     # a task holds about so many counts before it passes them on
SCALE = 1_000_000_000
SMOOTHING = 5
# Letters of terms as lower case, all else as a space.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by (lang, source, term): occurrences and documents; the term '' marks a group."""
    seen, uses, documents, held = set(), defaultdict(Counter), defaultdict(Counter), 0

    def batch() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, counts in uses.items() for term, n in counts.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["lang", "source", "term", "n", "docs"])

    for part in batches:
        for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            group = lang, source
            if group not in seen:
                seen.add(group)
                uses[group][b""] = 0
            own = Counter(text.translate(_TERM_BYTES).split())
            before = len(uses[group])
            uses[group].update(own)
            documents[group].update(own.keys())
            held += len(uses[group]) - before
            if held > HELD_TERMS:
                yield batch()
                uses.clear()
                documents.clear()
                held = 0
    yield batch()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences), docs (documents with the term).

    Every group also has a row with the term '' and n = 0.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(_count_terms, "lang string, source string, term binary, n bigint, docs bigint")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count, total: str, terms: str):
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    part = F.expr(f"CAST({count} AS decimal(20,0)) + {SMOOTHING}") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, F.expr(f"CAST({total} + {SMOOTHING} * {terms} AS decimal(20,0))"))


def _difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], none_a: int, none_b: int, terms: int) -> int:
    """Summed differences of two groups' shares over a block of ``terms`` terms.

    ``a`` and ``b`` are sorted ids and the shares of the terms a group uses; ``none_a`` and
    ``none_b`` are the shares of terms it doesn't use.
    """
    if len(a[0]) > len(b[0]):
        a, b, none_a, none_b = b, a, none_b, none_a
    place = np.searchsorted(b[0], a[0])
    both = np.zeros(len(a[0]), bool)
    inside = place < len(b[0])
    both[inside] = b[0][place[inside]] == a[0][inside]
    shared = b[1][place[both]]
    overlap = np.abs(a[1][both] - shared).sum()
    only_a = np.abs(a[1][~both] - none_b).sum()
    only_b = np.abs(b[1] - none_a).sum() - np.abs(shared - none_a).sum()
    absent = terms - len(a[0]) - len(b[0]) + len(shared)
    return int(overlap + only_a + only_b + absent * abs(none_a - none_b))


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAIR_ROWS):
            rows = batch.slice(start, PAIR_ROWS)
            sides = [[(ids.values.to_numpy(), shares.values.to_numpy())
                      for ids, shares in zip(rows.column(f"ids_{k}"), rows.column(f"shares_{k}"), strict=True)] for k in "ab"]
            none = [rows.column(f"none_{k}").to_pylist() for k in "ab"]
            values = [_difference(*row) for row in zip(*sides, *none, rows.column("terms").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("lang", "source_a", "source_b")), pa.array(values, pa.int64())],
                                             ["lang", "source_a", "source_b", "value"])


def _pair_values(groups: DataFrame, uses: DataFrame, blocks: DataFrame) -> DataFrame:
    """lang, source_a, source_b, value for every unordered pair of a language's sources."""
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrays = (uses.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("u"))
              .select("lang", "source", "block", F.col("u.id").alias("ids"), F.col("u.share").alias("shares")))
    # A group has a row for every block of its language, so no pair is missed.
    none = F.array().cast("array<bigint>")
    rows = (groups.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left")
            .select("lang", "block", "terms", "source", "none", F.coalesce("ids", none).alias("ids"), F.coalesce("shares", none).alias("shares"))
            .repartition(tasks, "lang", "block"))
    a, b = (rows.select("lang", "block", *(["terms"] if k == "a" else []),
                        *(F.col(c).alias(f"{c}_{k}") for c in ("source", "none", "ids", "shares"))) for k in "ab")
    return (a.join(b.hint("merge"), ["lang", "block"]).where("source_a < source_b").drop("block")
            .mapInArrow(_compare_pairs, "lang string, source_a string, source_b string, value bigint")
            .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Both reports as rows (lang, source, part, item, value, rank).

    ``pair`` rows list the other sources of the language, ``term`` rows the ``top_terms`` terms
    with the largest surplus; ranks go from 1 by falling value, then by item. A term is kept if
    ``least_docs`` documents of its language have it.
    """
    counts = materialize(term_counts(docs), "term-counts")
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "lang_n"))
    kept = materialize(number_rows(kept, [F.col("lang"), F.col("term")], "id")
                       .withColumn("block", F.expr(f"id div {BLOCK_TERMS}")), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("lang_terms"), F.sum("lang_n").alias("lang_total"))
    uses = materialize(counts.where("n > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "id", "block"), "kept-counts")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("lang_terms", F.lit(0)).alias("lang_terms"), "lang_total"), "groups")

    shares = uses.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "lang_terms"))
    terms = (shares.withColumn("value", F.col("share") - _share("lang_n", "lang_total", "lang_terms")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    with_terms = groups.where("lang_terms > 0").select("lang", "source", _share("0", "total", "lang_terms").alias("none"))
    blocks = kept.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    found = materialize(_pair_values(with_terms, shares, blocks), "pairs")
    # Languages that keep no term have pairs, too; their value is 0.
    bare = groups.where("lang_terms = 0").select("lang", "source")
    found = found.unionByName(bare.withColumnRenamed("source", "source_a").join(bare.withColumnRenamed("source", "source_b"), "lang")
                              .where("source_a < source_b").withColumn("value", F.lit(0).cast("bigint")))
    pairs = found.select("lang", F.explode(F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                                                   F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("p"), "value")
    pairs = pairs.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
