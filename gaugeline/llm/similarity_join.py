"""Near-duplicate classes of documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct shingles overlap by ``threshold`` or more.
The join is exact: it uses multi-match prefixes, never samples or caps.

If two sets are similar enough, then for every m their prefixes, in one global order and m - 1
shingles longer than the plain prefix, share at least m shingles. The work runs in stages:

1. Equal sets become one representative, however many copies there are.
2. Screening: prefixes in hash order, with shingles that a sample shows to be common placed
   last. A longer document has a longer prefix and must share more of it. Most documents drop
   out here, having shared too little with anyone.
3. For the rest, exact document frequencies give a rarest-first order. In each prefix
   shingle's list one pivot, the document with the most common shingles, stands for the list:
   similar documents always meet under some pivot. So lists grow no pairs.
4. Under a pivot, documents are compared. The larger the group, the dearer its candidates, so
   prefixes get longer and more shared prefix shingles are required before sets are verified.
   A group larger than one task should hold is compared in pairs of bounded chunks.
5. Links are joined to classes by repeated star contraction.

Null and empty texts have no shingles and link with nothing. Rows that repeat an id count as
one document, compared by its largest set; each row is returned. Rows without an id are
returned with a null class. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gaugeline.llm.shingling import shingle_sets
from gaugeline.session import materialize

SAMPLE_SHARE = 32        # one document in so many tells which shingles are common
COMMON_SHINGLES = 50_000  # at most so many common shingles are sent to every task
CHUNK_SHINGLES = 2_000_000  # a task compares two chunks of about this size at most
BROADCAST_IDS = 1_000_000  # up to so many ids are broadcast, more are joined by shuffle


def _required(n: np.ndarray | int, percent: int):
    """Least overlap of a set of n shingles with a similar one: ceil(n * percent / 100)."""
    return -(-n * percent // 100)


def _matches(n: int) -> int:
    """Shared shingles that screening asks of two sets whose smaller one has n."""
    return 1 + n // 32


def _sets(docs: DataFrame, width: int, columns: str, row) -> DataFrame:
    """``row(id, set)`` for each document; columns: the schema of what it gives."""
    names = [c.strip().split(" ")[0] for c in columns.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            size = 0
            for key, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                out.append(row(key, found))
                size += len(found)
                if size > 1_000_000:
                    yield _batch(out, names)
                    out, size = [], 0
            if out:
                yield _batch(out, names)

    return docs.mapInArrow(run, columns)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    arrays = []
    for values in zip(*rows, strict=True):
        if isinstance(values[0], np.ndarray):
            offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64))))
        elif isinstance(values[0], bytes):
            arrays.append(pa.array(values, pa.binary()))
        else:
            arrays.append(pa.array(values, pa.int64()))
    return pa.RecordBatch.from_arrays(arrays, names)


def _signature(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that several documents of a sample share: at most COMMON_SHINGLES, sorted.

    They only set the order of prefixes; any choice gives the same links.
    """
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_SHARE)) == 0)
    found = (_sets(sample, width, "set array<bigint>", lambda _, s: (s,))
             .select(F.explode("set").alias("shingle")).groupBy("shingle").count()
             .where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES))
    return np.sort(np.array([r.shingle for r in found.select("shingle").collect()], np.int64).view(np.uint64))


def _screening_prefix(found: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    n = len(found)
    if len(common) and n:
        place = np.minimum(np.searchsorted(common, found), len(common) - 1)
        is_common = common[place] == found
        found = np.concatenate([found[~is_common], found[is_common]])
    return found[:n - _required(n, percent) + _matches(n)]


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents with one of the ids; ids are broadcast only if they are few."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "id", "left_semi")


def _array_numpy(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def _links_of_group(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join each class of the group's documents; not all links within a class.

    ``sets`` hold the shared shingles, rarest first. A document is compared only with those not
    yet in its class.
    """
    matches = 1 + min(len(ids).bit_length(), 8)
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    own = [numbered[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    # Shingles of one document only are not in its set here, but come first in its prefix.
    heads = sizes - _required(sizes, percent) + matches - (sizes - np.diff(bounds))
    heads = np.clip(heads, 0, np.diff(bounds))
    needed = np.minimum(matches, _required(sizes, percent))
    flags = np.zeros(int(numbered.max(initial=0)) + 1, np.int32)
    left = np.arange(len(ids))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        flat = counts = None
        while queue and len(left):
            i = queue.pop()
            if flat is None:
                flat = np.concatenate([own[j][:heads[j]] for j in left])
                counts = heads[left]
            flags[own[i][:heads[i]]] = 1
            shared = np.add.reduceat(np.append(flags[flat], 0), np.concatenate([[0], np.cumsum(counts)[:-1]]))
            shared[counts == 0] = 0
            flags[own[i][:heads[i]]] = 0
            near = np.flatnonzero(shared >= np.minimum(needed[left], needed[i]))
            flags[own[i]] = 1
            linked = [k for k in near
                      if 100 * (both := int(flags[own[left[k]]].sum())) >= percent * (sizes[i] + sizes[left[k]] - both)]
            flags[own[i]] = 0
            if linked:
                for k in linked:
                    yield int(ids[i]), int(ids[left[k]])
                    queue.append(left[k])
                left = np.delete(left, linked)
                flat = None


def _compare_groups(percent: int):
    """Compares rows (group, part, id, n, shingles) that come sorted by group and part."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        unique = {r[0]: r for r in rows}
        ids = np.array(list(unique), np.int64)
        sizes = np.array([r[1] for r in unique.values()], np.int64)
        found = list(_links_of_group(ids, sizes, [r[2] for r in unique.values()], percent))
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            values, offsets = _array_numpy(batch.column("shingles"))
            keys = zip(batch.column("pivot").to_pylist(), batch.column("part").to_pylist(), strict=True)
            for i, (k, doc, n) in enumerate(zip(keys, batch.column("id").to_pylist(), batch.column("n").to_pylist(), strict=True)):
                if k != key:
                    if len(rows) > 1:
                        yield links(rows)
                    key, rows = k, []
                rows.append((doc, n, values[offsets[i]:offsets[i + 1]].copy()))
        if len(rows) > 1:
            yield links(rows)

    return run


def connected_classes(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id it reaches: columns id, label.

    Alternates large-star and small-star steps until nothing changes; each step is a grouped
    minimum and a join, written out, so lineage stays short.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = materialize(star(star(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))


def _ranked_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Documents that share enough of their shingles: id, n, those shingles rarest first, how
    many of them are in the document's prefix, and how common they are on the whole."""
    rows = (_sets(docs, width, "id bigint, n bigint, signature binary, set array<bigint>",
                  lambda key, s: (key, len(s), _signature(s), s))
            .groupBy("id").agg(F.max(F.struct("n", "signature", "set")).alias("s"))
            .select("id", "s.n", F.explode("s.set").alias("shingle")))
    return (rows.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
            .groupBy("id").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("ranked"))
            .where(F.size("ranked") * 100 >= F.col("n") * percent)
            .select("id", "n", F.expr("transform(ranked, r -> r.shingle)").alias("shingles"),
                    (F.aggregate("ranked", F.lit(0.0), lambda s, x: s + F.log2(x.df)) / F.col("n")).alias("weight"),
                    # Shingles that no other document has come first in a prefix.
                    F.greatest(F.lit(0), F.size("ranked") - F.ceil(F.col("n") * percent / 100) + 1).cast("int").alias("head")))


def similarity_links(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Links (a, b) that connect every class of similar documents (columns id, text).

    Within a class, they are enough to join it, not every pair.
    """
    screened = materialize(_ranked_sets(docs, width, percent), "sets")
    prefix = screened.select("id", "weight", F.explode(F.slice("shingles", 1, F.col("head"))).alias("shingle"))
    centre = F.max(F.struct("weight", F.col("id").alias("pivot")))
    pivots = prefix.groupBy("shingle").agg(centre.alias("c"), F.count("*").alias("m")).where("m > 1")
    members = (prefix.select("id", "shingle").join(pivots, "shingle")
               .select(F.col("c.pivot").alias("pivot"), "id").distinct())
    members = materialize(members, "groups")
    chunks = (members.join(screened.select("id", "n"), "id").groupBy("pivot")
              .agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("int").alias("chunks"), F.count("*").alias("m")).where("m > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    rows = (members.join(chunks, "pivot")
            .select("pivot", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
            .select("pivot", "id", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
            .join(screened.select("id", "n", "shingles"), "id")
            .repartition("pivot", "part").sortWithinPartitions("pivot", "part", "id"))
    return rows.select("pivot", "part", "id", "n", "shingles").mapInArrow(_compare_groups(percent), "a bigint, b bigint")


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: id_col, n_shingles, component_id (the smallest id it links to)."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    common = _common_shingles(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def summary(key, found):
        return key, len(found), _signature(found), _screening_prefix(found, shared.value, percent)

    found = materialize(_sets(docs, width, "id bigint, n bigint, signature binary, prefix array<bigint>", summary), "prefixes")
    one = (found.where("id is not null and n > 0").groupBy("id")
           .agg(F.max(F.struct("n", "signature")).alias("s")).select("id", "s.n", "s.signature"))
    copies = materialize(one.groupBy("signature").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "copies")

    rest = found.join(copies.select(F.col("first").alias("id"), "signature"), ["id", "signature"], "left_semi")
    postings = rest.select("id", "n", F.explode("prefix").alias("shingle"))
    enough = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 32)
    screened = materialize(
        postings.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
        .groupBy("id", "n").count().where(F.col("count") >= enough).select("id"), "screened")
    links = similarity_links(_only(docs, screened), width, percent)
    classes = connected_classes(links)

    labels = (one.join(copies, "signature").join(classes.withColumnRenamed("id", "first"), "first", "left")
              .select("id", F.coalesce("label", "first").alias("component_id")))
    return (found.select("id", "n").join(labels, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
