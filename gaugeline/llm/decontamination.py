"""Finding short test items inside long documents by MinHash containment.

Items and documents are compared by shingles of five words (letters and digits, lower case). An
item is contained when a document has 75 % or more of its distinct shingles.

A MinHash of a whole long document says little about a short item, so the search is partitioned
by size. The items of a size class are sought in blocks of consecutive shingles of the
documents, so short that a contained item must cover a whole block. Where words are changed,
each gap costs the item four shingles or more; that bounds the gaps and gives the length of the
longest run left. The MinHash of a covered block is then a shingle of the item, with certainty.
Candidates found so are verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import materialize

WIDTH = 5
BROADCAST_ROWS = 1_000_000  # tables of more rows are joined by shuffle
SIZE_CLASSES = (1, 2, 4, 8, 32, 64)  # least number of shingles in each class of items


def shingles_sql(text: str, width: int = WIDTH) -> str:
    """SQL for the hashes of a text's shingles in order; fewer words than ``width`` are one shingle."""
    words = f"filter(split(lower(coalesce({text}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+'), x -> x <> '')"
    parts = ", ".join(f"w[i + {k}]" for k in range(width))
    return f"""transform(array({words}), w -> CASE
        WHEN size(w) >= {width} THEN transform(sequence(0, size(w) - {width}), i -> xxhash64({parts}))
        WHEN size(w) > 0 THEN array(xxhash64(array_join(w, ' ')))
        ELSE CAST(array() AS array<bigint>) END)[0]"""


def block_length(n: int, percent: int, width: int = WIDTH) -> int:
    """Length of blocks of which an item with n shingles covers one whenever it is contained."""
    missing = n * (100 - percent) // 100
    run = min(-(-(n - max(missing if not gaps else 0, gaps * (width - 1))) // (gaps + 1))
              for gaps in range(missing // (width - 1) + 1))
    return max(1, (run + 1) // 2)


def _class_blocks(percent: int) -> list[tuple[int, int]]:
    """Each size class with the block length that suits all its sizes."""
    ends = [*SIZE_CLASSES[1:], SIZE_CLASSES[-1] * 16]
    return [(first, min(block_length(n, percent) for n in range(first, end)))
            for first, end in zip(SIZE_CLASSES, ends, strict=True)]


def _small(table: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """The table, broadcast if it has few rows; ``parts`` has a row for each value in its arrays."""
    return F.broadcast(table) if (table if parts is None else parts).count() <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", percent: int = 75) -> DataFrame:
    """Pairs of a document and an item it contains: id_col, item_col, n_shared, n_shingles.

    Null and empty texts contain nothing and are contained nowhere. An item of fewer than five
    words is found only as a whole document. Rows without an id are left out. Repeated rows are
    one document or item; of different texts under one id, each counts.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    items = materialize(
        items.select(F.col(item_col).alias("item"), F.array_distinct(F.expr(shingles_sql(f"`{item_text_col}`"))).alias("own"))
        .where("item IS NOT NULL AND size(own) > 0").distinct(), "items")
    blocks = _class_blocks(percent)
    size_class = F.lit(None).cast("int")
    for first, length in blocks:
        size_class = F.when(F.size("own") >= first, length).otherwise(size_class)
    keys = materialize(items.select("item", size_class.alias("length"), F.explode("own").alias("hash")), "item-shingles")
    lengths = sorted(r.length for r in keys.select("length").distinct().collect())

    minima = ", ".join(
        f"transform(sequence(0, greatest(size(s) - 1, 0) div {n}), k -> struct({n} AS length, array_min(slice(s, int(k) * {n} + 1, {n})) AS hash))"
        for n in lengths) or "CAST(array() AS array<struct<length: int, hash: bigint>>)"
    found = (docs.select("doc", F.explode(F.expr(f"transform(array({shingles_sql('text')}), s -> concat({minima}))[0]")).alias("b"))
             .select("doc", "b.length", "b.hash")
             .join(_small(keys), ["length", "hash"]).select("doc", "item").distinct())
    candidates = materialize(found, "candidates")

    named = docs.join(_small(candidates.select("doc").distinct()), "doc", "left_semi")
    return (named.select("doc", F.expr(shingles_sql("text")).alias("s")).join(candidates, "doc").join(_small(items, keys), "item")
            .select("doc", "item", F.size(F.array_intersect("own", "s")).cast("bigint").alias("n_shared"),
                    F.size("own").cast("bigint").alias("n_shingles"))
            .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
            .groupBy("doc", "item").agg(F.max(F.struct("n_shared", "n_shingles")).alias("m"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "m.n_shared", "m.n_shingles"))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The documents that contain no item, with their own columns; those without an id stay."""
    hit = contained_items(docs, items, id_col, **columns).select(F.col(id_col).alias("hit")).distinct()
    return docs.join(hit, docs[f"`{id_col}`"] == hit["hit"], "left_anti")
