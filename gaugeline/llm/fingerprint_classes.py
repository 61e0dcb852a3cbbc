"""Near-copy classes of documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits: each is 1 if it is set in more than half of the hashes of a text's
three-word shingles. Documents link when their fingerprints differ in at most three bits.

1. Equal fingerprints become one, however many documents have them.
2. Fingerprints meet in groups: cut into blocks of bits, two that differ in three bits still agree
   in all but three blocks, so each combination of so many blocks is a key. A key under which too
   many meet is replaced by keys of more bits for its members. The last keys leave 12 bits open,
   so no group can hold more than 4,096 fingerprints, whatever the data.
3. Within groups, tables hold each fingerprint's Hamming distances to 64 reference fingerprints.
   By the triangle inequality, a pair is discarded as soon as one of these distances differs by
   more than three. The references are the rows of a Hadamard matrix: by Parseval's theorem, a
   pair that differs in more than nine bits never passes all of them.
4. Survivors are verified bit by bit. Pairs that earlier links already join aren't looked at.

Words are what stands between white space, with A-Z as a-z. A text of one or two words is one
shingle. Null texts, empty ones and those of white space only have the fingerprint zero, which
links like any other. Rows that repeat an id are fingerprinted each for itself. Rows without an
id get a fingerprint, link nothing and have a null class. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeline.llm.similarity_join import connected_classes
from gaugeline.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MOST_BITS = 3           # fingerprints that differ in so many bits link
SLICE_BYTES = 1 << 20   # a text is hashed so many bytes at a time
GROUP = 1000            # fingerprints that may meet under a key before its bits are refined
KEY_BLOCKS = (5, 8, 16)  # into how many blocks fingerprints are cut, at each refinement
ROWS = 200_000          # keyed fingerprints that a task compares at a time
_SPACE = re.compile(rb"[ \t-\r]")
_PLACES = np.arange(64, dtype=np.uint64)
#: Rows of the 64 x 64 Hadamard matrix as bits: bit j of reference i is the parity of i AND j.
REFERENCES = ((np.bitwise_count(_PLACES[:, None] & _PLACES) & 1).astype(np.uint64) << _PLACES).sum(axis=1, dtype=np.uint64)


def _hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each run of three words, joined by spaces; of all words if there are fewer."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-SHINGLE_WORDS] + 1).tolist()]
    ends = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)


def _fingerprint(text: bytes) -> int:
    text, start, words = text.lower(), 0, []
    total, ones = 0, np.zeros(64, np.int64)
    while start < len(text):
        gap = _SPACE.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[1 - SHINGLE_WORDS:] + text[start:end].split()
        start = end
        if len(words) >= SHINGLE_WORDS or (words and start == len(text) and not total):
            found = _hashes(words)
            total += len(found)
            ones += np.unpackbits(found.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(((2 * ones > total).astype(np.uint64) << _PLACES).sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, fingerprint (the 64 bits as a bigint) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id bigint, fingerprint bigint"))


def _block_keys(blocks: int) -> Column:
    """Keys of a fingerprint: the bits of every combination of all but three of its blocks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - MOST_BITS)):
        mask = sum(chosen)
        bits = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        keys.append(F.struct(F.lit(n).cast("smallint").alias("blocks"), bits.alias("bits")))
    return F.explode(F.array(*keys))


def _links(groups: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all similar fingerprints of each group; groups are numbered in order."""
    table = [np.bitwise_count(prints ^ r).astype(np.int8) for r in REFERENCES]
    joined = np.arange(len(prints))
    first, apart = np.arange(len(prints)), 0
    while len(first):
        apart += 1
        first = first[first + apart < len(prints)]
        first = first[groups[first] == groups[first + apart]]
        pairs = first[joined[first] != joined[first + apart]]
        for distances in table:
            if not len(pairs):
                break
            pairs = pairs[np.abs(distances[pairs] - distances[pairs + apart]) <= MOST_BITS]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + apart]) <= MOST_BITS]
        for i in pairs.tolist():
            a, b = i, i + apart
            while joined[a] != a:
                a = joined[a]
            while joined[b] != b:
                b = joined[b]
            if a != b:
                joined[max(a, b)] = min(a, b)
                yield i, i + apart
        while len(pairs) and (joined[joined] != joined).any():
            joined = joined[joined]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (blocks, bits, fingerprint) that come sorted by blocks and bits."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        groups = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
        own = np.bincount(groups)[groups] > 1
        prints = prints[own]
        found = np.array(list(_links(groups[own], prints.view(np.uint64))), int).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[found[:, k]]) for k in (0, 1)], ["a", "b"])

    keys, prints = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
    for batch in batches:
        columns = [batch.column(c).to_numpy().astype(np.int64) for c in ("blocks", "bits", "fingerprint")]
        keys, prints = np.concatenate([keys, columns[:2]], axis=1), np.concatenate([prints, columns[2]])
        if len(prints) > ROWS:
            last = int(np.argmax((keys == keys[:, -1:]).all(axis=0)))  # the last group may go on
            if last:
                yield links(keys[:, :last], prints[:last])
                keys, prints = keys[:, last:], prints[last:]
    if len(prints):
        yield links(keys, prints)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join every class of the distinct fingerprints in ``prints``."""
    found = []
    for blocks in KEY_BLOCKS:
        keyed = prints.select(_block_keys(blocks).alias("key"), "fingerprint").select("key.*", "fingerprint")
        large = None
        if blocks != KEY_BLOCKS[-1]:
            large = materialize(keyed.groupBy("blocks", "bits").count().where(F.col("count") > GROUP).drop("count"), "large-groups")
            large = None if large.isEmpty() else large
        rest = keyed if large is None else keyed.join(large, ["blocks", "bits"], "left_anti")
        found.append(materialize(rest.repartition("blocks", "bits").sortWithinPartitions("blocks", "bits")
                                 .mapInArrow(_compare, "a bigint, b bigint"), "fingerprint-links"))
        if large is None:
            break
        prints = materialize(keyed.join(large, ["blocks", "bits"], "left_semi").select("fingerprint").distinct(), "fingerprints")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, fingerprint (16 hex digits), component_id (the smallest id it links to)."""
    marked = materialize(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = materialize(marked.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    classes = connected_classes(fingerprint_links(distinct.select("fingerprint"))).withColumnRenamed("id", "fingerprint")
    labelled = distinct.join(classes, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(least, "label").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
