"""Scoring documents with a unigram language model over all segmentations of their words.

A word is either one that the training documents hold, taken whole, or spelt from the pieces of
an existing subword vocabulary. All its segmentations count: a forward recursion over the
lattice of pieces, rescaled so that long words don't underflow, adds up their probabilities. Whole words
get their discounted share of the training tokens; what the discount frees goes to spelling.
Piece probabilities start from the vocabulary's own order and are re-estimated once from every
distinct training word. A document's score is the sum over its words and its end.

A word's score is the same everywhere, so it is computed once. Frequent words, a bounded number,
are looked up inside tasks; all others are rare enough to be joined without hot keys.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.shingling import space_word_hashes, string_buffers
from gaugeline.session import materialize

FREQUENT_WORDS = 65_536
COUNTED_WORDS = 300_000  # distinct words that a task counts before it passes them on
LONGEST_PIECE = 16       # longer pieces of the vocabulary are not used
SMOOTHING = 0.1


def vocabulary_pieces(tokenizer_file: str) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Pieces inside and at the end of words, with probabilities falling by their rank."""
    model = json.loads(Path(tokenizer_file).read_text())["model"]
    suffix = model["end_of_word_suffix"]
    # Byte-level vocabularies show printable bytes as themselves, others from U+0100 upwards.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    inner, final = {}, {}
    for piece, rank in model["vocab"].items():
        text = piece.removesuffix(suffix)
        if text and len(text) <= LONGEST_PIECE and all(c in byte_of for c in text):
            (final if piece.endswith(suffix) else inner)[bytes(byte_of[c] for c in text)] = 1 / (rank + 10)
    total = sum(inner.values()) + sum(final.values())
    return {k: v / total for k, v in inner.items()}, {k: v / total for k, v in final.items()}


def with_beginnings(inner: dict[bytes, float]) -> dict[bytes, float]:
    """The pieces and, with probability 0, all their beginnings, so that a search knows when to stop."""
    return {piece[:k]: 0.0 for piece in inner for k in range(1, len(piece))} | inner


def _forward(word: bytes, inner: dict[bytes, float], final: dict[bytes, float],
             used: list[tuple[int, int, float]] | None = None) -> tuple[list[float], list[int]]:
    """Probability of reaching each place in the word, and how often 1e-200 was taken out of it.

    ``inner`` must hold its pieces' beginnings. Pieces found go to ``used`` (start, end, probability).
    """
    n = len(word)
    reach = [1.0] + [0.0] * n
    taken = [0] * (n + 1)
    for i in range(n):
        taken[i] = taken[i - 1] if i else 0
        here = reach[i]
        if not here:
            continue
        if here < 1e-200:
            for k in range(i, min(n, i + LONGEST_PIECE) + 1):
                reach[k] *= 1e200
            taken[i] += 1
            here = reach[i]
        for j in range(i + 1, n):
            p = inner.get(word[i:j])
            if p is None:
                break
            if p:
                reach[j] += here * p
                if used is not None:
                    used.append((i, j, p))
        if n - i <= LONGEST_PIECE and (p := final.get(word[i:])):
            reach[n] += here * p
            if used is not None:
                used.append((i, n, p))
    taken[n] = taken[n - 1] if n else 0
    return reach, taken


def spelling_log10(word: bytes, inner: dict[bytes, float], final: dict[bytes, float]) -> float:
    """log10 of the summed probability of all ways to spell the word."""
    reach, taken = _forward(word, inner, final)
    return (math.log10(reach[-1]) if reach[-1] else -300.0) - 200 * taken[-1]


def add_piece_shares(totals: dict[tuple[bytes, bool], float], word: bytes, inner: dict[bytes, float], final: dict[bytes, float]):
    """Add how often each piece (and whether it ends the word) is expected in the word's segmentations.

    Going back from the end, each place passes its share on to the places it was reached from.
    """
    used: list[tuple[int, int, float]] = []
    reach, taken = _forward(word, inner, final, used)
    n = len(word)
    share = [0.0] * n + [1.0 if reach[n] else 0.0]
    for i, j, p in reversed(used):
        if share[j]:
            part = reach[i] * p / reach[j] * share[j]
            if taken[i] < taken[j]:
                part *= 1e200
            share[i] += part
            totals[word[i:j], j == n] += part


def _expected_pieces(inner: dict[bytes, float], final: dict[bytes, float]):
    """Expected numbers of pieces, added up over a task's words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict = defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                add_piece_shares(totals, word, inner, final)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in totals], pa.binary()), pa.array([k[1] for k in totals], pa.bool_()),
             pa.array(list(totals.values()), pa.float64())], ["piece", "last", "n"])

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (A-Z as a-z) with their numbers in all and in training texts, added up by task."""
    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.binary()), pa.array(list(every.values()), pa.int64()),
             pa.array([trained.get(w, 0) for w in every], pa.int64())], ["word", "n", "c"])

    every: Counter = Counter()
    trained: Counter = Counter()
    for batch in batches:
        data, offsets = string_buffers(batch.column(0))
        for i, held in enumerate(batch.column(1).to_pylist()):
            words = data[offsets[i]:offsets[i + 1]].tobytes().lower().split()
            every.update(words)
            if not held:
                trained.update(words)
            if len(every) > COUNTED_WORDS:
                yield result()
                every, trained = Counter(), Counter()
    yield result()


def score_documents(docs: DataFrame, held_out: str, tokenizer_file: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """log10 probability of every document under a model of those not held out.

    ``held_out`` is an SQL condition on the documents' columns; null counts as false. Columns:
    id_col, held_out, n_tokens (words and one end), n_known, train_tokens, base_score (smoothed
    word frequencies alone) and score. Null and empty texts are an end alone. Repeated rows are
    counted and scored one by one.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held"))
    words = materialize(docs.select("text", "held").mapInArrow(_count_words, "word binary, n bigint, c bigint")
                        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")), "words")
    ends = docs.where("NOT held").count()
    t = words.agg(F.sum("c"), F.count(F.when(F.col("c") > 0, 1)), F.count(F.when(F.col("c") == 1, 1)),
                  F.count(F.when(F.col("c") == 2, 1))).first()
    total, distinct = (t[0] or 0) + ends, t[1] + (ends > 0)
    discount = min(max(t[2] / (t[2] + 2 * t[3]), 0.1), 0.9) if t[2] else 0.5
    spelt = max(discount * t[1], 1.0) / max(total, 1)  # share of tokens left to spelling

    inner, final = vocabulary_pieces(tokenizer_file)
    pieces = (words.where("c > 0").select("word").mapInArrow(_expected_pieces(with_beginnings(inner), final), "piece binary, last boolean, n double")
              .groupBy("piece", "last").agg(F.sum("n").alias("n")).collect())  # no more than the vocabulary has
    mass = sum(r.n for r in pieces) + SMOOTHING * (len(inner) + len(final))
    counted = {(bytes(r.piece), r["last"]): r.n for r in pieces}
    inner = {k: (counted.get((k, False), 0) + SMOOTHING) / mass for k in inner}
    final = {k: (counted.get((k, True), 0) + SMOOTHING) / mass for k in final}
    searched = with_beginnings(inner)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            scores = []
            for word, c in zip(texts, batch.column("c").to_pylist(), strict=True):
                spelling = spelling_log10(word, searched, final) + math.log10(spelt)
                whole = (c - discount) / total if c else 0.0
                scores.append(math.log10(whole + 10 ** spelling) if whole else spelling)
            hashes = [h[0] for h in space_word_hashes(batch.column("word").cast(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(hashes, np.uint64).view(np.int64)), batch.column("n"), batch.column("c"), pa.array(scores, pa.float64())],
                ["hash", "n", "c", "score"])

    rated = materialize(words.mapInArrow(rate, "hash bigint, n bigint, c bigint, score double"), "rated")
    frequent = rated.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS)
    table = frequent.toPandas().sort_values("hash")
    hashes, counts, scores = (table[c].to_numpy() for c in ("hash", "c", "score"))
    logs = np.log10(counts + SMOOTHING)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for found in space_word_hashes(batch.column("text")):
                own, n = np.unique(found.view(np.int64), return_counts=True)
                at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                known = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
                k, m = at[known], n[known]
                rows.append((key, len(found) + 1, int(m[counts[k] > 0].sum()), float(m @ logs[k]), float(m @ scores[k]), own[~known], n[~known]))
                key += 1
            if rows:
                kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("held"), *(pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["id", "held", "row", "n_tokens", "n_known", "base", "score", "rare", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    read = materialize(docs.mapInArrow(
        look_up, f"id {kind}, held boolean, row bigint, n_tokens bigint, n_known bigint, base double, score double,"
        " rare array<bigint>, times array<bigint>"), "read")
    rare = (read.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("hash"), "w.times")
            .join(rated.select("hash", "c", F.col("score").alias("s")), "hash")
            .groupBy("row").agg(F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("known"),
                                F.sum(F.col("times") * F.log10(F.col("c") + SMOOTHING)).alias("b"), F.sum(F.col("times") * F.col("s")).alias("s")))
    base_of_all = math.log10(total + SMOOTHING * (distinct + 1))
    end = math.log10(max(ends, SMOOTHING) / max(total, 1))
    return (read.drop("rare", "times").join(rare, "row", "left").select(
        F.col("id").alias(id_col), F.col("held").alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", F.lit(0.0)) + math.log10(ends + SMOOTHING) - F.col("n_tokens") * base_of_all).alias("base_score"),
        (F.col("score") + F.coalesce("s", F.lit(0.0)) + end).alias("score")))
