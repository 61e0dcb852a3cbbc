"""How the tokens of two tokenizers correspond in the same texts.

Tokenizer A is a byte-level BPE, B a SentencePiece model. Both cut a text's bytes into tokens.
Where a token of A and one of B end at the same byte, a group ends: the smallest pieces of text
that both tokenizers cut alike. A token of A is linked with each token of B in its group.

Very long texts are cut into chunks that different tasks encode. Each tokenizer is cut where it
never joins what stands on both sides: A between any character and white space, B only before
spaces. So the two streams of a chunk may begin and end at different bytes. A chunk's
``Fragment`` has an open prefix (up to the first common end), closed groups and an open suffix.
Joining two neighbours closes the groups between them. That is associative, so fragments are
joined in a tree, some neighbours at a time, in different tasks.

A text is preceded by a space for A, as SentencePiece does for B. Strings of special tokens are
plain text. Null and empty texts have no tokens, nor do texts that B changes (then its tokens
don't spell the text). Rows without an id or with a repeated one are handled like any other.
Other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeline.session import materialize

CHUNK_CHARS = 50_000       # longer texts are cut into chunks of about so many characters
FAN_IN = 8                 # neighbouring fragments that a task joins at each level of the tree
SLICE_CHARS = 1_000_000    # texts are encoded so many characters at a time
WIDE_GROUP = 4096          # links of a group from which they are counted by distinct tokens
FREQUENT_PAIRS = 2_000_000  # at most so many pairs of tokens are sent to every task
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT_A, _CUT_B = re.compile(r"(?<=\S)(?=[ \t\n])"), re.compile("(?<=[^ ▁])(?= )")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = "doc_id {}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Encodes texts with both tokenizers and knows each token's bytes."""

    def __init__(self, file_a: str, file_b: str):
        definition = json.loads(Path(file_a).read_text())
        values = _byte_values()
        special = {t["id"] for t in definition["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if i not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in definition["model"]["merges"]]
        in_order = [definition["model"]["vocab"][m.replace(" ", "")] for m in merges]
        if definition["normalizer"] or definition["pre_tokenizer"]["type"] != "ByteLevel" or in_order != sorted(in_order):
            raise ValueError(f"{file_a} is not a plain byte-level BPE with ids in the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=file_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{file_b} has pieces with spaces inside, so texts can't be cut at spaces")
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes = bytes_a, bytes_b
        self.sizes = tuple(np.array([len(t) for t in own], np.int64) for own in self.bytes)
        # Ids in decimal, followed by what separates them from the next token, in or after their group.
        self.shown = [f"{i}{mark}".encode() for own, marks in ((bytes_a, ",|"), (bytes_b, ",;")) for mark in marks for i in range(len(own))]

    def encode(self, texts_a: list[str], texts_b: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Both tokenizers' ids for each text (texts begin with a space); None where they don't spell it."""
        found_b = self.b.encode([t[1:] for t in texts_b], num_threads=1)
        for text_a, text_b, b in zip(texts_a, texts_b, found_b, strict=True):
            a = self.a.encode_to_numpy(text_a, disallowed_special=())
            spelled = (b"".join(map(own.__getitem__, ids)) for own, ids in zip(self.bytes, (a.tolist(), b), strict=True))
            alike = all(s == t.encode() for s, t in zip(spelled, (text_a, text_b), strict=True))
            yield (a.astype(np.int64), np.array(b, np.int64)) if alike else None


@functools.lru_cache(maxsize=2)
def tokenizer_pair(file_a: str, file_b: str) -> TokenizerPair:
    """One for each Python worker and pair of files."""
    return TokenizerPair(file_a, file_b)


@dataclass
class Tokens:
    """Tokens of A and B in a stretch of text: ids and the bytes where they end."""

    a: np.ndarray
    ends_a: np.ndarray
    b: np.ndarray
    ends_b: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, k), getattr(other, k)]) for k in ("a", "ends_a", "b", "ends_b")))

    def split(self, end: int) -> tuple[Tokens, Tokens]:
        """What ends at byte ``end`` or before, and the rest."""
        i, j = np.searchsorted(self.ends_a, end, "right"), np.searchsorted(self.ends_b, end, "right")
        return (Tokens(self.a[:i], self.ends_a[:i], self.b[:j], self.ends_b[:j]),
                Tokens(self.a[i:], self.ends_a[i:], self.b[j:], self.ends_b[j:]))

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)


@dataclass
class Groups:
    """Closed groups: their tokens as text, counts, and how often each pair of ids is linked."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    text: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        if not other.text or not self.text:
            return self if self.text else other
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate([self.times, other.times]))
        return Groups(self.counts + other.counts, self.text + other.text, pairs, times)


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
           n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids (A's in the upper 32 bits) and how often each is linked."""
    first_b = np.cumsum(n_b) - n_b
    wide = np.flatnonzero(n_a * n_b > WIDE_GROUP)
    partners = n_b[group_a]
    if len(wide):
        partners[np.isin(group_a, wide)] = 0
    before = np.cumsum(partners) - partners
    place = np.arange(partners.sum()) + np.repeat(first_b[group_a] - before, partners)
    pairs, times = np.unique(np.repeat(a << 32, partners) | b[place], return_counts=True)
    if not len(wide):
        return pairs, times
    found = [(pairs, times)]
    for g in wide:
        (ids_a, times_a), (ids_b, times_b) = (np.unique(ids[group == g], return_counts=True) for ids, group in ((a, group_a), (b, group_b)))
        found.append((((ids_a << 32)[:, None] | ids_b).ravel(), np.outer(times_a, times_b).ravel()))
    pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, place, np.concatenate([t for _, t in found]))
    return pairs, times


def close_groups(tokens: Tokens, ends: np.ndarray, shown: list[bytes], sizes: tuple[int, int]) -> Groups:
    """The groups of tokens that end at ``ends``; the last tokens end there, too."""
    if not len(ends):
        return Groups()
    groups = [np.searchsorted(ends, e) for e in (tokens.ends_a, tokens.ends_b)]
    n_a, n_b = (np.bincount(g, minlength=len(ends)) for g in groups)
    pairs, times = _links(tokens.a, tokens.b, *groups, n_a, n_b)
    last_a, last_b = (ends[g] == e for g, e in zip(groups, (tokens.ends_a, tokens.ends_b), strict=True))
    order = np.empty(len(tokens.a) + len(tokens.b), np.int64)
    order[np.arange(len(tokens.a)) + (np.cumsum(n_b) - n_b)[groups[0]]] = tokens.a + last_a * sizes[0]
    order[np.arange(len(tokens.b)) + np.cumsum(n_a)[groups[1]]] = tokens.b + last_b * sizes[1] + 2 * sizes[0]
    text = b"".join(map(shown.__getitem__, order.tolist()))
    return Groups(np.array([len(tokens.a), len(tokens.b), len(ends), int(n_a @ n_b)]), text, pairs, times)


@dataclass
class Fragment:
    """Tokens of a stretch of text, joined with others by ``join``.

    ``prefix`` ends at the first common end of both tokenizers and ``suffix`` begins after the last.
    Without any common end, ``suffix`` is None and all tokens are in ``prefix``.
    """

    prefix: Tokens
    closed: Groups
    suffix: Tokens | None

    @staticmethod
    def of(tokens: Tokens, close) -> Fragment:
        ends = tokens.common_ends()
        if not len(ends):
            return Fragment(tokens, Groups(), None)
        prefix, rest = tokens.split(ends[0])
        closed, suffix = rest.split(ends[-1])
        return Fragment(prefix, close(closed, ends[1:]), suffix)

    def join(self, after: Fragment, close) -> Fragment:
        """This fragment and the one that follows it, as one."""
        if self.suffix is None:
            between = Fragment.of(self.prefix + after.prefix, close)
            if after.suffix is None:
                return between
            return Fragment(between.prefix, between.closed + after.closed, after.suffix)
        open_tokens = self.suffix + after.prefix
        ends = open_tokens.common_ends()
        closed, rest = open_tokens.split(ends[-1] if len(ends) else -1)
        return Fragment(self.prefix, self.closed + close(closed, ends) + after.closed, rest if after.suffix is None else after.suffix)


def _closer(pair: TokenizerPair):
    sizes = len(pair.sizes[0]), len(pair.sizes[1])
    return lambda tokens, ends: close_groups(tokens, ends, pair.shown, sizes)


def _tokens(pair: TokenizerPair, ids: tuple[np.ndarray, np.ndarray], starts: tuple[int, int] = (0, 0)) -> Tokens:
    ends = [np.cumsum(size[own]) + start for size, own, start in zip(pair.sizes, ids, starts, strict=True)]
    return Tokens(ids[0], ends[0], ids[1], ends[1])


def _rows(ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    counts = np.array([g.counts for g in found]).reshape(-1, 4)
    lists = [[g.pairs for g in found], [g.times for g in found]]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array(counts[:, k]) for k in range(4)), pa.array([g.text[:-1].decode() for g in found], pa.string()),
         *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["doc_id", *_COUNTS, "groups", "pairs", "times"])


def _slices(texts: list[str]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if size > SLICE_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def _align_whole(docs: DataFrame, files: tuple[str, str], schema: str) -> DataFrame:
    """Documents (doc_id, text) that one task can encode."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        close = _closer(pair)
        for batch in batches:
            texts = [" " + t if t else "" for t in batch.column(1).to_pylist()]
            for part in _slices(texts):
                found = []
                for ids in pair.encode(texts[part], texts[part]):
                    tokens = _tokens(pair, ids) if ids else None
                    found.append(close(tokens, tokens.common_ends()) if ids else Groups())
                yield _rows(batch.column(0)[part], found)

    return docs.mapInArrow(run, schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: row, part, and for each tokenizer the chunk's text and its first byte."""
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = " " + text
            streams = []
            for rule in (_CUT_A, _CUT_B):
                cuts = [0]
                for wanted in range(CHUNK_CHARS, len(text), CHUNK_CHARS):
                    found = rule.search(text, max(wanted, cuts[-1])) if cuts[-1] < len(text) else None
                    cuts.append(found.start() if found else len(text))
                parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
                sizes = np.array([len(p.encode()) for p in parts])
                streams += [parts, np.cumsum(sizes) - sizes]
            n = len(streams[0])
            yield pa.RecordBatch.from_arrays([pa.array([row] * n, pa.int64()), pa.array(range(n), pa.int32()), *map(pa.array, streams)],
                                             ["row", "part", "text_a", "start_a", "text_b", "start_b"])


def _state(row: int, part: int, state: Fragment | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([part], pa.int32()), pa.array([pickle.dumps(state)])],
                                      ["row", "part", "state"])


def _align_long(docs: DataFrame, files: tuple[str, str], schema: str) -> DataFrame:
    """Documents (doc_id, text) that are encoded in chunks by several tasks."""
    docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = materialize(docs.mapInArrow(_cut, "row bigint, part int, text_a string, start_a bigint, text_b string, start_b bigint"), "chunks")
    most = chunks.agg(F.max("part")).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        close = _closer(pair)
        for batch in batches:
            for row in batch.to_pylist():
                ids = next(pair.encode([row["text_a"]], [row["text_b"]]))
                state = ids and Fragment.of(_tokens(pair, ids, (row["start_a"], row["start_b"])), close)
                yield _state(row["row"], row["part"], state)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One fragment for each (row, part) of rows that come in order; None if any is None."""
        close = _closer(tokenizer_pair(*files))
        key = state = None
        for batch in batches:
            for row, part, new in zip(*(batch.column(c).to_pylist() for c in ("row", "part", "state")), strict=True):
                new = pickle.loads(new)
                if (row, part) == key:
                    state = state and new and state.join(new, close)
                    continue
                if key:
                    yield _state(*key, state)
                key, state = (row, part), new
        if key:
            yield _state(*key, state)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close = _closer(tokenizer_pair(*files))
        for batch in batches:
            for k, state in enumerate(map(pickle.loads, batch.column("state").to_pylist())):
                # A text's first byte begins a group, so its open prefix is one.
                whole = close(state.prefix, state.prefix.ends_a[-1:]) + state.closed if state else Groups()
                yield _rows(batch.column(0)[k:k + 1], [whole])

    kind = "row bigint, part int, state binary"
    # Chunks hold little data for the work they make, so their number, not their size, sets that of tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = chunks.repartition(tasks, "row", "part").mapInArrow(encode, kind)
    while most:
        most //= FAN_IN
        parts = (parts.withColumn("next", F.expr(f"CAST(part div {FAN_IN} AS int)")).repartition(tasks, "row", "next")
                 .sortWithinPartitions("row", "next", "part").select("row", F.col("next").alias("part"), "state").mapInArrow(join, kind))
    return docs.select("doc_id", "row").join(parts, "row").select("doc_id", "state").mapInArrow(finish, schema)


def align_tokens(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its groups and links.

    Returns id_col, n_a and n_b (tokens), n_groups, n_links, groups (such as ``a1,a2|b1;a3|b2,b3``,
    ids in order), pairs (distinct linked ids, A's in the upper 32 bits) and times (how often each
    is linked).
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = ALIGNED.format(docs.schema["doc_id"].dataType.simpleString())
    is_long = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    found = [align(docs.where(own), (file_a, file_b), schema) for align, own in ((_align_whole, ~is_long), (_align_long, is_long))]
    return found[0].unionByName(found[1]).withColumnRenamed("doc_id", id_col)


def _pair_support(aligned: DataFrame) -> DataFrame:
    """pair, documents (that link it), best (whether no other pair with the same id of A has more)."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    own = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(own).agg(F.max("documents").alias("most"))
    return (counts.select("pair", "documents", own).join(most, "a")
            .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def _least_frequent(support: DataFrame) -> int:
    """A number of documents that at most FREQUENT_PAIRS pairs reach: the least such power of two."""
    sizes = support.groupBy(F.floor(F.log2("documents")).cast("int").alias("k")).count().collect()
    total, least = 0, 1 << (max((r.k for r in sizes), default=0) + 1)
    for r in sorted(sizes, reverse=True):
        total += r["count"]
        if total > FREQUENT_PAIRS:
            break
        least = 1 << r.k
    return least


def link_support(aligned: DataFrame) -> DataFrame:
    """Adds how usual each document's links are in all documents: n_best and count_sum.

    ``aligned`` is a result of ``align_tokens``; it is written once, and its pairs and times are
    dropped in the end. A pair's count is the number of documents that link it. ``count_sum`` adds
    it up over a document's links; ``n_best`` counts the links whose pair has the highest count of
    its id of A.

    The most frequent pairs are looked up inside tasks. The rest, each in few documents, are joined.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    support = materialize(_pair_support(aligned), "pair-support")
    least = _least_frequent(support)
    frequent = support.where(F.col("documents") >= least).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "documents", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            rows = []
            for pairs, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
                pairs, times = pairs.values.to_numpy(), times.values.to_numpy()
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                own, n = place[found], times[found]
                rows.append((int(n @ best[own]), int(n @ documents[own]), pairs[~found], times[~found]))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 2 + [pa.list_(pa.int64())] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_best", "count_sum", "pairs", "times"])

    sums = (aligned.select("row", "pairs", "times")
            .mapInArrow(look_up, "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"))
    if least > 1:
        sums = materialize(sums, "link-sums")
        rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
                .join(support.where(F.col("documents") < least), F.col("pairs") == F.col("pair"))
                .select("row", F.expr("IF(best, times, 0)").alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum")))
        sums = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums.select("row", "n_best", "count_sum"), "row").drop("row")
