"""Packing tokenised documents into fixed-length training sequences.

Bounded-space online best fit: a fixed number of sequences are open at a time, found through a
bitset with one bit for each amount of free space. A piece goes where it leaves the least room;
where it fits nowhere, a new sequence opens, and if too many are open the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.tokens import token_ids

OPEN_SEQUENCES = 1024
KEPT_WORDS = 1_000_000
BATCH_TOKENS = 1_000_000


class OpenSequences:
    """The open sequences of one task: at most ``limit``, each with some free space."""

    def __init__(self, capacity: int, limit: int, first: int = 0):
        self.capacity, self.limit, self.next = capacity, limit, first
        self.count = 0
        self.free = 0  # bit f is set when a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            del self.by_free[free]
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.capacity, self.next
            self.next += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack_sequences(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, open_sequences: int = OPEN_SEQUENCES, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Pieces of every document with their place in a packed sequence.

    A document is its token ids, then ``end_id``; null and empty texts are ``end_id`` alone. One
    longer than ``capacity`` is cut into full pieces and a last one that may be shorter; no other
    is cut. Columns: ``id_col``, piece, start, length, ids (little-endian unsigned 32-bit),
    sequence_id, offset. Repeated rows are packed as often as they occur; ids may be null.

    Each task packs the documents of its input split, so nothing is shuffled, and sequences are
    numbered by partition. Only the sequences open at a split's end stay part-filled. Python workers
    remember the ids of up to twice ``kept_words`` words: fewer save memory and cost time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")
        rows, size = [], 0
        for batch in batches:
            for place, ids in enumerate(token_ids(batch.column(1), tokenizer_file, kept_words)):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    rows.append((place, piece, start, len(own) // 4, own, *bins.place(len(own) // 4)))
                size += len(ids) // 4
                if size >= BATCH_TOKENS:
                    yield _batch(batch.column(0), rows)
                    rows, size = [], 0
            if rows:
                yield _batch(batch.column(0), rows)
                rows, size = [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))


def _batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    place, piece, start, length, tokens, sequence, offset = zip(*rows, strict=True)
    whole = [pa.array(x, pa.int64()) for x in (start, length)]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(place)), pa.array(piece, pa.int32()), *whole, pa.array(tokens, pa.binary()),
         pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
        ["id", "piece", "start", "length", "ids", "sequence_id", "offset"])
