"""Packing tokenised documents into training sequences of fixed length.

Each task packs the documents it reads, one at a time, with bounded-space
best fit: of the open sequences the one with the least sufficient room takes
the next piece, and when too many are open the fullest closes.  Nothing is
shuffled, and what a task holds does not grow with its input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.tokens import WordEncoder

#: Documents tokenised and sent on at a time.
BATCH = 8000


class BestFit:
    """Open sequences by free space, in a bitset with a bit for each amount that some sequence has free."""

    def __init__(self, room: int, most_open: int):
        self.room, self.most_open = room, most_open
        self.free_bits, self.open, self.made = 0, 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and the piece's place in it."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.room, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return sequence, self.room - free


def pieces_of(n: int, room: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` ids: full ones after a first that may be shorter."""
    first = n % room or room
    return [(0, first), *((start, room) for start in range(first, n, room))]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048,
                   most_open: int = 4096) -> DataFrame:
    """Pieces of all documents with their ids and place in a sequence of at most ``length`` ids.

    ``docs`` needs doc_id and text; other columns are ignored.  A document's ids
    are those of its whole text and ``end_id``, so a NULL or empty text has one.
    Only documents longer than a sequence are cut.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Repeated rows and NULL doc_ids are packed like
    any other.  ``tokenizer`` is the path of a ``tokenizers`` file that every
    executor can read.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = WordEncoder(tokenizer), BestFit(length, most_open)
        base = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, piece, start, n, ids[start:start + n].tobytes())
                             for piece, (start, n) in enumerate(pieces_of(len(ids), length))]
                rows.sort(key=lambda row: -row[3])  # short pieces fill what long ones leave
                rows = [(*row[:4], base + sequence, offset, row[4])
                        for row, (sequence, offset) in ((row, bins.place(row[3])) for row in rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)],
                    schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary")
