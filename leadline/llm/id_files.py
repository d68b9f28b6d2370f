"""Token ids in binary files of byte planes.

A file holds blocks of a fixed number of ids.  Each block is transposed into
its four byte planes, so that the nearly constant high bytes lie together, and
each plane is compressed with zstandard.  The footer lists every plane's place,
the documents' ids and their lengths, so a reader can open any block alone.

    planes of block 0, planes of block 1, ... | index | length of the index (8 bytes) | b"IDPLANE1"
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.files import open_file, write_file
from leadline.llm.shared import new_folder, stored
from leadline.llm.tokens import WordEncoder

MAGIC = b"IDPLANE1"
#: Ids in a block, and documents tokenised at a time.
BLOCK = 1 << 18
BATCH = 8000


class IdWriter:
    """Appends documents' ids to a file as blocks fill."""

    def __init__(self, out):
        self.out, self.at = out, 0
        self.planes: list[tuple[int, int]] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.pack = zstandard.ZstdCompressor(level=3)

    def _block(self, ids: np.ndarray) -> None:
        for plane in np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T):
            data = self.pack.compress(plane.tobytes())
            self.out.write(data)
            self.planes.append((self.at, len(data)))
            self.at += len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            held = np.concatenate(self.waiting)
            full = len(held) // BLOCK * BLOCK
            for i in range(0, full, BLOCK):
                self._block(held[i:i + BLOCK])
            self.waiting, self.held = [held[full:]], len(held) - full

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        index = io.BytesIO()
        np.savez_compressed(
            index, planes=np.array(self.planes, np.int64).reshape(-1, 2), lengths=np.array(self.lengths, np.int64),
            doc_ids=np.array([x or 0 for x in self.doc_ids], np.int64),
            unnamed=np.array([x is None for x in self.doc_ids], bool))
        self.out.write(index.getvalue() + len(index.getvalue()).to_bytes(8, "little") + MAGIC)


def read_ids(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in the order written, block by block."""
    size = file.size()
    tail = file.read_at(16, size - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a file of token ids")
    length = int.from_bytes(tail[:8], "little")
    index = np.load(io.BytesIO(file.read_at(length, size - 16 - length)))
    unpack = zstandard.ZstdDecompressor()
    blocks = index["planes"].reshape(-1, 4, 2).tolist()
    held, at = np.zeros(0, "<u4"), 0
    for doc_id, unnamed, n in zip(index["doc_ids"].tolist(), index["unnamed"].tolist(), index["lengths"].tolist(),
                                  strict=True):
        parts = [held[at:at + n]]
        at, missing = at + n, n - len(parts[0])
        while missing:
            planes = blocks.pop(0)
            data = file.read_at(planes[3][0] + planes[3][1] - planes[0][0], planes[0][0])
            rows = [np.frombuffer(unpack.decompress(data[a - planes[0][0]:][:size]), np.uint8) for a, size in planes]
            held = np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()
            parts.append(held[:missing])
            at, missing = len(parts[-1]), missing - len(parts[-1])
        yield None if unnamed else doc_id, np.concatenate(parts)


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents' ids in ascending doc_id order; one row per file: path, start and n_tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document is
    its whole text's ids and ``end_id``; a NULL text is empty.  Documents without
    a doc_id come first and repeated ones stand together.  Files follow each
    other by ``start``, the number of ids in those before.
    """
    folder = new_folder(docs.sparkSession, "token-ids")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        total = 0

        def fill(out) -> None:
            nonlocal total
            writer = IdWriter(out)
            for whole in _chain(first, batches):
                for at in range(0, whole.num_rows, BATCH):
                    batch = whole.slice(at, BATCH)
                    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                        writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                        total += len(ids) + 1
            writer.close()

        path = f"{folder}/ids-{part:06d}.planes"
        write_file(path, fill)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = stored(ordered.mapInArrow(each, "part long, path string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_corpus(files: DataFrame) -> DataFrame:
    """The documents in the files of ``write_corpus``: doc_id, start (ids before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows, held = [], 0
                with open_file(path) as file:
                    for doc_id, ids in read_ids(file):
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held >= BLOCK:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(each, "doc_id long, start long, n_tokens long, ids binary")
