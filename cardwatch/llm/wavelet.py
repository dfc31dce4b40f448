"""Token-id files as wavelet matrices.

A shard file holds the token ids of some documents as bit planes, highest bit
first.  Behind each plane the ids are stably parted by its bit, zeros first, so
a count of ones before a position (rank) leads from one plane to the next.
With that, one file answers which id is at a position, how often an id occurs
before a position, and where its n-th occurrence is, without unpacking it.

File layout, all integers little-endian::

    8 bytes   b"WMTOKENS"
    3 x u64   ids, planes, documents
    per plane u64 count of zeros
    per plane ceil(ids / 64) u64 words, first id in the lowest bit
    per plane one u32 per 512 ids: ones before them
    u64       per document: the end of its ids in this file
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.files import new_file, read_file
from cardwatch.llm.sequences import chunks
from cardwatch.llm.tokens import encoder

MAGIC = b"WMTOKENS"
BLOCK = 512


class WaveletMatrix:
    """The ids of one shard."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray, ends: np.ndarray):
        self.size, self.zeros, self.planes, self.ranks, self.ends = size, zeros, planes, ranks, ends

    @classmethod
    def build(cls, ids: np.ndarray, ends: np.ndarray) -> WaveletMatrix:
        """From ids and the end of each document in them."""
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        order = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        words = -(-len(ids) // 64)
        planes = np.zeros((depth, words * 8), np.uint8)
        zeros = np.zeros(depth, np.uint64)
        for level in range(depth):
            ones = (order >> (depth - 1 - level)).astype(np.uint8) & 1
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            upper = ones.view(bool)
            low = order[~upper]
            zeros[level] = len(low)
            order = np.concatenate([low, order[upper]])
        planes = planes.view("<u8").reshape(depth, words)
        blocks = np.zeros((depth, -(-words // 8) * 8), np.uint32)
        blocks[:, :words] = np.bitwise_count(planes)
        per_block = blocks.reshape(depth, -1, 8).sum(axis=2, dtype=np.uint32)
        ranks = (np.cumsum(per_block, axis=1) - per_block).astype("<u4")
        return cls(len(ids), zeros, planes, ranks, ends.astype("<u8"))

    def to_bytes(self) -> Iterator[bytes]:
        yield MAGIC
        yield np.array([self.size, len(self.planes), len(self.ends)], "<u8").tobytes()
        for part in (self.zeros.astype("<u8"), self.planes, self.ranks, self.ends):
            yield part.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        size, depth, documents = (int(x) for x in np.frombuffer(data, "<u8", 3, 8))
        words = -(-size // 64)
        blocks = -(-words // 8)
        at = 32
        parts = []
        for kind, count in (("<u8", depth), ("<u8", depth * words), ("<u4", depth * blocks), ("<u8", documents)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        if at != len(data):
            raise ValueError(f"token file has {len(data)} bytes instead of {at}")
        zeros, planes, ranks, ends = parts
        return cls(size, zeros, planes.reshape(depth, words), ranks.reshape(depth, blocks), ends)

    def rank(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        if position >= self.size:
            return self.size - int(self.zeros[level])
        block, word = position // BLOCK, position // 64
        inside = self.planes[level, block * 8 : word]
        part = int(self.planes[level, word]) & ((1 << (position % 64)) - 1)
        return int(self.ranks[level, block]) + int(np.bitwise_count(inside).sum()) + part.bit_count()

    def access(self, position: int) -> int:
        """The id at ``position``."""
        found = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level, position // 64]) >> (position % 64) & 1
            ones = self.rank(level, position)
            position = int(self.zeros[level]) + ones if one else position - ones
            found = found << 1 | one
        return found

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            first, last = self.rank(level, start), self.rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + first, int(self.zeros[level]) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in a range of positions."""
        if token >> len(self.planes):
            return 0
        first, last = self._descend(token, start, self.size if end is None else end)
        return last - first

    def locate(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence (from 0) of ``token``."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"{token} has no occurrence {nth}")
        position = self._descend(token, 0, 0)[0] + nth
        for level in reversed(range(len(self.planes))):
            zeros = int(self.zeros[level])
            one = position >= zeros
            position = self._select(level, position - zeros if one else position, one)
        return position

    def _select(self, level: int, nth: int, one: bool) -> int:
        """Position of the ``nth`` one (or zero) of a plane."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            ones = self.rank(level, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= nth else (low, middle)
        return low

    def ids(self) -> np.ndarray:
        """All ids in text order."""
        depth = len(self.planes)
        order = np.zeros(self.size, np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            zeros = int(self.zeros[level])
            back = np.empty_like(order)
            back[~ones] = order[:zeros]
            back[ones] = order[zeros:] | order.dtype.type(1 << (depth - 1 - level))
            order = back
        return order


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ids: int = 1 << 20,
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode all documents, each closed by ``end_id``, into wavelet-matrix
    files below ``folder``, in ascending order of the id column.

    Returns the written files' list, one row per file: ``part`` and ``shard``
    (their order), ``uri``, ``doc_ids`` and ``n_ids``.  Evaluate it once, for
    instance by writing it as a table; running it again writes new files.

    Documents with equal ids stay in the order of their texts; those without an
    id come first.  A null or empty text is its end id alone.  A file holds about
    ``shard_ids`` ids, more only if one document has more.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        for batch in chunks(batches, "text", batch_bytes):
            ids, offsets = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            ends = offsets[1:] + np.arange(1, len(offsets))
            first = 0
            while first < len(ends):
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + shard_ids, side="right")))
                matrix = WaveletMatrix.build(ids[begin : ends[last - 1]], ends[first:last] - begin)
                with new_file(folder, ".wmt") as (uri, stream):
                    for data in matrix.to_bytes():
                        stream.write(data)
                doc_ids = batch.column("id").slice(first, last - first)
                listed = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
                yield pa.record_batch(
                    [pa.array([part]), pa.array([shard]), pa.array([uri]), listed, pa.array([matrix.size])],
                    names=["part", "shard", "uri", "doc_ids", "n_ids"],
                )
                shard, first = shard + 1, last

    narrow = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = narrow.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    return ordered.mapInArrow(write, f"part long, shard long, uri string, doc_ids array<{id_type}>, n_ids long")


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """What the files in the list hold, one row per document: its id, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of
    its ids as little-endian 32-bit integers)."""
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, doc_ids in zip(*(batch.column(i) for i in range(3)), strict=True):
                matrix = WaveletMatrix.from_bytes(read_file(uri.as_py()))
                ids = matrix.ids().astype("<u4")
                ends = matrix.ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch(
                    [doc_ids.values, pa.array(starts + start.as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    # Two running sums: over the parts, and over the files of each part.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    earlier = Window.partitionBy("part").orderBy("shard")
    placed = files.withColumn("inside", F.sum("n_ids").over(earlier) - F.col("n_ids")).join(parts, "part")
    listed = placed.select("uri", (F.col("before") + F.col("inside")).alias("start"), "doc_ids")
    # The list is short but its files are not: name the number of tasks, or they end up in one.
    listed = listed.repartition(max(1, files.count() // 2))
    rows = listed.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
    return rows.withColumnRenamed("id", id_column)
