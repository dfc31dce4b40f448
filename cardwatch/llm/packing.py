"""Packing of documents into training sequences of several lengths.

Attention costs grow with a sequence's length, so short documents should not
sit in long windows when shorter ones would do, and no window should hold
padding.  The packer therefore

1. cuts whole windows of the longest size out of long documents,
2. routes what is left of each document to the smallest window size (tier)
   that holds it,
3. packs the tiers from the longest down, filling the gap of each window with
   pieces from shorter tiers, cut where necessary, and
4. deals the windows of each tier into step groups of equal token count, so
   that the workers of one training step have equal work.

Every partition is packed on its own while its documents stream through, so
texts aren't shuffled and memory is bounded by one batch of them.  Step groups
go on from one partition to the next, so only the last of each tier isn't full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.sequences import chunks
from cardwatch.llm.tables import written
from cardwatch.llm.tokens import encoder

PIECE_COLUMNS = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window int, part int, tokens_before long"
)

#: A piece of a document: index of its document's row, its first token there, its ids.
Piece = tuple[tuple, int, np.ndarray]


class TierPacker:
    """Packs pieces into windows of the sizes in ``tiers`` (powers of two,
    longest first)."""

    def __init__(self, tiers: Sequence[int], part: int):
        self.tiers = sorted(tiers, reverse=True)
        self.pools: dict[int, list[Piece]] = {size: [] for size in self.tiers}
        self.part = part
        self.next_sequence = part << 40
        #: Tokens in the windows of each size so far.
        self.emitted: dict[int, int] = {}

    def add(self, document: tuple, ids: np.ndarray) -> Iterator[tuple]:
        """Take one document; its whole windows of the longest size come out
        at once."""
        size = self.tiers[0]
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield from self._emit(size, [(document, start, ids[start : start + size])])
        if whole < len(ids):
            self._route((document, whole, ids[whole:]))

    def pack(self) -> Iterator[tuple]:
        """Form a window around every waiting piece, as far as the shorter
        pieces suffice to fill them; the rest waits for the next documents."""
        for level, size in enumerate(self.tiers):
            while self.pools[size] and self._held(level) >= size:
                yield from self._emit(size, self._fill(level, size))

    def finish(self) -> Iterator[tuple]:
        """Pack what is left into windows that are powers of two, so that
        these need no padding either."""
        yield from self.pack()
        left = sum(len(ids) for pool in self.pools.values() for _, _, ids in pool)
        while left:
            size = 1 << (left.bit_length() - 1)
            yield from self._emit(size, self._fill(0, size))
            left -= size

    def copy_pieces(self) -> None:
        """Let go of the batch whose ids the waiting pieces point into."""
        for pool in self.pools.values():
            pool[:] = [(document, start, ids.copy()) for document, start, ids in pool]

    def _route(self, piece: Piece) -> None:
        self.pools[min(size for size in self.tiers if size >= len(piece[2]))].append(piece)

    def _held(self, level: int) -> int:
        """Tokens waiting in tier ``level`` and the shorter ones, or no more
        than are needed to know that a window can be filled."""
        held = 0
        for size in self.tiers[level:]:
            for piece in self.pools[size]:
                held += len(piece[2])
                if held >= self.tiers[level]:
                    return held
        return held

    def _fill(self, level: int, size: int) -> list[Piece]:
        """Pieces of exactly ``size`` tokens: the longest tier's first, then
        whole shorter pieces, and a cut one at the end."""
        window, gap = [], size
        while gap:
            pool = next(
                (p for s in self.tiers[level:] if (p := self.pools[s]) and len(p[-1][2]) <= gap),
                None,
            ) or next(p for s in reversed(self.tiers[level:]) if (p := self.pools[s]))
            document, start, ids = pool.pop()
            window.append((document, start, ids[:gap]))
            if len(ids) > gap:
                self._route((document, start + gap, ids[gap:]))
            gap -= min(gap, len(ids))
        return window

    def _emit(self, size: int, window: list[Piece]) -> Iterator[tuple]:
        before = self.emitted.get(size, 0)
        offset = 0
        for (doc_id, doc_tokens), start, ids in window:
            place = self.next_sequence, offset, size, self.part, before
            yield doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, *place
            offset += len(ids)
        self.emitted[size] = before + size
        self.next_sequence += 1


def with_step_groups(pieces: DataFrame, tiers: Sequence[int], step_tokens: int) -> DataFrame:
    """``pieces`` with ``step_group`` instead of ``part`` and ``tokens_before``.

    The windows of a tier stand in one row, the longest first, and are divided
    every ``step_tokens``.  Smaller windows from a partition's end follow those of
    the next longer tier.  Sizes are powers of two, so no window is divided.
    """
    tier = F.array_min(F.filter(F.array(*[F.lit(size) for size in tiers]), lambda size: size >= F.col("window")))
    order = Window.partitionBy("tier").orderBy(F.desc("window"), "part")
    sizes = pieces.groupBy("part", "window").agg((F.max("tokens_before") + F.first("window")).alias("tokens"))
    earlier = F.sum("tokens").over(order) - F.col("tokens")
    offsets = sizes.withColumn("tier", tier).select("part", "window", "tier", earlier.alias("earlier"))
    room = F.expr(f"greatest({step_tokens} div tier, 1) * tier")
    group = F.floor((F.col("earlier") + F.col("tokens_before")) / room) * len(tiers)
    rank = F.array_position(F.array(*[F.lit(size) for size in tiers]), F.col("tier")) - 1
    placed = pieces.join(offsets, ["part", "window"]).withColumn("step_group", (group + rank).cast("long"))
    return placed.select(*[name for name in pieces.columns if name not in ("part", "tokens_before")], "step_group")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    tiers: Sequence[int] = (1024, 512, 256, 128),
    step_tokens: int = 65536,
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack every document's tokens, closed by ``end_id``, into windows.

    ``tokenizer`` is the path of a tokenizer file.  The result has one row per
    piece: the document's id, ``start`` and ``length`` of the piece in its
    document's ids, their CRC-32 (as little-endian 32-bit integers), the
    document's token count, and where the piece lies: ``sequence_id``,
    ``offset``, the ``window`` size and its ``step_group``.

    All windows are full.  At the end of a partition what is left goes into a
    few windows of smaller powers of two.  A null or empty text is its end id
    alone.  Repeated rows are packed each for itself; a null id stays null.
    Other columns are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = TierPacker(tiers, TaskContext.get().partitionId())
        encode = encoder(tokenizer).encode
        schema = None
        for batch in chunks(batches, "text", batch_bytes):
            schema = schema or _piece_schema(batch.schema.field("id").type)
            ids, offsets = encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            rows = []
            for doc_id, first, last in zip(batch.column("id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                rows.extend(packer.add((doc_id, int(last - first)), ids[first:last]))
            rows.extend(packer.pack())
            packer.copy_pieces()
            if rows:
                yield _piece_batch(rows, schema)
        if rows := list(packer.finish()):
            yield _piece_batch(rows, schema)

    narrow = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    packed = written(narrow.mapInArrow(pack, f"id {id_type}, {PIECE_COLUMNS}"), "pieces")
    return with_step_groups(packed, tiers, step_tokens).withColumnRenamed("id", id_column)


def _piece_schema(id_type: pa.DataType) -> pa.Schema:
    whole = [(name, pa.int64()) for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    return pa.schema([("id", id_type), *whole, ("window", pa.int32()), ("part", pa.int32()), ("tokens_before", pa.int64())])


def _piece_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
