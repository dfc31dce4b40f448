"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each decided by the majority of a document's
hashed word shingles.  Near copies differ in few bits.  To find all pairs
within a distance without comparing all fingerprints, each is cut into two
segments of 32 bits: two fingerprints that differ in at most 4 bits differ by
at most 2 bits in the upper segment or by at most 1 in the lower one.  Every
fingerprint is entered under the segment values in a small Hamming ball around
its own, so such pairs meet under a common value, where their whole distance is
checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.tables import written

SEED = 42
MAX_DISTANCE = 4


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words of a text with A-Z lower-cased,
    words joined by one space; of all its words if they are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)], np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of ``hashes``; 0 for none."""
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 8192):
        part = hashes[first : first + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprint(shingle_words: int = 4):
    """A column function: the SimHash of a text as a long (its 64 bits)."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (majority(shingle_hashes((text.as_py() or "").encode(), shingle_words)) for text in texts)
            yield pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(fingerprints, "long").asNondeterministic()


def _ball(segments: np.ndarray) -> np.ndarray:
    """Each 32-bit value and its 32 neighbours at distance 1, as rows."""
    flips = np.concatenate([[0], 1 << np.arange(32, dtype=np.int64)])
    return segments[:, None] ^ flips


def segment_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``segment``, ``print``) under which fingerprints are entered."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1 << 14):
            prints = batch.column(0).slice(first, 1 << 14).to_numpy()
            upper, lower = (prints >> 32) & 0xFFFFFFFF, prints & 0xFFFFFFFF
            # Balls of radius 1 around both values meet at a distance up to 2.
            far = _ball(upper)
            # At a distance of 1 one value is even in its number of ones: only
            # that one enters its neighbours.
            even = np.bitwise_count(lower.astype(np.uint64)) % 2 == 0
            near = _ball(lower[even]) | (1 << 32)
            single = lower[~even] | (1 << 32)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([far.ravel(), near.ravel(), single])),
                    pa.array(np.concatenate([np.repeat(prints, 33), np.repeat(prints[even], 33), prints[~even]])),
                ],
                names=["segment", "print"],
            )


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within ``distance`` that connect all that
    such links can connect: one less than each connected group has members."""
    values = prints.view(np.uint64)
    waiting = np.arange(1, len(values))
    reached, a, b = [0], [], []
    while len(waiting) or reached:
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
        at = reached.pop()
        close = np.bitwise_count(values[waiting] ^ values[at]) <= distance
        found = waiting[close]
        if len(found):
            waiting = waiting[~close]
            reached.extend(found.tolist())
            a.append(np.full(len(found), prints[at]))
            b.append(prints[found])
        if not len(waiting):
            break
    none = [np.zeros(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def links_in_segments(distance: int):
    """Links among the fingerprints that share a segment value.  Rows arrive in
    the order of ``segment``; a value's rows may span several batches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_segments = held_prints = np.zeros(0, np.int64)
        for batch in batches:
            segments = np.concatenate([held_segments, batch.column("segment").to_numpy()])
            prints = np.concatenate([held_prints, batch.column("print").to_numpy()])
            whole = np.searchsorted(segments, segments[-1]) if len(segments) else 0
            yield from links(segments[:whole], prints[:whole])
            held_segments, held_prints = segments[whole:], prints[whole:]
        yield from links(held_segments, held_prints)

    def links(segments: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        sizes = np.diff(starts, append=len(segments))
        pairs = starts[sizes == 2]
        close = np.bitwise_count(prints[pairs].view(np.uint64) ^ prints[pairs + 1].view(np.uint64)) <= distance
        a, b = [prints[pairs[close]]], [prints[pairs[close] + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            more = spanning_links(prints[start : start + size], distance)
            a.append(more[0])
            b.append(more[1])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return find


def close_prints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) at
    most ``distance`` bits apart, enough of them to connect all that are
    connected.  ``distance`` may be at most 4."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    entries = prints.select("print").distinct().mapInArrow(segment_entries, "segment long, print long")
    grouped = entries.repartition("segment").sortWithinPartitions("segment")
    return grouped.mapInArrow(links_in_segments(distance), "a long, b long").distinct()


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    document: the least id that links of at most ``distance`` bits reach.

    A null text, or one without words, has the fingerprint 0, which links like
    any other.  A null id is passed over when the least id is sought, and is
    null as a component only if all of its ids are.  Repeated rows stay.
    """
    prints = documents.select(F.col(id_column).alias("id"), fingerprint(shingle_words)(F.col(text_column).cast("string")).alias("print"))
    grouped = _components(written(prints, "fingerprints"), distance)
    return grouped.select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` (``id``, ``print`` and others) with ``component`` (its least
    fingerprint) and ``component_id`` (its least id)."""
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_prints(distinct, distance)).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(least, "component").select("print", "component", "component_id"), "print")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One document of each group of near duplicates, with its own columns: that
    with the least id, of several such the one whose text's hash is least.  A
    document without an id stays only if its whole group has none."""
    text = F.col(text_column).cast("string")
    keyed = documents.select(F.struct("*").alias("_all"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    prints = written(keyed.select("id", "text_hash", fingerprint(shingle_words)("text").alias("print")), "fingerprints")
    grouped = _components(prints, distance)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("first")
    kept = grouped.groupBy("component").agg(first).select("first.id", "first.text_hash")
    same = (keyed["id"].eqNullSafe(kept["id"])) & (keyed["text_hash"] == kept["text_hash"])
    found = keyed.join(kept, same, "left_semi")
    copies = Window.partitionBy("id", "text_hash").orderBy("id")
    return found.select("_all", F.row_number().over(copies).alias("copy")).where("copy = 1").select("_all.*")
