"""Removal of byte strings that occur more than once, by suffix arrays.

Stretches of text that share an anchor but differ somewhere come together in
shards.  Each shard gets a suffix array by induced sorting; in it, strings that
start alike are neighbours, and the permuted common prefixes tell how far.

An anchor with more stretches than a shard should hold is crowded.  Its stretches
are compared by the hashes of their strings, which Spark can count in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.repeats import Comparison, Elements, characters, keyed, repeated_spans
from cardwatch.llm.sequences import chunks, covered, mixed, ranges, text_buffer, window_hashes
from cardwatch.llm.suffixes import permuted_common_prefixes, suffix_array

FRAGMENT = "anchor long, key long, start int, repeated boolean, data binary"

#: Characters of a shard: the end, the gap between fragments, then the bytes.
END, GAP, FIRST = 0, 1, 2


def fragments(length: int):
    """The bytes of each of the ``stretches`` of a text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1 << 20):
            rows = []
            for key, text, listed in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = text.as_buffer()
                for member in listed.as_py():
                    start, end = member["start"], member["start"] + member["windows"] + length - 1
                    rows.append((member["anchor"], key.as_py(), start, member["repeated"], data[start:end].to_pybytes()))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["anchor", "key", "start", "repeated", "data"],
            )

    return cut


def halves(
    anchors: np.ndarray, raw: np.ndarray, offsets: np.ndarray, elements: Elements
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of what fragments must have in common to share a string of full length.

    Such a string holds the anchor and, on one side of it at least, half of the
    remaining bytes.  So both fragments have the same anchor with the same half
    before it or behind it.  Returns a key for each half at each place of an
    anchor, the key's fragment, and the fragment of each place.
    """
    half = (elements.length - elements.gram + 1) // 2
    side = elements.gram + half
    values = raw.astype(np.uint64)
    grams = window_hashes(values, elements.gram).view(np.int64)
    sides = window_hashes(values, side)
    owner = np.repeat(np.arange(len(anchors)), np.diff(offsets))[: len(grams)]
    at = np.flatnonzero(grams == anchors[owner])
    at = at[at + elements.gram <= offsets[owner[at] + 1]]
    fragment = owner[at]
    before, behind = at - half, at
    keys, owners = [], []
    for place, tag in ((before, 1), (behind, 2)):
        fits = (place >= offsets[fragment]) & (place + side <= offsets[fragment + 1])
        keys.append(mixed(sides[place[fits]] + np.uint64(tag)) ^ anchors[fragment[fits]].view(np.uint64))
        owners.append(fragment[fits])
    return np.concatenate(keys), np.concatenate(owners), fragment


def may_match(anchors: np.ndarray, raw: np.ndarray, offsets: np.ndarray, elements: Elements) -> np.ndarray:
    """Which fragments can share a string of full length with another: those that
    have a half in common.  A fragment that has its anchor several times passes,
    and so do all with that anchor."""
    keys, owners, places = halves(anchors, raw, offsets, elements)
    several = np.isin(anchors, anchors[np.bincount(places, minlength=len(anchors)) > 1])
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    several[owners[counts[which] > 1]] = True
    return several


def repeated_starts(raw: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``raw`` at which a string of ``length`` bytes starts that
    also starts elsewhere.  Strings stay inside the pieces that ``offsets`` cut."""
    text = np.full(len(raw) + len(offsets), GAP, np.uint16)
    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.arange(len(raw)) + piece
    text[places] = raw.astype(np.uint16) + FIRST
    text[-1] = END
    order = suffix_array(text)
    common = permuted_common_prefixes(text, order)[order]
    with_next = np.append(common[1:], 0)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = np.maximum(common, with_next) >= length
    return np.flatnonzero(repeated[places] & (np.arange(len(raw)) + length <= offsets[piece + 1]))


def match_in_shards(elements: Elements, shard_bytes: int):
    """Repeated strings of fragments that arrive in the order of their anchors."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in chunks(batches, "data", shard_bytes // 4):
            if size >= shard_bytes:
                # An anchor's fragments must not be divided: the last one waits.
                table = pa.concat_batches(waiting)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
                if whole:
                    yield from search(table.slice(0, whole))
                waiting = [table.slice(whole)]
                size = waiting[0].column("data").nbytes
            waiting.append(batch)
            size += batch.column("data").nbytes
        if waiting:
            yield from search(pa.concat_batches(waiting))

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        raw, offsets = text_buffer(batch.column("data"))
        chosen = np.flatnonzero(may_match(batch.column("anchor").to_numpy(), raw, offsets, elements))
        if not len(chosen):
            return
        batch = batch.take(pa.array(chosen))
        raw, offsets = text_buffer(batch.column("data"))
        starts = repeated_starts(raw, offsets, elements.length)
        fragment = np.searchsorted(offsets, starts, side="right") - 1
        new = ~batch.column("repeated").to_numpy(zero_copy_only=False)[fragment]
        starts, fragment = starts[new], fragment[new]
        if not len(starts):
            return
        first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
        first = np.union1d(first, np.flatnonzero(np.diff(fragment, prepend=-1)))
        begun = fragment[first]
        yield pa.record_batch(
            [
                batch.column("key").take(pa.array(begun)),
                pa.array((starts[first] - offsets[begun] + batch.column("start").to_numpy()[begun]).astype(np.int32)),
                pa.array(np.diff(first, append=len(starts)).astype(np.int32)),
            ],
            names=["key", "start", "windows"],
        )

    return match


def half_keys(elements: Elements):
    """The keys of each fragment's halves; one that it has several times comes twice."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "data", 1 << 20):
            raw, offsets = text_buffer(batch.column("data"))
            keys, owners, _ = halves(batch.column("anchor").to_numpy(), raw, offsets, elements)
            order = np.lexsort([keys, owners])
            keys, owners = keys[order], owners[order]
            kept = np.ones(len(keys), dtype=bool)
            kept[2:] = (keys[2:] != keys[:-2]) | (owners[2:] != owners[:-2])
            owners = pa.array(owners[kept])
            columns = [pa.array(keys[kept].view(np.int64)), batch.column("key").take(owners), batch.column("start").take(owners)]
            yield pa.record_batch(columns, names=["half", "key", "start"])

    return list_keys


def string_hashes(elements: Elements):
    """The hash and place of every string of full length in the fragments."""

    def list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "data", 1 << 19):
            raw, offsets = text_buffer(batch.column("data"))
            counts = np.diff(offsets) - elements.length + 1
            inside = ranges(offsets[:-1], counts)
            fragment = np.repeat(np.arange(len(counts)), counts)
            places = inside - offsets[fragment] + batch.column("start").to_numpy()[fragment]
            owners = pa.array(fragment)
            columns = [
                batch.column("anchor").take(owners),
                pa.array(window_hashes(raw.astype(np.uint64), elements.length)[inside].view(np.int64)),
                batch.column("key").take(owners),
                pa.array(places.astype(np.int32)),
                batch.column("repeated").take(owners),
            ]
            yield pa.record_batch(columns, names=["anchor", "string", "key", "place", "repeated"])

    return list_hashes


def match_by_hashes(cut: DataFrame, elements: Elements) -> DataFrame:
    """Repeated strings of fragments, however many share an anchor.  Only
    fragments with a half that occurs elsewhere too have their strings hashed."""
    keys = cut.mapInArrow(half_keys(elements), "half long, key long, start int")
    shared = keys.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = keys.join(shared, "half").select("key", "start").distinct()
    hashed = cut.join(wanted, ["key", "start"], "left_semi").mapInArrow(
        string_hashes(elements), "anchor long, string long, key long, place int, repeated boolean"
    )
    again = hashed.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "string")
    found = hashed.where("NOT repeated").join(again, ["anchor", "string"])
    run = F.col("place") - F.row_number().over(Window.partitionBy("key").orderBy("place"))
    runs = found.select("key", "place", run.alias("run")).groupBy("key", "run")
    return runs.agg(F.min("place").alias("start"), F.count("*").cast("int").alias("windows")).drop("run")


def compare_suffixes(elements: Elements, shard_bytes: int = 1 << 20) -> Comparison:
    """Compare stretches by suffix arrays of about ``shard_bytes`` each, and those
    of crowded anchors by hashes."""

    def compare(texts: DataFrame) -> DataFrame:
        def cut(chosen: str) -> DataFrame:
            listed = texts.select("key", "text", F.expr(f"filter(stretches, s -> {chosen})").alias("stretches"))
            return listed.where(F.size("stretches") > 0).mapInArrow(fragments(elements.length), FRAGMENT)

        sharded = cut("NOT s.crowded").repartition("anchor").sortWithinPartitions("anchor")
        matched = sharded.mapInArrow(match_in_shards(elements, shard_bytes), "key long, start int, windows int")
        return matched.union(match_by_hashes(cut("s.crowded"), elements).select("key", "start", "windows"))

    return compare


KEPT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def _without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        rows = []
        for text, listed in zip(texts, spans, strict=True):
            data = text.as_buffer()
            if not listed.is_valid:
                rows.append((data.size, 0, 0, data.to_pybytes()))
                continue
            start, end = (c.to_numpy() for c in listed.values.flatten())
            gone = covered(data.size, start, end)
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            kept = np.frombuffer(data, np.uint8)[~gone]
            rows.append((data.size, int(gone.sum()), runs, kept.tobytes()))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd_bytes: int = 1 << 20,
) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the
    bytes of the text in UTF-8 outside all repeated strings, as binary since a
    cut may divide a character.  Existing columns of these names are replaced.

    A string is repeated if it has ``length`` bytes or more and starts anywhere
    else too, in another document or the same one, overlaps included.  All its
    occurrences go; ``n_spans`` counts the gaps they leave.  A null text is empty.

    Stretches of text that share an anchor are compared in one task up to
    ``crowd_bytes``, and in many beyond.  The result is the same.
    """
    elements = characters(length)
    texts = keyed(documents, id_column, text_column)
    spans = repeated_spans(texts, elements, compare_suffixes(elements), crowd_bytes)
    cut = F.arrow_udf(_without_spans, KEPT).asNondeterministic()
    # Texts travel with their keys alone, as they do to be compared, so that Spark
    # shuffles them once for both.  The other columns come in by a join.
    whole = texts.select("key", "text").join(spans, "key", "left").dropDuplicates(["key"])
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    old = [name for name in documents.columns if name not in new]
    own = texts.select("key", *[F.col(f"own.`{name}`").alias(f"own_{i}") for i, name in enumerate(old)])
    kept = own.join(whole, "key").withColumn("cut", cut("text", "spans"))
    return kept.select(
        *[F.col(f"own_{i}").alias(name) for i, name in enumerate(old)], *[F.col(f"cut.{name}") for name in new]
    )
