"""Passages that occur twice or more in a collection of texts.

A text is a sequence of elements, words or bytes, and a window is ``length``
consecutive ones.  Comparing all windows of all texts would be too much.  So

* each window gets an anchor: of its short runs (grams) the one with the least
  hash.  Equal windows have equal anchors, and neighbouring windows mostly
  share theirs, so a text falls into stretches of windows with one anchor;
* only stretches whose anchor occurs elsewhere, or twice in them, can hold
  repeated windows;
* stretches that are equal as a whole, as in copies of a document, are known
  to be repeats by their count, however many there are;
* one stretch of each kind is left where different ones share an anchor.
  Operators differ in how they compare these.

Texts are named by a 64-bit key of their row's id and content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.sequences import MIX_A, NOT_SPACE, chunks, mixed, ranges, sliding_min, text_buffer, window_hashes
from cardwatch.llm.sequences import word_hashes as hashes_of
from cardwatch.llm.sequences import word_spans
from cardwatch.llm.tables import written

STRETCH = "anchor long, content long, key long, start int, windows int, twice boolean"


@dataclass(frozen=True)
class Elements:
    """What texts are made of: a function from an Arrow array of texts to the
    elements of all texts and each text's offsets, the window length, the
    anchors' length, and how many bytes of text to take at once."""

    of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int
    batch_bytes: int


def words(length: int, gram: int = 8) -> Elements:
    """White-space separated words; ``gram`` of them make an anchor."""

    def of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_buffer(texts)
        starts, ends, bounds = word_spans(raw, offsets, NOT_SPACE)
        return hashes_of(raw, starts, ends), bounds

    return Elements(of, length, min(gram, length), 16 << 20)


def characters(length: int, gram: int = 16) -> Elements:
    """The bytes of texts in UTF-8."""

    def of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_buffer(texts)
        return raw, offsets

    return Elements(of, length, min(gram, length), 1 << 19)


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key``, ``text`` and all columns as the struct ``own``."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return documents.select(F.xxhash64(F.col(id_column), text).alias("key"), text.alias("text"), F.struct("*").alias("own"))


def stretches(elements: Elements) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``STRETCH`` for texts (``key``, ``text``): the longest runs of
    windows that share an anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", elements.batch_bytes):
            values, offsets = elements.of(batch.column("text"))
            counts = np.maximum(np.diff(offsets) - elements.length + 1, 0)
            if not counts.any():
                continue
            values = values.astype(np.uint64)
            grams = window_hashes(values, elements.gram)
            width = elements.length - elements.gram + 1
            anchors = sliding_min(grams, width)
            windows = window_hashes(values, elements.length)
            inside = ranges(offsets[:-1], counts)
            anchors, windows = anchors[inside], windows[inside]
            text = np.repeat(np.arange(len(counts)), counts)
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            sizes = np.diff(first, append=len(new))
            # Two equal windows of a stretch hold its anchor at the same place, so
            # it then occurs twice, first where one of the windows starts.
            twice = np.logical_or.reduceat(grams[inside] == anchors, first)
            some, reach = first[twice], sizes[twice] + width - 1
            anchored = grams[ranges(inside[some], reach)] == np.repeat(anchors[some], reach)
            if len(some):
                twice[twice] = np.add.reduceat(anchored, np.cumsum(reach) - reach, dtype=np.int32) > 1
            content = np.add.reduceat(windows, first) * MIX_A + mixed(windows[first] + sizes.astype(np.uint64))
            yield pa.record_batch(
                [
                    pa.array(anchors[first].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    batch.column("key").take(pa.array(text[first])),
                    pa.array((inside[first] - offsets[text[first]]).astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(twice),
                ],
                names=["anchor", "content", "key", "start", "windows", "twice"],
            )

    return find


#: Compares the texts' stretches that share an anchor: takes rows of ``key``,
#: ``text`` and ``stretches`` (an array of structs ``anchor``, ``start``,
#: ``windows``, ``repeated``) and returns ``key``, ``start``, ``windows`` for the
#: repeated windows of those that aren't known to be repeated.  The structs also
#: have ``crowded`` if :func:`repeated_spans` is given ``crowd``.
Comparison = Callable[[DataFrame], DataFrame]


def repeated_spans(texts: DataFrame, elements: Elements, compare: Comparison, crowd: int | None = None) -> DataFrame:
    """``key`` and ``spans``, an array of structs ``start`` and ``end``: the
    elements of each text that lie in a window which occurs elsewhere too, in
    the same text or another.  Spans may overlap.

    With ``crowd``, ``compare`` learns which anchors are crowded: those whose
    different stretches have more than so many elements together."""
    found = written(texts.select("key", "text").mapInArrow(stretches(elements), STRETCH), "stretches")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("twice").alias("twice"))
    anchors = anchors.where("n > 1 OR twice").select("anchor")
    shared = written(found.drop("twice").join(anchors, "anchor"), "shared_stretches")
    one = F.min_by(F.struct("key", "start", "windows"), F.struct("key", "start")).alias("one")
    kinds = written(shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), one), "stretch_kinds")
    copied = shared.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    held = F.sum(F.col("one.windows").cast("long") + (elements.length - 1)).alias("held")
    unsure = kinds.groupBy("anchor").agg(F.min("n").alias("least"), held).where("least = 1")
    crowded = [] if crowd is None else [(F.col("held") > crowd).alias("crowded")]
    unsure = unsure.select("anchor", *crowded)
    members = F.struct("anchor", "one.start", "one.windows", (F.col("n") > 1).alias("repeated"), *(["crowded"] if crowded else []))
    wanted = kinds.join(unsure, "anchor").groupBy(F.col("one.key").alias("key")).agg(F.collect_list(members).alias("stretches"))
    once = compare(texts.select("key", "text").join(wanted, "key").dropDuplicates(["key"]))
    columns = ["key", "start", "windows"]
    repeated = copied.select(*columns).union(once.select(*columns))
    span: Column = F.struct("start", (F.col("start") + F.col("windows") + (elements.length - 1)).alias("end"))
    return repeated.groupBy("key").agg(F.collect_set(span).alias("spans"))
