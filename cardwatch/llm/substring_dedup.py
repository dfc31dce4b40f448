"""Removal of word passages that occur more than once.

Seed and extend: anchors winnowed from all texts are the seeds at which
documents meet.  From a shared anchor a match is extended to both sides.  There
are ``length - gram + 1`` ways to extend an anchor to ``length`` words, from all
to its right to all to its left; each gets the hash of its words, and an
extension that two places share is a repeat.  Neighbouring repeats join into
maximal ones.  No pair of places is ever formed, so a passage in a third of all
documents costs no more than its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.repeats import Comparison, Elements, keyed, repeated_spans, words
from cardwatch.llm.sequences import NOT_SPACE, chunks, covered, ranges, text_buffer, window_hashes, word_spans
from cardwatch.llm.tables import written

EXTENSION = "anchor long, window long, key long, start int, repeated boolean"


def extensions(elements: Elements):
    """All extensions of the anchors in ``stretches`` to the full length."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", elements.batch_bytes):
            values, offsets = elements.of(batch.column("text"))
            hashes = window_hashes(values, elements.length)
            listed = batch.column("stretches")
            members = listed.flatten()
            text = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
            anchor, start, count, repeated = (c.to_numpy(zero_copy_only=False) for c in members.flatten())
            count = count.astype(np.int64)
            at = ranges(start.astype(np.int64), count)
            yield pa.record_batch(
                [
                    pa.array(np.repeat(anchor, count)),
                    pa.array(hashes[np.repeat(offsets[text], count) + at].view(np.int64)),
                    batch.column("key").take(pa.array(np.repeat(text, count))),
                    pa.array(at.astype(np.int32)),
                    pa.array(np.repeat(repeated, count)),
                ],
                names=["anchor", "window", "key", "start", "repeated"],
            )

    return find


def extend_matches(elements: Elements) -> Comparison:
    """Compare stretches by their anchors' extensions."""

    def compare(texts: DataFrame) -> DataFrame:
        rows = texts.select("key", "text", "stretches").mapInArrow(extensions(elements), EXTENSION)
        found = written(rows, "extensions")
        twice = found.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        matched = found.where("NOT repeated").join(twice, ["anchor", "window"])
        return matched.select("key", "start", F.lit(1).alias("windows"))

    return compare


KEPT = "struct<n_words:bigint,n_removed:bigint,text:string>"


def _without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The texts' words outside the given spans."""
    for texts, spans in batches:
        raw, offsets = text_buffer(texts)
        starts, ends, bounds = word_spans(raw, offsets, NOT_SPACE)
        data = raw.tobytes()
        rows = []
        for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            here = data[offsets[i] : offsets[i + 1]].split()
            removed = 0
            if spans[i].is_valid:
                start, end = (c.to_numpy() for c in spans[i].values.flatten())
                gone = covered(last - first, start, end)
                removed = int(gone.sum())
                here = [word for word, drop in zip(here, gone.tolist(), strict=True) if not drop]
            rows.append((last - first, removed, b" ".join(here).decode()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.string())
        yield pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n_words", "n_removed", "text"]
        )


def remove_repeated_passages(
    documents: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` with ``text_column`` cut down to the words that lie in no
    repeated passage, joined by one space, and the new columns ``n_words`` (of
    the whole text) and ``n_removed``; existing columns of these names are
    replaced.

    A passage is repeated if it has ``length`` words or more and starts anywhere
    else too, in another document or the same one.  All its occurrences go.
    Repeated rows are copies of each other, so only texts shorter than
    ``length`` words survive in them.  A null text becomes an empty one.
    """
    elements = words(length)
    texts = keyed(documents, id_column, text_column)
    spans = repeated_spans(texts, elements, extend_matches(elements))
    cut = F.arrow_udf(_without_spans, KEPT).asNondeterministic()
    kept = texts.join(spans, "key", "left").select("own", cut("text", "spans").alias("kept"))
    new = {"n_words": "kept.n_words", "n_removed": "kept.n_removed", text_column: "kept.text"}
    own = [F.col(new.pop(name) if name == text_column else f"own.`{name}`").alias(name) for name in documents.columns if name == text_column or name not in new]
    return kept.select(*own, *[F.col(source).alias(name) for name, source in new.items()])
