"""Ranked search of all documents for each item of a query set.

Documents become segments: for up to a fixed number of documents, which of them
hold each query term, and how often.  For one item, the documents of a segment
fall into groups by the set of its terms that they hold, their presence mask.  A
mask tells the most that any of its documents can score, so groups are scored in
falling order of that bound until no other can reach the best documents so far.

Queries are taken in blocks of bounded size.  Each block reads the documents
once; its terms, their weights and the items are all that tasks get besides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir
from cardwatch.llm.decontamination import hashed_words
from cardwatch.llm.sequences import chunks, ranges
from cardwatch.llm.tables import written

SEGMENT = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<int>, found array<int>, places array<int>, times array<int>"
)
FOUND = "item int, doc_id long, score long"

#: Stands for a null document id while documents are ranked; it sorts first, as nulls do.
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Queries:
    """A block of items: the terms that occur in it, and each item's terms as
    numbers of these, with how often it has them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        hashes, offsets = hashed_words(texts)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        items = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:], strict=False)]
        return cls(vocabulary, [terms for terms, _ in items], [counts for _, counts in items])


def segments(vocabulary: np.ndarray, documents: int, text_bytes: int = 8 << 20) -> Callable:
    """Rows of ``SEGMENT`` for batches of ``doc_id`` and ``text``: the documents with
    words, how many words each has, and for each term of ``vocabulary`` that occurs
    in how many of them it does, in which, and how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in chunks(batches, "text", text_bytes):
            waiting.append(postings(batch))
            held += len(waiting[-1][0])
            if held >= documents:
                yield joined(waiting)
                waiting, held = [], 0
        if held:
            yield joined(waiting)

    def postings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, offsets = hashed_words(batch.column("text"))
        lengths = np.diff(offsets)
        some = np.flatnonzero(lengths)
        owner = np.repeat(np.arange(len(some)), lengths[some])
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
        keys, times = np.unique(at[known] * len(some) + owner[known], return_counts=True)
        terms, places = np.divmod(keys, max(len(some), 1))
        ids = batch.column("doc_id").take(pa.array(some)).to_numpy(zero_copy_only=False)
        return ids, lengths[some], terms, places, times

    def joined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, lengths, terms, places, times = (list(column) for column in zip(*parts, strict=True))
        first = np.cumsum([0, *map(len, ids)])
        terms = np.concatenate(terms)
        places = np.concatenate([own + start for own, start in zip(places, first, strict=False)])
        order = np.argsort(terms, kind="stable")
        present, found = np.unique(terms, return_counts=True)
        columns = [np.concatenate(ids), np.concatenate(lengths), present, found, places[order], np.concatenate(times)[order]]
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        names = ["doc_ids", "lengths", "terms", "found", "places", "times"]
        return pa.record_batch([pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds, strict=True)], names=names)

    return index


def masks_of(bitmaps: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct presence masks of the documents and each document's mask, from
    one bitmap of documents for each term.  Masks are columns of booleans."""
    held = np.unpackbits(bitmaps, axis=1, count=documents)
    packed = np.packbits(held, axis=0)
    packed = np.concatenate([packed, np.zeros((-len(packed) % 8, documents), np.uint8)])
    words = np.ascontiguousarray(packed.T).view(np.uint64)
    groups = np.zeros(documents, np.int64)
    for word in words.T:
        _, codes = np.unique(word, return_inverse=True)
        _, one_of, groups = np.unique(groups * documents + codes, return_index=True, return_inverse=True)
    return held[:, one_of].astype(bool), groups


def best_documents(queries: Queries, weights: np.ndarray, documents: int, words: int, k: int) -> Callable:
    """Rows of ``FOUND`` for segments: the ``k`` best documents of a task for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.terms)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = [column[row].values.to_numpy().astype(np.int64) for column in batch.columns]
                best = search_segment(segment, best)
        items = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [np.concatenate([none, *[found[i] for found in best]]) for i in range(2)]
        yield pa.record_batch([pa.array(items, pa.int32()), *map(pa.array, columns)], names=["item", "doc_id", "score"])

    def search_segment(segment: list[np.ndarray], best: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
        ids, lengths, present, found, places, times = segment
        n = len(ids)
        norm = 25 + 75 * lengths * documents // words
        parts = 1_000_000_000 * times // (1000 * times + 8 * norm[places])
        ends = np.cumsum(found)
        most = np.maximum.reduceat(parts, ends - found) if len(present) else parts
        bitmaps = np.zeros((len(present), n), dtype=bool)
        bitmaps[np.repeat(np.arange(len(present)), found), places] = True
        bitmaps = np.packbits(bitmaps, axis=1)
        row_of = np.full(len(weights), -1)
        row_of[present] = np.arange(len(present))
        keys = np.repeat(np.arange(len(present)), found) * n + places
        out = []
        for terms, repeats, (top_ids, top_scores) in zip(queries.terms, queries.repeats, best, strict=True):
            here = (row_of[terms] >= 0) & (weights[terms] > 0)
            rows, weight = row_of[terms[here]], (weights[terms] * repeats)[here]
            if not len(rows):
                out.append((top_ids, top_scores))
                continue
            masks, groups = masks_of(bitmaps[rows], n)
            bounds = (weight * most[rows]) @ masks
            members = np.argsort(groups, kind="stable")
            sizes = np.bincount(groups)
            firsts = np.cumsum(sizes) - sizes
            falling = np.argsort(-bounds, kind="stable")
            falling = falling[bounds[falling] > 0]
            at = 0
            while at < len(falling) and (len(top_ids) < k or bounds[falling[at]] >= top_scores[-1]):
                # As many masks at once as hold a few times k documents.
                until = at + 1 + int(np.searchsorted(np.cumsum(sizes[falling[at:]]), 4 * k))
                chosen = falling[at:until]
                at = until
                which = members[ranges(firsts[chosen], sizes[chosen])]
                held = masks[:, groups[which]]
                term, place = held.nonzero()
                scores = np.zeros(len(which), np.int64)
                np.add.at(scores, place, weight[term] * parts[np.searchsorted(keys, rows[term] * n + which[place])])
                top_ids = np.concatenate([top_ids, ids[which[scores > 0]]])
                top_scores = np.concatenate([top_scores, scores[scores > 0]])
                order = np.lexsort([top_ids, -top_scores])[:k]
                top_ids, top_scores = top_ids[order], top_scores[order]
            out.append((top_ids, top_scores))
        return out

    return search


def blocks_of(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[pa.Table]:
    """The items in blocks of about ``block_bytes`` of text, one at a time."""
    kind = pa.schema([("id", pa.string()), ("text", pa.string())])
    rows, size = [], 0
    for row in items.select(F.col(id_column).cast("string"), F.col(text_column).cast("string")).toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield pa.table(list(map(list, zip(*rows, strict=True))), schema=kind)
            rows, size = [], 0
    if rows:
        yield pa.table(list(map(list, zip(*rows, strict=True))), schema=kind)


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    segment_documents: int = 1 << 14,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id`` (under the name of
    ``item_column``), ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are longest runs of digits, letters and characters outside ASCII, with
    A-Z lower-cased.  A term weighs more the fewer documents hold it, counts for
    more the more often a document has it, and for less the longer that document
    is; an item's repeated terms count as often as it has them.  Equal scores are
    ranked by ascending document id.  Documents that share no term with an item,
    or only terms that all documents have, aren't listed for it.  Null texts have
    no terms.  Each row of ``documents`` is a document and each row of ``items`` a
    query of its own, also one with an id or text that another has, or with a null
    id.  Document ids are integers.

    Every block of items, ``block_bytes`` of text, reads the documents once.
    """
    spark = documents.sparkSession
    item_type = items.schema[item_column].dataType
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    texts = documents.select(doc_id.alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    folder = f"{new_run_dir(spark, 'ranked_search')}/found"
    schema = "item_id string, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in blocks_of(items, item_column, text_column, block_bytes):
        queries = Queries.of(block.column("text").combine_chunks())
        index = written(texts.mapInArrow(segments(queries.vocabulary, segment_documents), SEGMENT), "search_segments")
        total = index.agg(
            F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)),
            F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)),
        ).first()
        held = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy("t.terms").agg(F.sum("t.found"))
        weights = np.zeros(len(queries.vocabulary), np.int64)
        for term, count in held.toLocalIterator():
            weights[term] = int(np.floor(1000 * np.log((2 * total[0] + 2) / (2 * count + 1))))
        found = index.mapInArrow(best_documents(queries, weights, total[0], total[1], k), FOUND)
        order: list[Column] = [F.desc("score"), F.asc("doc_id")]
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, name) for i, name in enumerate(block.column("id").to_pylist())], "item int, item_id string")
        named = ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
        named.write.mode("append").parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    return found.select(
        F.col("item_id").cast(item_type).alias(item_column),
        "rank",
        F.nullif("doc_id", F.lit(NO_ID)).alias(id_column),
        "score",
    )
