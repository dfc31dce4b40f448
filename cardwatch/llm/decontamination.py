"""Removal of documents that contain benchmark passages.

Documents are the training side.  Each shard of documents (a bounded batch
inside a task) gets a suffix array over its words: the word positions in the
order of the texts that start there.  Every suffix of every test item is then
looked up in it by binary search, which gives all places where its first words
occur.  From there each match is followed to its end, which gives the longest
passage that a document shares with a single item, and where it lies in both.
Shards hold whole documents, so there is no shuffle; the test items travel to the
tasks in blocks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.sequences import chunks, ranges, text_buffer, word_hashes, word_spans
from cardwatch.llm.suffixes import suffix_array as sorted_suffixes
from cardwatch.llm.tables import written

#: Bytes of words once A-Z are lower-cased: digits, a-z and everything outside ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[0x80:] = True

#: Number of a word that occurs in no test item.  Numbers of others start at 1.
UNKNOWN = 0


def lowered(raw: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, all other bytes as they are."""
    return np.where((raw >= 0x41) & (raw <= 0x5A), raw + np.uint8(0x20), raw)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and the offsets of each text's words."""
    raw, offsets = text_buffer(texts)
    raw = lowered(raw)
    starts, ends, words = word_spans(raw, offsets, WORD_BYTES)
    return word_hashes(raw, starts, ends), words


def joined(numbers: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """The word numbers of all texts, with ``end`` after each text."""
    return np.insert(numbers, offsets[1:], end)


def texts_at(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which text each place in joined texts belongs to."""
    return np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), places, side="right")


def common_words(text: np.ndarray, places: np.ndarray, other: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many known words ``text`` and ``other`` share from each pair of places
    on.  ``text`` ends with an unknown word."""
    shared, todo, step = np.zeros(len(places), np.int64), np.arange(len(places)), np.arange(16)
    while todo.size:
        at = shared[todo, None] + step
        left = text[np.minimum(places[todo, None] + at, len(text) - 1)]
        right = other[np.minimum(others[todo, None] + at, len(other) - 1)]
        differs = (left != right) | (left == UNKNOWN)
        ended = differs.any(axis=1)
        shared[todo] += np.where(ended, differs.argmax(axis=1), len(step))
        todo = todo[~ended]
    return shared


@dataclass
class TestWindows:
    """All distinct windows of a set of test items, and the items of each."""

    vocabulary: np.ndarray  #: sorted hashes of the words of the items
    words: np.ndarray  #: (window, position) -> word number, 0 beyond a short window
    lengths: np.ndarray
    item_starts: np.ndarray  #: where the items of each window start in ``items``
    items: np.ndarray
    offsets: np.ndarray  #: where the words of each item start
    text: np.ndarray  #: the word numbers of all items, joined
    suffixes: np.ndarray  #: places in ``text`` in the order of what starts there

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> TestWindows:
        hashes, offsets = hashed_words(texts)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        text = np.append(joined(numbers + 1, offsets, len(vocabulary) + 1), UNKNOWN)
        numbers = np.concatenate([numbers + 1, np.zeros(width, np.int64)])
        counts = np.diff(offsets)
        windows = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
        starts, items = ranges(offsets[:-1], windows), np.repeat(np.arange(len(counts)), windows)
        lengths = np.minimum(counts, width)[items]
        table = numbers[starts[:, None] + np.arange(width)]
        table[np.arange(width) >= lengths[:, None]] = 0
        distinct, which = np.unique(table, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), items], axis=1), axis=0)
        return cls(
            vocabulary,
            distinct,
            (distinct > 0).sum(axis=1),
            np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)),
            pairs[:, 1],
            offsets,
            text,
            sorted_suffixes(text),
        )

    def longest(self, numbers: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most words that each place in the documents shares with any item,
        and where in ``text``.

        The longest match stands next to where the place would be sorted in, so the
        binary search meets it.  It compares only what lies beyond the words that
        both bounds share with the place.
        """
        best, best_at = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        low, high = np.zeros(len(places), np.int64), np.full(len(places), len(self.suffixes))
        low_shared, high_shared = best.copy(), best.copy()
        while (todo := np.flatnonzero(low < high)).size:
            middle = (low[todo] + high[todo]) // 2
            other = self.suffixes[middle].astype(np.int64)
            shared = np.minimum(low_shared[todo], high_shared[todo])
            shared += common_words(numbers, places[todo] + shared, self.text, other + shared)
            better = shared > best[todo]
            best[todo[better]], best_at[todo[better]] = shared[better], other[better]
            right = self.text[other + shared] < numbers[places[todo] + shared]
            low[todo[right]], low_shared[todo[right]] = middle[right] + 1, shared[right]
            high[todo[~right]], high_shared[todo[~right]] = middle[~right], shared[~right]
        return best, best_at


def suffix_array(numbers: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of the ``depth`` words that start there.
    ``numbers`` must go on for ``depth`` words after the last position."""
    return positions[np.lexsort([numbers[positions + i] for i in reversed(range(depth))])]


def find(suffixes: np.ndarray, numbers: np.ndarray, windows: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all windows at once: the first place in ``suffixes``
    whose text is not before the window (``after``: is after it)."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(suffixes))
    width = np.arange(windows.shape[1])
    inside = width < lengths[:, None]
    while (todo := np.flatnonzero(low < high)).size:
        middle = (low[todo] + high[todo]) // 2
        text = numbers[suffixes[middle][:, None] + width]
        differs = (text != windows[todo]) & inside[todo]
        first = differs.argmax(axis=1)
        rows = np.arange(len(todo))
        smaller = text[rows, first] < windows[todo, first]
        right = np.where(differs[rows, first], smaller, after)
        low[todo[right]] = middle[right] + 1
        high[todo[~right]] = middle[~right]
    return low


def occurrences(hashes: np.ndarray, offsets: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, ...]:
    """Every place in the documents where a window occurs, in order: the word
    position, the window's number, and the longest match from there on with one
    item: its words, the item and its first word there."""
    none = (np.zeros(0, np.int64),) * 5
    if not len(hashes) or not len(tests.words):
        return none
    at = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    known = np.where(tests.vocabulary[at] == hashes, at + 1, UNKNOWN)
    # One unknown word after each document ends every match there.
    width = tests.words.shape[1]
    numbers = np.concatenate([joined(known, offsets, UNKNOWN), np.zeros(width, np.int64)])
    # Only suffixes that start like some window can match one.
    head = int(min(3, tests.lengths.min()))
    scale = len(tests.vocabulary) + 1
    starts = np.zeros(len(numbers) - width, np.int64)
    wanted = np.zeros(len(tests.words), np.int64)
    for i in range(head):
        starts = starts * scale + numbers[i : i + len(starts)]
        wanted = wanted * scale + tests.words[:, i]
    candidates = np.flatnonzero(numbers[: len(starts)] != UNKNOWN)
    candidates = candidates[np.isin(starts[candidates], wanted)]
    if not len(candidates):
        return none
    order = suffix_array(numbers, candidates, width)
    first = find(order, numbers, tests.words, tests.lengths, after=False)
    last = find(order, numbers, tests.words, tests.lengths, after=True)
    places, windows = order[ranges(first, last - first)], np.repeat(np.arange(len(first)), last - first)
    in_order = np.lexsort([windows, places])
    places, windows = places[in_order], windows[in_order]
    # A shorter item's window is the whole item, so that it can't be followed further.
    length, item, at = tests.lengths[windows], tests.items[tests.item_starts[windows]], np.zeros(len(places), np.int64)
    whole = length == width
    full, again = np.unique(places[whole], return_inverse=True)
    shared, found = tests.longest(numbers, full)
    owner = texts_at(tests.offsets, found)
    length[whole], item[whole], at[whole] = shared[again], owner[again], (found - owner - tests.offsets[owner])[again]
    return places - texts_at(offsets, places), windows, length, item, at


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (start, end) pairs joined, in order."""
    if len(spans) < 2:
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    last = np.concatenate([first[1:], [True]])
    return np.stack([spans[first, 0], reach[last]], axis=1)


LONGEST = "struct<words:bigint,start:bigint,item_id:string,item_start:bigint>"
HITS = f"struct<n_words:bigint,spans:array<bigint>,item_ids:array<string>,longest:{LONGEST}>"


def _search(tests: TestWindows, item_ids: np.ndarray, shard_bytes: int):
    """A column function that adds the matches of ``tests`` to those found so
    far: spans of hit words (start, end, start, end, ...), item ids and the
    longest match with one item."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            batch = pa.record_batch(list(columns), names=["text", "spans", "items", "longest"])
            words, all_spans, all_items, all_longest = [], [], [], []
            for shard in chunks(iter([batch]), "text", shard_bytes):
                hashes, offsets = hashed_words(shard.column("text"))
                places, windows, length, item, item_start = occurrences(hashes, offsets, tests)
                found = np.searchsorted(places, offsets)
                words.append(np.diff(offsets))
                before = len(all_spans)
                all_spans.extend(shard.column("spans").to_pylist())
                all_items.extend(shard.column("items").to_pylist())
                all_longest.extend(shard.column("longest").to_pylist())
                for document in np.flatnonzero(np.diff(found)):
                    here = slice(found[document], found[document + 1])
                    start, which = places[here] - offsets[document], windows[here]
                    hit = np.stack([start, start + tests.lengths[which]], axis=1)
                    which = np.unique(which)
                    first, last = tests.item_starts[which], tests.item_starts[which + 1]
                    matched = item_ids[np.unique(tests.items[ranges(first, last - first)])]
                    at = before + document
                    earlier = np.array(all_spans[at], dtype=np.int64).reshape(-1, 2)
                    all_spans[at] = _merged(np.concatenate([earlier, hit])).ravel().tolist()
                    all_items[at] = sorted({*all_items[at], *matched.tolist()})
                    best = found[document] + length[here].argmax()
                    if all_longest[at] is None or length[best] > all_longest[at]["words"]:
                        all_longest[at] = {
                            "words": int(length[best]),
                            "start": int(places[best] - offsets[document]),
                            "item_id": item_ids[item[best]],
                            "item_start": int(item_start[best]),
                        }
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(words) if words else [], pa.int64()),
                    pa.array(all_spans, pa.list_(pa.int64())),
                    pa.array(all_items, pa.list_(pa.string())),
                    pa.array(all_longest, batch.schema.field("longest").type),
                ],
                names=["n_words", "spans", "item_ids", "longest"],
            )

    # Not deterministic, so that a later filter doesn't run it a second time.
    return F.arrow_udf(search, HITS).asNondeterministic()


def contamination(
    documents: DataFrame,
    items: DataFrame,
    width: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 8 << 20,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """How much of each document occurs in test items, word for word.

    A window is ``width`` consecutive words of an item, or the whole of a
    shorter item.  Returns the columns of ``documents`` with

    * ``n_words``, and ``n_hit``: words inside an occurrence of a window;
    * ``match_spans``: start and end word of each passage of such words;
    * ``longest_match``: words of the longest passage that one item has too (at
      least ``width``, or a whole shorter item), and ``longest_match_at``: its
      first word in the document, an item with it and its first word there;
    * ``item_ids``: items with occurring windows, distinct, in string order, and
      ``items_sha256``: the hash of those ids joined by commas;
    * ``contaminated``: whether any word is hit.

    A column of ``documents`` with one of these names is replaced.  A null or
    empty text has no words; items without words match nothing; an item without
    an id counts as the id ''.

    Items go to the tasks in blocks of about ``block_bytes`` of text.  The driver
    and the tasks hold one block at a time: after each but the last, the documents
    are written with what was found so far, so many blocks cost as many readings.
    """
    named = items.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(item_text_column).cast("string"), F.lit("")).alias("text"),
    )
    size = named.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 0
    # Hashing spreads the items unevenly, hence twice as many blocks as needed.
    blocks = 1 if size <= block_bytes else 2 * size // block_bytes + 1
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<bigint>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
        F.lit(None).cast(LONGEST).alias("longest"),
    )
    own = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("own")
    found = documents.select(own, F.col(text_column).cast("string").alias("text"), nothing.alias("hits"))
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        ids = np.array(part.column("item").to_pylist(), dtype=object)
        search = _search(TestWindows.of(part.column("text").combine_chunks(), width), ids, shard_bytes)
        found = found.withColumn("hits", search("text", "hits.spans", "hits.item_ids", "hits.longest"))
        if block < blocks - 1:
            found = written(found, "benchmark_matches")
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("hits.spans") - 2, F.lit(2)),
        lambda i: F.struct(F.get("hits.spans", i).alias("start"), F.get("hits.spans", i + 1).alias("end")),
    )
    spans = F.when(F.size("hits.spans") > 0, pairs).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))
    report = {
        "n_words": F.col("hits.n_words"),
        "n_hit": F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start),
        "match_spans": spans,
        "longest_match": F.coalesce("hits.longest.words", F.lit(0).cast("long")),
        "longest_match_at": F.when(
            F.col("hits.longest").isNotNull(), F.struct("hits.longest.start", "hits.longest.item_id", "hits.longest.item_start")
        ),
        "item_ids": F.col("hits.item_ids"),
        "items_sha256": F.sha2(F.array_join("hits.item_ids", ","), 256),
        "contaminated": F.size("hits.spans") > 0,
    }
    kept = [F.col(f"own.`{name}`") for name in documents.columns if name not in report]
    # In a step of its own, so that no column of the documents is taken for one used here.
    found = found.select("own", F.struct(*[column.alias(name) for name, column in report.items()]).alias("report"))
    return found.select(*kept, "report.*")


def decontaminate(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that share no window with any test item, with their own
    columns.  Options are those of :func:`contamination`."""
    text = options.pop("text_column", "text")
    report = contamination(documents.select(F.struct("*").alias("_all")), items, text_column=f"_all.{text}", **options)
    return report.where(~F.col("contaminated")).select("_all.*")
