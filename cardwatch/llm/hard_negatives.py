"""Hard negatives for training with triplets.

For an anchor, a positive is one of its most similar rows with the same label.  A
hard negative is a row with another label that is similar too, but clearly less
than the positive.  Both come from the scores (inner products) of all rows with
the anchor.

Anchors are taken in blocks, each with a spanning tree of short edges.  If ``d`` is
the distance of an anchor to its parent, a row of norm ``r`` scores at most ``d * r``
more or less with it than with the parent.  Going down the tree, a row is scored
anew only if these bounds reach into a window of scores that the anchor looks for.

Every block of anchors meets every block of rows that it needs, in tasks that hold
one of each.  Blocks are dealt by a hash of the row, so a frequent label has more
blocks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import written

#: Labels are dealt into so many groups; positives are searched within one.
GROUPS = 64

#: Up to here, sums of products are exact in floating point.
EXACT = float(1 << 53)

#: Beyond any score.
ANY = 1 << 62

#: Rows and anchors of a block.
ROWS, ANCHORS = 4096, 256

BLOCK = "cell int, ids binary, labels binary, vectors binary"
ANCHOR_BLOCK = "group int, ids binary, labels binary, vectors binary, low binary, high binary, parents binary, distances binary"
MATCH = "anchor_id long, wanted int, row_id long, score long"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and distance to it of each vector in a least spanning tree; the first
    is the root and its own parent."""
    n = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    parents = np.zeros(n, np.int64)
    nearest = np.full(n, np.inf)
    outside = np.ones(n, dtype=bool)
    new = 0
    for _ in range(n - 1):
        outside[new] = False
        distance = squares + squares[new] - 2 * (vectors @ vectors[new])
        closer = outside & (distance < nearest)
        nearest[closer], parents[closer] = distance[closer], new
        new = int(np.where(outside, nearest, np.inf).argmin())
    nearest[0] = 0
    return parents, np.sqrt(np.maximum(nearest, 0))


def levels(parents: np.ndarray) -> list[np.ndarray]:
    """The members of a tree by their distance from the root, in steps."""
    depth = np.zeros(len(parents), np.int64)
    up = parents.copy()
    while up.any():
        depth += up != 0
        up = parents[up]
    depth[1:] += 1
    return [np.flatnonzero(depth == i) for i in range(int(depth.max()) + 1)]


@dataclass
class Block:
    """Rows side by side: ids, labels and vectors.  Anchors also have the windows of
    scores that each looks for, from ``low`` to ``high``, and their tree."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    parents: np.ndarray | None = None
    distances: np.ndarray | None = None

    @classmethod
    def of(cls, packed: dict[str, bytes]) -> Block:
        kinds = {"vectors": np.float64, "distances": np.float64}
        found = {name: np.frombuffer(packed[name], kinds.get(name, np.int64)) for name in cls.__annotations__ if name in packed}
        for name in {"vectors", "low", "high"} & set(found):
            found[name] = found[name].reshape(len(found["ids"]), -1)
        return cls(**found)


def packed(scale: int, shares: tuple[int, int] | None, anchors: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Puts the rows of a group into one row.  Vectors become whole numbers; shorter
    ones are filled up with zeros.  Anchors look for any score, or for the given
    shares, in hundredths, of each of their positives' scores."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = [np.floor(scale * np.asarray(vector, np.float64)) for vector in rows.column("vector").to_pylist()]
        filled = np.zeros((len(vectors), max(map(len, vectors))))
        for line, vector in zip(filled, vectors, strict=True):
            line[: len(vector)] = vector
        columns = [rows.column("id").to_numpy(), rows.column("label").to_numpy(), filled]
        if anchors:
            low, high = np.full((len(filled), 1), -ANY), np.full((len(filled), 1), ANY)
            if shares:
                positives = rows.column("positives").to_pylist()
                low, high = (np.full((len(filled), max(map(len, positives))), side) for side in (1, 0))
                for row, scores in enumerate(positives):
                    low[row, : len(scores)] = [-(-shares[0] * score // 100) for score in scores]
                    high[row, : len(scores)] = [shares[1] * score // 100 for score in scores]
            columns += [low, high, *spanning_tree(filled)]
        names = [name.split()[0] for name in (ANCHOR_BLOCK if anchors else BLOCK).split(", ")]
        values = [pa.array([key[0].as_py()], pa.int32()), *[pa.array([column.tobytes()]) for column in columns]]
        return pa.table(values, names=names)

    return pack


def tree_scores(anchors: Block, steps: list[np.ndarray], rows: Block, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of all anchors (down) with all rows (across), where they lie between
    the anchor's ``low`` and ``high``; elsewhere either the score or NaN."""
    width = min(anchors.vectors.shape[1], rows.vectors.shape[1])
    a, b = anchors.vectors[:, :width], rows.vectors[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    norms = np.sqrt(np.einsum("ij,ij->i", b, b))
    scores = np.full((len(a), len(b)), np.nan)
    scores[0] = b @ a[0]
    # What is known of each anchor's scores: they lie between these two.
    least, most = scores.copy(), scores.copy()
    for members in steps[1:]:
        # A little more than the distance allows, because that is rounded.
        reach = anchors.distances[members, None] * norms * (1 + 1e-9) + 1
        least[members] = least[anchors.parents[members]] - reach
        most[members] = most[anchors.parents[members]] + reach
        overlap = (most[members] >= low[members, None]) & (least[members] <= high[members, None])
        # Picking out many rows costs more than scoring all at once.
        many = overlap.mean(axis=1) > 0.1
        whole = members[many]
        scores[whole] = a[whole] @ b.T
        least[whole] = most[whole] = scores[whole]
        for member, wanted in zip(members[~many], overlap[~many], strict=True):
            few = np.flatnonzero(wanted)
            scores[member, few] = least[member, few] = most[member, few] = b[few] @ a[member]
    return scores


def best_matches(k: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best rows in each window of each anchor, of those with the anchor's
    label or of those with another, from pairs of an anchor block and a row block.
    Pairs with the same anchors mostly follow one another and are taken together."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                if pair["anchors"]["ids"] != ids:
                    if best:
                        yield listed(anchors, best)
                    ids, best = pair["anchors"]["ids"], {}
                    anchors = Block.of(pair["anchors"])
                    steps = levels(anchors.parents)
                search(anchors, steps, Block.of(pair["rows"]), best)
        if best:
            yield listed(anchors, best)

    def search(anchors: Block, steps: list[np.ndarray], rows: Block, best: dict) -> None:
        low = anchors.low.copy()
        for (anchor, window), (_, found) in best.items():
            # A full window only takes rows that are as good as its last one.
            if len(found) == k:
                low[anchor, window] = max(low[anchor, window], found[-1])
        scores = tree_scores(anchors, steps, rows, low.min(axis=1), anchors.high.max(axis=1))
        for anchor, row in enumerate(scores):
            fits = (row >= low[anchor].min()) & (row <= anchors.high[anchor].max())
            fits &= (rows.labels == anchors.labels[anchor]) == same_label
            fits &= rows.ids != anchors.ids[anchor]
            some = np.flatnonzero(fits)
            if not len(some):
                continue
            ids, found = in_order(rows.ids[some], row[some].astype(np.int64))
            for window in range(low.shape[1]):
                first = np.searchsorted(-found, -anchors.high[anchor, window])
                last = min(np.searchsorted(-found, -low[anchor, window], side="right"), first + k)
                if first < last:
                    old = best.get((anchor, window), (ids[:0], found[:0]))
                    both = (np.concatenate(pair) for pair in zip(old, (ids[first:last], found[first:last]), strict=True))
                    best[anchor, window] = tuple(column[:k] for column in in_order(*both))

    def in_order(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort([ids, -scores])
        return ids[order], scores[order]

    def listed(anchors: Block, best: dict) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in best.values()]
        anchor, window = np.repeat(np.array(list(best), np.int64), sizes, axis=0).T
        ids, scores = map(np.concatenate, zip(*best.values(), strict=True))
        columns = [anchors.ids[anchor], window.astype(np.int32), ids, scores]
        return pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "wanted", "row_id", "score"])

    return find


def top_matches(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Rows of ``MATCH`` with ``rank``: the ``k`` best in each window of each anchor.
    Both sides are blocks with the ``cell`` in which they meet."""
    sides = [side.select("cell", F.struct(*[c for c in side.columns if c not in ("cell", "group")]).alias(name))
             for side, name in ((anchors, "anchors"), (rows, "rows"))]
    pairs = sides[0].join(sides[1].hint("merge"), "cell").select("anchors", "rows")
    found = pairs.mapInArrow(best_matches(k, same_label), MATCH)
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), F.asc("row_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _value_of(values: dict[int, int], key: str) -> Column:
    """The value of a column of groups in a small dictionary."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(key))


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``: for each anchor the best ``positives`` other rows with its
    label, and for each of these the best ``negatives`` rows with another label whose
    score is within ``shares``, in hundredths, of the positive's.

    Scores are inner products of vectors whose components were multiplied by
    ``scale`` and rounded down; equal ones are ranked by ascending id.  Rows without
    id, label or vector, or with a null or infinite component, take no part.  Of rows
    with one id the least label and vector count.  A shorter vector is taken to end in
    zeros.  Ids and labels are integers.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = rows.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("one")).select("id", "one.*")
    rows = written(one.withColumn("group", F.pmod(F.xxhash64("label"), F.lit(GROUPS)).cast("int")), "usable_vectors")

    # At most GROUPS counts; they say into how many blocks each group is dealt.
    counts = rows.groupBy("group").agg(F.count("*"), F.count_if("anchor")).collect()
    blocks = {group: -(-n // ROWS) for group, n, _ in counts}
    anchor_blocks = {group: -(-n // ANCHORS) for group, _, n in counts if n}
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not anchor_blocks:
        return spark.createDataFrame([], names)
    # A cell is what one task holds: all of a group's blocks if they are few.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = {group: min(n, max(parts, n // 32)) for group, n in blocks.items()}
    first = dict(zip(cells, np.cumsum([0, *cells.values()]).tolist(), strict=False))
    total = sum(cells.values())

    def dealt(number: dict[int, int]) -> Column:
        return F.pmod(F.xxhash64("id"), _value_of(number, "group")).cast("int")

    cell = (_value_of(first, "group") + F.pmod("block", _value_of(cells, "group"))).cast("int")
    placed = rows.withColumn("block", dealt(blocks)).withColumn("cell", cell)
    row_blocks = placed.groupBy("cell", "block").applyInArrow(packed(scale, None, False), BLOCK)
    row_blocks = written(row_blocks, "vector_blocks")

    anchors = rows.where("anchor").withColumn("block", dealt(anchor_blocks))
    own = anchors.groupBy("group", "block").applyInArrow(packed(scale, None, True), ANCHOR_BLOCK)
    last = _value_of(first, "group") + _value_of(cells, "group") - 1
    own = own.withColumn("cell", F.explode(F.sequence(_value_of(first, "group"), last)))
    similar = written(top_matches(own, row_blocks, positives, same_label=True), "positives")

    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    found = similar.groupBy(F.col("anchor_id").alias("id")).agg(scores.alias("positives"))
    all_rows = anchors.join(found, "id").groupBy("group", "block").applyInArrow(packed(scale, shares, True), ANCHOR_BLOCK)
    all_rows = all_rows.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(total - 1))))
    different = top_matches(all_rows, row_blocks, negatives, same_label=False)
    of_positive = similar.select(
        "anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return different.join(of_positive, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
