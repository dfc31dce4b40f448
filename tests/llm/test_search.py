"""Ranked search, hard negatives and token counts against plain versions, over
rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import hard_negatives as mining
from cardwatch.llm.hard_negatives import hard_negatives, levels, spanning_tree
from cardwatch.llm.ranked_search import ranked_search
from cardwatch.llm.token_counts import TokenCounter, count_tokens, symbols_left
from cardwatch.llm.tokens import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def best_by_scoring_all(documents, items, k):
    held = [(i, c, sum(c.values())) for i, c in ((i, terms(text)) for i, text in documents) if c]
    n, words = len(held), sum(size for *_, size in held)
    holding = Counter(term for _, counts, _ in held for term in counts)
    found = []
    for item, text in items:
        scores = []
        for doc_id, counts, size in held:
            m = 25 + 75 * size * n // words
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t, repeats in terms(text).items() if t in counts
            )
            scores += [(-score, doc_id)] if score else []
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("segment", [7, 1000])
def test_ranked_search(spark, segment):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(90)] + ["É", "éa", "İ", "x-y", "ALL"]
    texts = [" ".join(draw.choices(vocabulary, weights=range(95, 0, -1), k=draw.choice([1, 5, 40, 300]))) for _ in range(60)]
    documents = [(i, text) for i, text in enumerate([*texts, *texts[:12], None, "", " .,"])]
    # The last but two has more than 64 terms; the last ones have none that occur.
    items = [("a", "w0 w1 w1 W2, éa"), ("b", "w80"), ("c", "x all"), ("d", " ".join(vocabulary)), ("e", None), ("f", "missing")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("own"))
    found = ranked_search(frame, spark.createDataFrame(items, "item_id string, text string"), k=5, segment_documents=segment, block_bytes=20)
    assert sorted(map(tuple, found.collect())) == sorted(best_by_scoring_all(documents, items, 5))


def test_ranked_search_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "a")], "item_id long, text string")
    assert ranked_search(nothing, items).collect() == []
    one = spark.createDataFrame([(None, "a b"), (4, "c")], "doc_id long, text string")
    assert ranked_search(one, items.limit(0)).collect() == []
    assert {tuple(r)[:3] for r in ranked_search(one, items).collect()} == {(1, 1, None), (None, 1, None)}


def negatives_by_scoring_all(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if i != anchor and usable[i][0] == label][:5]:
            chosen = [i for i in ranked if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(anchor, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(chosen[:10])]
    return sorted(found)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 40)
    monkeypatch.setattr(mining, "ANCHORS", 4)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(400):
        near = centres[i % 6] + draw.normal(size=8) * (0.05 if i % 2 else 0.6)
        # Label 0 has most rows, and some rows are equal.
        rows.append((i, np.round(near, 2 if i % 5 else 0).tolist(), max(i % 9 - 4, 0)))
    rows += [(1000, None, 1), (1005, [1.0] * 8, None), (1010, [float("nan")] * 8, 1), (1015, [None, 1.0], 1), (1020, [float("inf")], 1)]
    rows += [(1025, [1e7, -1e7], 2), (1030, [], 2), (1035, [1.0, 2.0], 77)]
    frame = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("own"))
    found = hard_negatives(frame, F.col("vec_id") % 5 == 0)
    filled = [(i, v if v is None or len(v) == 8 or not all(x is not None and math.isfinite(x) for x in v) else [*v, *[0.0] * (8 - len(v))], label) for i, v, label in rows]
    assert sorted(map(tuple, found.collect())) == negatives_by_scoring_all(filled, 5)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_spanning_tree():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [2.0]])
    parents, distances = spanning_tree(points)
    assert parents.tolist() == [0, 4, 0, 1, 2] and distances.tolist() == [0, 8, 1, 1, 1]
    assert [level.tolist() for level in levels(parents)] == [[0], [2], [4], [1], [3]]


def test_merging_pairs():
    ranks = {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2, ("a", "a"): 3}
    assert [symbols_left(list(word), ranks) for word in ("abc", "bcabc", "aaa", "x", "cba")] == [1, 2, 2, 1, 3]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts(spark, name):
    draw = random.Random(7)
    parts = [*"ab'sSx 1_-\n\t 　é́.!<|>×ñ", "<|endoftext|>", "<|ENDOFTEXT|>", "the", "ll ", "İ", "\x85", "🙂", " $$$"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)] + ["x" * 30_000, "y " * 30_000]
    whole = Tokenizer.from_file(tokenizer_path(name))
    want = [len(whole.encode(text, add_special_tokens=False).ids) for text in texts]
    assert TokenCounter(tokenizer_path(name)).counts(pa.array([*texts, None])).tolist() == [*want, 0]
    rows = [(i, text, "own") for i, text in enumerate([*texts[-50:], None])]
    frame = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(frame, tokenizer_path(name), 12).collect()}
    assert found == {i: (len((text or "").encode()), n, n > 12) for (i, text, _), n in zip(rows, [*want[-50:], 0])}
    assert count_tokens(frame.limit(0), tokenizer_path(name)).collect() == []
