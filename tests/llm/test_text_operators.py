"""Operators on documents against plain versions of what they promise, over
small made-up texts."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import takewhile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.chat_format import render_conversations
from cardwatch.llm.components import connected_components
from cardwatch.llm.decontamination import contamination, decontaminate
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.quality_cascade import filter_quality, quality_report
from cardwatch.llm.simhash import drop_near_duplicates, near_duplicates
from cardwatch.llm.substring_dedup import remove_repeated_passages
from cardwatch.llm.suffix_dedup import remove_repeated_strings
from cardwatch.llm.suffixes import permuted_common_prefixes, suffix_array
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.llm.url_filter import judge_urls, shipped_labels

SCHEMA = "doc_id long, text string, kept string, key int"


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies, periodic and odd texts."""
    rng = random.Random(5)
    vocabulary = ["be", "sun", "Über", "été", "x1", "the", "of", "longerword", "...", "a"]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 150))) for _ in range(30)]
    texts += [f"{a}\n{passage}\t{b}" for a, b in zip(texts[:8], texts[8:16], strict=True)]
    edited = texts[3].split(" ")
    edited[len(edited) // 2] = "changed"
    texts += [texts[3], texts[3], " ".join(edited), "ab " * 300, "z" * 1500, "", None, " \n ", "one", "one", passage + " " + passage]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(made_up_texts())]
    # A repeated row, and rows without an id.
    return spark.createDataFrame([*rows, rows[1], (None, rows[2][1], None, None), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(items, length, counts):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if counts[tuple(items[i : i + length])] > 1:
            gone[i : i + length] = [True] * length
    return gone


def windows(sequences, length):
    return Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))


def test_repeated_passages(documents, nothing):
    rows = documents.collect()
    words = [(r.text or "").encode().split() for r in rows]
    counts = windows(words, 12)
    want = Counter()
    for row, own in zip(rows, words, strict=True):
        gone = covered(own, 12, counts)
        left = b" ".join(w for w, g in zip(own, gone, strict=True) if not g).decode()
        want[row.doc_id, len(own), sum(gone), left, row.key] += 1
    found = remove_repeated_passages(documents, length=12)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text, r.key) for r in found.collect()) == want
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_strings(documents, nothing):
    rows = documents.collect()
    texts = [(r.text or "").encode() for r in rows]
    counts = windows(texts, 50)
    want = Counter()
    for row, own in zip(rows, texts, strict=True):
        gone = covered(own, 50, counts)
        left = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want[row.doc_id, len(own), sum(gone), spans, left] += 1
    # With small crowds, most anchors or all have too many stretches for one task.
    for crowd_bytes in (1 << 20, 500, 0):
        found = remove_repeated_strings(documents, length=50, crowd_bytes=crowd_bytes)
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == want
    assert remove_repeated_strings(nothing).count() == 0


def test_suffix_arrays():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, *rng.integers(3, 80, 60)]:
        letters = rng.integers(1, rng.integers(2, 5), size)
        text = np.append(np.tile(letters[:3], 30)[:size] if size % 4 == 0 else letters, 0).astype(np.uint16)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        common = permuted_common_prefixes(text, np.array(order))
        for before, own in zip(order, order[1:], strict=False):
            pairs = zip(text[before:], text[own:], strict=False)
            assert common[own] == next(i for i, (a, b) in enumerate(pairs) if a != b)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents, nothing):
    rows = documents.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if g == h and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(tuple(r) for r in near_duplicates(documents).collect()) == want
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))
    assert near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 103), 100)}
    assert len(found) == 44


def test_contamination(spark, documents, nothing):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = made_up_texts()
    items = [(10, texts[30]), (9, texts[31][:150]), (2, "CHANGED"), (3, None), (4, "..."), (5, "never seen words"), (10, "sun be of")]
    want, longest = Counter(), {}
    for row in documents.collect():
        own, gone, found, most = words(row.text), set(), set(), 0
        for item, text in items:
            test = words(text)
            size = min(8, len(test))
            for start in range(len(test) - size + 1) if test else []:
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == test[start : start + size]:
                        gone.update(range(at, at + size))
                        found.add(str(item))
                        both = zip(own[at:], test[start:], strict=False)
                        most = max(most, sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], both)))
        ids = ",".join(sorted(found))
        want[row.doc_id, len(own), len(gone), hashlib.sha256(ids.encode()).hexdigest(), bool(gone)] += 1
        longest[row.text] = most
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        found = contamination(documents, benchmark, width=8, block_bytes=block_bytes).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in found) == want
        assert {r.text: r.longest_match for r in found} == longest
        for r in found:
            if r.longest_match:
                start, item, item_start = r.longest_match_at
                passage = words(r.text)[start : start + r.longest_match]
                assert any(passage == words(text)[item_start : item_start + len(passage)] for i, text in items if str(i) == item)
    # Two items that touch in a document are two matches.
    touching = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k")], "item_id long, text string")
    joined = spark.createDataFrame([("x a b c d e f g h i j k", 7)], "text string, hits int")
    row = contamination(joined, touching, width=3).first()
    assert (row.n_hit, row.longest_match, tuple(row.longest_match_at), row.hits) == (11, 6, (1, "1", 0), 7)
    clean = decontaminate(documents, benchmark, width=8)
    assert clean.columns == documents.columns
    assert clean.count() == sum(n for row, n in want.items() if not row[4])
    assert contamination(nothing, benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_packing(documents, nothing):
    path = tokenizer_path("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = pack_documents(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path, tiers=(64, 32, 16)).collect()
    texts = dict(enumerate(made_up_texts()))
    for doc_id, text in texts.items():
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4"))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n.bit_count() == 1 for n in sequences.values())
    assert pack_documents(nothing, path).count() == 0


def test_step_groups_are_full_across_partitions(documents):
    packed = pack_documents(documents.repartition(12), tokenizer_path("byte_bpe_50k.json"), tiers=(64, 32, 16), step_tokens=256)
    groups, tiers = Counter(), {}
    for row in packed.select("sequence_id", "window", "step_group").distinct().collect():
        groups[row.step_group] += row.window
        tiers.setdefault(max(row.window, 16), set()).add(row.step_group)
    assert max(groups.values()) == 256 and sum(n < 256 for n in groups.values()) <= 3
    assert sum(len(own) for own in tiers.values()) == len(groups)


def test_quality(spark, documents, nothing):
    for row, text in ((r, r.text or "") for r in documents.select("doc_id", "text").distinct().join(quality_report(documents).distinct(), "doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        counts = windows([words], 8)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = sum(covered(words, 8, counts))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row.base_failed and row.kept)
    kept = filter_quality(documents)
    assert kept.columns == documents.columns and kept.count() == quality_report(documents).where("kept").count()
    assert quality_report(nothing).count() == 0
    shouting = " ".join(f"LOUD{'ABCDEFGHIJ'[i % 10]}{'KLMNOPQ'[i % 7]}" for i in range(60))
    calm = shouting.lower()
    assert [r.kept for r in quality_report(spark.createDataFrame([(1, shouting), (2, calm)], "doc_id int, text string")).orderBy("doc_id").collect()] == [False, True]


def test_url_model_on_held_out_urls(spark):
    labelled = shipped_labels(spark).orderBy(F.xxhash64("url")).collect()
    wrong = 0
    for part in range(4):
        held_out = labelled[part::4]
        train = [row for i, row in enumerate(labelled) if i % 4 != part]
        judged = judge_urls(spark.createDataFrame(held_out), rules={}, labelled=spark.createDataFrame(train)).collect()
        wrong += sum((row.verdict == "block") != row.blocked for row in judged)
    assert wrong <= len(labelled) * 0.1


def test_url_rules_and_model(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/1#top": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
    }
    rows = [(i, url, "old") for i, url in enumerate([*urls, None, "no scheme", "http://c.com", "http://d.com?x"])]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    found = {r.url: r for r in judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for url, want in urls.items():
        assert tuple(found[url][c] for c in ("host", "path", "rule", "verdict")) == want
    assert (found[None].host, found[None].path, found[None].rule) == ("", "", None)
    assert (found["http://d.com?x"].host, found["http://d.com?x"].path, found["http://d.com?x"].rule) == ("d.com", "", None)
    # Held-out URLs: made up so that the path's first part decides.
    labelled = spark.createDataFrame([(f"http://h{i}.org/{'casino' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(300)], "url string, blocked boolean")
    fresh = spark.createDataFrame([(i, f"http://k{i}.org/{'casino' if i % 2 else 'news'}/{7 * i}") for i in range(50)], "page_id int, url string")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in judge_urls(fresh, labelled=labelled).collect())
    assert judge_urls(pages.limit(0)).count() == 0


def test_chats(spark):
    """Made-up chat turns."""
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {1: said[:1], 2: said[:2], 3: said, 4: said, 5: [("user", "other")], 6: [said[1], said[0]], 7: [("user", None)]}
    rows = [(c, i, *turn) for c, turns in logs.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost")], "conv_id int, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(turns).collect()}
    assert set(found) == {3, 5, 6, 7}
    assert found[3] == (3, "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said))
    assert found[7] == (1, "<|im_start|>user\n<|im_end|>\n")
    assert render_conversations(turns.limit(0)).count() == 0
