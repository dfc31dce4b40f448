"""Round trips through token files and web archives, over made-up content."""

import base64
import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwatch.config import new_run_dir
from cardwatch.llm.tables import written
from cardwatch.llm.tokens import PieceEncoder, tokenizer_path
from cardwatch.llm.warc import Record, read_archives, read_records, write_archives
from cardwatch.llm.wavelet import WaveletMatrix, read_token_files, write_token_files

ODD_TEXTS = ["a  b\n\nd'll I'm DON'T\t x", "", "  lead", "e ́x É", "　 wide　x", "12ab !?x 's", "<|endoftext|> a", "İ ΟΔΟΣ", "½ 🙂a", "a\x85b", "x" * 99]

#: Made-up texts with the strings of added tokens, or nearly so; the last two would hold one only together.
ADDED_TOKENS = [
    "a <|endoftext|> b", "a<|startoftext|>b", "A <|ENDOFTEXT|>\n<|endoftext|>'s", "  <|endoftext|><|endoftext|>  \n", "É<|endoftext|>\u0301 x",
    "<|<|endoftext|>|>", "<|endof", "text|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    texts = ODD_TEXTS + ADDED_TOKENS
    ids, ends = PieceEncoder(path).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(2).integers(0, 40, 1500).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(b"".join(WaveletMatrix.build(ids, np.array([700, 1500])).to_bytes()))
    assert matrix.ids().tolist() == ids.tolist() and matrix.ends.tolist() == [700, 1500]
    for at in (0, 63, 64, 511, 512, 1499):
        assert matrix.access(at) == ids[at]
    for token in (0, 7, 39, 63, 99):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 900) == ((places >= 100) & (places < 900)).sum()
        assert [matrix.locate(token, i) for i in range(len(places))] == places.tolist()
    with pytest.raises(ValueError):
        WaveletMatrix.from_bytes(b"WMTOKENS" + bytes(30))


def test_token_files(spark):
    path = tokenizer_path("word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = [(i * 3, text) for i, text in enumerate([*ODD_TEXTS, None])]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    files = written(write_token_files(documents, new_run_dir(spark, "ids"), path, shard_ids=20), "list")
    found = sorted(tuple(r) for r in read_token_files(files).collect())
    want, start = [], 0
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert found == want
    nothing = written(write_token_files(documents.limit(0), new_run_dir(spark, "ids"), path), "list")
    assert read_token_files(nothing).count() == 0


def test_archives(spark):
    pages = [(i, f"http://a.org/{i}", f"<p>{'same' if i % 5 == 0 else i}</p>\r\n\r\nü") for i in range(60)]
    pages += [(90, None, None), (91, "http://b.org", ""), (None, "http://c.org", "alone"), (92, "x", "y" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = written(write_archives(table, new_run_dir(spark, "warc"), archive_bytes=500), "list")
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(found) == len(pages)
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), page_id if page_id is not None else -1)
    for page_id, _, html in pages:
        row, payload, first = found[page_id], (html or "").encode(), largest[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = page_id is not None and first != page_id
        assert (row.record_type, row.refers_to) == (("revisit", first) if again else ("response", None))
        assert row.html == (None if again else html or "")
    nothing = written(write_archives(table.limit(0), new_run_dir(spark, "warc")), "list")
    assert read_archives(nothing).count() == 0


def test_damaged_archives_are_errors():
    with pytest.raises(ValueError, match="dictionary"):
        list(read_records(io.BytesIO(b"\x28\xb5\x2f\xfd" + bytes(20))))
    good = Record({"WARC-Type": "response", "WARC-Record-ID": "<a>", "WARC-Date": "d"}, b"body").to_bytes()
    assert Record.from_bytes(good).block == b"body"
    with pytest.raises(ValueError, match="instead of"):
        Record.from_bytes(good + b"x")
