"""Numpy building blocks for texts that arrive as Arrow batches.

A batch of texts is one byte buffer with offsets.  Words, hashes of words and
hashes of runs of words are computed for the whole buffer at once; only the
offsets say where a text ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xBF58476D1CE4E5B9)
BASE = np.uint64(0x5851F42D4C957F2D)

#: Bytes of the white space that separates words: space and \t \n \v \f \r.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Which bytes belong to a word when only white space separates words.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACE_BYTES)] = False


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces whose ``column`` holds at most about
    ``max_bytes``; a longer single text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and ``len(texts) + 1`` offsets into them.
    A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words
    in them.  A word is a longest run of bytes for which ``in_word`` is true
    inside one text."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = in_word[raw]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = False
    after[edges - 1] = False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(31))
    values = values * MIX_A
    values ^= values >> np.uint64(29)
    values *= MIX_B
    values ^= values >> np.uint64(32)
    return values


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * MIX_B
    at, todo = starts, None
    while True:
        short = np.minimum(left, 8).astype(np.uint64)
        keep = ~np.uint64(0) >> ((np.uint64(8) - short) * np.uint64(8))
        block = eights[at] & keep
        if todo is None:
            hashes = mixed(hashes ^ block)
            todo = np.flatnonzero(left > 8)
            at, left = at[todo] + 8, left[todo] - 8
        else:
            hashes[todo] = mixed(hashes[todo] ^ block)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
        if not len(todo):
            return hashes


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` consecutive values, built
    from runs of doubling length."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    run, run_length, power = values.astype(np.uint64), 1, BASE
    out, out_length = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & run_length:
                if out is None:
                    out = run
                else:
                    n = len(values) - out_length - run_length + 1
                    out = out[:n] * power + run[out_length : out_length + n]
                out_length += run_length
            if out_length == length:
                return mixed(out)
            n = len(run) - run_length
            run = run[:n] * power + run[run_length : run_length + n]
            power = power * power
            run_length *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones: running minima
    forwards and backwards inside blocks of that width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    if width == 1:
        return values
    filled = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    forwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:n], forwards[width - 1 : width - 1 + n])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them), one after another."""
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    return np.repeat(starts - firsts, lengths) + np.arange(total)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any of the half-open spans."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
