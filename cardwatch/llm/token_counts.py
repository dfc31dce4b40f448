"""Token counts of texts, without their token ids.

A byte-pair tokenizer starts from the characters of a word and joins the
neighbouring pair of lowest rank, again and again.  Every join leaves one symbol
less, so a count needs no vocabulary lookup: it is the number of characters less
the number of joins.  The pairs wait in a heap and the symbols in a linked list,
which keeps even a word of a million characters near linear time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.sequences import NOT_SPACE, chunks, text_buffer

#: Longer words are counted each time, so that remembered ones stay small.
REMEMBERED_LENGTH = 64

#: ASCII marks and digits but for those of added tokens.  They are never part of
#: the same word as a letter before them.
MARKS = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha() and byte not in b"<|>_")
_MARK = np.isin(np.arange(256), list(MARKS))
_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])
#: Second bytes, after 0xC3, of composed Latin letters: all but the signs for times and divided by.
_COMPOSED = np.isin(np.arange(256), sorted({*range(0x80, 0xC0)} - {0x97, 0xB7}))

#: Letters of one character in lower case too, alone and composed with an accent.
LETTERS = "".join(letter for letter in map(chr, range(0x41, 0x100)) if letter.isalpha() and letter not in "ªµº")
PLAIN = re.compile(f" ?[{LETTERS}]{{1,{REMEMBERED_LENGTH}}}")


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left of a word once no neighbouring pair has a rank.
    The lowest rank goes first, of equal ones the leftmost.  Uses ``symbols`` up."""
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    pairs = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapify(pairs)
    joins = 0
    while pairs:
        rank, at = heappop(pairs)
        right = after[at]
        # The pair is gone if either symbol has been joined with another one.
        if right == end or ranks.get((symbols[at], symbols[right])) != rank:
            continue
        symbols[at] += symbols[right]
        symbols[right] = ""
        after[at] = following = after[right]
        after[right] = end
        joins += 1
        if following < end:
            before[following] = at
            if (new := ranks.get((symbols[at], symbols[following]))) is not None:
                heappush(pairs, (new, at))
        if (left := before[at]) >= 0 and (new := ranks.get((symbols[left], symbols[at]))) is not None:
            heappush(pairs, (new, left))
    return end - joins


class TokenCounter:
    """Counts what the byte-pair tokenizer in a file makes of whole texts with
    ``add_special_tokens=False``.

    The ``tokenizers`` library folds characters and splits texts into words as the
    file says; the words' tokens are counted here.  The string of an added token,
    such as ``<|endoftext|>``, is one token wherever it occurs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        whole = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        if any(byte + self.word_end not in model["vocab"] for byte in byte_level.alphabet()):
            raise ValueError(f"{path} has no token for some bytes")
        added = sorted((token.content for token in whole.get_added_tokens_decoder().values()), key=len, reverse=True)
        if any(mark in content for mark in MARKS.decode() for content in added):
            raise ValueError(f"{path} has added tokens with punctuation marks in them")
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        # Most pieces are a word of Latin letters after a space.  What the library
        # makes of such pieces is known from an example and from each letter.
        example = self._words(" Ab")[0]
        self.folds = example.endswith("ab")
        self.letters = str.maketrans({letter: byte_level.pre_tokenize_str(letter)[0][0] for letter in LETTERS})
        self.letters[ord(" ")] = example[:-2]
        self.of_word = lru_cache(1 << 17)(self._of_word)
        self.of_piece = lru_cache(1 << 17)(self._of_piece)

    def _of_word(self, word: str) -> int:
        return symbols_left([*word[:-1], word[-1] + self.word_end], self.ranks)

    def _words(self, text: str) -> list[str]:
        folded = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(folded)]

    def _of_piece(self, piece: str) -> int:
        if PLAIN.fullmatch(piece):
            return self.of_word((piece.lower() if self.folds else piece).translate(self.letters))
        parts = self.added.split(piece) if self.added else [piece]
        count = len(parts) // 2
        for part in parts[::2]:
            for word in self._words(part):
                count += (self.of_word if len(word) <= REMEMBERED_LENGTH else self._of_word)(word)
        return count

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; none for null."""
        raw, offsets = text_buffer(texts)
        cuts = piece_cuts(raw, offsets)
        if len(cuts) < 2:
            return np.zeros(len(texts), np.int64)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))
        ).dictionary_encode()
        listed = pieces.dictionary.to_pylist()
        each = (self.of_piece(piece) if len(piece) <= REMEMBERED_LENGTH else self._of_piece(piece) for piece in listed)
        counts = np.fromiter(each, np.int64, len(listed))
        totals = np.concatenate([[0], np.cumsum(counts[pieces.indices.to_numpy()])])
        return np.diff(totals[np.searchsorted(cuts, offsets)])


def piece_cuts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted byte positions at which texts can be cut without changing their
    tokens: their ends, and before white space or a mark that follows a Latin letter
    or, for white space, a mark."""
    letter = _LETTER[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & _COMPOSED[raw[1:]]
    mark = _MARK[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[1:-1] = ~NOT_SPACE[raw[1:]] & (letter | mark)[:-1] | mark[1:] & letter[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


@cache
def counter(path: str) -> TokenCounter:
    """One counter for each file and Python worker."""
    return TokenCounter(path)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int = 2048, text_column: str = "text", batch_bytes: int = 4 << 20
) -> DataFrame:
    """``documents`` with ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit``, whether these are more than ``limit``.  Existing columns of
    these names are replaced.

    Texts are counted whole, whatever their length; a null text counts as empty.
    ``tokenizer_file`` must lie at the same path on every executor.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = iter([pa.record_batch([texts], names=["text"])])
            parts = [counter(tokenizer_file).counts(part.column("text")) for part in chunks(whole, "text", batch_bytes)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    counted = documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": F.arrow_udf(count, "long").asNondeterministic()(text)}
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
