"""Fast encoding of Arrow batches with a byte-pair tokenizer.

Byte-pair tokenizers first split a text into pre-tokens and encode each alone.
Texts repeat their pre-tokens a lot, so a batch is cut at places where every
pre-tokenizer of this family cuts as well, each distinct piece is encoded once
by the ``tokenizers`` library, and the ids are put back in text order.  Strings
of added tokens, such as ``<|endoftext|>``, are pieces of their own.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.sequences import NOT_SPACE, ranges, text_buffer

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[0x21:0x7F] = True
_MARK &= ~_LETTER
#: First bytes of the UTF-8 forms of white space outside ASCII.
_WIDE_SPACE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that
    TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted byte positions at which the texts can be cut without changing
    their tokens: text ends, a single white-space byte between two bytes of
    words (cut before it; after it too unless it is a plain space, which
    belongs to the next word), and a mark after a letter."""
    n = len(raw)
    if n < 3:
        return np.unique(offsets)
    plain = NOT_SPACE[raw]
    wide = _WIDE_SPACE[raw]
    cut = np.zeros(n + 1, dtype=bool)
    # The byte before must not end a wide white space: its character would
    # start one or two bytes earlier with one of the listed bytes.
    before = plain.copy()
    before[1:] &= ~wide[:-1]
    before[2:] &= ~wide[:-2]
    single = ~plain[1:-1] & before[:-2] & plain[2:] & ~wide[2:]
    cut[1 : n - 1] = single
    cut[2:n] |= single & (raw[1:-1] != 0x20)
    cut[1:n] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes the texts of a batch with the byte-pair tokenizer in a file.

    The result is what the tokenizer's own ``encode`` gives for each whole text
    with ``add_special_tokens=False``: the string of an added token inside a text
    becomes that token's id.  A tokenizer with a normalizer is taken to fold case
    and drop white space; one without keeps both.
    """

    def __init__(self, path: str, group: int = 512):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        whole = Tokenizer.from_file(path)
        self.folds = whole.normalizer is not None
        added = whole.get_added_tokens_decoder()
        if any(t.single_word or t.lstrip or t.rstrip or (t.normalized and self.folds) for t in added.values()):
            raise ValueError(f"{path} has added tokens that are not found by their exact string alone")
        self.added = {token.content.encode(): i for i, token in added.items()}
        # Of strings that start at the same place the longest counts.
        self.added_pattern = b"|".join(re.escape(token) for token in sorted(self.added, key=len, reverse=True))
        # Added tokens are found in the texts as they are.  Folding case can make
        # more of their strings, so the pieces' tokenizer doesn't know them.
        self.tokenizer = Tokenizer(whole.model)
        if self.folds:
            self.tokenizer.normalizer = whole.normalizer
        self.tokenizer.pre_tokenizer = whole.pre_tokenizer
        self.group = group
        # For words of plain letters the normalizer and the split pattern have
        # nothing to do, so they skip both.
        self.letters = Tokenizer(whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = whole.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token.removesuffix("</w>"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and ``len(texts) + 1``
        offsets into them."""
        raw, offsets = text_buffer(pc.ascii_lower(texts) if self.folds else texts)
        cuts = _cuts(raw, offsets)
        added_starts, added_ends, added_ids = self._added_tokens(texts)
        if len(added_ids):
            within = np.searchsorted(added_starts, cuts, side="right") - 1
            outside = (within < 0) | (cuts >= added_ends[within])
            cuts = np.union1d(cuts[outside], np.concatenate([added_starts, added_ends]))
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))
        ).dictionary_encode()
        which = pieces.indices.to_numpy()
        ids, starts, counts = self._encode_distinct(pieces.dictionary)
        starts, lengths = starts[which], counts[which]
        added = np.searchsorted(cuts, added_starts)
        starts[added], lengths[added] = len(ids) + np.arange(len(added)), 1
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.concatenate([ids, added_ids])[ranges(starts, lengths)], ends[np.searchsorted(cuts, offsets)]

    def _added_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every added token's string in the texts, and its id."""
        found = []
        if self.added:
            raw, offsets = text_buffer(texts)
            having = pc.match_substring_regex(texts, self.added_pattern.decode()).fill_null(False)
            for i in np.flatnonzero(having.to_numpy(zero_copy_only=False)):
                for match in re.finditer(self.added_pattern, raw[offsets[i] : offsets[i + 1]].tobytes()):
                    found.append((offsets[i] + match.start(), offsets[i] + match.end(), self.added[match[0]]))
        starts, ends, ids = np.array(found, np.int64).reshape(-1, 3).T
        return starts, ends, ids.astype(np.uint32)

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, and where each piece's ids start and how many it has."""
        plain = pc.match_substring_regex(pieces, "^ ?[a-zß-öø-ÿ]+$" if self.folds else "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        words = pieces.filter(plain)
        if self.folds:
            words = pc.ascii_ltrim_whitespace(words)
        listed = words.to_pylist()
        groups = [listed[i : i + self.group] for i in range(0, len(listed), self.group)]
        found = self.letters.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = [np.array(encoding.ids, dtype=np.uint32) for encoding in found]
        word_ids = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        # Tokens cover the bytes of their words, so lengths tell the words apart.
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False))
        token_ends = np.searchsorted(np.cumsum(self.token_bytes[word_ids]), word_ends, side="left") + 1

        others = self.tokenizer.encode_batch_fast(pieces.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        other_ids = [encoding.ids for encoding in others]

        counts = np.zeros(len(pieces), np.int64)
        starts = np.zeros(len(pieces), np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        counts[plain] = np.diff(token_ends, prepend=0)
        starts[plain] = token_ends - counts[plain]
        counts[~plain] = [len(x) for x in other_ids]
        starts[~plain] = len(word_ids) + np.cumsum(counts[~plain]) - counts[~plain]
        rest = np.fromiter((i for x in other_ids for i in x), dtype=np.uint32)
        return np.concatenate([word_ids, rest]), starts, counts


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker."""
    return PieceEncoder(path)
