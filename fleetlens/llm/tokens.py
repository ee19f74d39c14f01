"""Token ids of whole text columns.

A tokenizer file is applied to each distinct piece of text once and its ids are
remembered, since natural text repeats its words. The pieces are chosen so that
the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from fleetlens.llm.words import Words, distinct, per_doc, split

#: Pieces remembered per Python worker; beyond that the memory starts anew.
REMEMBERED = 600_000

_KIND = np.zeros(256, np.uint8)
_KIND[:128] = 3
_KIND[97:123] = 1
_KIND[48:58] = 2
#: The same for text that is not in lower case; white space has no kind.
_WRITTEN_KIND = _KIND.copy()
_WRITTEN_KIND[65:91] = 1
_WRITTEN_KIND[:33] = _WRITTEN_KIND[127] = 0
_APOSTROPHE = 39
#: Letters that normalizing only turns into lower case.
_PLAIN = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """A BPE tokenizer that lower-cases, drops white space and ends words with a mark.

    Such a tokenizer first cuts text into runs of letters, single digits and
    runs of other characters. Text may therefore be cut at ASCII white space and
    where two ASCII characters of different kind meet, except behind an
    apostrophe, which can belong to a short ending such as 's.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: byte_level.pre_tokenize_str(chr(code))[0][0]
                        for code in range(0xDF, 0x100) if code != 0xF7}
        self.known: dict[int, list[int]] = {}

    def _ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():
            return [t.id for t in self.model.tokenize(piece.lower())]
        if _PLAIN.fullmatch(piece):
            return [t.id for t in self.model.tokenize(piece.lower().translate(self.letters))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _pieces(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of all texts, and where the pieces start and end."""
        words = split(texts, lower=True)
        raw = words.data.tobytes()
        starts, ends = words.starts, words.ends
        if any(mark in raw for mark in self.special):  # these marks are found in the text as it was written
            return split(texts), starts, ends
        kind = _KIND[words.data]
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
                             & (words.data[:-1] != _APOSTROPHE)) + 1
        inside = np.searchsorted(starts, cut, "right") - 1
        cut = cut[(inside >= 0) & (cut > starts[inside]) & (cut < ends[inside])] if len(starts) else cut[:0]
        return words, np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and where each text starts."""
        words, starts, ends = self._pieces(texts)
        hashes = words.span_hashes(starts, ends)
        first, numbers = distinct(hashes)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = []
        for key, a, b in zip(hashes[first].tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = self._ids(words.data[a:b].tobytes().decode("utf-8", "replace"))
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        offsets = np.cumsum(sizes) - sizes
        per_piece = sizes[numbers]
        total = int(per_piece.sum())
        at = np.repeat(offsets[numbers] - (np.cumsum(per_piece) - per_piece), per_piece) + np.arange(total)
        counts = per_doc(per_piece, np.searchsorted(starts, words.bounds))
        out = np.full(total + len(counts), end_id, np.uint32)
        out[np.arange(total) + np.repeat(np.arange(len(counts)), counts)] = flat[at]
        return out, np.concatenate([[0], np.cumsum(counts + 1)])


class ByteTokenizer(WordTokenizer):
    """A BPE tokenizer over bytes that keeps white space in front of words.

    Such a tokenizer first cuts text into runs of letters, digits or other characters,
    each with a space in front, and the white space left over. Text may therefore be cut
    before white space, unless the character before it could be white space too, behind a
    single line end, and where two ASCII characters of different kind meet, except behind
    an apostrophe.
    """

    def __init__(self, path: str):
        super().__init__(path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        # Bytes that print stand for themselves in the vocabulary, the others for characters from 256 on.
        self.characters = {byte: chr(256 + i) for i, byte in enumerate(hidden)}

    def _pieces(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split(texts)
        data, raw = words.data, words.data.tobytes()
        cut = np.zeros(len(data) + 1, bool)
        cut[words.bounds] = True
        last, second, third, fourth = (data[np.maximum(words.ends - back, 0)] for back in (1, 2, 3, 4))
        cut[words.ends] |= ((last > 32) & (last < 127)) | ((last >= 128) & (
            ((second >= 0xC3) & (second < 0xE0)) | ((second < 0xC0) & (third >= 0xE4) & (third < 0xF0))
            | ((second < 0xC0) & (third < 0xC0) & (fourth >= 0xF0))))
        if not any(mark in raw for mark in self.special):
            kind = _WRITTEN_KIND[data]
            cut[1:-1] |= ((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (data[:-1] != _APOSTROPHE)
                          | cut[:-2] & (data[:-1] == 10) & (kind[1:] > 0))
        starts = np.flatnonzero(cut[:-1])
        return words, starts, np.append(starts[1:], len(data))[:len(starts)]

    def _ids(self, piece: str) -> list[int]:
        if not _PLAIN.fullmatch(piece, piece.startswith(" ")):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece.isascii():
            piece = piece.replace(" ", self.characters[32])
        else:
            piece = piece.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.model.tokenize(piece)]


_loaded: dict[tuple[type, str], WordTokenizer] = {}


def _load(kind: type, path: str) -> WordTokenizer:
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return _load(WordTokenizer, path)


def byte_tokenizer(path: str) -> ByteTokenizer:
    """The byte tokenizer of a file, loaded once per Python process."""
    return _load(ByteTokenizer, path)
