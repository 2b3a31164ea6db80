"""Token ids of whole text columns, by a tokenizer file of the `tokenizers` library.

Most words of a corpus come up again and again, so each is encoded once per task. Texts
are cut before a space that a visible character follows, around a line feed between two of them, and
between a letter and a punctuation mark. The pre-tokenizers of byte-level and of word-end BPE files
always start a new word there, whatever stands before or after, so the ids of the pieces put together
are the ids of the text. Control tokens written out in a text are plain text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from brasserie.llm.text_arrays import return_memory, slices, span_hashes

SLICE_BYTES = 2 << 20
MAX_PIECES = 400_000
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xCC)])
_PRINTABLE = np.isin(np.arange(256), range(0x21, 0x7F))
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_MARK = np.isin(np.arange(256), list(b'\n!"#$%&()*+,-./:;<=>?@[]^_{|}~'))

_KEPT = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level vocabularies write a byte as the character of its number, or if that is no visible one, as the next from 256 on.
_AS_SHOWN = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _KEPT)}


def cuts(data: np.ndarray) -> np.ndarray:
    """Places in a run of text bytes where the ids before and after do not depend on each other."""
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (before == 32) & _VISIBLE[after]
    cut[1:-1] |= _LETTER[before] & _MARK[after]
    line = (data[1:-1] == 10) & _PRINTABLE[data[:-2]] & _VISIBLE[data[2:]]
    cut[1:-2] |= line
    cut[2:-1] |= line
    return cut


class Encoder:
    """Encodes text columns and remembers the ids of up to about MAX_PIECES pieces of text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        show = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
        self.space = show(" a")[:-1]
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.forget()

    def _ids(self, piece: bytes) -> list[int] | None:
        """The ids of a word of Latin letters, perhaps after a space; None for any other piece."""
        text = piece.decode()
        word = text[1:] if text[:1] == " " else text
        if not word.isalpha():
            return None
        space = self.space if word is not text else ""
        if self.lowers:
            word = word.lower()
        if not word.isascii():
            if max(word) > "\u024f":
                return None
            word = word.encode().decode("latin-1").translate(_AS_SHOWN)
        return [x.id for x in self.tokenizer.model.tokenize(space + word)]

    def forget(self) -> None:
        """Drop all pieces."""
        self.known, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _places(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the ids of distinct pieces, sorted by hash, are kept; new ones are encoded."""
        if len(self.known) > MAX_PIECES:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            pieces = [data[a:b].tobytes() for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            ids = [self._ids(piece) for piece in pieces]
            rest = [i for i, found in enumerate(ids) if found is None]
            for i, found in zip(rest, self.tokenizer.encode_batch_fast([pieces[i].decode() for i in rest], add_special_tokens=False), strict=True):
                ids[i] = found.ids
            self.known = np.insert(self.known, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(new)))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in ids]))
            self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), np.uint32))
        return self.places[np.searchsorted(self.known, hashes)]

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of neighbouring texts, their ids in a row and where each text's ids begin."""
        for part in slices(column, SLICE_BYTES):
            data = part.data
            cut = cuts(data)
            cut[part.bounds] = True
            start = np.flatnonzero(cut)
            start, end = start[:-1], start[1:]
            hashes, first, place = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
            where = self._places(hashes, data, start[first], end[first])[place]
            begin, count = self.bounds[where], self.bounds[where + 1] - self.bounds[where]
            ends = np.append(0, np.cumsum(count))
            ids = self.ids[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])]
            yield ids, ends[np.searchsorted(start, part.bounds)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of this worker process for the text of a tokenizer file."""
    return Encoder(definition)


def release() -> None:
    """Drop the encoders of this worker process; a task does so at its end, since the process lives on."""
    encoder.cache_clear()
    return_memory()
