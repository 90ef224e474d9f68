"""Token ids of whole text columns.

Running a byte-pair encoder over running text repeats the same work for every
common word.  Tokenizers that never join letters across a space or a
punctuation mark give a word the same ids wherever it stands, so texts are cut
there, each distinct piece is encoded once per Python worker, and the ids are
put together with NumPy.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faresight.llm._bytes import flat

# Text bytes encoded at once: more than elsewhere, as words recur.
ENCODED_BYTES = 1 << 21

# Pieces that a worker remembers; beyond that it keeps those it has just seen
# again.  A piece takes about 200 bytes.
CACHED_PIECES = 150_000

# Words are encoded so many at a time, with a mark between them.
_WORDS_A_CALL = 200
_MARK_BETWEEN = ";"
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # the letters that _kinds knows

_OTHER, _SPACE, _LETTER, _DIGIT, _MARK = range(5)
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
# U+00D7 and U+00F7 are signs; U+0130 becomes two characters in lower case.
_NOT_LETTERS = np.array([0xC397, 0xC3B7, 0xC4B0], np.uint16)


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of every byte.  Of the characters beyond ASCII, the Latin
    letters U+00C0 to U+024F count as letters, all others as unknown."""
    kind = _KIND[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9))
    pair = data[lead].astype(np.uint16) << 8 | data[lead + 1]
    lead = lead[~np.isin(pair, _NOT_LETTERS)]
    kind[lead] = kind[lead + 1] = _LETTER
    return kind


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: before white space
    that follows a known character, after a single line break, and between
    letters, digits and marks.  Unknown characters stay with their neighbours,
    and so does what follows an apostrophe."""
    if not len(data):
        return at[:0]
    kind = _kinds(data)
    cut = np.zeros(len(data), bool)
    before, now = kind[:-1], kind[1:]
    known = (before != _OTHER) & (now != _OTHER)
    cut[1:] = known & (before != now) & (before != _SPACE) & (data[:-1] != ord("'"))
    cut[2:] |= ((data[1:-1] == 10) & (kind[2:] > _SPACE) & (kind[:-2] > _SPACE))
    cut[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes Arrow string arrays with one tokenizer file.

    ``by_piece`` must be off for tokenizers that join tokens across spaces or
    letters with marks; whole texts are then encoded.  Strings of special
    tokens inside a text are ordinary text.
    """

    def __init__(self, file: str, end_id: int | None = None, by_piece: bool = True):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        self.end_id, self.by_piece = end_id, by_piece
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _keep(self, pieces: list[str]) -> None:
        """Forget all other pieces."""
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        begin, sizes = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(sizes)
        self.used = int(sizes.sum())
        self.ids[:self.used] = self.ids[np.repeat(begin - ends + sizes, sizes) + np.arange(self.used)]
        self.starts[1:len(pieces) + 1] = ends
        self.known = dict(zip(pieces, range(len(pieces))))

    def _in_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of plain words and how many each has, by far fewer calls than
        words; None if the mark between them can't be told from their ids."""
        mark = self.tokenizer.encode(_MARK_BETWEEN, add_special_tokens=False).ids
        rows = [_MARK_BETWEEN.join([*words[k:k + _WORDS_A_CALL], ""]) for k in range(0, len(words), _WORDS_A_CALL)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)]
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        marks = np.flatnonzero(ids == mark[0])
        if len(mark) != 1 or len(marks) != len(words):
            return None
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if _WORD.fullmatch(p)] if self.by_piece else []
        found = self._in_rows(words)
        if found is None:
            words, found = [], (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        done = set(words)
        others = [p for p in pieces if p not in done]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        pieces = words + others
        ids = np.concatenate([found[0], np.fromiter((i for e in encoded for i in e), np.uint32)])
        sizes = np.concatenate([found[1], np.fromiter(map(len, encoded), np.int64)])
        count = len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(pieces) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[count + 1:count + len(pieces) + 1] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.known.update(zip(pieces, range(count, count + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with the end of
        the last one).  Null counts as an empty text; ``end_id`` closes each."""
        data, at = flat(texts)
        starts = piece_starts(data, at) if self.by_piece else at[:-1][np.diff(at) > 0]
        bounds = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self._keep([w for w in words if w in self.known])
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[pieces.indices.to_numpy()]
        begin = self.starts[number]
        sizes = self.starts[number + 1] - begin
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(begin - ends + sizes, sizes) + np.arange(total)]
        to = np.append(0, ends)[np.searchsorted(starts, at)]
        if self.end_id is not None:
            ids = np.insert(ids, to[1:], self.end_id)
            to = to + np.arange(len(to))
        return ids.astype("<u4", copy=False), to


_encoders: dict[tuple, Encoder] = {}


def encoder(file: str, end_id: int | None = None) -> Encoder:
    """This worker's encoder, which keeps its pieces between tasks."""
    key = (file, end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(file, end_id)
    return _encoders[key]


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
