"""Benchmark items inside training documents, found by edit distance.

Texts are compared as letters, all in one case, and digits with single spaces.  An
item is found where a stretch of a document lies within ``edits`` (a share of
the item's length) of it:

1. If an item of L bytes has k edits at most, one of its k + 1 equal pieces is
   intact.  Windows as long as the item start only where such a piece says.
2. Windows and items go through a CGK embedding: a walk reads a string, and a
   random bit for each step and character says whether it moves on or reads
   the character again.  Walks over similar strings fall into step after an
   edit, so few edits leave many coordinates equal.
3. Samples of those coordinates are compared; one equal sample makes a window a
   candidate.  Walks are repeated until the recall wanted is reached.
4. Candidates are verified by their exact edit distance.

Long items are looked for in parts: if an item is within its limit, one of its
parts is, and then the whole item is verified there.  Tables so grow with the
bytes of all items, never with the longest one.

Short items are found where a document holds them without edits, as whole words,
or as whole lines if they have so few words that any text may hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import SubstringHashes, flat, slices
from faresight.llm._tables import in_small_batches, stored

EDITS = 0.08
RECALL = 0.99
# Items searched for at once; more take further passes over the documents.
ITEMS_A_PASS = 20_000
BYTES_A_PASS = 16 << 20
# Longer items are looked for in parts of at most this size.
PART_BYTES = 1024
# Shorter items, after normalising, are found without edits only.
MIN_ITEM_BYTES = 40
# Short items of fewer words are common in clean text: only a whole line tells a leak.
MIN_ITEM_WORDS = 3

_SAMPLES, _SAMPLE_SIZE = 32, 6
# The least share of walks, measured on items with as many edits as allowed,
# in which one of the samples agrees.
_WALK_HITS = 0.5
_WINDOWS_AT_ONCE = 8192

_PLAIN = np.full(256, 32, np.uint8)
for _first, _last in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_first:_last] = np.arange(_first, _last)
_PLAIN[65:91] = _PLAIN[97:123]


def _one_case() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point a row of the other two (0 if it stays as it is), and
    what it becomes, as bytes and their number.

    Letters become the lower case of their capitals, so those that share a
    capital are equal: a final sigma and others, or a dotless i and others.
    """
    row, becomes = np.zeros(1 << 17, np.uint16), [b""]  # no letter beyond has cases
    for code in range(128, len(row)):
        if not 0xD800 <= code < 0xE000:
            char = chr(code)
            other = char.lower().upper().lower().replace("i\u0307", "i")
            if other != char:
                row[code] = len(becomes)
                becomes.append(other.encode())
    sizes = np.array([len(b) for b in becomes])
    return row, np.array([list(b.ljust(sizes.max(), b"\0")) for b in becomes], np.uint8), sizes


_CASED, _BECOMES, _BECOMES_BYTES = _one_case()


def in_one_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes with all letters beyond ASCII in one case, and where in
    ``data`` the source of each byte starts and ends: the byte itself, or the
    whole letter if that was changed."""
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code, valid = data[lead].astype(np.int64) & 0x7F >> size, lead + size <= len(data)
    for k in range(1, 4):
        byte = data.take(lead + k, mode="clip") if len(lead) else data[:0]
        code = np.where(k < size, code << 6 | byte & 63, code)
        valid &= (k >= size) | (byte & 0xC0 == 0x80)
    row = np.where(valid & (code < len(_CASED)), _CASED[np.minimum(code, len(_CASED) - 1)], 0)
    lead, size, row = lead[row > 0], size[row > 0], row[row > 0]
    new = _BECOMES_BYTES[row]
    count = np.ones(len(data), np.int64)
    for k in range(1, 4):
        count[lead[k < size] + k] = 0
    count[lead] = new
    start = np.repeat(np.arange(len(data)), count)
    out, end = data[start], start + 1
    place = lead + np.cumsum(new - size) - (new - size)
    for k in range(_BECOMES.shape[1]):
        some = k < new
        out[place[some] + k] = _BECOMES[row[some], k]
        end[place[some] + k] = (lead + size)[some]
    return out, start, end


def plain(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Normalised bytes of all texts, where each text starts in them, and where
    the source of each byte starts and ends."""
    data, start, end = in_one_case(data)
    out = _PLAIN[data]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != 32) | (out[:-1] != 32)
    keep[np.searchsorted(start, at[:-1][np.diff(at) > 0])] = True
    start, end = start[keep], end[keep]
    return out[keep], np.searchsorted(start, at), start, end


class Items:
    """The benchmark items of one pass, ready to be looked for."""

    def __init__(self, ids: list[int], texts: list[str], edits: float, recall: float):
        data, at, *_ = plain(*flat(pa.array(texts, pa.string())))
        strings = [bytes(data[a:b]).strip() for a, b in zip(at, at[1:])]
        kept = [k for k, s in enumerate(strings) if len(s) >= MIN_ITEM_BYTES]
        short = [k for k, s in enumerate(strings) if 0 < len(s) < MIN_ITEM_BYTES]
        self.ids = np.array([ids[k] for k in kept + short], np.int64)
        self.short: dict[bytes, list[int]] = {}
        for number, k in enumerate(short, len(kept)):
            self.short.setdefault(strings[k], []).append(number)
        self.short_names = {}
        for size in {len(s) for s in self.short}:
            own = [s for s in self.short if len(s) == size]
            at = np.arange(len(own)) * size
            self.short_names[size] = np.sort(SubstringHashes(np.frombuffer(b"".join(own), np.uint8)).of(at, at + size))
        self.strings = [strings[k] for k in kept]
        self.sizes = np.array([len(s) for s in self.strings], np.int64)
        self.limits = (self.sizes * edits).astype(np.int64)
        self.walks = math.ceil(math.log(1 - recall) / math.log(1 - _WALK_HITS))
        if not kept:
            return
        count = -(-self.sizes // PART_BYTES)
        self.owner = np.repeat(np.arange(len(kept)), count)
        number = np.arange(len(self.owner)) - np.repeat(np.cumsum(count) - count, count)
        self.shift = number * self.sizes[self.owner] // count[self.owner]
        self.part_sizes = (number + 1) * self.sizes[self.owner] // count[self.owner] - self.shift
        data = np.frombuffer(b"".join(self.strings), np.uint8)
        starts = (np.cumsum(self.sizes) - self.sizes)[self.owner] + self.shift

        pieces = (self.part_sizes * edits).astype(np.int64) + 1
        self.piece = int((self.part_sizes // pieces).min())
        part = np.repeat(np.arange(len(pieces)), pieces)
        offset = (np.arange(len(part)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (self.part_sizes // pieces)[part]
        name = SubstringHashes(data).of(starts[part] + offset, starts[part] + offset + self.piece)
        order = np.argsort(name, kind="stable")
        self.names, self.part, self.offset = name[order], part[order], offset[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.names & np.uint64((1 << 22) - 1)] = True
        self.steps = np.random.Generator(np.random.PCG64(11)).integers(0, 2, (self.walks, int(self.part_sizes.max()), 256), np.uint8)
        self.samples = np.random.Generator(np.random.PCG64(12)).random((self.walks, _SAMPLES * _SAMPLE_SIZE))
        self.own = np.zeros((self.walks, len(pieces), _SAMPLES * _SAMPLE_SIZE), np.uint8)
        for number in range(self.walks):
            for some in self._by_size(np.arange(len(pieces))):
                self.own[number, some] = self._sampled(number, data, some, starts[some])

    def _by_size(self, parts: np.ndarray) -> list[np.ndarray]:
        """Places in ``parts``, those of similar size together and few enough for one walk."""
        order = np.argsort(self.part_sizes[parts], kind="stable")
        return np.array_split(order, -(-len(order) // _WINDOWS_AT_ONCE)) if len(order) else []

    def _sampled(self, number: int, data: np.ndarray, part: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The sampled coordinates of one walk over windows as long as their parts."""
        size = self.part_sizes[part]
        seen = walk(data, start, int(size.max()), self.steps[number])
        return seen[(self.samples[number] * size[:, None]).astype(np.int64), np.arange(len(part))[:, None]]

    def windows(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts and starts of the windows that intact pieces suggest, in texts
        long enough for the whole item."""
        name = SubstringHashes(data).windows(self.piece)
        found = np.flatnonzero(self.seen[name & np.uint64((1 << 22) - 1)])
        first = np.searchsorted(self.names, name[found], "left")
        count = np.searchsorted(self.names, name[found], "right") - first
        which = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.repeat(found, count) - self.offset[which]
        both = np.unique(self.part[which] * (1 << 40) + start + (1 << 20))  # starts may lie before the first text
        part, start = both >> 40, (both & ((1 << 40) - 1)) - (1 << 20)
        item, doc = self.owner[part], self.text_of(part, start, at)
        able = at[doc + 1] - at[doc] >= self.sizes[item] - self.limits[item]
        return part[able], start[able]

    def text_of(self, part: np.ndarray, start: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The text that holds the middle of each window."""
        return np.searchsorted(at, np.clip(start + self.part_sizes[part] // 2, 0, at[-1] - 1), "right") - 1

    def candidates(self, data: np.ndarray, part: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which windows agree with their parts in a sample of some walk."""
        hit = np.zeros(len(part), bool)
        for number in range(self.walks):
            left = np.flatnonzero(~hit)
            for some in self._by_size(part[left]):
                some = left[some]
                same = self._sampled(number, data, part[some], start[some]) == self.own[number, part[some]]
                hit[some] = same.reshape(len(some), _SAMPLES, _SAMPLE_SIZE).all(axis=2).any(axis=1)
        return hit


def walk(data: np.ndarray, starts: np.ndarray, length: int, steps: np.ndarray) -> np.ndarray:
    """The first ``length`` coordinates of the embedding of the strings at ``starts``."""
    seen, at = np.zeros((length, len(starts)), np.uint8), starts.copy()
    for step in range(length):
        byte = data.take(at, mode="clip")
        seen[step] = byte
        at += steps[step].take(byte)
    return seen


def nearest(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``item`` and any stretch of ``text``, and
    where the first such stretch ends (bit-parallel, one step per byte)."""
    where: dict[int, int] = {}
    for k, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score, 0
    for end, byte in enumerate(text, 1):
        equal = where.get(byte, 0)
        flat_ = equal | down
        across = ((equal & up) + up ^ up) | equal
        more, less = down | full & ~(across | up), up & across
        score += bool(more & top) - bool(less & top)
        best = min(best, (score, end))
        more, less = more << 1 & full, less << 1 & full
        up, down = less | full & ~(flat_ | more), more & flat_
    return best


def contaminations(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """Which documents (``doc_id``, ``text``) hold which items (``item_id``, ``text``).

    Returns a row per document and item found: ``doc_id``, ``item_id``, ``start``
    and ``end`` (bytes of the nearest stretch in the text) and ``distance`` (its
    edits).  Null and empty texts hold nothing, items below ``MIN_ITEM_BYTES``
    are found without edits only, and repeated rows are found each.
    """
    benchmark = stored(benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text"), "items")
    count, held = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_A_PASS), -(-held // BYTES_A_PASS))
    out = None
    for number in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()  # one pass's items
        items = Items([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows], edits, recall)
        found = (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .mapInArrow(_finder(items), "doc_id long, item_id long, start long, end long, distance long"))
        out = found if out is None else out.unionByName(found)
    return out


def _finder(items: Items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text") if len(items.ids) else []:
                raw, raw_at = flat(rows.column("text"))
                data, at, first, last = plain(raw, raw_at)
                found = _exact(items, raw, data, at, first, last)
                if len(items.sizes) and len(data) >= items.piece:
                    part, start = items.windows(data, at)
                    hit = items.candidates(data, part, start)
                    found += _verified(items, part[hit], start[hit], data, at)
                doc = [f[0] for f in found]
                spans = [(first[a] - raw_at[d], last[b - 1] - raw_at[d]) for d, _, a, b, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(items.ids[[f[1] for f in found]] if found else [], pa.int64()),
                     pa.array([s[0] for s in spans], pa.int64()), pa.array([s[1] for s in spans], pa.int64()),
                     pa.array([f[4] for f in found], pa.int64())], names=["doc_id", "item_id", "start", "end", "distance"])
    return find


def _exact(items: Items, raw: np.ndarray, data: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple]:
    """The first place of each short item in each text: text, item, start, end, distance."""
    if not items.short or not len(data):
        return []
    edge = np.zeros(len(data) + 1, bool)  # where a text starts or ends
    edge[at] = True
    space = np.append(data == 32, False)
    starts = np.flatnonzero(~space[:-1] & (edge[:-1] | np.append(True, space[:-2])))
    breaks = np.append(0, np.cumsum((raw == 10) | (raw == 13)))
    names, best = SubstringHashes(data), {}
    for size, wanted in items.short_names.items():
        start = starts[starts + size <= len(data)]
        end = start + size
        doc = np.searchsorted(at, start, "right") - 1
        whole = (end <= at[doc + 1]) & (edge[end] | space[end])
        start, end, doc = start[whole], end[whole], doc[whole]
        name = names.of(start, end)
        same = wanted[np.minimum(np.searchsorted(wanted, name), len(wanted) - 1)] == name
        for d, a, b in zip(doc[same].tolist(), start[same].tolist(), end[same].tolist()):
            text = bytes(data[a:b])
            if text not in items.short or (d, items.short[text][0]) in best:
                continue
            if text.count(b" ") + 1 < MIN_ITEM_WORDS:
                # The nearest letters around it, if any, are on other lines.
                before, after = a - 2, b + 1
                if (before >= at[d] and breaks[first[a]] == breaks[last[before]]
                        or after < at[d + 1] and breaks[first[after]] == breaks[last[b - 1]]):
                    continue
            for item in items.short[text]:
                best[d, item] = d, item, a, b, 0
    return list(best.values())


def _verified(items: Items, part: np.ndarray, start: np.ndarray, data: np.ndarray, at: np.ndarray) -> list[tuple]:
    """The nearest stretch for each text and item that are close enough: text,
    item, start, end, distance."""
    best: dict[tuple[int, int], tuple] = {}
    docs, item, start = items.text_of(part, start, at), items.owner[part], start - items.shift[part]
    reach = -1, -1, -1
    for d, i, s in sorted(zip(docs.tolist(), item.tolist(), start.tolist())):
        slack, size = int(items.limits[i]), int(items.sizes[i])
        if (d, i) == reach[:2] and s <= reach[2]:
            continue  # within what the last window covered
        low, high = max(int(at[d]), s - slack), min(int(at[d + 1]), s + size + 3 * slack)
        reach = d, i, s + slack
        text = bytes(data[low:high])
        intact = text.find(items.strings[i])
        if intact >= 0:
            if (d, i) not in best or best[d, i][4]:
                best[d, i] = d, i, low + intact, low + intact + size, 0
            continue
        distance, end = nearest(items.strings[i], text)
        if distance <= slack and ((d, i) not in best or distance < best[d, i][4]):
            length = nearest(items.strings[i][::-1], text[:end][::-1])[1]
            best[d, i] = d, i, low + end - length, low + end, distance
    return list(best.values())
