"""URL rules with wildcards, all matched at once.

Each rule becomes glob patterns over ``host`` + ``path``.  The patterns lie one
after another in the bits of a few 64-bit words; one shift, one AND with the
mask of the next character and one OR for the wildcards move all patterns
forward together (the Shift-And automaton).  The URLs of a batch advance side
by side, so the work is one pass over their characters, whatever the number of
URLs, times the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import flat, slices


@dataclass(frozen=True)
class Rule:
    """``site`` is ``host/path``: it covers the host, all its subdomains and all
    paths that start with the path.  Inside it, ``*`` stands for any characters
    but a slash."""

    site: str
    verdict: str


DEFAULT_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"),
                 Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


class GlobAutomaton:
    """Matches byte strings against many patterns from their first byte on.

    In a pattern, ``*`` matches any bytes but ``/``.  A pattern matches as soon
    as it is used up: what follows is free.
    """

    def __init__(self, patterns: list[str]):
        literal: list[tuple[int, bool]] = []   # byte, and whether a wildcard stands before it
        self.first, self.last = [], []
        for pattern in patterns:
            star = False
            self.first.append(len(literal))
            for byte in pattern.encode():
                if byte == ord("*"):
                    star = True
                else:
                    literal.append((byte, star))
                    star = False
            if star or self.first[-1] == len(literal):
                raise ValueError(f"pattern {pattern!r} must end with a character")
            self.last.append(len(literal) - 1)
        self.words = -(-len(literal) // 64)
        self.masks = np.zeros((256, self.words), np.uint64)
        self.waits = np.zeros(self.words, np.uint64)     # states that a wildcard keeps
        self.starts = np.zeros(self.words, np.uint64)
        self.ends = np.zeros(self.words, np.uint64)
        for at, (byte, star) in enumerate(literal):
            word, bit = divmod(at, 64)
            self.masks[byte, word] |= np.uint64(1 << bit)
            if star:
                self.waits[word] |= np.uint64(1 << bit)
        for word_bits, places in ((self.starts, self.first), (self.ends, self.last)):
            for word, bit in (divmod(at, 64) for at in places):
                word_bits[word] |= np.uint64(1 << bit)

    def matches(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each string of a byte run, and each pattern, whether it matches."""
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = at[:-1][order], sizes[order]
        # ``ready`` has the bits whose character may come next.
        ready = np.tile(self.starts, (len(order), 1))
        done = np.zeros_like(ready)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -step, "left"))  # the strings that are longer than ``step``
            byte = data[starts[:live] + step]
            hit = ready[:live] & self.masks[byte]
            done[:live] |= hit & self.ends
            keep = np.where((byte == ord("/"))[:, None], np.uint64(0), ready[:live] & self.waits)
            hit &= ~self.ends
            ready[:live] = hit << np.uint64(1) | keep
            ready[:live, 1:] |= hit[:, :-1] >> np.uint64(63)
            if not ready[:live].any():
                break
        found = np.zeros((len(order), len(self.last)), bool)
        for k, (word, bit) in enumerate(divmod(at, 64) for at in self.last):
            found[order, k] = done[:, word] >> np.uint64(bit) & np.uint64(1) != 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (what follows the first ``://``, up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case) and the path (from there up to ``?``, ``#`` or
    the end).  Both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.substring(rest, F.length(host) + 1, F.length(rest)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that covers
    the URL, the first of equally long ones, null if none does) and ``verdict``
    (the rule's, else ``default``).  A null or relative URL has no host, which no
    rule covers; repeated rows are judged alike.
    """
    ranked = sorted(rules, key=lambda r: -len(r.site))
    host, path = host_and_path(F.col("url"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([p for r in ranked for p in (r.site, f"*.{r.site}")]) if ranked else None
        names = pa.array([r.site for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())
        for batch in batches:
            for rows in slices(batch, "site"):
                best = np.full(rows.num_rows, len(ranked))
                if automaton:
                    found = automaton.matches(*flat(rows.column("site"))).reshape(rows.num_rows, len(ranked), 2).any(axis=2)
                    best = np.where(found.any(axis=1), found.argmax(axis=1), len(ranked))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], names.take(pa.array(best)), verdicts.take(pa.array(best))],
                    names=["page_id", "host", "path", "rule", "verdict"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("site", F.concat("host", "path"))
            .mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string"))
