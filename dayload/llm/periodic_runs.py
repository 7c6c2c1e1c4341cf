"""Stretches of words that repeat with a fixed period, found with a grammar made by recompression.

The grammar shortens the words of many texts by turns: it replaces blocks of
equal symbols, then pairs of neighbours, with new symbols, and does so by the
symbols alone. Equal stretches therefore become equal symbols wherever they
stand, and how far two places agree is read off a few symbols of each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm import textbytes as tb

#: Candidates whose extensions are looked up at once.
CANDIDATES = 1 << 16
#: The grammar ends with a level of so few symbols.
TOP_SYMBOLS = 32
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class Rule(NamedTuple):
    """A run has at least ``min_words`` words and at least ``min_repeats`` periods (no fewer than three)."""

    min_words: int = 24
    min_repeats: int = 3


class Grammar:
    """A run-length grammar of a sequence, with all levels in one row of arrays.

    The first and last symbol of the sequence must occur nowhere else.
    """

    def __init__(self, names: np.ndarray):
        parts, ups, downs, starts, ends = [], [], [], [], []
        base, turn, below = 0, 0, 0
        while True:
            n = len(names)
            new = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            sizes = np.diff(np.append(new, n))
            parts.append(names)
            starts.append(base + np.repeat(new, sizes))
            ends.append(base + np.repeat(new + sizes, sizes))
            if turn == 0:
                downs.append(np.full(n + 1, -1))
            if n <= TOP_SYMBOLS and turn:
                ups.append(np.full(n, -1))
                break
            if turn % 2 == 0:  # blocks of equal symbols
                first, sizes = new, sizes.astype(np.uint64)
                names = np.where(sizes > 1, tb.mix(names[new] * _SPREAD + sizes), names[new])
            else:  # neighbours, if the first is on the left side of this turn and the second on the right one
                side = tb.mix(names ^ np.uint64(turn)) & np.uint64(1)
                pair = np.append((side[:-1] == 0) & (side[1:] == 1), False)
                first = np.flatnonzero(~np.append(False, pair[:-1]))
                right = names[np.minimum(first + 1, n - 1)]
                names = np.where(pair[first], tb.mix(names[first] + tb.mix(right)), names[first])
            ups.append(base + n + np.cumsum(np.bincount(first, minlength=n)) - 1)
            downs.append(base + np.append(first, n))
            base, turn = base + n, turn + 1
        self.names, self.up = np.concatenate(parts), np.concatenate(ups)
        self.start, self.end = np.concatenate(starts), np.concatenate(ends)
        self.first = np.concatenate([d[:-1] for d in downs])
        self.last = np.concatenate([d[1:] for d in downs]) - 1

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from ``a`` and ``b`` on are equal, going forward or backward; ``a`` and ``b`` differ.

        Each pair of places climbs while the symbols above begin (or end) here
        and are equal, passes equal symbols, a whole block at a time, and goes
        down where symbols differ.
        """
        names, up = self.names, self.up
        edge, down, block = (self.first, self.first, self.end) if forward else (self.last, self.last, self.start)
        step = 1 if forward else -1
        begin, found = a, np.zeros(len(a), np.int64)
        open_, a, b = np.arange(len(a)), a.copy(), b.copy()
        while len(open_):
            above_a, above_b = up[a], up[b]
            climb = (above_a >= 0) & (edge[above_a] == a) & (edge[above_b] == b) & (names[above_a] == names[above_b])
            same = ~climb & (names[a] == names[b])
            lower = ~climb & ~same & (down[a] >= 0)
            if forward:
                move = np.minimum(block[a] - a, block[b] - b)
            else:
                move = np.minimum(a - block[a], b - block[b]) + 1
            next_a = np.where(climb, above_a, np.where(same, a + step * move, np.where(lower, down[a], a)))
            next_b = np.where(climb, above_b, np.where(same, b + step * move, np.where(lower, down[b], b)))
            done = ~(climb | same | lower)
            found[open_[done]] = np.abs(a[done] - begin[open_[done]])
            open_, a, b = open_[~done], next_a[~done], next_b[~done]
        return found


def _grid(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places at every multiple of each period up to ``longest``, with the period, in parts of about ``CANDIDATES``."""
    first = 1
    while first <= longest:
        last = min(longest, first + max(0, CANDIDATES * first // n))
        periods = np.arange(first, last + 1)
        sizes = -(-n // periods)
        period = np.repeat(periods, sizes)
        yield (np.arange(len(period)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) * period, period
        first = last + 1


def find_runs(words: np.ndarray, first: np.ndarray, rule: Rule = Rule()) -> np.ndarray:
    """Row, start, length and smallest period of every run, by row, start and period.

    ``words`` are 64-bit names, ``first`` the number of each row's first word
    and the number of all words. A run with period p covers two neighbouring
    multiples of p whose words, and all between, come again p words later; so
    only such places are candidates, and the grammar tells exactly how far the
    repetition reaches on both sides.
    """
    sizes = np.diff(first)
    used = np.flatnonzero(sizes >= rule.min_words)
    sizes = sizes[used]
    none = np.zeros((0, 4), np.int64)
    if not len(used):
        return none
    # Rows stand one after the other, with a symbol of its own before each and after the last.
    begin = np.cumsum(np.append(1, sizes[:-1] + 1))
    names = np.arange(sizes.sum() + len(sizes) + 1).astype(np.uint64)
    place = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    names[place] = words[np.repeat(first[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    n = len(names)
    # Names of four, or as many as the shortest period allows, words from each place on.
    spans = [names]
    for k in (1, 2, 3):
        spans.append(tb.mix(spans[-1][: n - k] + tb.mix(names[k:])))
    found, grammar = none, None
    # For places inside known runs: where the run ends, and its period.
    reach, known = np.zeros(n, np.int64), np.ones(n, np.int64)
    for at, period in _grid(n, int(sizes.max()) // rule.min_repeats):
        keep = at + 2 * period < n
        at, period = at[keep], period[keep]
        hit = (names[at] == names[at + period]) & (names[at] == names[at + 2 * period])
        at, period = at[hit], period[hit]
        width = np.minimum(period, 3)
        for k in (1, 2, 3):
            hit = (width != k) | (at + period + k >= n)
            rest = np.flatnonzero(~hit)
            hit[rest] = spans[k][at[rest]] == spans[k][at[rest] + period[rest]]
            at, period, width = at[hit], period[hit], width[hit]
        new = (period % known[at] != 0) | (at + 2 * period > reach[at])
        at, period = at[new], period[new]
        if not len(at):
            continue
        grammar = grammar or Grammar(names)
        start = at - grammar.agree(at - 1, at + period - 1, forward=False)
        length = at + grammar.agree(at, at + period, forward=True) + period - start
        long = (length >= rule.min_words) & (length >= rule.min_repeats * period)
        runs = np.stack([np.zeros(long.sum(), np.int64), start[long], length[long], period[long]], axis=1)
        runs = np.concatenate([found, runs])
        runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1]))]
        # A run shows at the multiples of its period, too.
        found = runs[np.append(True, (runs[1:, 1:3] != runs[:-1, 1:3]).any(axis=1))] if len(runs) else runs
        for _, s, size, p in found[found[:, 2] > 4 * rule.min_words].tolist():
            reach[s : s + size], known[s : s + size] = s + size, p
    row = np.searchsorted(begin, found[:, 1], "right") - 1
    found[:, 0], found[:, 1] = used[row], found[:, 1] - begin[row]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(text: str, runs: list[list[int]]) -> str:
    """The words, joined by single spaces, without those that follow the first period of a run."""
    words = text.encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for _, start, length, period in runs:
            keep[start + period : start + length] = False
        words = compress(words, keep.tolist())
    return b" ".join(words).decode()


def periodic_runs(text: Column | str, rule: Rule = Rule()) -> Column:
    """``n_words``, ``runs`` and the ``collapsed`` text of each whole text.

    Words are runs of characters other than the space and the control
    characters 9 to 13, numbered from 0. A run is a stretch of words with
    smallest period p (words p apart are equal) that no neighbouring word
    extends; ``runs`` lists start, length and period by start, then period.
    ``collapsed`` leaves out what follows the first period of any run. Null and
    empty texts have no words, no runs and an empty collapsed text. A text that
    holds candidates takes about 200 bytes of memory a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, runs = [np.zeros(0, np.int64)], [np.zeros((0, 4), np.int64)]
        for block in tb.blocks(texts):
            starts, ends, first = tb.spans(block, tb.SPACED_WORDS)
            sizes.append(np.diff(first))
            own = find_runs(tb.span_hashes(tb.rolling_sums(block.data), starts, ends), first, rule)
            own[:, 0] += block.first
            runs.append(own)
        runs = np.concatenate(runs)
        first = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        listed = runs.tolist()
        collapsed = [_collapsed(t.as_py() or "", listed[a:b]) for t, a, b in zip(texts, first.tolist(), first[1:].tolist())]
        values = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), values), pa.array(collapsed, pa.string())],
            ["n_words", "runs", "collapsed"],
        )

    return found(text)


def longest_repetition(runs: Column) -> Column:
    """Of an array of runs the one with the greatest length for its period; of equal ones the first. Null if there is none."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(better(best, run), run).otherwise(best))


def find_periodic_runs(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and the fields of ``periodic_runs``. Other input columns are left out."""
    return docs.select(F.col(id_col), periodic_runs(F.col(text_col), rule).alias("_r")).select(id_col, "_r.*")
