"""Benchmark decontamination: an FM-index of every shard of the corpus is searched for the benchmark's phrases."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm import textbytes as tb

#: Words of a phrase. A benchmark item with fewer is one phrase.
WINDOW = 13
#: Bytes of text that share one index; a longer text has its own.
SHARD_BYTES = 8 << 20
#: Every so many positions of the text are kept with the index.
SAMPLE = 8
#: Characters of benchmark text that are searched in one pass over the corpus.
PASS_CHARS = 32 << 20

RESULT = (
    "struct<n_words:bigint,n_hit:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"
)


class Phrases(NamedTuple):
    """Distinct phrases of benchmark items as rows of word numbers, from 1, right-aligned after zeros."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    #: The items that hold each phrase: ``items[first[i]:first[i + 1]]``.
    first: np.ndarray
    items: np.ndarray


def _words(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word with A-Z in lower case, and the first word of every row."""
    block = block._replace(data=tb.LOWER[block.data])
    starts, ends, first = tb.spans(block, tb.LETTER_WORDS)
    return tb.span_hashes(tb.rolling_sums(block.data), starts, ends), starts, ends, first


def phrases(texts: list[str | None], items: list[str | None], window: int = WINDOW) -> Phrases:
    """Every run of ``window`` words of the items; items without a name are searched too but never reported."""
    hashes, sizes = [], []
    for block in tb.blocks(pa.array(texts, pa.string())):
        words, _, _, first = _words(block)
        hashes.append(words)
        sizes.append(np.diff(first))
    words = np.concatenate(hashes or [np.zeros(0, np.uint64)])
    sizes = np.concatenate(sizes or [np.zeros(0, np.int64)])
    vocabulary, numbers = np.unique(words, return_inverse=True)
    numbers = np.concatenate([np.zeros(window, np.int64), numbers + 1])
    ends = np.cumsum(sizes) + window
    lengths = np.minimum(sizes, window)
    counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    item = np.repeat(np.arange(len(sizes)), counts)
    last = np.repeat(ends - counts + 1, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = numbers[last[:, None] - np.arange(window, 0, -1)] if len(item) else np.zeros((0, window), np.int64)
    rows[np.arange(window) < window - lengths[item][:, None]] = 0
    distinct, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item]), axis=1)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), np.array(items, object)[pairs[1]])


class WaveletTree:
    """Answers how often a symbol occurs before a position, for many symbols and positions at once.

    One level for each bit, from the highest; on each, symbols with a 0 go
    before those with a 1 and keep their order.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.symbols, self.bits = symbols, bits
        self.ones, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            flags = (symbols >> bit) & 1 == 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(flags, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[~flags], symbols[flags]])
        # Where the run of each symbol starts after the last level.
        self.starts = self._down(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            ones = self.ones[level][at]
            at = np.where((symbols >> bit) & 1 == 1, self.zeros[level] + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._down(symbols, positions) - self.starts[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length. Zeros are separators that differ from each other."""
    size = len(symbols)
    ends = symbols == 0
    rank = symbols + ends.sum()
    rank[ends] = np.arange(ends.sum())
    length = 1
    while True:
        after = np.zeros(size, np.int64)
        after[: size - length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(size, np.int64)
        new[order[1:]] = np.cumsum(key[order][1:] != key[order][:-1])
        if new[order[-1]] == size - 1:
            return order
        rank, length = new, length * 2


class FMIndex:
    """A text of word numbers, parted by zeros and ending with one, that can be searched backwards."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.tree = WaveletTree(before, max(1, int(n_symbols).bit_length()))
        self.first = np.searchsorted(symbols[order], np.arange((1 << self.tree.bits) + 1))
        # Walks back end at sampled positions, and at the latest where a run of words starts.
        kept = (order % SAMPLE == 0) | (before == 0)
        self.kept, self.numbers, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; phrases are right-aligned after zeros."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.kept))
        for column in range(windows.shape[1] - 1, -1, -1):
            symbols = windows[:, column]
            on = np.flatnonzero((symbols > 0) & (low < high))
            low[on] = self.first[symbols[on]] + self.tree.rank(symbols[on], low[on])
            high[on] = self.first[symbols[on]] + self.tree.rank(symbols[on], high[on])
        return low, np.maximum(high, low)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back word by word to a sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        walking = np.flatnonzero(~self.kept[at])
        while len(walking):
            symbols = self.tree.symbols[at[walking]]
            at[walking] = self.first[symbols] + self.tree.rank(symbols, at[walking])
            steps[walking] += 1
            walking = walking[~self.kept[at[walking]]]
        return self.samples[self.numbers[at]] + steps


def _occurrences(words: np.ndarray, first: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of every occurrence in a shard.

    Words that no phrase has cannot be in an occurrence, and neither can runs
    of other words that are shorter than every phrase; both stay out of the index.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(known.windows) or not len(words):
        return nothing
    number = np.searchsorted(known.vocabulary, words)
    number[number == len(known.vocabulary)] = 0
    number = np.where(known.vocabulary[number] == words, number + 1, 0)
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    inside = number > 0
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (opens[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    long = ends - starts >= known.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return nothing
    at = np.cumsum(sizes + 1) - sizes - 1
    source = np.repeat(starts - at, sizes + 1) + np.arange((sizes + 1).sum())
    symbols = number[np.minimum(source, len(words) - 1)]
    symbols[at + sizes] = 0
    index = FMIndex(symbols, len(known.vocabulary))
    low, high = index.search(known.windows)
    found = high - low
    phrase = np.repeat(np.arange(len(found)), found)
    suffixes = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(found.sum())
    return phrase, source[index.locate(suffixes)]


def _hits(texts: pa.Array, before: list[dict | None], known: Phrases) -> Iterator[dict]:
    """For each text: its words, the merged spans of all hits so far in code points, and the items found."""
    for block in tb.blocks(texts, SHARD_BYTES):
        words, starts, ends, first = _words(block)
        chars = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=chars[1:])
        phrase, at = _occurrences(words, first, known)
        rows = np.searchsorted(first, at, "right") - 1
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + known.lengths[phrase], -1)
        hit = np.cumsum(depth) > 0
        pairs = np.unique(np.stack([rows, phrase]), axis=1)
        parts = np.searchsorted(pairs[0], np.arange(len(first)))
        touched = set(rows.tolist())
        for row in range(len(first) - 1):
            a, b = first[row], first[row + 1]
            old = before[block.first + row]
            if row not in touched and not (old and old["n_hit"]):
                yield {"n_words": int(b - a), "n_hit": 0, "starts": [], "ends": [], "items": []}
                continue
            base = chars[block.offsets[row]]
            own = hit[a:b].copy()
            items = set(old["items"]) if old else set()
            for start, end in zip(old["starts"], old["ends"]) if old else ():
                own |= (chars[starts[a:b]] - base >= start) & (chars[ends[a:b]] - base <= end)
            for k in pairs[1, parts[row] : parts[row + 1]]:
                items.update(i for i in known.items[known.first[k] : known.first[k + 1]] if i is not None)
            edge = np.diff(own.astype(np.int8), prepend=0, append=0)
            yield {
                "n_words": int(b - a),
                "n_hit": int(own.sum()),
                "starts": (chars[starts[a + np.flatnonzero(edge == 1)]] - base).tolist(),
                "ends": (chars[ends[a + np.flatnonzero(edge == -1) - 1]] - base).tolist(),
                "items": sorted(items),
            }


def contamination(
    text: Column, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", pass_chars: int = PASS_CHARS
) -> Column:
    """What every whole text has of the phrases of all benchmark items.

    Words are runs of ASCII letters and digits and of any non-ASCII
    characters, with A-Z in lower case. A phrase is ``WINDOW`` words in a row
    of an item, or all words of a shorter one. The struct has ``n_words``;
    ``n_hit``, the words inside any occurrence; ``starts`` and ``ends``, the
    merged spans of these in code points; and ``items``, the names of the items
    found, in order. Null and empty texts have no words. Items without text
    hold no phrase; those without a name count for hits only.

    Phrases go to the workers in passes of about ``pass_chars`` characters, so
    the benchmark may be larger than a worker's memory.
    """
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = total // pass_chars + 1
    found = F.lit(None).cast(RESULT)
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        found = _search(phrases([row["text"] for row in rows], [row["item"] for row in rows]))(text, found)
    return found


def contaminated(found: Column) -> Column:
    """True if at least one word in twenty is inside an occurrence."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Search every whole document for the phrases of a benchmark, as ``contamination`` does.

    Returns one row per input row: the id, ``n_words``, ``n_hit``, ``spans``
    (``start`` and ``end`` of what to remove), ``items`` and ``contaminated``.
    Repeated rows are judged alike; other input columns are left out.
    """
    found = docs.select(F.col(id_col), contamination(F.col(text_col), benchmark, **options).alias("_f"))
    spans = F.arrays_zip(F.col("_f.starts").alias("start"), F.col("_f.ends").alias("end"))
    return found.select(
        id_col, "_f.n_words", "_f.n_hit", spans.alias("spans"), "_f.items", contaminated(F.col("_f")).alias("contaminated")
    )


def _search(known: Phrases):
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int64())),
                      ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(RESULT)
    def searched(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(_hits(texts, before.to_pylist(), known), kind)

    return searched
