"""Word splitting and rolling hashes over whole Arrow string columns with numpy.

Texts are read as UTF-8 bytes. In UTF-8 every byte of a non-ASCII character is
128 or more, so a table of 256 flags tells the bytes of words from the rest.
Blocks of rows are handled together, which keeps numpy's calls few and memory
bounded by the block size or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))


def byte_flags(*, outside: bytes) -> np.ndarray:
    """A table of 256 flags that is false for the bytes of ``outside``."""
    flags = np.ones(256, dtype=bool)
    flags[np.frombuffer(outside, np.uint8)] = False
    return flags


#: Words are separated by the space and the control characters 9 to 13.
SPACED_WORDS = byte_flags(outside=b" \t\n\v\f\r")
#: Words of ASCII letters, digits and any non-ASCII characters.
LETTER_WORDS = byte_flags(
    outside=bytes(c for c in range(128) if not chr(c).isalnum())
)
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes, and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def spans(block: Block, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of flagged bytes, and the number of the first run of each row.

    Runs end with their row. The last array has one more entry, the number of runs.
    """
    inside = flags[block.data]
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    border = np.unique(block.offsets[(block.offsets > 0) & (block.offsets < len(inside))])
    border = border[inside[border - 1] & inside[border]] if len(border) else border
    if len(border):
        starts, ends = np.sort(np.concatenate([starts, border])), np.sort(np.concatenate([ends, border]))
    return starts, ends, np.searchsorted(starts, block.offsets)


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial over the bytes, modulo 2**64; ``span_hashes`` reads spans off them."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` words within a row, and the number of each window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words[:n].copy()
    for k in range(1, size):
        hashes *= np.uint64(_BASE)
        hashes += words[k : k + n]
    lengths = np.diff(first)
    room = np.repeat(first[1:], lengths)[:n] - np.arange(n)
    at = np.flatnonzero(room >= size)
    return mix(hashes[at]), at


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of every run, from the number of each row's first run."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: whether an equal one stands earlier, and whether an equal one stands anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere
