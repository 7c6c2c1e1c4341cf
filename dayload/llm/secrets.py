"""Secret scanner: fixed patterns, and a linear-chain conditional random field for what they miss."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dayload.llm import textbytes as tb

#: Assigned values: a name of a secret, then its value in group 2. Letters of the names count in either case.
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 12, 18, 16
#: Order of kinds that start at one place. ``tagged`` spans come from the random field alone.
KINDS = ("assign", "access", "hex", "tagged")

#: Texts with and without a pattern match that the model is fitted on, at most, and how much of each is used.
SAMPLE_MATCHED, SAMPLE_OTHERS, SAMPLE_CHARS = 500, 2500, 20_000
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Words that announce a secret.
NAMES = ("password", "passwd", "pwd", "pass", "secret", "token", "apikey", "api_key", "api-key", "key", "access_key",
         "secret_key", "private_key", "auth", "authorization", "bearer", "credential", "credentials")

#: What can stand before a secret that no pattern knows. Examples are shown to the model after these, too.
OPENINGS = ("pwd=", "pass: ", "key = ", "credential: ", 'private_key="', "auth=", "Bearer ", "")
#: Least and greatest length of secrets shown in other characters. A corpus may hold secrets of few lengths.
LENGTHS = (16, 64)

_TOKENS = tb.byte_flags(outside=bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c) in "+/_-")))
_HEX = ~tb.byte_flags(outside=b"0123456789abcdef")
_ASSIGNS = ~tb.byte_flags(outside=b"=:")
_CLASSES = [~tb.byte_flags(outside=bytes(own)) for own in (range(48, 58), range(97, 123), range(65, 91), b"+/_-")]
_LENGTHS = np.array([2, 4, 8, 12, 16, 24, 40])
#: Values that each feature can take.
_SIZES = (8, 16, 8, 4, 8, 8, 4)


class Field(NamedTuple):
    """Weights of the random field: for each feature value and tag, and for each pair of neighbouring tags."""

    weights: list[np.ndarray]
    moves: np.ndarray


class Tokens(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    #: True where a token starts a line.
    opens: np.ndarray
    features: list[np.ndarray]


def _name_hashes() -> np.ndarray:
    block = next(tb.blocks(pa.array(["\n".join(NAMES)])))
    starts, ends, _ = tb.spans(block, _TOKENS)
    return tb.span_hashes(tb.rolling_sums(block.data), starts, ends)


def tokens(block: tb.Block) -> Tokens:
    """Tokens of a block with their features: shape, neighbouring words and the kind of text around them."""
    data = block.data
    starts, ends, first = tb.spans(block, _TOKENS)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(flags, out=sums[1:])
        return sums

    inside = [sums[ends] - sums[starts] for sums in (count(flags[data]) for flags in _CLASSES)]
    length = np.digitize(ends - starts, _LENGTHS)
    mixed = sum((n > 0).astype(np.int64) << k for k, n in enumerate(inside))
    hexes = count(_HEX[data])
    all_hex = (hexes[ends] - hexes[starts] == ends - starts) & (inside[0] > 0)
    digits = np.minimum(inside[0] * 4 // np.maximum(ends - starts, 1), 3)
    lines = count(data == 10)
    row = tb.rows_of(first)
    opens = np.ones(len(starts), bool)
    opens[1:] = (row[1:] != row[:-1]) | (lines[starts[1:]] != lines[ends[:-1]])
    named = np.isin(tb.span_hashes(tb.rolling_sums(tb.LOWER[data]), starts, ends), _name_hashes())
    after = np.zeros(len(starts), np.int64)
    signs = count(_ASSIGNS[data])
    after[1:] = np.where(opens[1:], 0, named[:-1] * 2 + (signs[starts[1:]] > signs[ends[:-1]]))
    before, behind = np.zeros_like(length), np.zeros_like(length)
    before[1:], behind[:-1] = np.where(opens[1:], 0, length[:-1]), np.where(opens[1:], 0, length[1:])
    with_digit = np.bincount(row, weights=inside[0] > 0, minlength=len(first) - 1) / np.maximum(np.diff(first), 1)
    kind = np.digitize(with_digit, [0.02, 0.1, 0.3])[row]
    return Tokens(starts, ends, opens, [length, mixed, all_hex * 4 + digits, after, before, behind, kind])


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every pattern match, by start and then by kind; short matches are dropped."""
    found = []
    low = text.lower()
    if any(name in low for name in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found


def _hex_spans(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = tb.spans(block, _HEX)
    long = ends - starts >= MIN_HEX
    return starts[long], ends[long], tb.rows_of(first)[long]


def _pattern_spans(block: tb.Block, texts: list[str], chars: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The pattern matches of each row of a block, in code points."""
    found = [base_spans(text) for text in texts]
    base = chars[block.offsets]
    for start, end, row in zip(*(x.tolist() for x in _hex_spans(block))):
        found[row].append((int(chars[start] - base[row]), 2, int(chars[end] - base[row])))
    return [sorted(own) for own in found]


def _characters(data: np.ndarray) -> np.ndarray:
    """The number of code points before every byte."""
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    return chars


def _scores(field: Field, features: list[np.ndarray]) -> np.ndarray:
    return sum(w[values] for w, values in zip(field.weights, features))


def viterbi(scores: np.ndarray, moves: np.ndarray, before: int | None, behind: int | None) -> list[int]:
    """The best tags of a run of tokens between neighbours whose tags are known, or None at a line's ends."""
    best = scores[0] + (moves[before] if before is not None else 0)
    back = []
    for score in scores[1:]:
        steps = best[:, None] + moves
        back.append(steps.argmax(axis=0))
        best = steps.max(axis=0) + score
    tags = [int(np.argmax(best + (moves[:, behind] if behind is not None else 0)))]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def decode(field: Field, found: Tokens) -> np.ndarray:
    """The tags of the highest total score for every line.

    Moves to and from a token's tag can change a path's score by no more than
    twice their range. A token that prefers ``OUTSIDE`` by more than that has
    this tag on the best path, so only the runs between such tokens are left
    to search.
    """
    scores = _scores(field, found.features)
    tags = np.zeros(len(scores), np.int8)
    margin = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1)
    unsure = np.flatnonzero(margin <= 2 * np.ptp(field.moves))
    if len(unsure):
        cuts = np.flatnonzero((np.diff(unsure) > 1) | found.opens[unsure[1:]]) + 1
        for run in np.split(unsure, cuts):
            first, last = run[0], run[-1] + 1
            before = None if found.opens[first] else OUTSIDE
            behind = None if last == len(tags) or found.opens[last] else OUTSIDE
            tags[first:last] = viterbi(scores[first:last], field.moves, before, behind)
    return tags


def _marginals(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded lines: tag probabilities of each token, and expected counts of moves."""
    m, psi = np.exp(moves), np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(psi), np.ones_like(psi)
    ahead[:, 0] = psi[:, 0]
    for t in range(1, psi.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ m) * psi[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(psi.shape[1] - 2, -1, -1):
        step = (psi[:, t + 1] * behind[:, t + 1]) @ m.T
        behind[:, t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * m * (psi * behind)[:, 1:, None, :]
    pairs *= real[:, 1:, None, None] / pairs.sum(axis=(2, 3), keepdims=True)
    return both / both.sum(axis=2, keepdims=True), pairs.sum(axis=(0, 1))


def _values(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start of the match, and start and end of the secret itself, for every match that no earlier one covers."""
    found, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            value = ASSIGN.match(text, start).start(2) if kind == 0 else start
            found.append((start, value, end))
            last = end
    return found


def disguised(text: str, spans: list[tuple[int, int, int]], seed: int) -> tuple[str, list[tuple[int, int, int]]]:
    """A copy of the text whose secrets have other openings and other characters, so that no pattern shows them.

    ``spans`` and those returned are as ``_values`` gives them.
    """
    draw = random.Random(seed)
    parts, moved, size, last = [], [], 0, 0
    for start, value, end in spans:
        between = text[last:start]
        name = draw.choice(OPENINGS)
        secret = "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(*LENGTHS)))
        parts += [between, name, secret]
        begin = size + len(between)
        size = begin + len(name) + len(secret)
        moved.append((begin, begin + len(name), size))
        last = end
    return "".join([*parts, text[last:]]), moved


def train(texts: list[str], steps: int = 150, width: int = 48, rate: float = 0.15) -> Field | None:
    """Fit the field on texts whose pattern matches serve as examples; None if they hold no match.

    Each text with a match is used twice, as it is and disguised, so that the
    field learns more than the patterns. Lines are cut into runs of ``width``
    tokens. All runs with a secret are used, and four times as many without
    one: half of them those with the longest tokens, which are the easiest to
    mistake for a secret.
    """
    examples = [(text, _values(text, spans)) for text, spans in zip(texts, scan(texts, None))]
    examples += [disguised(text, spans, k) for k, (text, spans) in enumerate(examples) if spans]
    runs, tags = [], []
    for block in tb.blocks(pa.array([text for text, _ in examples], pa.string())):
        found, chars = tokens(block), _characters(block.data)
        own = np.zeros(len(found.starts), np.int8)
        at = chars[found.starts]
        for (_, spans), base in zip(examples[block.first : block.last], chars[block.offsets]):
            for _, start, end in spans:
                inside = np.flatnonzero((at >= base + start) & (at < base + end))
                if len(inside):
                    own[inside] = INSIDE
                    own[inside[0]] = BEGIN
        edges = np.append(np.flatnonzero(found.opens), len(own))
        cuts = [(a, min(a + width, end)) for start, end in zip(edges, edges[1:]) for a in range(start, end, width)]
        runs += [np.stack([f[a:b] for f in found.features]) for a, b in cuts]
        tags += [own[a:b] for a, b in cuts]
    with_secret = [i for i, t in enumerate(tags) if t.any()]
    if not with_secret:
        return None
    others = [i for i, t in enumerate(tags) if not t.any()]
    half = 2 * len(with_secret)
    others.sort(key=lambda i: -int(runs[i][0].max()))
    chosen = with_secret + others[:half] + others[half :: max(1, (len(others) - half) // half)]
    features = np.zeros((len(_SIZES), len(chosen), width), np.int64)
    truth, real = np.zeros((len(chosen), width), np.int64), np.zeros((len(chosen), width), bool)
    for k, i in enumerate(chosen):
        size = len(tags[i])
        features[:, k, :size], truth[k, :size], real[k, :size] = runs[i], tags[i], True
    known = np.eye(3)[truth] * real[..., None]
    moved = np.zeros((3, 3))
    np.add.at(moved, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
    field = Field([np.zeros((n, 3)) for n in _SIZES], np.zeros((3, 3)))
    first, second = [np.zeros_like(p) for p in (*field.weights, field.moves)], [np.zeros_like(p) for p in (*field.weights, field.moves)]
    for step in range(1, steps + 1):
        expected, pairs = _marginals(_scores(field, list(features)), real, field.moves)
        gap = ((known - expected * real[..., None]) / len(chosen)).reshape(-1, 3)
        slopes = [
            np.stack([np.bincount(own.ravel(), weights=gap[:, tag], minlength=n) for tag in range(3)], axis=1)
            for own, n in zip(features, _SIZES)
        ] + [(moved - pairs) / len(chosen)]
        for k, (weights, slope) in enumerate(zip((*field.weights, field.moves), slopes)):
            slope = slope - 1e-4 * weights
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights += rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return field


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field | None:
    """Fit the field on a bounded sample, chosen by a hash of the id; None if no text of ``docs`` has a pattern match.

    All texts are searched for matches, as these are the examples and may be
    rare. Of a long text the part around its first match is used.
    """

    @F.arrow_udf("int")
    def first_match(texts: pa.Array) -> pa.Array:
        return pa.array([own[0][0] if own else None for own in scan(texts.to_pylist(), None)], pa.int32())

    rank = F.struct(F.xxhash64(id_col, F.lit("secrets")).alias("a"), F.xxhash64(text_col).alias("b"))
    texts = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"), rank.alias("rank"))

    def lowest(rows: DataFrame, n: int) -> list:
        # Ranks and places alone are sorted; the chosen texts are fetched afterwards.
        return [(tuple(row["rank"]), row["at"]) for row in rows.select("rank", "at").orderBy("rank").limit(n).collect()]

    matched = dict(lowest(texts.withColumn("at", first_match("text")).where("at is not null"), SAMPLE_MATCHED))
    if not matched:
        return None
    others = dict(lowest(texts.withColumn("at", F.lit(0)), SAMPLE_OTHERS))
    wanted = docs.sparkSession.createDataFrame(
        [(key, at, key in matched) for key, at in (others | matched).items()],
        "rank struct<a: bigint, b: bigint>, at int, matched boolean",
    )
    start = F.greatest(F.lit(1), F.col("at") - SAMPLE_CHARS // 2)
    part = F.substring("text", start, F.lit(SAMPLE_CHARS))
    # At most SAMPLE_MATCHED + SAMPLE_OTHERS short rows are broadcast. Repeated rows come once.
    found = texts.join(F.broadcast(wanted), "rank").groupBy("rank", "matched").agg(F.first(part).alias("part"))
    found = found.where(F.col("matched") | first_match("part").isNull())
    return train([row["part"] for row in found.orderBy("rank").collect()])


def _tagged_spans(field: Field, block: tb.Block, chars: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row, start and end, in code points, of every run of tokens tagged as a secret."""
    found = tokens(block)
    tags = decode(field, found)
    marked = np.flatnonzero(tags)
    if not len(marked):
        return
    begins = np.ones(len(marked), bool)
    begins[1:] = (np.diff(marked) > 1) | (tags[marked[1:]] == BEGIN) | found.opens[marked[1:]]
    firsts = np.flatnonzero(begins)
    lasts = np.append(firsts[1:], len(marked)) - 1
    rows = np.searchsorted(block.offsets, found.starts[marked[firsts]], "right") - 1
    for row, first, last in zip(rows, marked[firsts], marked[lasts]):
        base = chars[block.offsets[row]]
        yield int(row), int(chars[found.starts[first]] - base), int(chars[found.ends[last]] - base)


def _text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(texts: list[str | None], field: Field | None) -> list[list[tuple[int, int, int]]]:
    """All spans of each text as (start, kind, end): pattern matches, and tagged ones that touch none of them."""
    found: list[list[tuple[int, int, int]]] = []
    plain = [text or "" for text in texts]
    for block in tb.blocks(pa.array(plain, pa.string())):
        chars = _characters(block.data)
        own = _pattern_spans(block, plain[block.first : block.last], chars)
        if field is not None:
            for row, start, end in _tagged_spans(field, block, chars):
                if all(end <= s or e <= start for s, _, e in own[row]):
                    own[row].append((start, KINDS.index("tagged"), end))
        found += [sorted(spans) for spans in own]
    return found


def find_secrets(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns one row per input row: the id; ``n_assign``, ``n_access`` and
    ``n_hex``, the pattern matches of each kind; ``base_sha256``, a digest of
    these matches; and ``spans``, all secrets as ``kind:start:end`` in code
    points, joined by commas in order of their start. A null or empty text has
    none. Repeated rows are scanned alike; other input columns are left out.
    """
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    schema = StructType([StructField(n, LongType() if n.startswith("n_") else StringType()) for n in names])

    @F.arrow_udf(schema)
    def scanned(texts: pa.Array) -> pa.Array:
        found = scan(texts.to_pylist(), field)
        counts = [pa.array([sum(k == kind for _, k, _ in own) for own in found], pa.int64()) for kind in range(3)]
        base = [hashlib.sha256(_text([s for s in own if s[1] < 3]).encode()).hexdigest() for own in found]
        return pa.StructArray.from_arrays([*counts, pa.array(base), pa.array(map(_text, found), pa.string())], names)

    return docs.select(F.col(id_col), scanned(F.col(text_col)).alias("_s")).select(id_col, "_s.*")
