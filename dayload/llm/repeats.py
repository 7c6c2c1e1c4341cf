"""Removal of long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is known by the smallest hash among its k-grams, so
equal strings meet under one key wherever they stand. Neighbouring strings with
one key form a chunk of text. Only chunks whose key occurs elsewhere, in another
form, go into suffix arrays; the rest is settled by counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.llm import textbytes as tb
from dayload.llm.tables import written

#: Bytes of the shortest repeat that is removed, and of the k-grams that key it.
LENGTH, GRAM = 200, 48
#: Chunks of one key that are searched together in one suffix array; keys with more text are counted string by string.
GROUP_BYTES = 1 << 20
#: Text that is worked on at once, where keys allow; small enough for a processor's cache.
BATCH_BYTES = 1 << 17

CHUNKS = "array<struct<key:bigint,chunk:bigint,again:boolean,start:bigint,end:bigint>>"
SPANS = "struct<starts:array<bigint>,ends:array<bigint>>"
RESULT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,starts:array<bigint>,ends:array<bigint>>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def _chunks(block: tb.Block) -> tuple[np.ndarray, ...]:
    """Row, key, hash of the bytes, whether it may repeat itself, first byte and end byte of every chunk of a block."""
    size = len(block.data) - LENGTH + 1
    if size <= 0:
        return tuple(np.zeros(0, bool if k == 3 else np.int64) for k in range(6))
    sums = tb.rolling_sums(block.data)
    at = np.arange(len(block.data) - GRAM + 1)
    grams = tb.span_hashes(sums, at, at + GRAM)
    key = _sliding_least(grams, LENGTH - GRAM + 1)
    room = np.repeat(block.offsets[1:], np.diff(block.offsets))[:size] - np.arange(size)
    whole = room >= LENGTH
    same = np.zeros(size + 1, bool)
    same[1:-1] = whole[1:] & whole[:-1] & (key[1:] == key[:-1])
    starts = np.flatnonzero(whole & ~same[:-1])
    ends = np.flatnonzero(whole & ~same[1:]) + LENGTH
    # A chunk that goes on after the k-gram of its key has left holds that k-gram again, as periodic text does.
    onward = np.concatenate([[0], np.cumsum((grams[:size] == key) & same[1:])])
    again = onward[ends - LENGTH + 1] > onward[starts]
    row = np.searchsorted(block.offsets, starts, "right") - 1
    base = block.offsets[row]
    return row, key[starts].view(np.int64), tb.span_hashes(sums, starts, ends).view(np.int64), again, starts - base, ends - base


def _chunked(texts: pa.Array) -> pa.Array:
    sizes, columns = [np.zeros(0, np.int64)], [[np.zeros(0, bool if k == 2 else np.int64)] for k in range(5)]
    for block in tb.blocks(texts, BATCH_BYTES):
        row, *found = _chunks(block)
        sizes.append(np.bincount(row, minlength=len(block.offsets) - 1))
        for column, values in zip(columns, found):
            column.append(values)
    chunks = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["key", "chunk", "again", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.concatenate(sizes))), pa.int32()), chunks)


def suffix_array(data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many bytes each shares with the next one.

    ``room`` is the number of bytes from each position to the end of its own
    text; nothing is compared beyond it.
    """
    size = len(data)
    padded = np.zeros(size + 8, np.uint64)
    padded[:size] = data
    words = np.zeros(size, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + size]

    def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        rank = np.zeros(size, np.int64)
        rank[order[1:]] = np.cumsum(keys[order][1:] != keys[order][:-1])
        return order, rank

    order, rank = ranked(words)
    levels = [(8, rank)]
    while levels[-1][0] < room.max() and rank[order[-1]] < size - 1:
        length = levels[-1][0]
        after = np.zeros(size, np.int64)
        after[: max(size - length, 0)] = rank[length:] + 1
        order, rank = ranked(rank * (size + 1) + after)
        levels.append((2 * length, rank))
    a, b = order[:-1], order[1:]
    shared = np.zeros(size - 1, np.int64)
    for length, rank in reversed(levels):
        inside = np.maximum(a, b) + shared < size
        same = inside & (rank[np.minimum(a + shared, size - 1)] == rank[np.minimum(b + shared, size - 1)])
        shared += np.where(same, length, 0)
    unlike = words[np.minimum(a + shared, size - 1)] ^ words[np.minimum(b + shared, size - 1)]
    for k in range(7, 0, -1):
        shared += (unlike >> np.uint64(8 * k)) == 0
    return order, np.minimum(shared, np.minimum(room[a], room[b]))


def maximal_repeats(shared: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Length, first and last place in a suffix array of every maximal repeat of ``least`` bytes or more.

    One scan with a stack visits the tree of common-prefix intervals from the
    leaves up. All suffixes of an interval start with the same bytes; the
    repeat is maximal unless one byte stands before all of them, for then a
    longer repeat holds it. ``before`` has these bytes, and -1 where a text starts.
    """
    stack: list[list[int]] = []
    for place, length in enumerate([*shared, 0]):
        first, byte = place, before[place]
        while stack and stack[-1][0] > length:
            inner, first, own = stack.pop()
            byte = byte if byte == own else -1
            if byte < 0:
                yield inner, first, place
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if byte == stack[-1][2] else -1
            else:
                stack.append([length, first, byte])


def repeated_bytes(texts: list[bytes], least: int = LENGTH) -> list[np.ndarray]:
    """For each text, flags of the bytes inside strings of ``least`` bytes that start anywhere else in the texts too."""
    # No UTF-8 text holds the byte 255; it ends each text, so that no suffix is ordered by what follows its text.
    data = np.frombuffer(b"".join(text + b"\xff" for text in texts), np.uint8)
    if len(data) < 2:
        return [np.zeros(0, bool) for _ in texts]
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes)
    order, shared = suffix_array(data, np.repeat(ends, sizes) - np.arange(len(data)) - 1)
    before = np.append(-1, data[:-1].astype(np.int64))
    before[ends - sizes] = -1
    reach = np.zeros(len(data), np.int64)
    # Only suffixes that share enough with a neighbour matter.
    near = np.flatnonzero(np.append(shared >= least, False) | np.append(False, shared >= least))
    common = np.where(shared >= least, shared, 0)[np.minimum(near, len(shared) - 1)][:-1]
    if len(near):
        own = np.zeros(len(near), np.int64)
        for length, first, last in maximal_repeats(common.tolist(), before[order[near]].tolist(), least):
            np.maximum(own[first : last + 1], length, out=own[first : last + 1])
        reach[order[near]] = own
    starts = np.flatnonzero(reach)
    depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + reach[starts], minlength=len(data) + 1)
    return [flags[:-1] for flags in np.split(np.cumsum(depth)[:-1] > 0, ends[:-1])]


def _spans(flags: np.ndarray) -> dict[str, list[int]]:
    edge = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return {"starts": np.flatnonzero(edge == 1).tolist(), "ends": np.flatnonzero(edge == -1).tolist()}


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of chunks that come sorted by key; whole keys share a suffix array."""
    waiting: list[dict] = []
    held = 0
    kind = pa.schema([("key", pa.int64()), ("chunk", pa.int64()), ("spans", pa.struct([("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]))])

    def results() -> pa.RecordBatch:
        found = repeated_bytes([row["content"] for row in waiting])
        return pa.RecordBatch.from_pylist([{"key": r["key"], "chunk": r["chunk"], "spans": _spans(f)} for r, f in zip(waiting, found)], kind)

    for batch in batches:
        for row in batch.to_pylist():
            if held > BATCH_BYTES and row["key"] != waiting[-1]["key"]:
                yield results()
                waiting, held = [], 0
            waiting.append(row)
            held += len(row["content"])
    if waiting:
        yield results()


def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    found = []
    for text, own in zip(texts.cast(pa.binary()), places.to_pylist()):
        text = text.as_py()
        found.append([text[p["start"] : p["end"]] for p in own])
    return pa.array(found, pa.list_(pa.binary()))


def _counted(contents: DataFrame) -> DataFrame:
    """Repeated spans of the chunks of very frequent keys: every string is counted by itself."""
    strings = contents.select("key", "chunk", "content", F.explode(F.sequence(F.lit(1), F.length("content") - LENGTH + 1)).alias("at"))
    strings = strings.select("key", "chunk", (F.col("at") - 1).cast("bigint").alias("at"), F.unhex(F.md5(F.expr(f"substring(content, at, {LENGTH})"))).alias("string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    places = F.sort_array(F.collect_list("at"))
    found = strings.join(twice, "string").groupBy("key", "chunk").agg(places.alias("places"))
    # Strings that overlap or touch make one span.
    opens = F.filter("places", lambda at, i: F.coalesce(at - F.get("places", i - 1) > LENGTH, F.lit(True)))
    closes = F.filter("places", lambda at, i: F.coalesce(F.get("places", i + 1) - at > LENGTH, F.lit(True)))
    return found.select("key", "chunk", F.struct(opens.alias("starts"), F.transform(closes, lambda at: at + LENGTH).alias("ends")).alias("spans"))


def _removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = []
    starts, ends = (spans.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
    places = spans.offsets.to_numpy()
    for row, text in enumerate(texts.cast(pa.binary())):
        text = np.frombuffer(text.as_py() or b"", np.uint8)
        own = slice(places[row], places[row + 1])
        depth = np.bincount(starts[own], minlength=len(text) + 1) - np.bincount(ends[own], minlength=len(text) + 1)
        flags = np.cumsum(depth)[:-1] > 0
        runs = _spans(flags)
        found.append({"n_bytes": len(text), "n_removed": int(flags.sum()), "n_spans": len(runs["starts"]),
                      "kept_sha256": hashlib.sha256(text[~flags].tobytes()).hexdigest()} | runs)
    numbers = pa.list_(pa.int64())
    return pa.array(found, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                      ("kept_sha256", pa.string()), ("starts", numbers), ("ends", numbers)]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every byte inside a string of ``LENGTH`` bytes that also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes; strings do not cross texts, and may overlap
    each other. Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (a
    digest of the remaining bytes) and ``spans``, the runs as ``start`` and
    ``end``. A null text counts as empty. A repeated row repeats its text, so
    long texts that stand in the table twice are removed from both rows. Other
    input columns are left out.
    """
    chunked, cut, removed = F.arrow_udf(_chunked, CHUNKS), F.arrow_udf(_cut, "array<binary>"), F.arrow_udf(_removed, RESULT)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("of"))
    chunks = written(docs.select("of", F.explode(chunked("text")).alias("c")).select("of", "c.*"), "chunks")
    repeated = chunks.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("key")
    chunks = written(chunks.join(repeated, "key", "left_semi"), "repeated-keys")

    forms = chunks.groupBy("key", "chunk").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("of", "start", "end")).alias("place")
    )
    keys = forms.groupBy("key").agg(F.count("*").alias("forms"), F.sum(F.col("place.end") - F.col("place.start")).alias("bytes"))
    forms = written(forms.join(keys, "key"), "chunk-forms")
    everything = F.struct(F.array(F.lit(0).cast("bigint")).alias("starts"), F.array(F.col("place.end") - F.col("place.start")).alias("ends"))
    copied = forms.where("n > 1").select("key", "chunk", everything.alias("spans"))

    places = forms.where("forms > 1 or again").groupBy(F.col("place.of").alias("of")).agg(
        F.collect_list(F.struct("key", "chunk", "bytes", F.col("place.start").alias("start"), F.col("place.end").alias("end"))).alias("places")
    )
    contents = docs.select("of", "text").join(places, "of").dropDuplicates(["of"])
    contents = contents.select(F.explode(F.arrays_zip("places", cut("text", "places").alias("content"))).alias("c"))
    contents = written(contents.select("c.places.key", "c.places.chunk", "c.places.bytes", "c.content"), "chunk-texts")
    small = contents.where(F.col("bytes") <= GROUP_BYTES).select("key", "chunk", "content")
    searched = small.repartition("key").sortWithinPartitions("key").mapInArrow(_searched, f"key bigint, chunk bigint, spans {SPANS}")
    found = searched.unionByName(_counted(contents.where(F.col("bytes") > GROUP_BYTES)))
    found = written(found.where(F.size("spans.starts") > 0).unionByName(copied), "repeated-spans")

    inside = F.explode(F.arrays_zip(F.col("spans.starts").alias("from"), F.col("spans.ends").alias("to"))).alias("s")
    span = F.struct((F.col("start") + F.col("s.from")).alias("start"), (F.col("start") + F.col("s.to")).alias("end"))
    spans = chunks.join(found, ["key", "chunk"]).select("of", "start", inside).select("of", span.alias("span"))
    spans = spans.groupBy("of").agg(F.collect_set("span").alias("spans"))
    result = docs.join(spans, "of", "left").select("id", removed("text", F.coalesce("spans", F.array())).alias("r"))
    return result.select(
        F.col("id").alias(id_col), "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256",
        F.arrays_zip(F.col("r.starts").alias("start"), F.col("r.ends").alias("end")).alias("spans"),
    )
