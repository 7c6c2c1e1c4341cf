"""How the tokens of two tokenizers lie over each other in the same texts, and how common each link is.

Both tokenizers cut a text into pieces of bytes. Where both have a cut, the
tokens between it and the one before form a group, and all tokens of a group
from both sides are linked. Texts fall into short windows at the cuts before
words, and the same windows come up again and again, so each is aligned once.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm import textbytes as tb
from dayload.llm.byte_pairs import fast_encoding, load_tokenizer
from dayload.llm.tables import written

#: Documents are aligned in blocks of about so many characters.
BLOCK_CHARS = 1 << 21

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Files(NamedTuple):
    """A byte-level tokenizer (JSON) and a SentencePiece model, both readable by every executor."""

    byte_level: str
    pieces: str


def _shared_ends(ids: list[np.ndarray], lengths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens, on both sides, that follow a place where both sides end a token."""
    ends = [np.cumsum(table[side]) for table, side in zip(lengths, ids)]
    if not len(ids[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(ends[1], ends[0]), len(ends[1]) - 1)
    shared = np.flatnonzero(ends[1][place] == ends[0])
    return shared + 1, place[shared] + 1


def _gather(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all items of lists that begin at ``first``, one list after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Strings joined up to each end."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values), separator)


class _Sides(NamedTuple):
    """Windows by the token ids of both tokenizers, and where each window ends."""

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]

    def distinct(self) -> tuple[_Sides, np.ndarray]:
        """Each window once, and for every window the number of its equal. Windows are told apart by 64-bit names of their ids."""
        names = np.zeros(len(self.ends[0]), np.uint64)
        starts = [np.append(0, ends)[:-1] for ends in self.ends]
        sizes = [ends - start for ends, start in zip(self.ends, starts)]
        for side in (0, 1):
            place = np.arange(len(self.ids[side])) - np.repeat(starts[side], sizes[side])
            tokens = tb.mix((place * 2 + side) << 32 | self.ids[side])
            names += np.add.reduceat(tokens, starts[side]) if len(names) else names
        _, chosen, number = np.unique(names, return_index=True, return_inverse=True)
        ids = [own[_gather(start[chosen], size[chosen])] for own, start, size in zip(self.ids, starts, sizes)]
        return _Sides(tuple(ids), tuple(np.cumsum(size[chosen]) for size in sizes)), number


class _Alignment(NamedTuple):
    """The groups of each window as text and in number, and its links: where they begin, how many there are, and all of them."""

    groups: pa.Array
    n_groups: np.ndarray
    first: np.ndarray
    n_links: np.ndarray
    links: np.ndarray


def _align(windows: _Sides, lengths: list[np.ndarray]) -> _Alignment:
    cuts = _shared_ends(windows.ids, lengths)
    sizes = [np.diff(cut, prepend=0) for cut in cuts]
    sides = [_joined(pa.array(ids).cast(pa.string()), cut, ",") for ids, cut in zip(windows.ids, cuts)]
    last_group = np.searchsorted(cuts[0], windows.ends[0]) + 1
    # In each group, every token of the first side with every one of the second.
    n_links = sizes[0] * sizes[1]
    group = np.repeat(np.arange(len(n_links)), n_links)
    i, j = np.divmod(_gather(np.zeros_like(n_links), n_links), sizes[1][group])
    a, b = (ids[(cut - size)[group] + k].astype(np.int64) for ids, cut, size, k in zip(windows.ids, cuts, sizes, (i, j)))
    ends = np.append(0, np.cumsum(n_links))[np.append(0, last_group)]
    return _Alignment(
        _joined(pc.binary_join_element_wise(*sides, "|"), last_group, ";"), np.diff(last_group, prepend=0), ends[:-1], np.diff(ends), a << 32 | b
    )


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens; one serves a whole task."""

    def __init__(self, files: Files):
        from sentencepiece import SentencePieceProcessor

        self.encoding = fast_encoding(load_tokenizer(files.byte_level))
        self.model = SentencePieceProcessor(model_file=files.pieces)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.texts = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        tables = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)], self.texts
        self.lengths = [np.array([len(t) for t in table], np.int64) for table in tables]
        self.spaced = [np.array([t.startswith(b" ") for t in table]) for table in tables]

    def ids(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of a space and each text by both tokenizers; none unless both restore it."""
        for text, b in zip(texts, self.model.encode(texts, num_threads=1)):
            whole = " " + text
            a, data = self.encoding.encode_ordinary(whole), whole.encode()
            restored = self.encoding.decode_bytes(a) == data == b"".join(map(self.texts.__getitem__, b))
            yield (a, b) if text and restored else ([], [])

    def align(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Counts, groups and links of each text, the links as numbers into the array ``pairs``."""
        found = list(self.ids(texts))
        ids = [np.frombuffer(b"".join([array("i", own[side]).tobytes() for own in found]), np.int32) for side in (0, 1)]
        last = [np.cumsum([len(own[side]) for own in found]) for side in (0, 1)]
        # Of the shared ends, those before a space on both sides, and ends of texts, are anchors.
        cuts = _shared_ends(ids, self.lengths)
        spaced = [np.append(flags[side], True)[cut] for flags, side, cut in zip(self.spaced, ids, cuts)]
        anchor = (spaced[0] & spaced[1]) | np.isin(cuts[0], last[0])
        windows, number = _Sides(tuple(ids), tuple(cut[anchor] for cut in cuts)).distinct()
        aligned = _align(windows, self.lengths)
        last_window = np.searchsorted(cuts[0][anchor], np.append(0, last[0]), "right")
        n_links = aligned.n_links[number]
        pairs, places = np.unique(aligned.links, return_inverse=True)
        places = places[_gather(aligned.first[number], n_links)]
        n_groups, n_links = (np.append(0, np.cumsum(n))[last_window] for n in (aligned.n_groups[number], n_links))
        # Every pair once a text, with the number of its links there.
        row = np.repeat(np.arange(len(texts)), np.diff(n_links))
        once, times = np.unique(row * (len(pairs) + 1) + places, return_counts=True)
        row, places = np.divmod(once, len(pairs) + 1)
        return {
            "n_a": np.diff(last[0], prepend=0), "n_b": np.diff(last[1], prepend=0),
            "n_groups": np.diff(n_groups), "n_links": np.diff(n_links),
            "groups": _joined(aligned.groups.take(pa.array(number)), last_window[1:], ";"),
            "first": np.searchsorted(row, np.arange(len(texts) + 1)), "places": places, "times": times,
            "pairs": pairs, "holders": np.bincount(places, minlength=len(pairs)),
        }


def aligned_documents(docs: DataFrame, files: Files) -> DataFrame:
    """Aligned documents from the columns ``id`` and ``text``, in blocks that number their pairs of linked ids.

    Each row has a document and its ``block``. Its ``places`` are the numbers of
    its pairs in the block, and ``times`` counts the links of each. The block's
    ``pairs`` (the first id times 2**32, plus the second), with the number of
    documents that are ``holders`` of each, are dealt out over its rows, so that
    no row grows with the block: a row has those from number ``start`` on.
    """
    doc = ", ".join([f"id {docs.schema['id'].dataType.simpleString()}", *(f"{c} bigint" for c in COUNTS), "groups string, places array<int>, times array<int>"])

    def lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            edges = np.flatnonzero(np.diff(ends, prepend=-1, append=-1)).tolist()
            for start, end in zip(edges, edges[1:]):
                found, n = aligner.align(texts[start:end]), end - start
                shares = np.arange(n + 1) * len(found["pairs"]) // n
                columns = {
                    "block": pa.array([uuid.uuid4().hex] * n), "id": batch.column(0).slice(start, n),
                    **{c: pa.array(found[c], pa.int64()) for c in COUNTS}, "groups": found["groups"].cast(pa.string()),
                    **{c: lists(found["first"], found[c], pa.int32()) for c in ("places", "times")},
                    "start": pa.array(shares[:-1], pa.int32()), **{c: lists(shares, found[c], pa.int64()) for c in ("pairs", "holders")},
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("id", "text").mapInArrow(blocks, f"block string, {doc}, start int, pairs array<bigint>, holders array<bigint>")


def _sums(rates: Column) -> Column:
    """The number of a document's links that have a positive rate, and the sum of all their rates without signs."""
    links = F.arrays_zip(F.col("places").alias("place"), F.col("times").alias("times"))
    none = F.struct(F.lit(0).cast("bigint").alias("best"), F.lit(0).cast("bigint").alias("sum"))

    def add(total: Column, link: Column) -> Column:
        rate = F.get(rates, link["place"])
        return F.struct(
            (total["best"] + F.when(rate > 0, link["times"]).otherwise(0)).alias("best"),
            (total["sum"] + F.abs(rate) * link["times"]).alias("sum"),
        )

    return F.aggregate(links, none, add)


def align_tokens(
    docs: DataFrame, files: Files, describe: Callable[[Column], Column] = lambda groups: groups, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of both tokenizers in every whole text, and count how common the links are.

    Texts are encoded after a space, without special tokens. Returns one row
    per input row: the id, the tokens of both sides ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links that no other link of the same
    first id beats in the number of documents), ``count_sum`` (the documents
    that hold each link's pair, over all links) and ``groups``, such as
    ``12,7|30;5|9,8``, or what ``describe`` makes of it before it is stored.
    Null and empty texts, and texts that either tokenizer does not restore, have
    zeros and no groups. Other input columns are left out.

    Pairs are counted within blocks of documents first. Each block then gets
    the counts of its own pairs, so none is held as a whole anywhere.
    """
    aligned = aligned_documents(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), files)
    aligned = written(aligned.withColumn("groups", F.when(F.col("n_a") > 0, describe(F.col("groups"))).otherwise("")), "aligned-documents")
    places = aligned.select("block", "start", F.posexplode(F.arrays_zip("pairs", "holders")).alias("nth", "p"))
    places = places.select("block", (F.col("start") + F.col("nth")).alias("place"), "p.*")
    counts = places.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("n"))
    counts = written(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    rated = counts.join(best, "a").select("pair", F.when(F.col("n") == F.col("most"), F.col("n")).otherwise(-F.col("n")).alias("rate"))
    # The rate is the count, and negative if another pair of the same first id is more common.
    rates = places.join(rated, places["pairs"] == rated["pair"]).groupBy("block")
    rates = rates.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "rate"))), lambda r: r["rate"]).alias("rates"))
    rated_docs = aligned.drop("start", "pairs", "holders").join(rates, "block", "left").withColumn("sums", _sums(F.col("rates")))
    return rated_docs.select(
        F.col("id").alias(id_col), *COUNTS, F.col("sums.best").alias("n_best"), F.col("sums.sum").alias("count_sum"), "groups"
    )
