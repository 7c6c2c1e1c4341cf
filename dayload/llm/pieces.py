"""SentencePiece encoding and decoding with an Aho-Corasick automaton and one Viterbi pass."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A worker remembers the encodings of at most so many distinct words, each of at most ``WORD_CHARS`` characters: about 40 MB.
REMEMBERED_WORDS, WORD_CHARS = 200_000, 32
#: What decoding gives for an unknown piece.
UNKNOWN_TEXT = " \u2047 "


class Vocabulary(NamedTuple):
    """The pieces of a model by id, with spaces as spaces; ids that match no text have an empty piece."""

    pieces: list[str]
    #: Log-probabilities.
    scores: list[float]
    #: The bytes that each id decodes to.
    texts: list[bytes]
    #: The id of the piece for each byte; empty if the model has none.
    byte_ids: list[int]
    unknown_id: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file on the driver.

    Unigram models hold log-probabilities. Models of merges hold the negative
    rank of each piece instead; by Zipf's law a rank's logarithm stands in for
    the log-probability, so that the best segmentation is defined for them too.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, scores, texts, byte_ids = [], [], [], {}
    for i in range(model.get_piece_size()):
        piece, special = model.id_to_piece(i), model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        if model.is_byte(i):
            byte = int(piece.strip("<>"), 16)
            byte_ids[byte] = i
            texts.append(bytes([byte]))
            piece = ""
        else:
            piece = "" if special else piece.replace("\u2581", " ")
            texts.append(UNKNOWN_TEXT.encode() if model.is_unknown(i) else piece.encode())
        pieces.append(piece)
        scores.append(model.get_score(i))
    if all(score == int(score) for score in scores):
        scores = [-math.log(1 - min(score, 0)) for score in scores]
    return Vocabulary(pieces, scores, texts, [byte_ids[b] for b in sorted(byte_ids)], model.unk_id())


class Encoder:
    """Finds the segmentation of the highest total score; one serves a whole task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        used = [(i, piece) for i, piece in enumerate(vocabulary.pieces) if piece]
        for i, piece in used:
            self.automaton.add_word(piece, (len(piece), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        # A character without a piece costs more than any piece.
        self.fallback = min((vocabulary.scores[i] for i, _ in used), default=0.0) - 10.0
        self.letters = {piece for _, piece in used if len(piece) == 1}
        # Unless a piece goes on after a word's end, words can be encoded one by one.
        self.parts = re.compile(" *[^ ]+| +" if not any(re.search("[^ ] ", p) for _, p in used) else "(?s:.+)")
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Piece ids of a part of a text.

        The automaton walks the text once and, by its output links, reports
        all pieces that end at each position, the longest first. Each relaxes
        the best score of that position; the scores of earlier ones are final.
        """
        best, last = [0.0] + [-math.inf] * len(text), [(1, -1)] * (len(text) + 1)
        if self.letters.issuperset(text):  # the piece of a single character beats having none
            for end, (length, score, piece) in self.automaton.iter(text):
                score += best[end + 1 - length]
                if score > best[end + 1]:
                    best[end + 1], last[end + 1] = score, (length, piece)
        else:
            self._relax(text, best, last)
        ids, at = [], len(text)
        while at:
            length, piece = last[at]
            if piece >= 0:
                ids.append(piece)
            elif self.vocabulary.byte_ids:
                ids += [self.vocabulary.byte_ids[b] for b in reversed(text[at - 1].encode())]
            elif not ids or ids[-1] != self.vocabulary.unknown_id:  # neighbours share one unknown piece
                ids.append(self.vocabulary.unknown_id)
            at -= length
        return ids[::-1]

    def _relax(self, text: str, best: list[float], last: list[tuple[int, int]]) -> None:
        """As above, for texts with characters that have no piece."""
        settled = 0

        def settle(position: int) -> None:
            nonlocal settled
            for at in range(settled + 1, position + 1):
                if best[at - 1] + self.fallback > best[at]:
                    best[at], last[at] = best[at - 1] + self.fallback, (1, -1)
            settled = max(settled, position)

        for end, (length, score, piece) in self.automaton.iter(text):
            settle(end)
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, (length, piece)
        settle(len(text))

    def remember(self, part: str) -> bytes:
        ids = np.array(self.segment(part), np.int32).tobytes()
        if len(part) <= WORD_CHARS:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The piece ids of a text, as the bytes of 32-bit integers. Texts start with a space that decoding takes off."""
        if not text:
            return b""
        known = self.known
        return b"".join([known.get(part) or self.remember(part) for part in self.parts.findall(" " + text)])


    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space that encoding puts first. Ids outside the vocabulary decode to nothing."""
        texts = self.vocabulary.texts
        whole = b"".join([texts[i] for i in memoryview(ids).cast("i") if 0 <= i < len(texts)])
        return whole.removeprefix(b" ").decode(errors="replace")


def _id_lists(found: list[bytes | None]) -> pa.Array:
    """Piece ids as an array of lists; none where there are none."""
    sizes = np.cumsum([0] + [len(ids or b"") // 4 for ids in found])
    ids = pa.array(np.frombuffer(b"".join([ids or b"" for ids in found]), np.int32))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), ids, mask=pa.array([ids is None for ids in found], pa.bool_()))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """An array of piece ids for each whole text: the segmentation of the highest total score.

    Null gives null, and an empty text an empty array. Characters without a
    piece become the pieces of their bytes, if the model has such pieces, so
    that any text can be restored; else the unknown piece.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield _id_lists([None if t is None else encoder.encode(t) for t in texts.to_pylist()])

    return encoded(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece ids; null gives null. Ids outside the vocabulary decode to nothing."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for arrays in batches:
            own = (ids.as_py() for ids in arrays)
            yield pa.array([None if i is None else encoder.decode(np.array(i, np.int32).tobytes()) for i in own], pa.string())

    return decoded(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, decode it again and compare.

    Returns the id, ``token_ids``, ``n_tokens`` and ``restored``, which is true
    if decoding gives exactly the text back. A null text has null in all three.
    Repeated rows are encoded alike; other input columns are left out.
    """

    @F.arrow_udf("struct<token_ids:array<int>,restored:boolean>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids, restored = [], []
            for text in texts:
                text = text.as_py()
                ids.append(None if text is None else encoder.encode(text))
                restored.append(None if text is None else encoder.decode(ids[-1]) == text)
            yield pa.StructArray.from_arrays([_id_lists(ids), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    found = docs.select(F.col(id_col), both_ways(F.col(text_col)).alias("_t"))
    size = F.when(F.col("_t.token_ids").isNotNull(), F.size("_t.token_ids"))
    return found.select(id_col, "_t.token_ids", size.alias("n_tokens"), "_t.restored")
