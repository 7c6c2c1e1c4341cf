"""Token counts of whole texts; huge ones are encoded in overlapping chunks that are spliced where both agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm.byte_pairs import fast_encoding, load_tokenizer

#: Texts of more characters are encoded in chunks of ``CHUNK_CHARS`` that overlap by ``OVERLAP_CHARS`` at first.
HUGE_CHARS, CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 15, 1 << 9
#: How far a byte-level tokenizer looks ahead to end a word, at most: a contraction's letters.
LOOKAHEAD = 4


class _Chunk:
    """The tokens of ``text[start:end]``, and where words start in it."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        found = tokenizer.encode(text[self.start : self.end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        self.n_tokens = len(words)
        #: Token numbers and character positions of the words' first tokens.
        self.tokens = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        offsets = found.offsets
        self.places = np.array([offsets[i][0] for i in self.tokens], np.int64) + start

    def token_at(self, place: int) -> int:
        return int(self.tokens[np.searchsorted(self.places, place)])


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of a text that is never encoded as a whole.

    Each chunk begins inside the one before. They are spliced at a place where
    a word starts in both: the tokenizer reads words from left to right and
    never looks back, so from there on the later chunk is what the whole text
    gives; the earlier one is right up to there because the place is further
    from its end than the tokenizer looks ahead. If the overlap has no such
    place it is doubled, and if the chunk has none, the chunk is.
    """
    margin = max([LOOKAHEAD] + [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()])
    total, begin = 0, 0  # the tokens before ``begin``, where a word starts
    left, used, size = _Chunk(tokenizer, text, 0, chunk), 0, chunk
    while left.end < len(text):
        width, common = max(overlap, margin + 1), np.zeros(0, np.int64)
        while not len(common) and left.end - width > begin:
            right = _Chunk(tokenizer, text, left.end - width, left.end + chunk)
            common = np.intersect1d(left.places, right.places)
            common = common[(common > max(begin, right.start)) & (common <= left.end - margin)]
            width *= 2
        if len(common):
            splice = int(common[-1])
            total += left.token_at(splice) - used
            left, used, begin, size = right, right.token_at(splice), splice, chunk
        else:  # one word fills the chunk
            size *= 2
            left, used = _Chunk(tokenizer, text, begin, begin + size), 0
    return total + left.n_tokens - used


def n_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text as the tokenizer of ``tokenizer_file`` gives them; 0 for null and empty texts.

    No tokens are added at the ends, and nothing is cut off or padded. Every
    executor must be able to read the file.
    """

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_file)
        encoding = fast_encoding(tokenizer)

        def count(text: str | None) -> int:
            if len(text or "") > HUGE_CHARS:
                return count_in_chunks(tokenizer, text)
            return len(encoding.encode(text, allowed_special="all")) if text else 0

        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``, true for more than ``limit`` tokens.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted
    alike; other input columns are left out.
    """
    found = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens(F.col(text_col), tokenizer_file).alias("n_tokens"),
    )
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
