"""Quality rules that find texts which repeat themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from dayload.llm import textbytes as tb

#: Lengths, in words, of the n-grams whose repeats are measured.
NGRAM_SIZES = (5, 7, 10)
#: Largest share of characters that may lie in repeated n-grams of one length, or in repeated lines.
#: Shares count characters, not lines, so that a heading said again at the end does not fail a text of three lines.
MAX_REPEATED_SHARE = 0.20
#: Shorter texts fail, and so do texts with more than this share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SYMBOLS = ~tb.byte_flags(outside=b"#*$%&|<>")
_LINES = tb.byte_flags(outside=b"\n")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _schema(ngram_sizes: tuple[int, ...]) -> StructType:
    shares = ["dup_line_char_share", *(f"dup_{n}gram_char_share" for n in ngram_sizes)]
    return StructType(
        [StructField(c, LongType()) for c in COUNTS]
        + [StructField(c, DoubleType()) for c in shares]
        + [StructField("repetitive", BooleanType())]
    )


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _measure(block: tb.Block, ngram_sizes: tuple[int, ...], max_share: float) -> dict[str, np.ndarray]:
    data, rows = block.data, len(block.offsets) - 1
    starts, ends, first = tb.spans(block, tb.SPACED_WORDS)
    sums = tb.rolling_sums(data)
    words, row = tb.span_hashes(sums, starts, ends), tb.rows_of(first)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = chars[ends] - chars[starts]

    def by_row(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of, weights=values, minlength=rows).astype(np.int64)

    def covered(size: int, first_too: bool) -> np.ndarray:
        """Flags the words inside windows of ``size`` words that the row repeats."""
        hashes, at = tb.shingles(words, first, size)
        earlier, anywhere = tb.seen_before(hashes ^ tb.mix(row[at]))
        at = at[anywhere if first_too else earlier]
        depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
        return np.cumsum(depth)[: len(words)] > 0

    line_starts, line_ends, first_line = tb.spans(block, _LINES)
    line_row = tb.rows_of(first_line)
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, line_row = line_starts[with_word], line_ends[with_word], line_row[with_word]
    repeated, _ = tb.seen_before(tb.span_hashes(sums, line_starts, line_ends) ^ tb.mix(line_row))
    line_chars = chars[line_ends] - chars[line_starts]

    total = by_row(word_chars, row)
    found = {
        "n_words": np.diff(first),
        "word_chars": total,
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[block.offsets]),
        "n_dup_lines": by_row(repeated, line_row),
        "n_repeat_words": by_row(covered(3, True), row),
    }
    found["dup_line_char_share"] = _share(by_row(line_chars * repeated, line_row), by_row(line_chars, line_row))
    repetitive = found["dup_line_char_share"] > max_share
    for size in ngram_sizes:
        share = _share(by_row(word_chars * covered(size, False), row), total)
        found[f"dup_{size}gram_char_share"] = share
        repetitive |= share > max_share
    return found | {"repetitive": repetitive}


def repetition(
    text: Column | str, ngram_sizes: tuple[int, ...] = NGRAM_SIZES, max_share: float = MAX_REPEATED_SHARE
) -> Column:
    """A struct of counts and repetition shares for each whole text.

    Words are runs of characters other than the space and the control
    characters 9 to 13. ``dup_<n>gram_char_share`` is the share of word
    characters inside n-grams that the text had before, found by rolling
    hashes; ``repetitive`` is true where any share passes ``max_share``. Null and
    empty texts have no words, zero shares, and are not repetitive.
    """
    schema = _schema(ngram_sizes)
    names = schema.names

    @F.arrow_udf(schema)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure(block, ngram_sizes, max_share) for block in tb.blocks(texts)]
        kinds = {LongType(): pa.int64(), DoubleType(): pa.float64(), BooleanType(): pa.bool_()}
        columns = [
            pa.array(np.concatenate([p[f.name] for p in parts] or [np.zeros(0)]), kinds[f.dataType]) for f in schema
        ]
        return pa.StructArray.from_arrays(columns, names)

    return measured(text)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by its length and by how much it repeats itself.

    Returns one row per input row: the id, the measures of ``repetition``,
    ``base_failed`` (fewer than 50 words, or over half of the words in
    repeated three-word windows) and ``kept``. Extra input columns are left
    out, so their names cannot clash. A null text has no words and fails.
    """
    measured = docs.select(F.col(id_col), repetition(F.col(text_col)).alias("_m")).select(id_col, "_m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("repetitive"))
