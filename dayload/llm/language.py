"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from dayload.llm import textbytes as tb

#: Hash buckets of the n-gram vectors, and the n-gram lengths in bytes.
BUCKETS = 1 << 13
SIZES = (2, 3, 4)
#: At most about this many labelled texts of each language are used to fit the centroids.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
#: A text is rejected if its cosine with the nearest centroid is lower. Texts with fewer different n-grams than
#: ``FULL_GRAMS`` are less like any centroid, and the bound falls with this power of their share.
#: With one language left out of the fit, 2 % of its texts are accepted, and 0.2 % of the other languages' rejected.
REJECT_BELOW, FULL_GRAMS, FALL = 0.33, 400, 0.4
#: Texts whose vectors are held at once.
ROWS = 256
UNDETERMINED = "und"

# Letters keep their case-folded byte; everything else separates words.
_FOLD = np.where(tb.byte_flags(outside=bytes(c for c in range(128) if not chr(c).isalpha())), tb.LOWER, 32)


class Centroids(NamedTuple):
    """The fitted model: one unit vector per centroid, with its language and inverse document frequencies."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    reject_below: float


def _counts(texts: pa.Array) -> np.ndarray:
    """Square roots of n-gram counts: one row of ``BUCKETS`` values for each text."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", "")
    found = np.zeros((len(texts), BUCKETS), np.float32)
    for block in tb.blocks(padded):
        data = _FOLD[block.data].astype(np.uint32)
        ends = block.offsets
        for size in SIZES:
            code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) + data[k : k + len(code)]
            code = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int64)
            for i in range(len(ends) - 1):
                own = code[ends[i] : max(ends[i + 1] - size + 1, ends[i])]
                if len(own):
                    found[block.first + i] += np.bincount(own, minlength=BUCKETS)
    return np.sqrt(found, out=found)


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(at, ROWS) for at in range(0, len(texts), ROWS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from texts far from those already chosen, so that it is repeatable."""
    chosen = [0]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(np.argmin(np.max(vectors @ vectors[chosen].T, axis=1))))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        used = [vectors[nearest == k].sum(axis=0) for k in range(len(centres)) if (nearest == k).any()]
        centres = _unit(np.array(used))
    return centres


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
        per_language: int = SAMPLE_PER_LANGUAGE, reject_below: float = REJECT_BELOW) -> Centroids:
    """Fit the centroids on a bounded sample of labelled texts.

    Every language gets about ``per_language`` whole texts, chosen by a hash
    of the id; a language with fewer gives all it has. Rows without a label
    or text are not used. Workers turn texts into vectors of fixed size, so
    what reaches the driver is bounded by the languages and the sample.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(label_col).count().collect()}
    if not sizes:
        return Centroids([], np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), reject_below)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("fit")), F.lit(1 << 20)) < share[F.col(label_col)] * (1 << 20)

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array((v.astype(np.float16).tobytes() for part in _parts(texts) for v in _counts(part)), pa.binary())

    rows = labelled.where(drawn).select(F.col(label_col).alias("label"), vector(F.col(text_col)).alias("vector")).toArrow()
    seen = np.zeros(BUCKETS, np.int64)
    for row in rows["vector"]:
        seen += np.frombuffer(row.as_py(), np.float16) > 0
    weights = (np.log((1 + len(rows)) / (1 + seen)) + 1).astype(np.float32)
    languages, centres = [], []
    # One language at a time: the vectors of all would take the driver's memory several times over.
    for language in sorted(set(rows["label"].to_pylist())):
        own = sorted(rows.filter(pc.equal(rows["label"], language))["vector"].to_pylist())
        own = np.array([np.frombuffer(v, np.float16) for v in own], np.float32)
        found = _cluster(_unit(own * weights), CENTROIDS_PER_LANGUAGE)
        languages += [language] * len(found)
        centres.append(found)
    return Centroids(languages, np.concatenate(centres).astype(np.float32), weights, reject_below)


def predict(text: Column | str, model: Centroids) -> Column:
    """A struct of the nearest centroid's ``language``, the ``score``, its cosine from 0 to 1, and whether it is ``near``.

    The language is ``und`` and the score 0 for a null text, a text without
    letters, and under a model that was fitted on no text.
    """
    names = ["language", "score", "near"]
    schema = StructType([StructField(n, kind) for n, kind in zip(names, (StringType(), DoubleType(), BooleanType()))])

    @F.arrow_udf(schema)
    def nearest(texts: pa.Array) -> pa.Array:
        languages, scores, bounds = [], [], []
        for part in _parts(texts):
            counts = _counts(part)
            cosines = _unit(counts * model.weights) @ model.vectors.T
            best = np.argmax(cosines, axis=1)
            languages += [model.languages[k] for k in best]
            scores.append(np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64))
            bounds.append(model.reject_below * np.minimum(1, np.count_nonzero(counts, axis=1) / FULL_GRAMS) ** FALL)
        score, bound = np.concatenate(scores or [[]]), np.concatenate(bounds or [[]])
        columns = [pa.array(languages, pa.string()), pa.array(score, pa.float64()), pa.array(score >= bound, pa.bool_())]
        return pa.StructArray.from_arrays(columns, names)

    text = F.col(text) if isinstance(text, str) else text
    undetermined = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("near"))
    if not model.languages:
        return undetermined
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(undetermined)


def accepted(found: Column) -> Column:
    """False for undetermined texts and for those further from every centroid than the model allows."""
    return (found["language"] != UNDETERMINED) & found["near"]


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``accepted`` of every row.

    Repeated rows are judged alike; other input columns are left out.
    """
    found = docs.select(F.col(id_col), predict(F.col(text_col), model).alias("_p"))
    return found.select(
        id_col, F.col("_p.language").alias("lang_pred"), "_p.score", accepted(F.col("_p")).alias("accepted")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents, by the CRC-32 of the id's text, on which accuracy is measured."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
