"""Similarity join of documents on word shingles, by prefix, length, positional and suffix filters.

Every document's distinct shingles are put in one order, the rare ones first.
Two documents that are similar enough then share a shingle among the first few
of each, so only these are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayload.llm import textbytes as tb
from dayload.llm.components import components
from dayload.llm.tables import likely, temporary_tables, written

#: Shingles are counted in so many hash buckets, which tell the frequent ones from the rare.
FREQUENCY_BUCKETS = 1 << 18
#: 64-bit numbers of a sketch, whose bits tell whether a document has an odd number of the shingles that fall on them.
SKETCH = 8
#: Documents of more shingles also have a wide sketch, of at least a bit for each.
WIDE_FROM = 512
#: Rows whose shingles are held at once.
ROWS = 1 << 8


class Rule(NamedTuple):
    """Documents are linked if ``100 * shared >= percent * all`` holds for their distinct shingles of ``size`` words."""

    size: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every distinct shingle of each text, by row; a text of fewer words is one shingle."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in tb.blocks(texts):
        block = block._replace(data=tb.LOWER[block.data])
        starts, ends, first = tb.spans(block, tb.SPACED_WORDS)
        words = tb.span_hashes(tb.rolling_sums(block.data), starts, ends)
        row, n_words = tb.rows_of(first), np.diff(first)
        for k in range(1, size + 1):
            found, at = tb.shingles(words, first, k)
            if k < size:
                whole = n_words[row[at]] == k
                found, at = tb.mix(found[whole] + np.uint64(k)), at[whole]
            keys = found ^ tb.mix(row[at])
            earlier, _ = tb.seen_before(keys)
            hashes.append(found[~earlier])
            rows.append(row[at][~earlier] + block.first)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def _slices(*columns: pa.Array):
    for at in range(0, len(columns[0]), ROWS):
        yield tuple(column.slice(at, ROWS) for column in columns)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """In how many documents the shingles of each bucket are, over all documents; summed in each task first."""

    def count(batches):
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for (texts,) in _slices(batch.column(0)):
                total += np.bincount(_buckets(shingle_sets(texts, size)[0]), minlength=FREQUENCY_BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = rows.toArrow()  # a Python object for each bucket would take many times the memory
    found = np.zeros(FREQUENCY_BUCKETS, np.int64)
    found[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return found


def _wide_sketch(hashes: np.ndarray) -> np.ndarray:
    """As ``SKETCH``, with as many bits as the next power of two."""
    bits = 1 << (len(hashes) - 1).bit_length()
    odd = np.bincount((hashes >> np.uint64(16)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _signatures(text: Column, rule: Rule, counts: np.ndarray) -> Column:
    """Number of shingles, a key that equal sets share, the rare first shingles, and a sketch of all."""
    level = np.floor(6 * np.log2(counts + 1)).astype(np.uint64)  # below 2**9
    kind = pa.struct([("n", pa.int64()), ("key", pa.binary()), ("prefix", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("wide", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:bigint,key:binary,prefix:array<bigint>,sketch:array<bigint>,wide:array<bigint>>")
    def signed(column: pa.Array) -> pa.Array:
        parts = []
        for (texts,) in _slices(column):
            hashes, rows = shingle_sets(texts, rule.size)
            n = np.bincount(rows, minlength=len(texts))
            # Row, frequency and hash in one number: the order is the same in every document.
            key = (rows.astype(np.uint64) << np.uint64(53)) | (level[_buckets(hashes)] << np.uint64(44)) | (hashes >> np.uint64(20))
            hashes = hashes[np.argsort(key, kind="stable")]
            ends = np.cumsum(n)
            starts = ends - n
            sums = np.stack([np.concatenate([[0], np.cumsum(v, dtype=np.uint64)]) for v in (hashes, tb.mix(hashes))])
            keys = (sums[:, ends] - sums[:, starts]).T.copy()
            sizes = np.where(n > 0, n - (rule.percent * n + 99) // 100 + 1, 0)
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(hashes[at].view(np.int64)))
            bit = np.repeat(np.arange(len(n)), n) * (64 * SKETCH) + (hashes >> np.uint64(32)).astype(np.int64) % (64 * SKETCH)
            odd = np.bincount(bit, minlength=len(n) * 64 * SKETCH) & 1
            sketch = pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64))
            wide = [_wide_sketch(hashes[ends[i] - n[i] : ends[i]]) if n[i] > WIDE_FROM else None for i in range(len(n))]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array([k.tobytes() for k in keys], pa.binary()), prefix,
                 pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * SKETCH, pa.int32()), sketch), pa.array(wide, pa.list_(pa.int64()))], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return signed(text)


def _shared(size: int):
    """The number of distinct shingles that two texts share."""

    @F.arrow_udf("bigint")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int64)]
        for a, b in _slices(left, right):
            sides = [shingle_sets(texts, size) for texts in (a, b)]
            rows = np.concatenate([rows for _, rows in sides])
            keys = np.concatenate([hashes for hashes, _ in sides]) ^ tb.mix(rows)
            twice, _ = tb.seen_before(keys)
            found.append(np.bincount(rows[twice], minlength=len(a)))
        return pa.array(np.concatenate(found), pa.int64())

    return shared


def _needed(rule: Rule, n: Column, m: Column) -> Column:
    """The smallest overlap of linked documents with ``n`` and ``m`` shingles."""
    return F.ceil(rule.percent * (n + m) / (100 + rule.percent))


def _possible(rule: Rule, a: str, b: str) -> Column:
    """Length and positional filters for two index rows that share a shingle. ``a`` and ``b`` are patterns of their column names."""
    n, m, i, j = (F.col(side.format(c)) for c in ("n", "place") for side in (a, b))
    return (100 * F.least(n, m) >= rule.percent * F.greatest(n, m)) & (F.least(n - i, m - j) >= _needed(rule, n, m))


def _index(sets: DataFrame, rule: Rule) -> DataFrame:
    """Each document's first shingles that another document may share within the length and positional filters.

    Among the documents with a shingle, in order of size, the neighbours of a
    document are the nearest in size. If the smaller one is too small and the
    larger one too large for the place of the shingle, so are all others.
    ``own`` is the number of first shingles left out: the original of a group
    of edited copies has the fewest.
    """
    n = F.col("n")
    index = sets.select("doc", "n", F.size("prefix").alias("size"), F.posexplode("prefix").alias("place", "token"))
    by_size = Window.partitionBy("token").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    met = (100 * smaller >= rule.percent * n) | (rule.percent * (n + larger) <= (100 + rule.percent) * (n - F.col("place")))
    index = index.withColumn("met", met).where("met").drop("met")
    own = F.col("size") - F.count("*").over(Window.partitionBy("doc", "n"))
    return index.select("doc", "n", "place", "token", own.alias("own"))


def _close(rule: Rule, a: str, b: str) -> Column:
    """Suffix filter for two rows with ``n`` and ``sketch``; ``a`` and ``b`` are patterns of their column names.

    A shingle that only one document has changes one bit, so the sketches of
    linked documents differ in no more bits than the documents in shingles.
    """
    n, m, x, y = (F.col(side.format(c)) for c in ("n", "sketch") for side in (a, b))
    differing = sum((F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return differing <= n + m - 2 * _needed(rule, n, m)


def _close_in_wide(rule: Rule) -> Column:
    """The same filter with wide sketches. The halves of a sketch, laid over each other, are the sketch of half the size."""
    x, y = F.col("wide_a"), F.col("wide_b")
    over = lambda left, right: F.zip_with(left, right, lambda i, j: i.bitwiseXOR(j))
    fit = lambda one, other: F.when(F.size(one) > F.size(other), over(F.slice(one, 1, F.size(other)), F.slice(one, F.size(other) + 1, F.size(other)))).otherwise(one)
    differing = F.aggregate(over(fit(x, y), fit(y, x)), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    return F.coalesce(differing <= F.col("n_a") + F.col("n_b") - 2 * _needed(rule, F.col("n_a"), F.col("n_b")), F.lit(True))


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a ``text_hash`` in ``wanted``, and a few others."""
    return likely(docs, wanted, "text_hash")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The linked ones of distinct pairs (``a``, ``b``): the suffix filter first, then both texts compared once."""
    for side in ("a", "b"):
        own = sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("doc", "text_hash", "n", "sketch", "wide")))
        pairs = pairs.withColumnRenamed(side, f"doc_{side}").join(own, f"doc_{side}")
    pairs = pairs.where(_close(rule, "{}_a", "{}_b")).where(_close_in_wide(rule)).drop("sketch_a", "sketch_b", "wide_a", "wide_b")
    pairs = written(pairs.distinct(), "pairs")
    ends = F.array(*(F.struct(F.col(f"doc_{s}").alias("doc"), F.col(f"text_hash_{s}").alias("text_hash")) for s in ("a", "b")))
    wanted = pairs.select(F.explode(ends).alias("end")).select("end.*").distinct()
    texts = _likely(docs, wanted).join(wanted, ["doc", "text_hash"], "left_semi").dropDuplicates(["doc", "text_hash"])
    texts = written(texts.select("doc", "text_hash", "text"), "texts")
    for side in ("a", "b"):
        own = texts.select(*(F.col(c).alias(f"{c}_{side}") for c in ("doc", "text_hash", "text")))
        pairs = pairs.join(own, [f"doc_{side}", f"text_hash_{side}"])
    pairs = pairs.select(
        F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "n_a", "n_b", _shared(rule.size)("text_a", "text_b").alias("shared")
    )
    return pairs.where(F.col("shared") >= _needed(rule, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _groups(docs: DataFrame, rule: Rule) -> DataFrame:
    """The result for the columns ``doc`` and ``text``."""
    counts = frequencies(docs, rule.size)
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = docs.select("doc", "text_hash", _signatures(F.col("text"), rule, counts).alias("s")).select("doc", "text_hash", "s.*")
    signed = written(signed, "signatures")
    usable = signed.where("n > 0 and doc is not null")
    # One document stands for all with the same set.
    leaders = usable.groupBy("key").agg(F.min("doc").alias("leader"))
    same = written(usable.select("doc", "key").join(leaders, "key").select("doc", "leader"), "equal-sets")
    sets = usable.join(same.where("doc = leader").select("doc").distinct(), "doc", "left_semi")

    index = written(_index(sets, rule), "prefix-index")
    by_token = Window.partitionBy("token")
    pivoted = index.select("doc", "n", "place", F.min(F.struct("own", "doc", "place", "n")).over(by_token).alias("p"))
    met = pivoted.select(F.struct("doc", "n", "place").alias("x"), F.col("p").alias("y"))
    met = met.where((F.col("x.doc") != F.col("y.doc")) & _possible(rule, "x.{}", "y.{}"))
    met = written(met.select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct(), "first-pairs")
    grouped = written(components(_verified(met, sets, docs, rule)), "groups")

    index = index.join(grouped.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    pivot_group = index.groupBy("token").agg(F.min(F.struct("own", "doc", "component")).alias("p"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_tokens = pivot_group.where("low < high").select("token", F.col("p.component").alias("main"))
    index = index.join(open_tokens, "token").join(sets.select("doc", "sketch"), "doc")
    index = written(index, "open-index")
    x, y = index.where("component != main").alias("x"), index.alias("y")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
    rest = x.join(y, apart & _possible(rule, "x.{}", "y.{}") & _close(rule, "x.{}", "y.{}"))
    rest = rest.select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct()
    more = _verified(rest.join(met, ["a", "b"], "left_anti"), sets, docs, rule)
    edges = grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    edges = edges.unionByName(same.select(F.col("doc").alias("a"), F.col("leader").alias("b")))
    final = components(edges).select(F.col("node").alias("doc"), F.col("component"))
    return signed.join(final, "doc", "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def near_duplicates(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by chains of similar texts.

    Words are runs of characters other than the space and the control
    characters 9 to 13, with A-Z in lower case. Returns one row per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Texts of equal shingles count as one document from the start, so
    groups of copies are never paired. A null or empty text, and a row without
    an id, is linked with nothing; rows that share an id count as one
    document. Other input columns are left out.

    Pairs are tried in two steps. First each document meets, for every rare
    shingle it shares, the document that has the fewest rare shingles of its
    own; most large groups are joined by that. Then all pairs that share a shingle and are not
    yet in one group are tried.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    with temporary_tables(docs.sparkSession):
        found = written(_groups(docs, rule), "near-duplicates", keep=True)
    return found.withColumnRenamed("doc", id_col)
