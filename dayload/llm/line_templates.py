"""Line deduplication with a template tree: lines that recur across documents but for some fields are dropped.

A line belongs to a leaf of the tree by its number of tokens and its first
tokens. Within a leaf, the tokens of a line that most documents have at the same
place are constant and the others are variable fields. Lines that agree in all
constant tokens have one template. Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm.tables import likely, temporary_tables, written

#: A template or a short line recurs if so many documents have it.
MIN_DOCS = 3
#: Lines of so many bytes hardly agree by chance: they recur from two documents on if they agree in full.
LONG_BYTES, MIN_COPIES = 100, 2
#: Lines with both fewer tokens and fewer bytes are left alone. Scripts without spaces have few tokens, but 3 bytes a letter.
MIN_TOKENS, MIN_BYTES = 3, 30
#: First tokens that lead to a leaf.
DEPTH = 2
#: A line with variable fields needs so many constant tokens, and this share of them, to count as a template.
MIN_CONSTANT, SIMILARITY = 5, 0.75
FIELD = "<*>"


# Words that hold a digit. Looked for at the start of words only, so that long words are read once.
_NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _constant_enough(constant: Column, size: Column) -> Column:
    return (constant >= MIN_CONSTANT) & (constant >= SIMILARITY * size)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not too short: its document, place, text with numbers as fields, leaf and a hash.

    ``enough`` is the number of documents from which on the line recurs. Long
    lines with numbers as fields have a ``copy_hash`` of their full text too.
    Lines stay strings here, which is much faster than arrays of tokens.
    """
    text, line = F.col(text_col), F.col("line")
    # Hashed before the lines are made; a generator's rows would otherwise each carry and hash the whole text.
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))
    lines = texts.select("doc", "text_hash", F.posexplode("lines").alias("place", "line"))
    uneven = line.startswith(" ") | line.endswith(" ") | line.contains("  ") | line.contains("\t") | line.contains("\r")
    lines = lines.withColumn("line", F.when(uneven, F.trim(F.regexp_replace("line", r"\s+", " "))).otherwise(line))
    size = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    enough = (F.col("size") >= MIN_TOKENS) | (F.octet_length("line") >= MIN_BYTES)
    lines = lines.withColumn("size", size).where(enough & (line != ""))
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace("line", _NUMBERED, FIELD)).otherwise(line)
    lines = lines.withColumn("masked", masked)
    fields = (F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(FIELD)))) / len(FIELD)
    general = _constant_enough(F.col("size") - fields, F.col("size"))
    long, altered = F.octet_length("line") >= LONG_BYTES, general & (F.col("masked") != line)
    lines = lines.withColumn("copy_hash", F.when(long & altered, F.xxhash64("line")))
    lines = lines.withColumn("enough", F.when(long & ~altered, MIN_COPIES).otherwise(MIN_DOCS))
    lines = lines.withColumn("line", F.when(general, F.col("masked")).otherwise(line))
    leaf = F.xxhash64("size", F.substring_index("line", " ", DEPTH))
    return lines.select(
        "doc", "text_hash", "place", "line", leaf.alias("leaf"), F.xxhash64("line").alias("line_hash"), "enough", "copy_hash"
    )


def _generalised(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Lines with a recurring template: the line and the first document with the template.

    Constant are the tokens that most documents have at their places, as many
    as a template needs. The values of a field are rarer than the words around
    it, however many documents have one of them.
    """
    crowded = seen.groupBy("leaf").agg(F.sum("n_docs").alias("n"), F.count("*").alias("n_lines"))
    crowded = written(crowded.where((F.col("n") >= MIN_DOCS) & (F.col("n_lines") > 1)).select("leaf"), "crowded-leaves")
    # Lines of other leaves that get through do no harm: alone in their leaf, they are their own template.
    texts = likely(lines, crowded, "leaf").groupBy("leaf", "line_hash").agg(F.first("line").alias("line"))
    tokens = F.split("line", " ")
    spots = likely(seen, crowded, "leaf").join(texts, ["leaf", "line_hash"]).select(
        "leaf", "line_hash", "n_docs", "first_doc", F.size(tokens).alias("size"), F.posexplode(tokens).alias("spot", "token")
    )
    spots = written(spots.where(F.col("token") != FIELD), "line-tokens")
    # A constant token is in ``MIN_DOCS`` documents at least, so the others need not meet their lines again.
    support = spots.groupBy("leaf", "spot", "token").agg(F.sum("n_docs").alias("support")).where(F.col("support") >= MIN_DOCS)
    usual = F.get("tokens", F.ceil(SIMILARITY * F.col("size")).cast("int") - 1)["support"]
    constant = F.transform(
        F.filter("tokens", lambda t: t["support"] >= F.col("usual")), lambda t: F.struct(t["spot"], t["token"])
    )
    template = (
        spots.join(support, ["leaf", "spot", "token"])
        .groupBy("leaf", "line_hash")
        .agg(
            F.any_value("n_docs").alias("n_docs"),
            F.any_value("first_doc").alias("first_doc"),
            F.any_value("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("support", "spot", "token")), asc=False).alias("tokens"),
        )
        .withColumn("usual", usual)
        .where(F.col("usual").isNotNull())
        .withColumn("constant", constant)
        .where(_constant_enough(F.size("constant"), F.col("size")))
        .select("leaf", "line_hash", "n_docs", "first_doc", F.xxhash64("constant").alias("template"))
    )
    template = written(template, "line-templates")
    recurring = (
        template.groupBy("leaf", "template")
        .agg(F.sum("n_docs").alias("n"), F.min("first_doc").alias("keeper"))
        .where(F.col("n") >= MIN_DOCS)
    )
    return template.join(recurring, ["leaf", "template"]).select("leaf", "line_hash", "keeper")


def _dropped_places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The numbers of the lines to drop, for every document that loses some."""
    lines = written(_lines(docs, id_col, text_col), "lines")
    spots = lines.drop("line")
    seen = written(
        spots.dropDuplicates(["doc", "text_hash", "leaf", "line_hash"])
        .groupBy("leaf", "line_hash")
        .agg(F.count("*").alias("n_docs"), F.min("doc").alias("first_doc"), F.max("enough").alias("enough")),
        "distinct-lines",
    )
    exact = seen.where(F.col("n_docs") >= F.col("enough")).select("leaf", "line_hash", F.col("first_doc").alias("keeper"))
    general = _generalised(lines, seen)
    recurring = general.unionByName(exact.join(general, ["leaf", "line_hash"], "left_anti"))
    numbered = spots.where(F.col("copy_hash").isNotNull())
    copies = (
        numbered.dropDuplicates(["doc", "text_hash", "copy_hash"])
        .groupBy("copy_hash")
        .agg(F.count("*").alias("n_docs"), F.min("doc").alias("keeper"))
        .where(F.col("n_docs") >= MIN_COPIES)
    )
    columns = ["doc", "text_hash", "place", "keeper"]
    return (
        spots.join(recurring, ["leaf", "line_hash"])
        .select(columns)
        .unionByName(numbered.join(copies, "copy_hash").select(columns))
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy("doc", "text_hash")
        .agg(F.collect_set("place").alias("places"))
    )


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the lines whose template at least ``MIN_DOCS`` documents have; the first document keeps its own.

    Long lines are dropped from the second document on that has them word for word.
    The first document is the one of the smallest id, so that a text that was
    copied many times stays once. Returns all rows and columns of ``docs``
    with the remaining text, and ``n_dropped_lines``, which replaces a column
    of that name. Null and empty texts stay as they are; repeated rows count
    as documents of their own and lose the same lines.
    """
    with temporary_tables(docs.sparkSession):
        dropped = written(_dropped_places(docs, id_col, text_col), "dropped-lines", keep=True)
    # Column names that start with more underscores than any of the input's.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    doc, text_hash, places = (F.col(f"{mark}{c}") for c in ("doc", "text_hash", "places"))
    dropped = dropped.withColumnsRenamed({c: f"{mark}{c}" for c in dropped.columns})
    found = docs.drop("n_dropped_lines").join(
        dropped, F.col(id_col).eqNullSafe(doc) & (F.xxhash64(text_col) == text_hash), "left"
    )

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    # As a lambda's argument, the array of lines is made once for each text.
    shortened = F.get(F.transform(F.array(F.split(text_col, "\n")), rest), F.lit(0))
    found = found.withColumn(text_col, F.when(places.isNull(), F.col(text_col)).otherwise(shortened))
    return found.withColumn("n_dropped_lines", F.coalesce(F.size(places), F.lit(0))).drop(*dropped.columns)
