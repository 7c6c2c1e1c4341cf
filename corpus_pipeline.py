"""From raw documents to training tokens, in stages that each read what the one before has written.

The documents need the columns ``doc_id``, ``text`` and, for the first stage,
``lang``; others pass through. An empty table stays empty in every stage.
Documents with a null or empty text leave in the first one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayload.llm import decontaminate, language, line_templates, pieces, shingle_join
from dayload.llm.queries import default_vocabulary
from dayload.llm.tables import prepare, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Null and empty texts and those without letters go; repeated rows are judged alike.
    """
    prepare(spark)
    model = language.fit(docs)
    return docs.where(language.accepted(language.predict("text", model)))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those that had no other lines go.

    Null and empty texts have no lines and stay. ``n_chars``, if there is such a column, follows the text.
    """
    found = line_templates.drop_recurring_lines(docs)
    found = found.where((F.col("n_dropped_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    Of rows that share an id, the one with the first text in order stays. Rows
    without an id stay, and so do null and empty texts, which resemble nothing.
    """
    prepare(spark)
    groups = shingle_join.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    whole = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")
    chosen = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(whole).select("row.*")
    return chosen.unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark in ``sf_dir``. Null and empty texts stay, and repeated rows fare alike."""
    prepare(spark)
    found = decontaminate.contamination(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(~decontaminate.contaminated(found))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each row, and whether decoding restores its text; all null for a null text."""
    prepare(spark)
    return pieces.tokenize(docs, default_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
