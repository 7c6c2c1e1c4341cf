"""The text operators applied to whole tables of a folder, with the parameters meant for production.

Every function takes the session and the folder that holds the tables as
Parquet, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayload.llm import (
    decontaminate,
    language,
    line_templates,
    periodic_runs,
    pieces,
    repeats,
    repetition,
    secrets,
    shingle_join,
    token_alignment,
    token_counts,
    url_filter,
)
from dayload.llm.tables import prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_vocabulary() -> pieces.Vocabulary:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return pieces.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding restores its text."""
    return pieces.tokenize(_table(spark, tables_dir, "documents"), default_vocabulary())


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template it shares with earlier documents."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and repetition of every document, and whether it is kept."""
    return repetition.quality_rules(_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, tables_dir, "documents")
    return secrets.find_secrets(docs, secrets.fit(docs))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document stands elsewhere in the corpus too."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the documents, flagged ``held_out``, takes no part in the fit."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~language.held_out() & F.col("doc_id").isNotNull()))
    found = docs.select(language.held_out().alias("held_out"), "doc_id", language.predict("text", model).alias("p"))
    return found.select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", language.accepted(F.col("p")).alias("accepted")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share nine in ten of their three-word shingles, in groups."""
    docs = _table(spark, tables_dir, "documents")
    return shingle_join.near_duplicates(docs, shingle_join.Rule(size=3, percent=90))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and a digest of the names of its items."""
    found = decontaminate.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    names = _digest(F.array_join("items", ","))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), names.alias("items_sha256"), "contaminated", "spans"
    )


def periodic_text(docs: DataFrame) -> DataFrame:
    """Of every document in ``docs`` the longest repetition, and digests of all periodic runs and of the text without them."""
    prepare(docs.sparkSession)
    found = periodic_runs.find_periodic_runs(docs).withColumn("_top", periodic_runs.longest_repetition(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "_top.*",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def tokenizer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and a digest of the groups they form."""
    files = token_alignment.Files(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), files, describe=_digest)
    return found.withColumnRenamed("groups", "groups_sha256")
