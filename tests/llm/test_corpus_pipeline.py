"""Every stage of the corpus pipeline on rows made up here, and the whole pipeline on a small table."""

import pytest

import corpus_pipeline
from dayload.llm.tables import written

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Sentences made up for these tests.
ENGLISH = "the weather was fine and all of us went down to the river with our friends number {} to swim before lunch"
GERMAN = "das Wetter war schön und wir gingen alle mit unseren Freunden Nummer {} an den Fluss um zu schwimmen"


def table(spark, rows):
    return written(spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA), "made-up")


def ids(frame):
    return sorted((row["doc_id"] for row in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def tables_dir(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/benchmark-tables"
    spark.createDataFrame([(1, "who was the first person to walk on the far side of the old stone bridge")], "item_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, tables_dir, stage):
    docs = table(spark, [])
    found = STAGES[stage](spark, docs, tables_dir)
    assert found.collect() == []
    if stage != "tokens":
        assert found.columns == docs.columns


def test_languages(spark, tables_dir):
    known = [(i, (ENGLISH if i % 2 else GERMAN).format(i), "en" if i % 2 else "de") for i in range(60)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "12 34", "en"), (103, ENGLISH.format(7), None), (103, ENGLISH.format(7), None)]
    found = STAGES["language"](spark, table(spark, known + odd), tables_dir)
    assert ids(found) == sorted([*range(60), 103, 103], key=repr)


def test_lines(spark, tables_dir):
    footer = "this is a long line at the end of every page of this site and nobody ever reads it, but it is on all pages"
    docs = table(spark, [(i, f"own words of page {i * 'x'} here\n{footer}", "en") for i in range(1, 6)] + [(7, None, "en"), (8, "", "en"), (9, footer, "en")])
    for frame in (docs, docs.drop("n_chars")):
        found = {row["doc_id"]: row for row in STAGES["lines"](spark, frame, tables_dir).collect()}
        assert 9 not in found and {7, 8} <= set(found)
        assert sum(footer in (row["text"] or "") for row in found.values()) == 1
        assert "n_chars" not in frame.columns or all(row["n_chars"] == len(row["text"] or "") for row in found.values())


def test_near_duplicates(spark, tables_dir):
    words = " ".join(f"word{i}" for i in range(100))
    rows = [(1, words), (2, words), (3, words + " more"), (4, "something else altogether"), (5, None), (6, ""), (7, "b"), (7, "a"), (7, "a"), (None, words), (None, None)]
    found = STAGES["near_duplicates"](spark, table(spark, [(i, text, "en") for i, text in rows]), tables_dir)
    assert ids(found) == sorted([1, 4, 5, 6, 7, None, None], key=repr)
    assert [row["text"] for row in found.where("doc_id = 7").collect()] == ["a"]


def test_benchmark(spark, tables_dir):
    question = "Who was the first person to walk on the far side of the old stone bridge?"
    rows = [(1, question), (1, question), (2, "a clean text"), (3, None), (4, ""), (5, question + " word" * 2000)]
    assert ids(STAGES["benchmark"](spark, table(spark, [(i, text, "en") for i, text in rows]), tables_dir)) == [2, 3, 4, 5]


def test_tokens(spark, tables_dir):
    rows = [(1, "some text"), (1, "some text"), (2, None), (3, ""), (4, "日本語\n\n  🙂")]
    found = STAGES["tokens"](spark, table(spark, [(i, text, "en") for i, text in rows]), tables_dir).collect()
    assert sorted((row["doc_id"], row["restored"]) for row in found) == [(1, True), (1, True), (2, None), (3, True), (4, True)]
    assert {row["n_tokens"] for row in found if row["doc_id"] in (2, 3)} == {None, 0}


def test_whole_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0.4 * docs.count() < found.count() < docs.count()
    assert found.where("not restored").count() == 0
    assert found.join(docs, "doc_id", "left_anti").count() == 0


def test_line_stage_with_clashing_names(spark, tables_dir):
    footer = "a footer with more than a few words, the same on every page of the site that was made up for this test"
    docs = table(spark, [(i, f"page {i}\n{footer}", "en") for i in range(4)])
    docs = docs.withColumnsRenamed({"lang": "_doc", "source": "__places"}).withColumn("_text_hash", docs["doc_id"])
    found = STAGES["lines"](spark, docs, tables_dir)
    assert found.columns == docs.columns
    assert sum(footer in row["text"] for row in found.collect()) == 1
