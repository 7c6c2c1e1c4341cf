"""The keyed merge on hand-made rows, and its laws on generated ones."""

import collections
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

import expected
from dayload.operators.merge import case_and_trailing_space_insensitive, change_set, merge_actions, merge_counts
from dayload.plans.replay import replay_merges
from dayload.schemas import TICKET_NAMES, TICKET_SCHEMA

DDL = "protocolo string, fila string, nota int"

TARGET = [("A", "1", 5), ("B", "1", None), ("C", "1", None), ("D", "1", 3), ("E", "1", 2), ("F", None, 1), ("G", "1", 1)]
SOURCE = [("A", "1", 5), ("B", "1", None), ("C", "1", 4), ("D", "1", None), ("E", "2", 2), ("F", None, 1), ("H", "1", 5), ("H", "1", 5)]


def run(spark, target, source, compare=None):
    t = spark.createDataFrame(target, DDL)
    s = spark.createDataFrame(source, DDL)
    kwargs = {"compare": compare} if compare else {}
    return merge_actions(t, s, ["protocolo", "fila"], ["nota"], **kwargs)


def test_merge_cases(spark):
    merged = run(spark, TARGET, SOURCE)
    got = collections.Counter(tuple(r) for r in merged.collect())
    assert got == collections.Counter([
        ("A", "1", 5, "unchanged"), ("B", "1", None, "unchanged"), ("C", "1", 4, "update"),
        ("D", "1", None, "update"), ("E", "1", 2, "retain"), ("F", None, 1, "retain"), ("G", "1", 1, "retain"),
        ("E", "2", 2, "insert"), ("F", None, 1, "insert"), ("H", "1", 5, "insert"), ("H", "1", 5, "insert"),
    ])
    c = merge_counts(merged).first()
    assert (c.n_final, c.n_affected, c.n_conflict) == (11, 6, 0)
    again = run(spark, [r[:3] for r in merged.collect()], SOURCE)
    c2 = merge_counts(again).first()
    assert (c2.n_final, c2.n_affected) == (12, 1)


def test_two_differing_matches_conflict(spark):
    merged = run(spark, TARGET, SOURCE + [("C", "1", 3)])
    assert merge_counts(merged).first().n_conflict == 1


def test_case_insensitive_merge_keeps_source_text(spark):
    target = [("A ", "x", 1), ("b", "y", 2)]
    source = [("a", "X  ", 1), ("B", "Y", 3)]
    merged = run(spark, target, source, case_and_trailing_space_insensitive)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("A ", "x", 1, "unchanged"), ("B", "Y", 3, "update")]


def test_change_set_pairs(spark):
    t = spark.createDataFrame([("A", "1", 1), ("A", "1", 1), ("B", "1", None)], DDL)
    s = spark.createDataFrame([("A", "1", 2), ("B", "1", None), ("A", "1", 1)], DDL)
    got = [tuple(r) for r in change_set(t, s, ["protocolo", "fila"], ["nota"]).collect()]
    assert sorted(got) == [("A", "1", ["nota"]), ("A", "1", ["nota"])]


row = st.tuples(
    st.sampled_from(["P1", "P2", "P3", None]), st.sampled_from(["1", "2", None]), st.sampled_from([1, 2, None])
)


@settings(max_examples=25, deadline=None)
@given(st.lists(row, max_size=8), st.lists(row, max_size=8))
def test_merge_matches_model(spark, target, source):
    merged = run(spark, target, source)
    full = lambda r: (None, None, r[0], r[1]) + (None,) * 25 + (r[2],)
    want = expected.merge([full(r) for r in target], [full(r) for r in source])
    c = merge_counts(merged).first()
    if want is None:
        assert c.n_conflict > 0
    else:
        assert c.n_conflict == 0
        got = collections.Counter(tuple(r) for r in merged.collect())
        assert got == collections.Counter((w[2], w[3], w[29], w[30]) for w in want)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=8, unique_by=lambda r: (r[0], r[1])))
def test_merge_is_idempotent_for_unique_keys(spark, source):
    source = [r for r in source if r[0] is not None and r[1] is not None]
    first = run(spark, [], source)
    again = run(spark, [tuple(r)[:3] for r in first.collect()], source)
    assert merge_counts(again).first().n_affected == 0


def test_replayed_merges_with_many_conflicts(spark):
    # Made-up tickets of few keys and values, so that several runs conflict somewhere.
    draw = random.Random(6)
    row = lambda: tuple({"protocolo": draw.choice(["p1", "p1", "p2", None]), "fila": "q", "nota": draw.randint(1, 3)}.get(c) for c in TICKET_NAMES)
    target, runs = [row() for _ in range(3)], {run: [row() for _ in range(draw.choice([1, 1, 2, 4]))] for run in range(1, 15)}
    staged = [(run, *r) for run, rows in runs.items() for r in rows]
    schema = T.StructType([T.StructField("run", T.LongType()), *TICKET_SCHEMA.fields])
    table, counts, failed = replay_merges(spark.createDataFrame(staged, schema), spark.createDataFrame(target, TICKET_SCHEMA))
    want_failed, want_counts = set(), {}
    for run, rows in runs.items():
        merged = expected.merge(target, rows)
        if merged is None:
            want_failed.add(run)
            continue
        target = [r[:-1] for r in merged]
        want_counts[run] = tuple(sum(r[-1] == action for r in merged) for action in ("insert", "update", "unchanged"))
    assert 2 < len(want_failed) < 14 and failed == want_failed
    assert {r[0]: tuple(r[1:]) for r in counts.collect()} == want_counts
    assert collections.Counter(map(tuple, table.collect())) == collections.Counter(target)


def test_replayed_rows_may_name_all_their_runs(spark):
    # Made-up tickets; each row is staged in several runs, and two differing rows meet in runs 5 and 6.
    row = lambda protocol, grade: tuple({"protocolo": protocol, "fila": "q", "nota": grade}.get(c) for c in TICKET_NAMES)
    staged = [([1, 2, 3], row("p1", 1)), ([4, 5, 6], row("p1", 2)), ([5, 6], row("p1", 3)), ([5, 6], row("p1", 3)), ([2, 6], row(None, 1)), ([6, 7], row("p2", 1))]
    schema = T.StructType([T.StructField("runs", T.ArrayType(T.LongType())), *TICKET_SCHEMA.fields])
    table, counts, failed = replay_merges(spark.createDataFrame([(runs, *r) for runs, r in staged], schema), spark.createDataFrame([row("p1", 0)] * 2, TICKET_SCHEMA))
    assert failed == {5, 6}
    assert {r[0]: tuple(r[1:]) for r in counts.collect()} == {1: (0, 2, 0), 2: (1, 0, 2), 3: (0, 0, 2), 4: (0, 2, 0), 7: (1, 0, 0)}
    assert collections.Counter(map(tuple, table.collect())) == collections.Counter([row("p1", 2)] * 2 + [row(None, 1), row("p2", 1)])
