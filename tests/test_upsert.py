"""Keyed upsert: one row per key, deterministic, idempotent; checked against plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators.upsert import latest_per_key, merge_by_key, upsert

rows = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.sampled_from(["a", "b", "B", " a"])),
                min_size=0, max_size=25)


def brute_latest(data):
    best = {}
    for k, day, v in data:
        cand = (day, v)
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: (d, v) for k, (d, v) in best.items()}


@settings(max_examples=25, deadline=None)
@given(rows)
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "id int, day int, v string")
    got = {r.id: (r.day, r.v) for r in latest_per_key(df, "id", ["day"]).collect()}
    assert got == brute_latest(data)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_upsert_is_idempotent_and_keys_unique(spark, target_rows, update_rows):
    schema = "id int, day int, v string"
    target = latest_per_key(spark.createDataFrame(target_rows, schema), "id", ["day"])
    updates = spark.createDataFrame(update_rows, schema)
    once = upsert(target, updates, "id", ["day"])
    twice = upsert(once, updates, "id", ["day"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    expected = {k: v for k, v in brute_latest(target_rows).items()}
    expected.update(brute_latest(update_rows))
    assert {r[0]: (r[1], r[2]) for r in a} == expected


def test_null_key_is_rejected(spark):
    import pytest
    target = spark.createDataFrame([(1, 1, "a")], "id int, day int, v string")
    updates = spark.createDataFrame([(None, 1, "a")], "id int, day int, v string")
    with pytest.raises(Exception, match="NULL id"):
        upsert(target, updates, "id", ["day"]).collect()


def test_merge_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    got = sorted(tuple(r) for r in merge_by_key(target, updates, "id").collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]
