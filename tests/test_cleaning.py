"""Edge cases of the cleaning steps, on small frames built here."""

import datetime

import pytest

from strata.functions.columns import sanitize_name, sanitize_names
from strata.operators import clean as C
from strata.operators.enrich import fraud_flag


def test_marker_rows_drop_nulls_too(spark):
    df = spark.createDataFrame(
        [("#tag", 1), ("ok", None), ("ok", 2), (" #x", 3), (None, 4), ("a#b", 5)], "t string, n int")
    kept = C.drop_marker_rows(df, nulls="drop").collect()
    assert sorted(r.n for r in kept) == [2, 3, 5]
    kept_nulls = C.drop_marker_rows(df, nulls="keep").collect()
    assert sorted(r.n for r in kept_nulls if r.n is not None) == [2, 3, 4, 5]
    assert len(kept_nulls) == 5


def test_struct_and_array_columns_are_only_null_tested(spark):
    df = spark.createDataFrame(
        [(1, ("#web", None), ["#a"]), (2, None, ["b"]), (3, ("app", "ios"), None)],
        "id int, device struct<channel:string,os:string>, tags array<string>")
    assert [r.id for r in C.drop_marker_rows(df).collect()] == [1]
    assert sorted(r.id for r in C.drop_marker_rows(df, nulls="keep").collect()) == [1, 2, 3]


def test_nan_in_complete_row_becomes_zero(spark):
    df = spark.createDataFrame([(1, float("nan"), "c"), (2, None, "c")], "id bigint, amount double, country string")
    rows = C.clean_records(df, kind="fact").collect()
    assert [(r.id, r.amount) for r in rows] == [(1, 0.0)]


def test_fill_numeric_keeps_text_and_nested(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)],
                               "id bigint, amount double, memo string, tags array<string>")
    r = C.fill_numeric(df).first()
    assert (r.id, r.amount, r.memo, r.tags) == (0, 0.0, None, None)
    r2 = C.fill_numeric(df, nulls=False).first()
    assert (r2.id, r2.amount) == (None, 0.0)


def test_date_columns_chosen_by_case_sensitive_substring(spark):
    df = spark.createDataFrame([("01-02-2025 03:04:05", "01-02-2025 03:04:05", "x")],
                               "creation_date string, creationDate string, updated_by string")
    out = C.parse_date_columns(df)
    types = dict(out.dtypes)
    assert types["creation_date"] == "timestamp" and types["creationDate"] == "string"


def test_date_parse_is_strict_and_utc(spark):
    df = spark.createDataFrame([("01-02-2025 03:04:05",), ("zz",), ("2025-01-02 03:04:05",),
                                ("02-01-2025 3:04:05",), ("",), ("02-30-2025 00:00:00",), (None,)],
                               "d_date string")
    got = [r.d_date for r in C.parse_date_columns(df).collect()]
    assert got[0] == datetime.datetime(2025, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * 6


def test_dimension_drops_bad_dates_fact_keeps_them(spark):
    df = spark.createDataFrame([(1, "c", "zz"), (2, "c", "01-02-2025 03:04:05")],
                               "id bigint, country string, last_update_date string")
    assert [r.id for r in C.clean_records(df, kind="dimension").collect()] == [2]
    assert sorted(r.id for r in C.clean_records(df, kind="fact").collect()) == [1, 2]


def test_ensure_key_copies_numeric_code_or_fails(spark):
    df = spark.createDataFrame([("a", 4)], "country string, numeric_code bigint")
    assert C.ensure_key(df).columns[-1] == "id"
    with pytest.raises(ValueError, match="numeric_code"):
        C.ensure_key(spark.createDataFrame([("a",)], "country string"))


def test_require_columns_only_when_present(spark):
    df = spark.createDataFrame([("", 1), (None, 2), (" ", 3)], "country string, n int")
    assert sorted(r.n for r in C.require_columns(df).collect()) == [1, 3]
    other = spark.createDataFrame([(None,)], "name string")
    assert C.require_columns(other).count() == 1


def test_fraud_flag_values(spark):
    df = spark.createDataFrame([(1, None), (2, 0.0), (3, 1.0), (4, 0.5), (5, float("nan"))],
                               "id bigint, is_fraud double")
    got = {r.id: r.is_fraud for r in fraud_flag(df).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: True}
    b = spark.createDataFrame([(1, True), (2, False), (3, None)], "id bigint, is_fraud boolean")
    assert {r.id: r.is_fraud for r in fraud_flag(b).collect()} == {1: True, 2: False, 3: False}


def test_sanitize_names():
    assert sanitize_name("GHO (CODE)") == "GHO_CODE"
    assert sanitize_name("fee  (usd)") == "fee__usd"
    assert sanitize_name("Élan-x.1") == "Élan-x.1"
    with pytest.raises(ValueError):
        sanitize_names(["a b", "a_b"])


def test_distinct_rows_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 1.0, "x")],
                               "id bigint, amount double, memo string")
    assert C.distinct_rows(df).count() == 2
