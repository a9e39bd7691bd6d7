"""Join operators: hot-key splitting gives the plain join's rows; gold guards its columns."""

import pytest

from strata.operators.enrich import check_shared_columns, hot_keys, join_countries, skew_split_join


def test_skew_split_join_equals_plain_join(spark):
    # Made-up facts: key 7 holds half the rows, key None never matches.
    facts = spark.createDataFrame([(i, 7 if i % 2 else i % 13) for i in range(400)] + [(999, None)],
                                  "fid int, k int")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(12)] + [(7, "dup7"), (None, "null")],
                                "dk int, name string")
    assert hot_keys(facts, "k", 0.2) == [7]
    plain = sorted(tuple(r) for r in facts.join(dim, facts.k == dim.dk, "inner").collect())
    split = sorted(tuple(r) for r in skew_split_join(facts, dim, "k", "dk", "inner", 0.2).collect())
    assert split == plain and len(plain) > 0


def test_country_join_doubles_on_shared_code_and_is_exact(spark):
    facts = spark.createDataFrame([(1, "AAA", "BBB"), (2, "aaa", "BBB"), (3, None, "BBB")],
                                  "id int, countryOrig string, countryDest string")
    dim = spark.createDataFrame([("A", "AAA", 1.0, 2.0), ("B", "BBB", 3.0, 4.0), ("B2", "BBB", 5.0, 6.0)],
                                "country string, alpha3_code string, lat_avg double, long_avg double")
    rows = join_countries(facts, dim).select("id", "countryDest_name").collect()
    assert sorted((r.id, r.countryDest_name) for r in rows) == [(1, "B"), (1, "B2")]


def test_shared_column_names_fail_clearly(spark):
    t = spark.createDataFrame([(1, "x")], "id int, country string")
    c = spark.createDataFrame([(1, "y")], "id int, country string")
    with pytest.raises(ValueError, match="country"):
        check_shared_columns(t, c)
