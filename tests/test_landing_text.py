"""Raw-text checks against plain-Python parsing of the same lines."""

import csv
import io
import json

from strata.plans import landing
from strata.workspace import read_feed


def test_sanitize_columns_matches_python_parsing(spark, sf001):
    csv_lines = read_feed(spark, sf001, "indicator_csv_lines").where("line_no = 1").collect()
    names = set()
    for r in csv_lines:
        names.update(next(csv.reader(io.StringIO(r.line))))
    for r in read_feed(spark, sf001, "transaction_json_lines").collect():
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            names.update(obj)
    want = {n: n.replace(" ", "_").replace("(", "").replace(")", "") for n in names}
    got = {r.raw_name: r.clean_name for r in landing.sanitize_columns(spark, sf001).collect()}
    assert got == want
    assert got["fee (usd)"] == "fee_usd"


def test_malformed_lines_match_python_json(spark, sf001):
    want = set()
    for r in read_feed(spark, sf001, "transaction_json_lines").collect():
        if not r.line.strip():
            continue
        try:
            ok = isinstance(json.loads(r.line), dict)
        except ValueError:
            ok = False
        if not ok:
            want.add((r.file_name, r.line_no))
    got = {(r.file_name, r.line_no) for r in landing.malformed_json_quarantine(spark, sf001).collect()}
    assert got == want and want


def test_header_check_flags_swapped_header(spark):
    # Made-up lines: the second file swaps its first two header names.
    rows = [("a.csv", 1, "X (CODE),Y"), ("a.csv", 2, "1,2"), ("b.csv", 1, "Y,X (CODE)"), ("b.csv", 2, "3,4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert [(r.file_name, r.header) for r in landing.header_check(lines).collect()] == [("b.csv", "Y,X (CODE)")]
