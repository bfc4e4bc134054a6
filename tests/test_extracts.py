"""Extract parsing on hand-made lines covering every rule."""

from __future__ import annotations

from weekcast.schemas import EXTRACT_HEADER
from weekcast.sources.extracts import accepted_rows, classify_lines, file_summary, quarantined_lines

GOOD = "3,17479,1,925,465034,47324,3,46.71,0,0.00,3"

# Made-up extract files for the test: (file, [lines]).
FILES = {
    "a.csv": [EXTRACT_HEADER, GOOD, "  4 ,1,1,1,1,1,  2 ,5.5,0,.50,2\r", '5,"2",1,1,1,1,,"1.",,0,',
              "   \r", "3,1,1,1,1,1,-1,1.00,0,0,1", "3,1,1,1,1,1,1e3,1.00,0,0,1", "3,1,1,1,1,1,1,1.00,0,0",
              "3,1,1,1,1,1,1,1.00,0,0,1,9", 'x' * 3000, '3,1,1,1,1,1," 1",1.00,0,0,1', "3,,1,1,1,1,1,1,0,0,1"],
    "b.csv": ["﻿" + EXTRACT_HEADER.upper() + " \r", GOOD],
    "c.csv": [EXTRACT_HEADER.replace("sold_units", "x").replace("demand", "sold_units").replace("x", "demand"),
              GOOD, ""],
    "d.csv": [GOOD, GOOD],
}


def _lines(spark):
    rows = [(f, i + 1, t) for f, ls in FILES.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, text string")


def test_statuses(spark):
    got = {(r["file_name"], r["line_no"]): r["status"] for r in classify_lines(_lines(spark)).collect()}
    a = [got[("a.csv", i)] for i in range(1, 13)]
    assert a == ["header", "accepted", "accepted", "accepted", "blank", "bad_value", "bad_value", "field_count",
                 "field_count", "field_count", "bad_value", "bad_value"]
    assert got[("b.csv", 1)] == "header" and got[("b.csv", 2)] == "accepted"
    assert {got[("c.csv", i)] for i in (1, 2, 3)} == {"bad_header"}
    assert {got[("d.csv", i)] for i in (1, 2)} == {"bad_header"}


def test_typed_values(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in accepted_rows(classify_lines(_lines(spark))).collect()}
    r = rows[("a.csv", 3)]
    assert (r["week"], r["sold_units"], r["sold_amount"], r["returned_amount"]) == (4, 2, 5.5, 0.5)
    r = rows[("a.csv", 4)]
    assert r["depot_id"] == 2 and r["sold_units"] is None and r["sold_amount"] == 1.0
    assert r["returned_units"] is None and r["demand"] is None


def test_quarantine_and_summary_add_up(spark):
    classified = classify_lines(_lines(spark))
    q = quarantined_lines(classified)
    assert q.where("reason = 'bad_header'").count() == 5
    texts = {r["line_no"]: r["text"] for r in q.where("file_name = 'a.csv'").collect()}
    assert texts[10] == "x" * 3000
    for s in file_summary(classified).collect():
        assert s["lines"] == s["accepted"] + s["rejected"] + s["blank"] + (1 if s["header_ok"] else 0)
        if not s["header_ok"]:
            assert s["accepted"] == 0 and s["rejected"] == s["lines"]


def test_quote_edges(spark):
    # Made-up extract lines for the test: an empty quoted count, a tab-padded
    # quoted id, an unclosed quote, thousands of quotes, and a carriage return inside quotes.
    lines = [EXTRACT_HEADER, '3,1,1,1,1,1,"",1.00,0,0,1', '3,\t"7"\t,1,1,1,1,1,1.00,0,0,1',
             '3,1,1,1,1,1,1,1.00,0,0,"', '"' * 9_000, '3,1,1,1,1,1,"5\r",1.00,0,0,1', '3,"1,2",1,1,1,1,1,1.00,0,0,1']
    df = spark.createDataFrame([("e.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no int, text string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    assert [got[i]["status"] for i in range(1, 8)] == [
        "header", "accepted", "accepted", "bad_value", "field_count", "bad_value", "bad_value"]
    assert got[2]["sold_units"] is None and got[2]["demand"] == 1
    assert got[3]["depot_id"] == 7
