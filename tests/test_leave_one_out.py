"""Leave-one-out medians equal a direct computation over the other rows."""

from __future__ import annotations

from statistics import median

from weekcast.operators.leave_one_out import leave_one_out_medians


def _expected(rows, i, key):
    others = [row for j, row in enumerate(rows) if j != i]
    same = [row["y"] for row in others if rows[i][key] is not None and row[key] == rows[i][key]]
    values = same or [row["y"] for row in others]
    return float(median(values)) if values else None


def test_medians_of_the_other_rows(spark):
    rows = [{"id": i, "a": a, "b": b, "y": y} for i, (a, b, y) in enumerate([
        (1, 1, 5), (1, 1, 5), (1, 2, 9), (1, 2, 0), (1, None, 7), (2, 3, 4), (2, 3, 100), (3, 1, 8), (None, None, 6),
        (1, 1, 5), (1, 1, 2)])]
    for count in (1, 2, 3, 6, 10, 11):
        some = rows[:count]
        found = leave_one_out_medians(spark.createDataFrame(some, "id long, a long, b long, y long"), ["a", "b"], "y")
        assert found.columns == ["id", "a", "b", "y", "a_median", "b_median"]
        for row in found.collect():
            assert (row["a_median"], row["b_median"]) == (_expected(some, row["id"], "a"), _expected(some, row["id"], "b"))
