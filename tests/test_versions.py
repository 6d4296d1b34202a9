"""Current versions: the window plan keeps exactly the rows a brute-force NOT EXISTS keeps."""

from __future__ import annotations

import datetime as dt

from marginledger.operators.versions import current_versions

D = dt.date
TS = dt.datetime


def _brute(rows):
    keep = []
    for r in rows:
        dominated = any(
            o is not r and o[0] is not None and o[0] == r[0] and o[2] is not None and r[2] is not None
            and o[1] is not None and r[1] is not None and o[2] >= r[2] and o[1] > r[1]
            for o in rows
        )
        if not dominated:
            keep.append(r)
    return sorted(keep, key=repr)


def test_window_plan_equals_brute_force(spark):
    rows = [
        ("c1", D(2024, 1, 1), TS(2024, 1, 5)),
        ("c1", D(2024, 3, 1), TS(2024, 3, 2)),   # supersedes the first
        ("c1", D(2024, 3, 1), TS(2024, 2, 1)),   # same start: both stay unless dominated
        ("c2", D(2024, 1, 1), TS(2024, 6, 1)),   # back-dated but modified later: stays
        ("c2", D(2024, 5, 1), TS(2024, 5, 2)),
        ("c3", None, TS(2024, 1, 1)),
        ("c3", D(2024, 1, 1), None),
        ("c3", D(2023, 1, 1), TS(2023, 1, 1)),
        (None, D(2020, 1, 1), TS(2020, 1, 1)),
        ("c4", D(2024, 1, 1), TS(2024, 1, 1)),
        ("c4", D(2024, 1, 1), TS(2024, 1, 1)),   # exact repeat: both stay
    ]
    df = spark.createDataFrame(rows, "id string, start date, modified timestamp")
    got = sorted([tuple(r) for r in current_versions(df, "id", "start", "modified").collect()], key=repr)
    assert got == _brute(rows)
