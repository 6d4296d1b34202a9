"""Segment, period, rolling, headline and hours metrics on hand-made ledger rows with edge cases."""

from __future__ import annotations

import datetime as dt

from marginledger.functions import periods
from marginledger.schemas import CONFORMED_COLUMNS, LIVE_COLUMNS

AS_OF = dt.date(2026, 12, 15)


def _ledger(spark, rows):
    base = {c: None for c in CONFORMED_COLUMNS}
    full = []
    for r in rows:
        x = dict(base)
        x.update(r)
        full.append(tuple(x[c] for c in CONFORMED_COLUMNS))
    ints = {"jaar", "kwartaal", "maand", "week"}
    doubles = set(LIVE_COLUMNS[10:]) | {"gepresteerde_uren"}
    schema = ", ".join(f"{c} {'int' if c in ints else 'double' if c in doubles else 'string'}"
                       for c in CONFORMED_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_approx_counts_exact_for_small_groups(spark, sf001):
    from marginledger.plans import reports

    exact = {(r["segment"], r["jaar"], r["maand"]): (r["medewerkers"], r["klanten"])
             for r in reports.segment_monthly_measures(spark, sf001).collect()}
    approx = {(r["segment"], r["jaar"], r["maand"]): (r["medewerkers_est"], r["klanten_est"])
              for r in reports.approx_monthly_distinct_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, (m, c) in exact.items():
        for e, a in ((m, approx[k][0]), (c, approx[k][1])):
            assert (a == e) if e < 20 else abs(a - e) <= 0.05 * e


def test_period_bounds():
    assert periods.last_twelve_months(AS_OF).months[0] == 202601 and periods.last_twelve_months(AS_OF).weeks[0] == 202551
    assert periods.last_twelve_months(dt.date(2026, 3, 1)).months[0] == 202504
    assert periods.year_to_date(AS_OF).months == (202600, 202699)
    assert periods.months(202504, 202509).name == "range_2025_04_2025_09"
