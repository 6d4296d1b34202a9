"""Customer margins without repeated or lost lines, ledger versions side by side, and sums of hours that cancel out."""

from __future__ import annotations

import datetime as dt

import pytest
from marginledger.plans import reports
from tests.test_reports import DAY, HISTORY, ROWS, values, write

MARCH = HISTORY.replace("202502", "202503")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = {
        "historiek_regels": [("margelijst_2025-02.csv", 1, HISTORY), *[("margelijst_2025-06.csv", i, MARCH) for i in (1, 2)]],
        "facturen": [*ROWS["facturen"], ("c1", "p1", "k2", DAY, 0), (None, None, None, None, 3)],
    }
    return write(spark, tmp_path_factory.mktemp("comparisons"), ROWS | rows)


def test_customer_margin_splits_a_day_over_its_customers(spark, folder):
    found = values(reports.true_customer_margin(spark, folder), "klantreferentieid", "jaar", "maand", "omzet", "kost", "uren", "marge")
    # p1 cost 222 for 8 hours, shared by k1 and k2; p2 cost 50 for k2; the line without a contract has no customer.
    assert found == [("k1", 2025, 3, 329, 111, 4, 218), ("k2", 2025, 3, 80, 161, 4, -81), (None, 2025, 3, 0, 7, 0, -7), (None, None, None, 3, 0, 0, 3)]


def test_months_of_both_systems_are_compared(spark, folder):
    found = values(reports.changeover_reconciliation(spark, folder), "klantreferentieid", "maand", "omzet_historiek", "omzet_live", "uren_historiek", "uren_live", "verschil")
    # The live ledger gives p1's day to k2 alone, so the former customer h1 has no live one of its name.
    assert found == [("h1", 3, 80, 0, 8, 0, 80), ("k2", 3, 0, 400, 0, 8, -400), (None, 3, 0, 0, 0, 0, 0)]


def test_an_import_adds_its_rows_and_displaces_live_ones(spark, folder):
    found = values(reports.history_import_changes(spark, folder), "bron", "maand", "persoonreferentieid", "aantal_voor", "aantal_na")
    assert found == [("historisch", 3, "w9", 0, 2), ("live", 3, "p1", 1, 0), ("live", 3, "p2", 1, 0), ("live", 3, None, 1, 0)]
    assert reports.conformed_ledger(spark, folder).count() == 5 + 2 - 3
