"""Reports and jobs over a small set of made-up source rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marginledger.functions.numeric import ratio
from marginledger.operators import ledger
from marginledger.plans import reports
from marginledger.schemas import RAW_SCHEMAS
from marginledger.sources.external_hours import DuplicateWeekError

DAY = dt.date(2025, 3, 3)  # a Monday in ISO week 10
LONG_AGO, LATELY = dt.datetime(2025, 1, 1), dt.datetime(2026, 8, 1)
HISTORY = '202502,12701,-1,h1,"bouw nv",w9,Peeters Jan,S1,1,0,"10,5",0,0,0,0,0,"12,0","40,0","28,0","70,0",0,0,0,0,"4,0"'

ROWS = {
    # The first version of c1 is superseded; c2 moved to another branch by a change made after the close of June 2026.
    "contracten": [
        ("c1", "p1", "e1", "12709", "100", "A", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)),
        ("c1", "p1", "e1", "12701", "100", "A", dt.date(2025, 1, 1), LONG_AGO),
        ("c2", "p2", "e1", "12703", "100", "A", dt.date(2025, 1, 1), LONG_AGO),
        ("c2", "p2", "e1", "12702", "100", "A", dt.date(2025, 1, 2), LATELY),
    ],
    "personen": [("p1", "Jan", "Peeters", DAY, LONG_AGO), ("p2", "Ann", "Claes", DAY, LONG_AGO)],
    # Repeated lines count; the net-pay line without a label does not; c9 has no contract.
    "loonregels": [("bruto", "c1", DAY, 100, None)] * 2
    + [("netto", "c1", DAY, 10, "Loon"), ("netto", "c1", DAY, 5, None)]
    + [(b, "c1", DAY, n, None) for b, n in (("werkuitkering", 4), ("vrijstelling", 3), ("werkgeversbijdrage", 20), ("vermindering", 2), ("provisie", 1))]
    + [("bruto", "c2", DAY, 50, None), ("bruto", "c9", DAY, 7, None)],
    "arbeidstijd": [("c1", DAY, "N", "100", 8), ("c1", DAY, "X", "100", 5)],
    "arbeidstijdtypes": [("N", "100", dt.date(2025, 1, 1), dt.date(2025, 12, 31), "Kost Margelijst;x")],
    "facturen": [("c1", "p1", "k1", DAY, 300), ("c2", "p2", "k2", DAY, 80)],
    "te_factureren": [("p1", "k1", DAY, 20), ("p3", "k1", DAY, 9)],
    "klant": [("k1", "Bouw NV"), ("k2", "Zorg BV")],
    "historiek_regels": [("f", 1, HISTORY), ("f", 2, HISTORY.replace("202502", "Maand"))],
    "uren_extern": [("2025", "10", "core", "17"), ("2025", "11", " Core ", "6"), ("2025", "x", "core", "1")],
    "sektie_map": [(1, "S1", "100", "Arbeider"), (2, "S2", None, None)],
    "klant_beslissingen": [],
}


def write(spark, folder, rows):
    for name, schema in RAW_SCHEMAS.items():
        typed = [tuple(Decimal(v) if f.dataType.typeName() == "decimal" and v is not None else v for v, f in zip(r, schema.fields, strict=True)) for r in rows[name]]
        spark.createDataFrame(typed, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("sources"), ROWS)


@pytest.fixture(scope="module")
def conformed(spark, folder):
    return reports.pipeline(spark, folder).conformed_once


def values(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=repr)


def test_daily_ledger(spark, folder):
    found = values(reports.daily_cost_ledger(spark, folder), "persoonreferentieid", "vestigingseenheidreferentieid", "loonkost", "kost", "omzet", "verloonde_uren", "marge", "margeperuur", "margeprocent")
    assert found == [("p1", "12701", 210, 222, 300, 8, 78, 9.75, 26), ("p2", "12702", 50, 50, 80, 0, 30, None, 37.5), (None, None, 7, 7, 0, 0, -7, None, None)]


def test_weekly_ledger(spark, folder):
    found = values(reports.refresh_live_ledger(spark, folder), "jaar", "week", "persoonreferentieid", "klantnaam", "omzet_gefactureerd", "omzet_te_factureren", "marge", "margeperuur")
    assert found == [(2025, 10, "p1", "Bouw NV", 300, 20, 98, 12.25), (2025, 10, "p2", "Zorg BV", 80, 0, 30, None), (2025, 10, None, None, 0, 0, -7, None)]
    assert values(reports.last_refresh_run(spark, folder), "kind", "status", "rows") == [("newest", "ok", 3)]


def test_conformed_ledger_and_its_inputs(spark, folder):
    columns = ["bron", "jaar", "maand", "klantreferentieid", "persoonreferentieid", "werknemerskengetal", "omzet_gefactureerd", "gepresteerde_uren"]
    found = values(reports.conformed_ledger(spark, folder), *columns)
    assert found[0] == ("historisch", 2025, 2, "k1", "w9", "100", 40, 0) and len(found) == 4
    assert values(reports.auto_customer_matches(spark, folder), "historiek_klantref", "klantreferentieid") == [("h1", "k1")]
    assert values(reports.merge_customer_map(spark, folder), "historiek_klantref", "klantreferentieid", "source") == [("h1", "k1", "auto")]
    assert reports.unmapped_history_customers(spark, folder).count() == 0
    assert values(reports.history_line_quarantine(spark, folder), "regelnr") == [(2,)]
    assert reports.history_month_precedence(spark, folder).count() == 0
    assert values(reports.load_category_map(spark, folder), "sektie_origineel", "werknemerskengetal") == [("S1", "100")]
    assert values(reports.category_coverage(spark, folder), "sektie_origineel", "rows", "unmapped") == [("S1", 1, False)]
    assert values(reports.history_summary(spark, folder), "rows", "first_month", "mapped_codes") == [(1, "2025-02", 1)]
    assert dict(values(reports.row_breakdown(spark, folder), "name", "rows")) == {"live": 3, "historisch": 1, "conformed": 4, "conformed_live": 3, "conformed_historisch": 1}


def test_charts_agree_with_the_reports(spark, folder):
    points = reports.chart_points(spark, folder).where("segment = 'all'")
    assert values(points.where("metric = 'omzet' AND grain = 'month' AND period = 'year_2025'"), "lbl", "val") == [("2025-02", 40), ("2025-03", 400)]
    assert points.where("period = 'ytd'").count() == 0
    ranked = points.where("metric = 'top_klanten_marge' AND period = 'range_2025_04_2025_09'")
    assert ranked.count() == 0
    units = reports.metric_by_key(spark, folder).select("metric", "unit", "chart").distinct()
    assert {("omzet", "EUR", "line"), ("top_klanten_uren", "uur", "bar"), ("uren_extern", "uur", "line"), ("uren_per_medewerker", "uur/pers", "bar")} <= {tuple(r) for r in units.collect()}


def test_hours(spark, folder):
    assert values(reports.hours_live_else_external(spark, folder), "segment", "week", "uren") == [("core", 10, 8), ("core", 11, 6)]
    assert values(reports.hours_gap_report(spark, folder), "week", "uren_live", "uren_extern", "verschil") == [(10, 8, 17, -9)]
    assert values(reports.hours_summary(spark, folder), "rows", "first_week", "last_week") == [(2, 202510, 202511)]


def test_reconciliation_and_restated_months(spark, folder):
    found = values(reports.customer_revenue_reconciliation(spark, folder), "klantreferentieid", "gefactureerd_bron", "gefactureerd_ledger", "te_factureren_bron", "te_factureren_ledger", "verschil")
    assert found == [("k1", 300, 300, 29, 20, -9), ("k2", 80, 80, 0, 0, 0), (None, 0, 0, 0, 0, 0)]
    assert values(reports.unattached_to_bill(spark, folder), "persoonreferentieid", "bedrag_som") == [("p3", 9)]
    moved = values(reports.restated_closed_months(spark, folder), "vestigingseenheidreferentieid", "omzet_toen", "omzet_nu")
    assert moved == [("12701", 320, 320), ("12702", 0, 80), ("12703", 80, 0), (None, 0, 0)]


def test_restated_months_sum_lines_once(spark, folder, monkeypatch):
    summed, original = [], ledger.sum_per_contract_day
    monkeypatch.setattr(ledger, "sum_per_contract_day", lambda lines: summed.append(lines) or original(lines))
    reports.restated_closed_months(spark, folder)
    assert len(summed) == 1


def test_export_is_one_file_with_its_header_first(spark, folder):
    lines = [r["line"] for r in reports.export_csv_lines(spark, folder).collect()]
    assert lines[0].startswith("jaar;kwartaal;maand;week;") and len(lines) == 3
    assert lines[2] == "2025;1;3;10;12701;k1;Bouw NV;p1;Peeters;Jan;210,0;4,0;3,0;20,0;2,0;1,0;300,0;20,0;222,0;8,0;98,0;12,25;live"


def test_ratios_are_rounded_once(spark):
    cases = [("37034.9990", "300000", "12.34"), ("-0.125", "100", "-0.13"), ("1", "0", None), (None, "1", None), ("1", None, None), ("99999999999999", "0.01", "999999999999990000.00")]
    rows = spark.createDataFrame([tuple(x and Decimal(x) for x in c[:2]) for c in cases], "a decimal(28,4), b decimal(28,4)")
    found = [r[0] for r in rows.select(ratio(rows["a"], rows["b"], factor=100)).collect()]
    assert found == [c[2] and Decimal(c[2]) for c in cases]
