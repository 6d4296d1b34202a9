"""Streaming maintenance ends with the same ledger as the batch build, also across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from marginledger.plans import reports
from marginledger.schemas import RAW_SCHEMAS
from marginledger.sources.tables import SourceTables
from marginledger.streaming import daily_ledger_stream as daily
from marginledger.streaming import history_stream, month_close, running_totals, weekly_ledger_stream, worked_days_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_reports import DAY, HISTORY, LATELY, ROWS, write


def _split(spark, src: str, name: str, parts: int, dest: str) -> None:
    df = spark.read.parquet(f"{src}/{name}.parquet")
    df.repartition(parts).write.parquet(f"{dest}/{name}.parquet")


def test_daily_stream_equals_batch_across_restart(spark, monkeypatch):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    for name in ("loonregels", "facturen", "arbeidstijd"):
        _split(spark, src, name, 4, f"{work}/in")
    stream = lambda n: spark.readStream.schema(RAW_SCHEMAS[n]).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/{n}.parquet")
    lines = lambda: daily.tagged_lines(*map(stream, ("loonregels", "facturen", "arbeidstijd")))
    totals = daily.contract_day_totals(spark, f"{work}/totals")
    # First run: stop after the first micro-batch; second run: resume to the end, then merge the batches.
    q = totals.start(lines(), available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    monkeypatch.setattr(running_totals, "MERGE_AFTER", 2)
    got = daily.read_ledger(totals.take_in(lines()), SourceTables(spark, src))
    assert totals.store.read("merged").count() > 0
    want = reports.daily_cost_ledger(spark, src)
    assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns)


def test_streams_go_on_where_they_stopped(spark, tmp_path):
    folder = write(spark, tmp_path, ROWS)
    more = spark.createDataFrame([("c1", "p1", "k2", DAY, Decimal(40))], RAW_SCHEMAS["facturen"])
    history = spark.createDataFrame([("g", 1, HISTORY.replace("202502", "202503"))], RAW_SCHEMAS["historiek_regels"])
    moved = spark.createDataFrame([("c1", "p1", "e2", "12704", "100", "A", DAY, LATELY)], RAW_SCHEMAS["contracten"])
    counted = spark.createDataFrame([("X", "100", DAY, DAY, "Kost Margelijst")], RAW_SCHEMAS["arbeidstijdtypes"])
    for arrived in (None, more):
        if arrived:
            arrived.write.mode("append").parquet(f"{folder}/facturen.parquet")
            history.write.mode("append").parquet(f"{folder}/historiek_regels.parquet")
            # A changed version and hour type move the lines that arrived before them.
            moved.write.mode("append").parquet(f"{folder}/contracten.parquet")
            counted.write.mode("append").parquet(f"{folder}/arbeidstijdtypes.parquet")
        pairs = [(daily.streaming_daily_ledger, reports.daily_cost_ledger), (weekly_ledger_stream.streaming_weekly_ledger, reports.weekly_live_ledger), (history_stream.streaming_history_import, reports.typed_history)]
        for stream, batch in pairs:
            got, want = stream(spark, folder), batch(spark, folder)
            assert got.columns == want.columns
            assert_same_rows(got.collect(), want.collect(), got.columns)


def test_unbilled_days_and_spells_follow_late_lines(spark, tmp_path):
    on = lambda n: DAY + dt.timedelta(n)
    hours = [("c1", on(n), "N", "100", Decimal(8)) for n in (0, 14, 14, 29, 60)] + [("c1", on(90), "X", "100", Decimal(8)), ("c9", DAY, "N", "100", Decimal(8)), ("c2", DAY, "N", "100", None)]
    billed = [("c1", "p1", "k1", on(n), Decimal(0)) for n in (29, 44)]
    folder = write(spark, tmp_path, ROWS | {"arbeidstijd": hours, "facturen": billed, "te_factureren": [("p1", "k1", on(60), 5)]})
    unbilled = lambda: sorted(map(tuple, worked_days_stream.unbilled_worker_days(spark, folder).collect()))
    spells = lambda: sorted(map(tuple, worked_days_stream.work_spells(spark, folder).collect()))
    assert unbilled() == [("p1", on(0), 8, on(29)), ("p1", on(14), 16, on(29))]
    assert spells() == [("p1", on(0), on(14), 2, 24), ("p1", on(29), on(29), 1, 8), ("p1", on(60), on(60), 1, 8)]
    # Late lines bill a day, join two spells, and take back the hours of another day.
    append = lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    append("facturen", [("c1", "p1", "k1", on(0), Decimal(3))])
    append("arbeidstijd", [("c1", on(20), "N", "100", Decimal(1)), ("c1", on(60), "N", "100", Decimal(-8))])
    assert unbilled() == [("p1", on(14), 16, on(29)), ("p1", on(20), 1, on(29))]
    assert spells() == [("p1", on(0), on(29), 4, 33)]
    assert unbilled() == [("p1", on(14), 16, on(29)), ("p1", on(20), 1, on(29))]


def test_lines_after_the_close_are_corrections(spark, tmp_path):
    folder = write(spark, tmp_path, {name: [] for name in RAW_SCHEMAS})
    append = lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    bill = lambda day, amount: append("facturen", [("c1", "p1", "k1", day, amount and Decimal(amount))])
    report = lambda: sorted(((r["maand"] and r["maand"].month, r["status"], r["regels"], r["totaal"]) for r in month_close.month_close_corrections(spark, folder).collect()), key=repr)
    bill(dt.date(2025, 3, 3), 100), bill(None, 7), bill(dt.date(2099, 1, 1), 1)
    assert report() == [(1, "open", 1, 1), (3, "open", 1, 100), (None, "open", 1, 7)]
    # Still in time, and in one delivery with the day that closes the month.
    bill(dt.date(2025, 3, 31), 5), bill(dt.date(2025, 5, 1), 1)
    assert report() == [(1, "open", 1, 1), (3, "afgesloten", 2, 105), (5, "open", 1, 1), (None, "open", 1, 7)]
    bill(dt.date(2025, 3, 4), -30), bill(dt.date(2025, 5, 2), None)
    expected = [(1, "open", 1, 1), (3, "afgesloten", 2, 105), (3, "correctie", 1, -30), (5, "open", 2, 1), (None, "open", 1, 7)]
    assert report() == expected and report() == expected
