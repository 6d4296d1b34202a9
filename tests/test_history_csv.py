"""The history record parser agrees with a lenient CSV reader on hand-made and random lines."""

from __future__ import annotations

import csv
import io
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginledger.sources import history_csv as H


def _python_records(lines: list[str]) -> list[tuple[int, list[str]]]:
    """(first line number, fields) per record, by Python's csv module over the joined file text."""
    text = "\n".join(lines)
    if text.startswith("\ufeff"):
        text = text[1:]
    reader = csv.reader(io.StringIO(text))
    out, prev = [], 0
    for cols in reader:
        out.append((prev + 1, cols))
        prev = reader.line_num
    return out


def _spark_records(spark, files: dict[str, list[str]], block_size: int):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "bestand string, regelnr long, regel string")
    recs = H.with_fields(H.records(df, block_size=block_size)).select("bestand", "regelnr", "_fields").collect()
    return {(r["bestand"], r["regelnr"]): list(r["_fields"]) for r in recs}


def _check(spark, files, block_size=3):
    got = _spark_records(spark, files, block_size)
    for f, lines in files.items():
        for first, cols in _python_records(lines):
            assert (f, first) in got, (f, first, cols)
            fields = got[(f, first)]
            assert fields == cols or (cols == [] and fields == [""]), (f, first, cols, fields)


# Made-up export lines for the test: quoted decimals, doubled quotes, commas inside quotes, a quote left open
# across lines, a byte-order mark, blank lines and a mid-file header.
TRICKY = [
    "\ufeffMaand,Wgnr,Naam",
    '202401,12701,-1,7,"Bar ""Quoted"" BV",x,"849,81"',
    "",
    'periode,wgnr,klantnaam',
    '202402,12702,-1,8,"open field',
    'continues here",tail,"1.234,56"',
    '"202403",a"b,"c"d,,',
    ' "202404",,"unterminated at end',
]


def test_tricky_lines_match_csv_reader(spark):
    _check(spark, {"f1.csv": TRICKY, "f2.csv": TRICKY[1:]}, block_size=2)


_cell = st.text(alphabet='ab,"\n 1', max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_cell, min_size=1, max_size=4).map(lambda xs: ",".join(xs).replace("\n", "")),
                min_size=1, max_size=8))
def test_random_lines_match_csv_reader(spark, lines):
    _check(spark, {"r.csv": lines}, block_size=3)


def test_quotes_are_scanned_once(spark):
    """Single records, records over several lines and their numbers all start from the stored state of the quotes."""
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(TRICKY)], "bestand string, regelnr long, regel string")
    plan = H.records(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan.upper()


def test_typed_rows_and_quarantine_cover_every_line(spark):
    # Made-up history file: header, two data rows (one with 26 fields), a short row and a month 13 row.
    data = ",".join(["202405", "12701", "-1", "20001", "Bouw NV ", "1000001", "Peeters Jan", "A10", '"1,0"', "0"]
                    + ['"849,81"'] * 14 + ['"8,5"'])
    lines = ["Maand,Wgnr", data, data + ",extra", "202405,short", data.replace("202405", "202413", 1)]
    df = spark.createDataFrame([("h.csv", i + 1, x) for i, x in enumerate(lines)],
                               "bestand string, regelnr long, regel string")
    recs = H.with_fields(H.records(df))
    typed = H.typed_history(recs).collect()
    quarantined = H.quarantine(recs).collect()
    assert len(typed) == 3 and len(quarantined) == 2
    assert {r["regelnr"] for r in quarantined} == {1, 4}
    first = typed[0]
    assert first["type_origineel"] == 1 and first["loonkost"] == 849.81 and first["klantnaam"] == "Bouw NV"
    assert first["week"] is None and first["voornaam"] is None
    assert first["margeperuur"] == round(849.81 / 8.5, 2)
    assert sorted(r["kwartaal"] for r in typed) == [2, 2, 5]


def test_decimal_cells(spark):
    from pyspark.sql import functions as F

    from marginledger.functions.text import decimal_text_value, int_text_value

    vals = ['"849,81"', "1.234,56", " 12 ", "", None, "abc", '"1,0"', "-3,5", "1 234,5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(decimal_text_value(F.col("v")).alias("d"), int_text_value(F.col("v")).alias("i")).collect()
    assert [r["d"] for r in got] == [849.81, None, 12.0, None, None, None, 1.0, -3.5, 1234.5]
    assert [r["i"] for r in got] == [849, None, 12, None, None, None, 1, -3, 1234]
    assert re.fullmatch(r"\d{6}", "202401")


def test_cells_are_read_by_column():
    # Made-up cells for the test: signs, spaces, separators, more digits than a double holds, white space and quotes at the edges.
    cells = ["+5,", ",5", "1 234,5", "1.234,56", "9" * 400, "\u2003'x'\u2003", ' "" ', '"a"', ""]
    rows = [["202501", *[c] * 24] for c in cells]
    found = H.cell_values(pa.array(rows)).to_pylist()
    assert [r["marge_number"] for r in found] == [5.0, 0.5, 1234.5, None, float("inf"), None, None, None, None]
    assert [r["klantnaam_text"] for r in found] == ["+5,", ",5", "1 234,5", "1.234,56", "9" * 400, "'x'", None, "a", None]
