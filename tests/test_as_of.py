"""Each contract day takes the version in force, as a plain search finds it."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from marginledger.operators import as_of
from marginledger.operators.ledger import CONTRACT_ATTRIBUTES
from marginledger.plans import reports
from marginledger.schemas import DAILY_MEASURES, RAW_SCHEMAS
from tests.conftest import data_dir

D = dt.date(2025, 1, 1)


def in_force(versions, contract, day):
    known = [v for v in versions if None not in (contract, day, v[6]) and v[0] == contract and v[6] <= day]
    order = lambda v: (-v[6].toordinal(), v[7] is None, -v[7].timestamp() if v[7] else 0, [(x is not None, x or "") for x in v[1:6]])
    return min(known, key=order)[1:6] if known else (None,) * 5


def test_versions_in_force_equal_a_plain_search(spark):
    draw = random.Random(7)
    day = lambda: draw.choice([None, *[D + dt.timedelta(i) for i in range(12)]])
    versions = [(draw.choice("abc"), *[draw.choice([None, "x", "y", "é"]) for _ in range(5)], day(), draw.choice([None, dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)])) for _ in range(60)]
    facts = list(itertools.product(["a", "b", "c", "none", None], [None, *[D + dt.timedelta(i) for i in range(-2, 14)]])) * 3
    frame = spark.createDataFrame([(*f, *[Decimal(1)] * 8) for f in facts], f"contractreferentieid string, datum date, {', '.join(f'{m} decimal(18,4)' for m in DAILY_MEASURES)}")
    names = ["persoonreferentieid", "werkgeverreferentieid", "vestigingseenheidreferentieid", "werknemerskengetal", "werkgeverscategorie"]
    got = {(*[r[n] for n in names], r["datum"]): r["loonkost"] for r in as_of.as_of_daily_ledger(frame, spark.createDataFrame(versions, RAW_SCHEMAS["contracten"])).collect()}
    assert got == Counter((*in_force(versions, c, day), day) for c, day in facts)


def test_no_amount_is_repeated_or_lost(spark):
    folder = data_dir("sf0.001")
    total = lambda frame: [float(x or 0) for x in frame.selectExpr(*[f"sum({m})" for m in DAILY_MEASURES]).first()]
    ledger = reports.as_of_daily_ledger(spark, folder)
    assert [round(x, 3) for x in total(ledger)] == [round(x, 3) for x in total(reports.payroll_fact_lines(spark, folder))]
    assert ledger.columns[:6] == [*CONTRACT_ATTRIBUTES, "datum"]
