"""Companies equal a plain search over the same links; totals count each ledger row once."""

from __future__ import annotations

import random

from marginledger.operators.company_groups import company_groups, connected, customer_links
from marginledger.plans import reports
from tests.test_reports import HISTORY, ROWS, write


def test_connected_ids_equal_a_plain_search(spark):
    draw = random.Random(5)
    pairs = [(f"c{i:03}", f"next{i + d}") for i in range(60) for d in (0, 1)]  # one long chain
    pairs += [(f"h{i}", "hub") for i in range(40)] + [(f"r{draw.randrange(60)}", f"l{draw.randrange(50)}") for _ in range(60)] + [("alone", "x")]
    root = {i: i for i, _ in pairs}
    for _ in pairs:
        for link in {link for _, link in pairs}:
            ids = [i for i, other in pairs if other == link]
            least = min(root[i] for i in ids)
            root |= dict.fromkeys(ids, least)
    found = connected(spark.createDataFrame(pairs, "id string, link string").distinct()).collect()
    groups = lambda rows: {frozenset(i for i, n in rows if n == node) for node in {n for _, n in rows}}
    assert len(found) == len(root) and groups([tuple(r) for r in found]) == groups(list(root.items()))


def test_names_and_the_map_link_ids(spark):
    klant = spark.createDataFrame([("1", " Bouw NV"), ("2", "bouw nv "), ("3", "Zorg"), ("4", " "), ("5", ""), ("6", None), (None, "Zorg")], "referentieid string, naam string")
    names = "klantreferentieid string, klantnaam string"
    history = spark.createDataFrame([("h1", "ZORG"), ("h2", "zorg"), ("h3", "x"), (None, "x")], names)
    live = spark.createDataFrame([("3", "Bouw NV"), ("7", "Zorg"), (None, None)], names)
    mapped = spark.createDataFrame([("h2", "1", "rejected"), ("h3", "9", "manual"), ("h4", None, "manual")], "historiek_klantref string, klantreferentieid string, source string")
    ledger = spark.createDataFrame([("h1", 5.0, None, 2.0), ("3", None, 1.0, None), (None, 8.0, 8.0, 8.0)], "klantreferentieid string, omzet_gefactureerd double, omzet_te_factureren double, marge double")
    found = sorted(map(tuple, company_groups(customer_links(klant, live, history, mapped), ledger).collect()))
    assert found == [("1", ["1", "2"], 0, 0), ("3", ["3", "h1"], 6, 2), *((i, [i], 0, 0) for i in "4567"), ("9", ["9", "h3"], 0, 0), ("h2", ["h2"], 0, 0), ("h4", ["h4"], 0, 0)]


def test_companies_of_both_systems(spark, tmp_path):
    folder = write(spark, tmp_path, ROWS | {"historiek_regels": [("f", 1, HISTORY)]})
    found = {r["groep"]: r for r in reports.company_groups(spark, folder).collect()}
    assert found["h1"]["klantreferenties"] == ["h1", "k1"] and found["h1"]["omzet"] == 360
    assert found["k2"]["omzet"] == 80
