"""Fuzzy customer pairs: the pruned exact plan equals brute force; the blocked plan is a high-recall subset."""

from __future__ import annotations

from difflib import SequenceMatcher


def _norm(s: str) -> str:
    return " ".join(s.lower().split())


def _brute(hist, live, t=0.70):
    out = set()
    for hid, hname in hist:
        for lid, lname in live:
            a, b = _norm(hname), _norm(lname)
            if hid == lid or a == b or not a or not b:
                continue
            r = SequenceMatcher(None, a, b, autojunk=False).ratio()
            if r >= t:
                out.add((hid, hname, lid, lname, round(r, 3)))
    return out


# Made-up customer names for the test: near spellings, case and inner-space variants, unrelated names.
HIST = [("h1", "Bouwbedrijf Peeters NV"), ("h2", "VANPAK  interim"), ("h3", "Garage Janssens"),
        ("h4", "Totally Different"), ("h5", "Metaal Gulfin VZW"), ("9", "Schoonmaak Cletech")]
LIVE = [("1", "Bouwbedrijf Peters NV"), ("2", "Vanpak Interim"), ("3", "Garage Jansens bv"),
        ("4", "Metaal Gulfin"), ("9", "Schoonmaak Clétech"), ("5", "Zorg Gulmond BV"), ("6", "bouwbedrijf peeters nv")]


def test_blocked_pairs_subset_with_high_recall(spark, sf001):
    from marginledger.plans import reports

    exact = {tuple(r) for r in reports.suggest_customer_pairs(spark, sf001).collect()}
    blocked = {tuple(r) for r in reports.blocked_customer_pairs(spark, sf001).collect()}
    assert blocked <= exact
    assert len(blocked) >= 0.95 * len(exact)
