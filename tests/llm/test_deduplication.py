"""Near duplicates, order-sensitive fingerprints and repeated strings, each against a plain version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from marginledger.llm import near_duplicates, order_minhash, repeated_text, set_sketch
from marginledger.llm.components import components


def edited_copies(sentences, n=40, seed=3):
    """Texts of a few families with more and more changed words."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = sentences(120, i % 3).split()
        for _ in range(draw.randrange(0, 8)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
        rows.append((1000 - i, " ".join(words)))
    return rows


def plain_groups(rows, size, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1000), (5, 80, 1000), (3, 85, 7)])
def test_groups_equal_plain_ones(documents, sentences, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    rows = edited_copies(sentences) + [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B"), (6, "a b"), (7, "one"), (8, sentences(30000)), (9, sentences(30000) + " end")]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(documents(rows), size, percent).collect()}
    assert found == plain_groups(rows, size, percent)


def test_no_documents_no_groups(documents):
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0
    assert near_duplicates.near_duplicate_groups(documents([(1, None), (2, None)])).where("doc_id = component_id").count() == 2


def test_estimates_and_unions_of_sketches():
    draw = np.random.default_rng(1)
    sets = [draw.integers(0, 2**63, 1000, np.uint64) for _ in range(60)]
    pairs = [(s, np.concatenate([s[:900], draw.integers(0, 2**63, 100, np.uint64)])) for s in sets]
    a, b = (np.array([set_sketch.registers(p[k]) for p in pairs]) for k in (0, 1))
    estimates = set_sketch.similarity_estimates(a, b, np.full(60, 1000), np.full(60, 1000))
    assert abs(estimates.mean() - 900 / 1100) < 0.02
    assert (set_sketch.registers(np.union1d(*pairs[0])) == np.maximum(a[0], b[0])).all()


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 70)]
    random.Random(2).shuffle(path)
    links = spark.createDataFrame(path + [(500, 400 + i) for i in range(50)] + [(9, 9), (3, 2), (2, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 10 for i in range(11, 71)} | {i: 400 for i in [*range(401, 450), 500]} | {3: 2}


def test_fingerprints_follow_edits(documents, sentences):
    rows = [(i, sentences(150, i)) for i in range(0, 60, 2)] + [(61, None), (63, ""), (65, "x"), (67, "é" * 50000), (69, sentences(150, 0))]
    found = {r["doc_id"]: r for r in order_minhash.edit_fingerprints(documents(rows)).collect()}
    order = sorted(rows, reverse=True)
    for (i, text), (j, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        changed = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        same = order_minhash.likeness(*(np.array(list(bytes.fromhex(found[k]["fingerprint"]))).reshape(-1, 2).view() for k in (i, j))) == 1
        assert same == (found[i]["near_next"] == 1)
    assert found[0]["fingerprint"] == found[69]["fingerprint"] and found[61]["fingerprint"] == found[63]["fingerprint"]
    assert all(found[i]["near_edited"] > found[i]["near_next"] for i in range(2, 60, 2))


def test_likeness_needs_the_same_order():
    blocks = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(60)]
    swapped = [b for i in range(0, 60, 2) for b in (blocks[i + 1], blocks[i])]
    one, other, same = (order_minhash.fingerprint(order_minhash.code_points("".join(b))) for b in (blocks, blocks[::-1], blocks))
    near = order_minhash.fingerprint(order_minhash.code_points("".join(swapped)))
    assert order_minhash.likeness(one, same) == 1
    assert order_minhash.likeness(one, near) > order_minhash.likeness(one, other)


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 4096, 10000])
def test_each_order_picks_from_all_elements(n):
    elements = np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
    ranks = elements * order_minhash.SEEDS[0] + order_minhash.SEEDS[1]
    assert (order_minhash.picked(elements) == np.sort(np.argsort(ranks, 1)[:, [0, min(1, n - 1)]], 1)).all()


def test_likeness_of_a_text_with_one_twice_as_long():
    """Both least k-mers of the longer text lie in the shared half for a quarter of the orders."""
    found = []
    for i in range(40):
        codes = order_minhash.code_points("".join(random.Random(i).choices("abcdefghijklmnop", k=4000)))
        found.append(order_minhash.likeness(*map(order_minhash.fingerprint, (codes, codes[:2000]))))
    assert abs(np.mean(found) - 0.25) < 0.04


@pytest.mark.parametrize("rows", [[], [(1, "only")], [(None, "a"), (None, None), (3, "b"), (3, "b")]])
def test_fingerprints_of_odd_tables(documents, rows):
    assert order_minhash.edit_fingerprints(documents(rows)).count() == len(rows)


def plain_cuts(rows, length=repeated_text.LENGTH):
    texts = {i: (t or "").encode() for i, t in rows}
    often = Counter(b[k : k + length] for b in texts.values() for k in range(len(b) - length + 1))
    cuts = {}
    for i, b in texts.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            gone[k : k + length] |= often[b[k : k + length]] > 1
        if gone.any():
            cuts[i] = (np.frombuffer(b, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(np.pad(gone.astype(int), 1)) == 1).sum()))
    return cuts


def test_cuts_equal_plain_ones(documents, sentences):
    base, draw = sentences(300), random.Random(5)
    rows = [(1, None), (2, ""), (3, "a" * 199), (4, "b" * 200), (5, "c" * 201), (6, "xy" * 3000), (7, base), (8, base), (9, base[:700] + "#" + base[701:])]
    rows += [(10, sentences(50, 1) + base[100:310] + sentences(50, 2)), (11, sentences(50, 3) + base[100:290]), (12, base[::-1]), (13, "é" * 120)]
    for i in range(40):
        text = list(base)
        for _ in range(draw.randrange(6)):
            text[draw.randrange(len(text))] = "%"
        rows.append((20 + i, "".join(text)[draw.randrange(400) :]))
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in repeated_text.texts_without_repeats(documents(rows)).collect()}
    assert found == plain_cuts(rows)
    kept = {r["doc_id"]: r["text"] for r in repeated_text.deduplicated(documents(rows)).collect()}
    assert kept == {i: found[i][0].decode("utf-8", "ignore") if i in found else t for i, t in rows}


def test_rows_with_equal_or_no_ids_stay_apart(documents, sentences):
    base, other, own = sentences(60), sentences(60, 1), sentences(60, 2)
    rows = [(1, base), (1, base), (1, own), (None, other), (None, "x" + other), (None, own[:150]), (2**60 + 1, None)]
    found = [(r["doc_id"], r["text"]) for r in repeated_text.deduplicated(documents(rows)).collect()]
    expected = [(1, ""), (1, ""), (1, own), (None, ""), (None, "x"), (None, own[:150]), (2**60 + 1, None)]
    assert Counter(found) == Counter(expected)


def test_no_documents_nothing_cut(documents):
    assert repeated_text.deduplicated(documents([])).count() == 0
    assert repeated_text.deduplicated(documents([(1, None)])).first()["text"] is None


def test_merging_runs_equals_sorting():
    draw = random.Random(8)
    runs = [sorted("".join(draw.choices("ab", k=draw.randrange(0, 12))).encode() for _ in range(draw.randrange(0, 40))) for _ in range(7)]
    coded = [repeated_text.front_coded(r) for r in runs]
    order = [*repeated_text.merged([repeated_text.decoded(np.array(n), np.array([len(s) for s in r]), rest) for r, (n, rest) in zip(runs, coded, strict=True)])]
    left = [iter(r) for r in runs]
    found = [next(left[run]) for run, _ in order]
    assert found == sorted(s for r in runs for s in r)
    assert [n for _, n in order][1:] == [repeated_text.shared(a, b, 0) for a, b in zip(found, found[1:], strict=False)]


def test_texts_are_cut_and_decoded_by_one_python_function(documents, sentences, capsys):
    repeated_text.deduplicated(documents([(1, sentences(90)), (2, sentences(90))])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
