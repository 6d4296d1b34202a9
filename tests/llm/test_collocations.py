"""Collocations equal those that a plain count of all phrases gives."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from marginledger.llm.collocations import collocations


def plain(rows, length, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, length + 1):
                counts[lang].update(zip(*[words[i:] for i in range(n)], strict=False))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        absorbing = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for at in range(len(p) - n + 1):
                    absorbing[p[at : at + n]] = max(absorbing[p[at : at + n]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * absorbing[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark, sentences):
    texts = [("en", sentences(300, i % 7, "abC")) for i in range(40)] + [(None, sentences(200, 1)), (None, sentences(200, 1)), ("en", "")]
    # Overlapping repeats, marks without spaces, line breaks of all kinds, a no-break space within a word, null texts.
    texts += [("de", "ha ha ha ha,ha ha\x0bHA ha\n\nha ha! é é é é ;"), ("de", None), (None, None), ("xx", " .. ,"), ("de", "lang " * 5000)]
    rows = spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "1 AS w1", "text AS phrase")
    for length, least, top in ((3, 2, 50), (4, 5, 2000), (2, 3, 10)):
        assert sorted(map(tuple, collocations(rows, length, least, top).collect())) == plain(texts, length, least, top)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
