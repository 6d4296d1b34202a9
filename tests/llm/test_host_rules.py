from __future__ import annotations

import re
from collections import Counter

from marginledger.llm.host_rules import beta_prior, host_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_ones(spark, sentences):
    texts = [None, "", " \n \x0b", "a", "a b c", "a b c a b c", "a a a a", "x\u00a0y z", "é|#\n\n x\n x\nx ", "a b " * 30000, *(sentences(n, n)[::-1] for n in range(3, 300, 17))]
    texts += [" ".join("abc"[(i * i // k) % 3] for i in range(60)) for k in range(1, 9)] + ["one line of words\n" * 30]
    frame = spark.createDataFrame([(i, t, None if i % 2 else "h", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    found = {r["doc_id"]: r for r in host_verdicts(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, expected = found[i], counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, text
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])


def test_hosts_of_mostly_failing_texts_lose_all(spark, sentences):
    rows = [(i, sentences(60, i) if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(i, sentences(60, i), f"good{i % 9}") for i in range(100, 400)] + [(400, sentences(60, 1), "new"), (401, "short", "new")]
    found = {r["doc_id"]: r for r in host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(found[i]["kept"] for i in range(100))
    assert all(found[i]["kept"] for i in range(100, 401)) and not found[401]["kept"]
    assert 0.3 < found[400]["host_failure"] < 0.5


def test_prior_and_empty_tables(spark):
    hosts = lambda rows: spark.createDataFrame(rows, "texts long, failures long")
    mean, strength = beta_prior(hosts([(100, 10)] * 20))
    assert mean == 0.1 and strength > 1000
    assert beta_prior(hosts([(100, 0), (100, 100)] * 10))[1] < 0.1
    assert beta_prior(hosts([])) == (0, 1) and beta_prior(hosts([(5, 0)])) == (0, 1)
    assert host_verdicts(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
