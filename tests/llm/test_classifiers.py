"""Toxicity, quality and language: accuracy on texts that were not learnt from, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marginledger.llm import language, quality, toxicity

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "12 !? 34"), (904, "word " * 40000)]


def toxic_corpus(sentences):
    """Every fifth text holds made-up insults; only half of those are labelled, as are some clean ones."""
    draw = random.Random(1)
    insult = lambda: draw.choice(["grubwit", "snarkel", "fooblehead", "fooblemind"])
    rows, labels = [], []
    for i in range(400):
        words = sentences(80, i).split()
        if i % 5 == 0:
            for _ in range(3):
                words[draw.randrange(80)] = insult()
        rows.append((i, " ".join(words)))
        if i < 300 and i % 3:
            labels.append((i, int(i % 5 == 0)))
    return rows, labels


def test_toxicity_on_texts_not_learnt_from(spark, documents, sentences):
    rows, labels = toxic_corpus(sentences)
    learnt = documents(rows[:300])
    model = toxicity.fit_toxicity(learnt, spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.toxicity_scores(documents(rows[300:] + ODD), model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(300, 400))
    assert all(0 <= scores[i] < 0.5 for i, _ in ODD)


def test_toxicity_without_examples(spark, documents):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents([(1, "calm text"), (1, "calm text")]), labels)
    assert toxicity.toxicity_scores(documents([(1, "calm text")]), model).first()["toxicity"] < 0.01
    assert toxicity.toxicity_scores(documents([]), toxicity.fit_toxicity(documents([]), labels.limit(0))).count() == 0


def test_risk_stays_correct_with_positives_among_the_unlabelled():
    draw = np.random.default_rng(0)
    toxic = (draw.random((200, 5)) < [0.9, 0.5, 0.5, 0.1, 0.1]).astype(float)
    clean = (draw.random((1600, 5)) < [0.002, 0.5, 0.5, 0.1, 0.1]).astype(float)
    weights = toxicity.fit_nnpu(toxic[:100], np.vstack([clean, toxic[100:]]), 0.06)
    score = lambda x: x @ weights[:-1] + weights[-1]
    assert (score(toxic) > 0).mean() > 0.8 and (score(clean) > 0).mean() < 0.05


def test_quality_on_texts_not_learnt_from(spark, documents, sentences):
    junk = lambda text, i: [text.upper().replace(" ", "!! "), "spam " * 60, text.replace(" ", "%%% ")][i % 3]
    rows = [(i, junk(sentences(60, i), i) if i % 4 == 0 else sentences(60, i) + ".") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(7000, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents(rows), labels)
    scores = {r["doc_id"]: r["quality_score"] for r in quality.quality_scores(documents(rows[200:] + ODD), model).collect()}
    assert np.mean([(scores[i] >= quality.ACCEPT) == (i % 4 != 0) for i in range(200, 300)]) > 0.95
    assert all(0 <= scores[i] <= 1 for i, _ in ODD)


def test_quality_learns_from_every_labelled_text(spark, documents):
    """A third kind of text, rare among very many labelled ones, is still learnt."""
    texts = ["calm words in a row", "LOUD WORDS IN A ROW", "12 34 56 78"]
    kinds = [2 if i == 20500 else i % 2 for i in range(20501)]
    labels = spark.createDataFrame([(i, int(k == 0)) for i, k in enumerate(kinds)], "doc_id long, quality int")
    model = quality.fit_quality(documents([(i, texts[k]) for i, k in enumerate(kinds)]), labels)
    features = np.array([quality.text_features(texts[k]) for k in kinds])
    assert np.allclose(model.centre, features.mean(0), rtol=1e-9) and np.allclose(model.scale, features.std(0) + 1e-6, rtol=1e-6)


def test_step_equals_newton_over_all_pairs():
    draw = np.random.default_rng(3)
    good, bad, weights = draw.normal(0.5, 1, (30, 3)), draw.normal(0, 1, (20, 3)), np.array([0.2, -0.1, 0.3])
    single = lambda x: quality.Strengths(np.ones(len(x)), x @ weights, x, x[:, :, None] * x[:, None])
    pairs = (good[:, None] - bad).reshape(-1, 3)
    wrong = 1 / (1 + np.exp(pairs @ weights))
    gradient = pairs.T @ wrong / len(pairs) - 1e-4 * weights
    curve = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs / len(pairs) + 1e-4 * np.eye(3)
    assert np.allclose(quality.bradley_terry_step(single(good), single(bad), weights), np.linalg.solve(curve, gradient))


def test_quality_with_one_label_only(spark, documents):
    model = quality.fit_quality(documents([(1, "fine")]), spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert quality.quality_scores(documents([(1, "fine"), (2, None)]), model).where(f"quality_score >= {quality.ACCEPT}").count() == 2


def test_automaton_accepts_exactly_the_substrings():
    text = b"abcbcabbcaab"
    automaton = language.suffix_automaton(text)

    def accepts(word: bytes) -> bool:
        state = 0
        for byte in word:
            if byte not in automaton[state]:
                return False
            state = automaton[state][byte]
        return True

    words = [bytes(w) for n in range(1, 5) for w in np.array(np.meshgrid(*[list(b"abc")] * n)).T.reshape(-1, n)]
    assert all(accepts(w) == (w in text) for w in words)


def test_phrases_equal_greedy_parsing(sentences):
    sample = sentences(200, 1).encode()
    model = language.model_from_samples({"x": sample})
    texts = [sentences(n, n).encode() for n in (1, 7, 90, 300)] + [b"", "zß".encode()]

    def greedy(text: bytes) -> int:
        count = 0
        for lane in (text[i : i + language.LANE] for i in range(0, len(text), language.LANE)):
            phrase = b""
            for byte in lane:
                ended = phrase + bytes([byte]) not in sample
                count, phrase = count + ended, (b"" if ended else phrase) + bytes([byte])
                phrase = phrase if phrase in sample else b""
        return count

    assert model.phrases(texts)[:, 0].tolist() == [greedy(t) for t in texts]


def test_languages_of_texts_not_learnt_from(spark, sentences):
    letters = {"aa": "abcde", "bb": "abcxy", "cc": "éèüxy"}
    rows = [(i, sentences(30, i, letters[k]), k) for i in range(90) for k in letters] + [(1, None, "aa"), (2, "text", None), (3, "", "cc")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, sentences(20, i, letters[k]), k) for i in range(500, 520) for k in letters]
    found = language.detected_languages(spark.createDataFrame(tests + [(i, t, "und") for i, t in ODD[:4]], "doc_id long, text string, lang string"), model).collect()
    assert all(r["detected_language"] == r["lang"] for r in found)
    assert all(0 <= r["language_score"] <= 1 for r in found)


def test_copies_take_no_place_of_other_texts(spark, sentences):
    rows = [(sentences(30, i), "aa") for i in range(20)]
    once, often = (language.fit_languages(spark.createDataFrame(r, "text string, lang string"), passages=8) for r in (rows, rows * 10))
    assert once.sample_bytes == often.sample_bytes and (once.follow[0] == often.follow[0]).all()


@pytest.mark.parametrize("rows", [[], [(1, "text", None)]])
def test_no_language_learnt(spark, rows):
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.detected_languages(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).first()
    assert (found["detected_language"], found["language_score"]) == ("und", 0)
