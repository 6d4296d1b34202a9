"""Token ids against the library's, and packing against its rules."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marginledger.llm import bpe, packing, tokens

SIGNS = [" ", " ", "\n", "\t", "a", "b", "'s", "'S", "1", "é", "!", " ", "the", "The", "́", "\x85", "\x1c", "ΑΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂", "日本"]
TEXTS = [None, "", " ", "  ", "a" * 3000, "ab" * 100 + " " * 40 + "x", "﻿a\x00b", "Don't we'll  I'M\r\n\r\n x", *("".join(random.Random(i).choices(SIGNS, k=i % 40)) for i in range(800))]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "kind"), [("byte_bpe_50k.json", bpe.Vocabulary), ("word_bpe_49k.json", bpe.LowerCaseVocabulary)])
def test_ids_equal_the_librarys(name, kind):
    library = Tokenizer.from_file(file(name))
    for text, ids in zip(TEXTS, kind(file(name)).encode_all(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_digests_and_round_trip(documents):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in bpe.token_digests(documents([*enumerate(TEXTS[:60])]), file("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(TEXTS[:60]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.token_digests(documents([]), file("byte_bpe_50k.json")).count() == 0


def test_pieces_fill_sequences_without_holes(documents, sentences):
    rows = [(1, None), (2, ""), (3, sentences(9000)), (4, "same words"), (4, "same words"), *((i, sentences(i, i)) for i in range(5, 90))]
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    found = packing.packed_pieces(documents(rows), file("word_bpe_49k.json"), capacity=256, end_id=0).toPandas()
    texts = dict(rows)
    for i, pieces in found[found["doc_id"] != 4].groupby("doc_id"):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = pieces.sort_values("piece")
        assert pieces["start"].tolist() == [*range(0, len(ids), 256)]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[a : a + 256].tobytes()) for a in pieces["start"]]
        assert pieces["length"].sum() == len(ids)
    assert (found["doc_id"] == 4).sum() == 2
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) + 2
    assert packing.packed_pieces(documents([]), file("word_bpe_49k.json")).count() == 0


def test_each_length_goes_where_the_sum_of_squares_stays_least():
    draw = np.random.default_rng(3)
    lengths, capacity = draw.integers(1, 13, 300), 12
    sequence, offset = packing.sum_of_squares(lengths, capacity)
    level: dict[int, int] = {}
    squares = lambda levels: sum(n * n for n in np.bincount([capacity - x for x in levels.values() if x < capacity], minlength=1))
    for length, s, at in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), strict=True):
        assert level.get(s, 0) == at
        choices = [squares(level | {k: n + length}) for k, n in level.items() if n + length <= capacity]
        assert (s in level) == bool(choices)
        level[s] = at + length
        assert not choices or squares(level) == min(choices)


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    asked = []
    ids = tokens.WordIds(lambda words: asked.extend(words) or [w.encode() for w in words])
    for i in range(100):
        assert ids.join(["the", f"rare{i}", "the"]) == f"therare{i}the".encode()
        assert len(ids.known) <= 10
    assert asked.count("the") == 1 and len(asked) == 101
    assert ids.join([str(i) for i in range(30)]) == "".join(map(str, range(30))).encode()


def test_words_encoded_together_equal_single_ones():
    words = ["Don", "naïve,", "ZÜRICH!", "straße", "a.", "x?!", "1,", "don't", "'s", "s", "İ,", "é", "", "日本,", "q" * 70 + ";", *(f"{a}{b}{m}" for a in ("über", "the", "ing") for b in ("s", "Ed", "ÿ") for m in ("", ",", "."))]
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    expected = [np.array(library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert bpe.lower_case_vocabulary(file("word_bpe_49k.json"))._encode_parts(words) == expected


def test_marks_split_off_words_change_no_ids():
    # Made-up texts: marks in runs, after underscores, digits and accents, before line ends and at the end.
    texts = ["One, two. Three!? four_, 5, ²; É: x", "a.\nb, c.", "end.", "don't, 's, ,, . H̱, 日本, é! ́", "a,  b ,c, ", None]
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [*bpe.lower_case_vocabulary(file("word_bpe_49k.json")).encode_all(texts)] == expected


def test_a_word_is_encoded_once_whatever_its_case_and_marks(monkeypatch):
    words, asked = bpe.LowerCaseVocabulary(file("word_bpe_49k.json")), []
    monkeypatch.setattr(words.parts, "encode", lambda new: asked.extend(new) or words._encode_parts(new))
    # Made-up texts; the last ones would get other ids if they were put in lower case first.
    texts = ["Lorem lorem, LOREM!! lorem%%% $$$ Lorem.", "J̌a ja", "ΑΣ ΑΣ. ας", "Xy <|ENDOFTEXT|> xy", "Xy<|endoftext|>Xy"]
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [w for w in asked if "lorem" in w.lower()] == ["lorem"]
