"""Byte-pair encoding and decoding with the vocabulary files of the `tokenizers` library.

A word starts as its bytes. A segment tree over the ranks of its adjacent pairs has the lowest rank, leftmost among
equals, at its root. That pair is merged, the up to three leaves that change are updated along their paths to the root,
and so on until no pair can be merged. The trees of all new words of similar length are worked on side by side, as rows
of one array.

Ids equal those of the library without added special tokens. Strings of special tokens in a text get their own id, as
there. A null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from marginledger.llm.tokens import WordIds

#: Words that are split off before merging: contractions, then letters, digits or other signs with at most one space
#: before them, then white space.
BYTE_LEVEL_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACES = [chr(c) for c in range(0x3001) if regex.match(r"\p{White_Space}", chr(c))]
#: Words up to this many bytes are merged side by side, longer ones on their own.
SIDE_BY_SIDE = 64
#: Characters of texts whose new words are encoded together.
BLOCK_CHARS = 2_000_000
#: Cells of the arrays that are worked on at once.
CELLS = 1 << 20
NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerges:
    """Merges of a vocabulary: `pairs` (left id, right id, merged id) in the order of rank."""

    def __init__(self, pairs: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray):
        self.base = int(pairs.max(initial=0)) + 1
        keys = pairs[:, 0] * self.base + pairs[:, 1]
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank], pairs[:, 2]
        self.first_ids, self.last_ids = first_ids, last_ids
        self.by_pair = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs.tolist())}

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, shift: int) -> np.ndarray:
        """Rank and place of each pair in one number, NONE for pairs that do not merge; an id of -1 stands for none."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), (self.rank[at] << shift) | place, NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit bytes."""
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids = self.first_ids[raw]
        ids[ends[sizes > 0] - 1] = self.last_ids[raw[ends[sizes > 0] - 1]]
        levels = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        found = [b""] * len(words)
        for level in np.unique(levels[sizes > 0]):
            rows = np.flatnonzero((levels == level) & (sizes > 0))
            step = CELLS >> int(level) if 1 << level <= SIDE_BY_SIDE else 1
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                if 1 << level > SIDE_BY_SIDE:
                    found[some[0]] = self.merge_long(ids[ends[some[0]] - sizes[some[0]] : ends[some[0]]].tolist())
                    continue
                place = np.arange(1 << level)
                filled = place < sizes[some, None]
                symbols = np.full((len(some), (1 << level) + 1), -1, np.int64)
                symbols[:, :-1][filled] = ids[((ends - sizes)[some, None] + place)[filled]]
                self.merge(symbols, int(level))
                left = symbols >= 0
                joined, cuts = symbols[left].astype("<u4").tobytes(), np.cumsum([0, *left.sum(1) * 4]).tolist()
                for word, a, b in zip(some.tolist(), cuts, cuts[1:], strict=False):
                    found[word] = joined[a:b]
        return found

    def merge(self, symbols: np.ndarray, level: int) -> None:
        """Merge each row of `symbols` in place: 2**level ids and a last column of -1; merged-away places become -1."""
        width = 1 << level
        place = np.arange(width + 1)
        after, before = (np.tile(x, (len(symbols), 1)) for x in (np.minimum(place + 1, width), np.where(place, place - 1, width)))
        tree = np.full((len(symbols), 2 * width), NONE)
        tree[:, width:] = self.leaf(symbols[:, :-1], symbols[:, 1:], place[:-1], level)
        for n in (width >> i for i in range(1, level + 1)):
            tree[:, n : 2 * n] = np.minimum(tree[:, 2 * n : 4 * n : 2], tree[:, 2 * n + 1 : 4 * n : 2])
        rows = np.arange(len(symbols))
        while True:
            rows = rows[tree[rows, 1] < NONE]
            if not len(rows):
                return
            root = tree[rows, 1]
            left, new = root & (width - 1), self.merged[root >> level]
            right = after[rows, left]
            follower, leader = after[rows, right], before[rows, left]
            symbols[rows, left], symbols[rows, right] = new, -1
            after[rows, left], before[rows, follower] = follower, left
            tree[rows, width + right] = NONE
            tree[rows, width + left] = self.leaf(new, symbols[rows, follower], left, level)
            led = leader < width
            tree[rows[led], width + leader[led]] = self.leaf(symbols[rows[led], leader[led]], new[led], leader[led], level)
            for node in (width + right, width + left, width + np.where(led, leader, left)):
                for _ in range(level):
                    node >>= 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


    def merge_long(self, symbols: list[int]) -> bytes:
        """Ids of one long word."""
        n, width = len(symbols), 1 << (len(symbols) - 1).bit_length()
        after, before, tree = [*range(1, n + 1)], [*range(-1, n - 1)], [NONE] * (2 * width)
        pair = lambda i: self.by_pair.get((symbols[i], symbols[after[i]])) if i >= 0 and after[i] < n else None
        leaf = lambda i: (found[0] * width + i) if (found := pair(i)) else NONE
        tree[width : width + n] = map(leaf, range(n))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NONE:
            left = tree[1] % width
            right, symbols[left] = after[left], pair(left)[1]
            symbols[right], after[left] = -1, after[right]
            if after[left] < n:
                before[after[left]] = left
            for i in {right, left, max(before[left], 0)}:
                tree[width + i] = NONE if i == right else leaf(i)
                node = (width + i) >> 1
                while node:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
                    node >>= 1
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in lists of about BLOCK_CHARS characters; null becomes empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


class Vocabulary:
    """A BPE file of the `tokenizers` library, for byte-level words or for lower-cased words with an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, symbols = content["model"], byte_symbols()
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        self.merges = PairMerges(np.array(pairs, np.int64), np.array([ids[s] for s in symbols]), np.array([ids[s + end] for s in symbols]))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words, self.parts = WordIds(lambda new: self.merges.encode([w.encode() for w in new])), WordIds(self._encode_parts)
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if not end} | {i: s.encode() for s, i in self.special.items()}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that a space precedes."""
        split = [BYTE_LEVEL_WORDS.findall(" " + p) for p in parts]
        self.words.learn({w for words in split for w in words})
        return [self.words.join(words) for words in split]

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of many texts together."""
        words, parts = set(), set()
        for text in texts:
            if any(s + " " in text for s in SPACES):
                words.update(BYTE_LEVEL_WORDS.findall(text))
            else:
                first, *others = text.split(" ")
                words.update(BYTE_LEVEL_WORDS.findall(first))
                parts.update(others)
        self.words.learn(words)
        self.parts.learn(parts)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text."""
        for block in blocks(texts):
            self.learn(block)
            yield from map(self.encode, block)

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens. White space other than single spaces before a word may belong to a run
        that must be split as a whole; elsewhere each part between spaces stands for itself."""
        if any(s + " " in text for s in SPACES):
            return self.words.join(BYTE_LEVEL_WORDS.findall(text))
        first, *parts = text.split(" ")
        return self.words.join(BYTE_LEVEL_WORDS.findall(first)) + self.parts.join(parts)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes."""
        text = text or ""
        if not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(self.special[t].to_bytes(4, "little") if t in self.special else self._encode_plain(t) for t in self.special_split.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


#: Latin letters. Such a word is one to the tokenizer too.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
WORDS_TOGETHER = 200
#: Marks between a letter or digit and a space or the end. They are split off, so that a word is remembered once and not with
#: each run of marks. No special token holds any of them.
CLOSING_MARKS = re.compile(r"[.,;:!?#*$%&](?<=[^\W_].)[.,;:!?#*$%&]*+(?![^ ])")


class LowerCaseVocabulary:
    """A BPE file whose tokenizer lower-cases texts and drops white space, so that no token spans it.

    The library can thus encode each distinct part between spaces once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self.encode_batch = lambda new: [e.ids for e in library.encode_batch_fast(new, add_special_tokens=False)]
        # Lower-case letters between spaces need neither normalising nor splitting by a regular expression.
        words = Tokenizer(library.model)
        words.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.encode_words = lambda text: np.array(words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        self.special = [t.content.lower() for t in library.get_added_tokens_decoder().values()]
        tokens, end = library.get_vocab(), library.model.end_of_word_suffix
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(end)]] = True
        self.parts = WordIds(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Plain words are encoded many at a time and told apart by the tokens that end a word; other parts one by one."""
        plain, others = [], []
        for part in parts:
            (plain if PLAIN_WORD.fullmatch(part) else others).append(part)
        found = {part: np.array(ids, "<u4").tobytes() for part, ids in zip(others, self.encode_batch(others), strict=True)}
        for words in (plain[i : i + WORDS_TOGETHER] for i in range(0, len(plain), WORDS_TOGETHER)):
            ids = self.encode_words(" ".join(words).lower())
            stops = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            ids = ids.tobytes()
            found.update((w, ids[a:b]) for w, a, b in zip(words, [0, *stops], stops, strict=False))
        return [found[part] for part in parts]

    def lower_case(self, text: str) -> str:
        """The text in lower case, so that a word is remembered once, unless that could change its ids: where letters and marks
        combine differently in lower case, at the end of Greek words, and if it makes a special token."""
        lower = text.lower()
        same = "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower) and not any(s in lower for s in self.special)
        return lower if same else text

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes."""
        for block in blocks(texts):
            split = [CLOSING_MARKS.sub(r" \g<0>", self.lower_case(text).replace("\n", " ")).split(" ") for text in block]
            self.parts.learn(set().union(*split))
            yield from map(self.parts.join, split)


@lru_cache(maxsize=2)
def lower_case_vocabulary(path: str) -> LowerCaseVocabulary:
    return LowerCaseVocabulary(path)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """`documents` with `n_tokens` and the SHA-256 of the ids and of the text decoded from them.

    `path` is a byte-level vocabulary file that every executor can open. Columns with the new names are replaced.
    """

    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = vocabulary(path)
        for texts in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(words.decode(ids).encode()).hexdigest()) for ids in words.encode_all(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    found = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return documents.withColumn("_ids", found).withColumns({n: F.col(f"_ids.{n}") for n in names}).drop("_ids")
