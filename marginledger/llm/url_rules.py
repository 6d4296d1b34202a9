"""Allow and block rules for page addresses, looked up in a memory-mapped array of sorted digests.

A rule is a host and the beginning of a path, such as `example.org/es/`. It fits its host and all subdomains if the
address's path starts with the rule's; of several fitting rules the longest decides, then the one with the longer host.

The rules are kept in one file: ascending 64-bit xxhash keys, and the full rule strings. Tasks map the file into memory
and search for all candidates of a batch at once; a candidate counts only if the stored string equals it, so colliding
digests do no harm. The file is as large as the rule list, which the caller holds in memory, whatever the number of pages.

Addresses that are null or lack `://` have an empty host and path and fit no rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginledger.llm.storage import shared_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host, slash + path


def digest_file(rules: Mapping[str, str]) -> bytes:
    """Counts, digests, offsets, lengths of rule paths and hosts, and strings of a map from rule to verdict."""
    order = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in rules)
    entries = [f"{rule}\n{rules[rule]}".encode() for _, rule in order]
    lengths = sorted({len(split_rule(rule)[1]) for rule in rules}, reverse=True)
    hosts = max((len(split_rule(rule)[0]) for rule in rules), default=0)
    arrays = [
        np.array([len(order), len(lengths), hosts], np.uint64),
        np.array([digest for digest, _ in order], np.uint64),
        np.cumsum([0, *map(len, entries)]).astype(np.uint64),
        np.array(lengths, np.uint64),
    ]
    return b"".join([*(a.tobytes() for a in arrays), *entries])


class DigestArray:
    """The file of `digest_file`, mapped into memory."""

    def __init__(self, path: str | Path):
        self.raw = np.memmap(path, np.uint8, "r")
        n, n_lengths, self.longest_host = (int(x) for x in self.raw[:24].view(np.uint64))
        ends = np.cumsum([24, 8 * n, 8 * (n + 1), 8 * n_lengths])
        self.digests, self.offsets, lengths = (self.raw[a:b].view(np.uint64) for a, b in zip(ends[:-1], ends[1:], strict=True))
        self.path_lengths, self.entries = [int(x) for x in lengths], int(ends[-1])

    def candidates(self, host: str, path: str) -> list[str]:
        """All rules that could fit, longest first."""
        parts = host.split(".")
        names = [host] if len(host) <= self.longest_host else []
        rest = len(host)
        for part in parts[:-1]:
            rest -= len(part) + 1
            if rest <= self.longest_host:
                names.append(host[len(host) - rest :])
        pairs = [(name, path[:n]) for name in names for n in self.path_lengths if n <= len(path)]
        return [name + start for name, start in sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), -len(p[0])))]

    def find(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """The deciding rule and its verdict for each address, or a pair of None."""
        found: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        tried = [(i, c) for i, (host, path) in enumerate(zip(hosts, paths, strict=True)) if host for c in self.candidates(host, path)]
        keys = np.array([xxhash.xxh64_intdigest(c) for _, c in tried], np.uint64)
        first, last = (np.searchsorted(self.digests, keys, side) for side in ("left", "right"))
        for k in np.flatnonzero(first < last):
            i, candidate = tried[k]
            for at in range(first[k], last[k]) if found[i][0] is None else ():
                start, end = self.offsets[at : at + 2]
                rule, verdict = bytes(self.raw[self.entries + int(start) : self.entries + int(end)]).decode().split("\n")
                if rule == candidate:
                    found[i] = rule, verdict
        return found


@lru_cache(maxsize=8)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def ship_rules(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Write the rules to the shared folder and have Spark bring the file to every executor; returns its name."""
    jvm, target = spark.sparkContext._jvm, shared_path(spark, "url-rules")
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(digest_file(rules))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return target.rpartition("/")[2]


def judged_urls(pages: DataFrame, rules: Mapping[str, str], otherwise: str = "allow") -> DataFrame:
    """`pages` (url) with `host`, `path`, `rule` (null if none fits) and `verdict`: the rule's, else `otherwise`.

    `rules` maps each rule to its verdict. Columns with the names of the new ones are replaced.
    """
    name = ship_rules(pages.sparkSession, rules)

    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_mapped(name).find(hosts.tolist(), paths.tolist()), columns=["rule", "verdict"])

    split = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    found = split.withColumn("_found", F.pandas_udf(find, "rule string, verdict string")("host", "path"))
    return found.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(otherwise))}).drop("_found")
