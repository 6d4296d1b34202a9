"""Quality rules for texts, and verdicts on the hosts that the texts come from.

Each text is judged by plain counts: too few words, or too many words in repeated three-word windows. A host's share of
failing texts is shrunk towards that of all hosts by a beta prior, whose two parameters are estimated from the spread of
the hosts' shares; a host with few texts is thus judged mostly by the prior. Texts of hosts whose shrunk share exceeds
`MAX_HOST_FAILURE` are dropped even if they pass themselves.

Everything runs in Spark's own functions. Null texts count as empty. Texts without a host form a host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.llm.storage import stored

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: More than half of a host's texts must be expected to fail before all of them are dropped.
MAX_HOST_FAILURE = 0.5
#: Rows that a host's verdict is copied to, so that no single task joins all texts of a large host.
SALTS = 32


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def window_digests(words: Column) -> Column:
    """Digests and places of all three-word windows, in the order of the digests."""
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("digest"), i.alias("place"))
    return F.when(F.size(words) > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)))


def repeated_words(digests: Column) -> Column:
    """Words in three-word windows that occur twice or more, from `window_digests`.

    A window is repeated if a neighbour in the order of digests equals it. A place covers three words, less those that
    the repeated place before it covers already.
    """
    repeated = F.filter(digests, lambda x, i: (F.get(digests, i - 1)["digest"] == x["digest"]) | (F.coalesce(F.get(digests, i + 1)["digest"] == x["digest"], F.lit(False))))
    places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last"))
    covered = F.aggregate(places, start, lambda sofar, place: F.struct((sofar["words"] + F.least(F.lit(3), place - sofar["last"])).alias("words"), place.alias("last")), lambda sofar: sofar["words"])
    return F.coalesce(covered, F.lit(0).cast("long"))


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, host, the counts and `base_failed` of `documents` (doc_id, text, source)."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", F.col("source").alias("host"), text.alias("text"), words_of(text).alias("words"))
    counted = words.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        window_digests(F.col("words")).alias("digests"),
    ).withColumn("n_repeat_words", repeated_words(F.col("digests")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.drop("digests").withColumn("base_failed", failed)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (the sum of both parameters) of the prior, from `hosts` (texts, failures).

    The strength follows from how much more the hosts' shares vary than chance alone would make them (the moment
    estimate of the correlation within hosts).
    """
    n, f = F.col("texts").cast("double"), F.col("failures").cast("double")
    row = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(n * n).alias("n2"), F.sum(f * f / n).alias("f2")).first()
    if not row["f"] or row["f"] == row["n"] or row["hosts"] < 2:
        return (row["f"] or 0.0) / (row["n"] or 1.0), 1.0
    mean = row["f"] / row["n"]
    chance = mean * (1 - mean)
    between = (row["f2"] - mean**2 * row["n"] - (row["hosts"] - 1) * chance) / (row["n"] - row["n2"] / row["n"])
    correlation = min(max(between / chance, 1e-6), 1 - 1e-6)
    return mean, 1 / correlation - 1


def host_verdicts(documents: DataFrame) -> DataFrame:
    """`text_counts` of every document with its host's shrunk share of failures and `kept`."""
    counts = stored(text_counts(documents))
    hosts = counts.groupBy("host").agg(F.count("*").alias("texts"), F.count_if("base_failed").alias("failures"))
    mean, strength = beta_prior(hosts)
    shrunk = hosts.select(F.col("host").alias("_host"), ((F.col("failures") + mean * strength) / (F.col("texts") + strength)).alias("host_failure"))
    salted = shrunk.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = counts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    joined = dealt.join(salted, (F.col("salt") == F.col("_salt")) & F.col("host").eqNullSafe(F.col("_host")), "left")
    return joined.drop("salt", "_salt", "_host").withColumn("kept", ~F.col("base_failed") & (F.col("host_failure") <= MAX_HOST_FAILURE))
