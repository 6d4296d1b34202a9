"""Exported monthly history files: CSV records from stored lines, typed history rows and the quarantine.

Input: one row per file line ``(bestand, regelnr, regel)``. Files are comma separated with '"' quoting; a quote
left open at the end of a line continues the field (and the record) on the next line, so records are found by a
scan of the quote state over each file's lines in order.

The scan is done without putting a whole file into one task. Each line is a function of the state at its start
(outside or inside a quoted field) to the state at its end; composing those functions is associative, so the
scan runs in two levels: per block of ``block_size`` consecutive lines (window partitions of bounded size), then
per file over the block summaries (one row per block). Only lines of records that span several lines are
grouped; a record spans lines only while a quote is open.

Fields are split and unquoted once per record, in Arrow batches, by the usual lenient CSV reading: a field
starting with '"' is quoted ('""' is a literal quote, text after the closing quote is kept as is, an unclosed
quote runs to the end of the record); any other field runs to the next comma with quotes taken literally.
"""

from __future__ import annotations

import csv
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginledger.functions.text import PLAIN_DECIMAL, PLAIN_INTEGER, PY_WHITESPACE
from marginledger.llm.storage import stored
from marginledger.schemas import HISTORY_COLUMNS

# One CSV field at its start: quoted (closed, with literal tail), unquoted, or empty.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^,"][^,]*+|)'
# The text ends inside a quoted field (the record continues on the next line).
_ENDS_OPEN = r'(?s)^(?:' + _FIELD + r',)*+"(?:[^"]++|"")*+$'
# A field's quoted part, its tail or unquoted text, and the delimiter after it.
_PARTS = re.compile(r'(?:"((?:[^"]++|"")*+)"?)?([^,]*+)(,?)')

# The csv module reads records up to this length in the same way, but not those with line ends outside quotes.
_SHORT, _LINE_ENDS = 100_000, re.compile("[\r\n\0]")

MIN_FIELDS = 25
BOM = "\ufeff"

# History columns filled from the 25 positional fields: (column, field index, parser).
_TEXT, _INT, _NUM = "text", "int", "num"
FIELD_MAP = [
    ("vestigingseenheidreferentieid", 1, _TEXT),
    ("wgnr_omzet", 2, _INT),
    ("klantreferentieid", 3, _TEXT),
    ("klantnaam", 4, _TEXT),
    ("persoonreferentieid", 5, _TEXT),
    ("familienaam", 6, _TEXT),
    ("sektie_origineel", 7, _TEXT),
    ("type_origineel", 8, _INT),
    ("jobstudent_flag", 9, _INT),
    ("loonkost", 10, _NUM),
    ("bruto_loon", 11, _NUM),
    ("provisies", 12, _NUM),
    ("rszwerkgeversbijdragen", 13, _NUM),
    ("rsz_andere", 14, _NUM),
    ("bvvrijstellingen", 15, _NUM),
    ("kost", 16, _NUM),
    ("omzet_gefactureerd", 17, _NUM),
    ("marge", 18, _NUM),
    ("margeprocent", 19, _NUM),
    ("up_kost", 20, _NUM),
    ("up_omzet", 21, _NUM),
    ("ou_kost", 22, _NUM),
    ("ou_omzet", 23, _NUM),
    ("verloonde_uren", 24, _NUM),
]
# History columns the export format does not carry.
ABSENT_TEXT = ["voornaam"]
ABSENT_NUMBERS = ["werkuitkering", "rszverminderingen", "omzet_te_factureren"]


def _ends_open(text: Column) -> Column:
    return text.rlike(_ENDS_OPEN)


def _apply(start_inside: Column, when_out: Column, when_in: Column) -> Column:
    return F.when(start_inside, when_in).otherwise(when_out)


def _prefix_state(order_col: str, partition: list[str], is_const: Column, const_value: Column,
                  is_swap: Column) -> tuple[Column, Column, Column]:
    """Composition of the state functions of all earlier rows in the partition, as (has_const, value, flip).

    A row's function is constant (it ends in one state whatever the start), identity or swap. The composition of
    earlier rows is: the last constant row's value, flipped once per swap after it; or, without a constant row,
    the start state flipped once per swap.
    """
    upto = Window.partitionBy(*partition).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*partition).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    swaps_upto = F.sum(is_swap.cast("int")).over(upto)
    swaps_before = swaps_upto - is_swap.cast("int")
    last_const = F.last(F.when(is_const, const_value), ignorenulls=True).over(before)
    swaps_at_last_const = F.last(F.when(is_const, swaps_upto), ignorenulls=True).over(before)
    has_const = last_const.isNotNull()
    flips = F.when(has_const, swaps_before - swaps_at_last_const).otherwise(swaps_before)
    return has_const, F.coalesce(last_const, F.lit(False)), (flips % 2) == 1


def _compose(has_const: Column, value: Column, flip: Column, start: Column) -> Column:
    base = F.when(has_const, value).otherwise(start)
    return F.when(flip, ~base).otherwise(base)


def records(lines: DataFrame, block_size: int = 4096) -> DataFrame:
    """CSV records of every file: ``(bestand, regelnr, text, raw)``, regelnr being the record's first line.

    ``text`` is the record with a leading byte-order mark of the file removed; ``raw`` is the stored line text
    (lines joined by '\\n' for a record over several lines).
    """
    text = F.when(F.col("regelnr") == 1, F.regexp_replace("regel", "^" + BOM, "")).otherwise(F.col("regel"))
    ln = lines.select(
        "bestand",
        "regelnr",
        text.alias("text"),
        F.col("regel").alias("raw"),
        F.floor((F.col("regelnr") - 1) / block_size).alias("_block"),
    )
    ln = ln.withColumn("_o", _ends_open(F.col("text"))).withColumn(
        "_i", _ends_open(F.concat(F.lit('"'), F.col("text")))
    )
    is_const = F.col("_o") == F.col("_i")
    is_swap = F.col("_o") & ~F.col("_i")
    has_c, val, flip = _prefix_state("regelnr", ["bestand", "_block"], is_const, F.col("_o"), is_swap)
    # Stored, as every step below reads the lines again.
    ln = stored(ln.withColumn("_hc", has_c).withColumn("_v", val).withColumn("_f", flip))

    # Block summary: the composition of all its lines, evaluated for both start states.
    last = F.max_by(F.struct("_hc", "_v", "_f", "_o", "_i"), F.col("regelnr"))
    blocks = ln.groupBy("bestand", "_block").agg(last.alias("_last"))

    def block_end(start: Column) -> Column:
        s = _compose(F.col("_last._hc"), F.col("_last._v"), F.col("_last._f"), start)
        return _apply(s, F.col("_last._o"), F.col("_last._i"))

    blocks = blocks.select("bestand", "_block", block_end(F.lit(False)).alias("_b0"),
                           block_end(F.lit(True)).alias("_b1"))
    b_const = F.col("_b0") == F.col("_b1")
    b_swap = F.col("_b0") & ~F.col("_b1")
    bh, bv, bf = _prefix_state("_block", ["bestand"], b_const, F.col("_b0"), b_swap)
    blocks = blocks.select("bestand", "_block", _compose(bh, bv, bf, F.lit(False)).alias("_block_start"))

    ln = ln.join(blocks, ["bestand", "_block"], "left")
    inside = _compose(F.col("_hc"), F.col("_v"), F.col("_f"), F.col("_block_start"))
    ln = ln.withColumn("_in_start", inside).withColumn("_in_end", _apply(inside, F.col("_o"), F.col("_i")))

    single = ln.where(~F.col("_in_start") & ~F.col("_in_end")).select("bestand", "regelnr", "text", "raw")
    spanning = ln.where(F.col("_in_start") | F.col("_in_end"))
    # First line of the record of each spanning line: the last line starting outside quotes, within the block
    # or, failing that, in an earlier block of the file.
    upto = Window.partitionBy("bestand", "_block").orderBy("regelnr").rowsBetween(Window.unboundedPreceding, 0)
    starts = ln.select("bestand", "_block", "regelnr", "_in_start").withColumn(
        "_start_in_block", F.last(F.when(~F.col("_in_start"), F.col("regelnr")), ignorenulls=True).over(upto)
    )
    earlier = (
        starts.groupBy("bestand", "_block")
        .agg(F.max(F.when(~F.col("_in_start"), F.col("regelnr"))).alias("_last_start"))
        .withColumn(
            "_start_before",
            F.max("_last_start").over(
                Window.partitionBy("bestand").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("bestand", "_block", "_start_before")
    )
    owner = starts.join(earlier, ["bestand", "_block"], "left").select(
        "bestand", "regelnr", F.coalesce("_start_in_block", "_start_before").alias("_record")
    )
    parts = spanning.join(owner, ["bestand", "regelnr"], "left")
    # Lines before any record start can only occur if the file starts inside quotes; they form their own record.
    parts = parts.withColumn("_record", F.coalesce("_record", F.col("regelnr")))
    joined = parts.groupBy("bestand", "_record").agg(
        F.array_sort(F.collect_list(F.struct("regelnr", "text", "raw"))).alias("_lines")
    )
    multi = joined.select(
        "bestand",
        F.col("_record").alias("regelnr"),
        F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("text"),
        F.array_join(F.transform("_lines", lambda x: x["raw"]), "\n").alias("raw"),
    )
    return single.unionByName(multi)


def record_fields(text: str | None) -> list[str] | None:
    """The unquoted fields of one record."""
    if text is None or '"' not in text:
        return text if text is None else text.split(",")
    if len(text) <= _SHORT and not _LINE_ENDS.search(text):
        return next(csv.reader((text,)))
    fields, at, more = [], 0, True
    while more:
        found = _PARTS.match(text, at)
        quoted, tail, more = found.groups()
        fields.append((quoted or "").replace('""', '"') + tail)
        at = found.end()
    return fields


def split_fields(text: Column) -> Column:
    """The CSV fields of a record as an array of unquoted strings.

    Marked as nondeterministic so that Spark doesn't split again for every filter on the fields.
    """
    return F.pandas_udf(lambda texts: texts.map(record_fields), "array<string>").asNondeterministic()(text)


def _month_text(first_field: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(first_field, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", ""), '^"+|"+$', ""
    )


def with_fields(recs: DataFrame) -> DataFrame:
    """Records with their fields and the data-record verdict (>= 25 fields, first field six digits)."""
    if "_is_data" in recs.columns:
        return recs
    out = recs.withColumn("_fields", split_fields(F.col("text")))
    month = _month_text(F.get(F.col("_fields"), 0))
    return out.withColumn("_month", month).withColumn(
        "_is_data", (F.size("_fields") >= MIN_FIELDS) & month.rlike("^[0-9]{6}$")
    )


def _numbers(texts: pa.Array) -> pa.Array:
    plain = pc.replace_substring(pc.replace_substring(texts, " ", ""), ",", ".")
    plain = pc.if_else(pc.match_substring_regex(plain, PLAIN_DECIMAL), pc.utf8_ltrim(plain, characters="+"), pa.scalar(None, plain.type))
    if (pc.max(pc.utf8_length(plain)).as_py() or 0) > 300:  # may be infinite, which Arrow refuses to read
        return pa.array([n and float(n) for n in plain.to_pylist()], pa.float64())
    return plain.cast(pa.float64())


def cell_values(fields: pa.Array) -> pa.Array:
    """Each mapped cell as cleaned text (edge white space, then quotes removed; NULL if empty) and, where it is a plain decimal, as a number.

    Works on whole columns of a batch, as rows of lists would cost more to hand over than to read.
    """
    found = {}
    for name, place, kind in FIELD_MAP:
        text = pc.utf8_trim(pc.utf8_trim_whitespace(pc.list_element(fields, place)), characters='"')
        text = pc.if_else(pc.equal(text, ""), pa.scalar(None, text.type), text)
        if kind != _NUM:
            found[f"{name}_text"] = text
        if kind != _TEXT:
            found[f"{name}_number"] = _numbers(text)
    return pa.StructArray.from_arrays(list(found.values()), names=list(found))


CELLS = ", ".join(f"{n}_{t}" for n, _, kind in FIELD_MAP for t, other in (("text string", _NUM), ("number double", _TEXT)) if kind != other)


def typed_history(recs: DataFrame) -> DataFrame:
    """Typed history ledger rows of the data records (repeats kept, fields past 25 ignored)."""
    data = with_fields(recs).where(F.col("_is_data"))
    cells = F.arrow_udf(cell_values, CELLS).asNondeterministic()
    normalised = data.select("_month", cells("_fields").alias("_cells"))

    def text(name: str) -> Column:
        return F.col(f"_cells.{name}_text")

    def number(name: str) -> Column:
        return F.col(f"_cells.{name}_number")

    def integer(name: str) -> Column:
        return F.when(text(name).rlike(PLAIN_INTEGER), text(name).try_cast("int")).otherwise(number(name).try_cast("int"))

    cols = {
        "jaar": F.substring("_month", 1, 4).try_cast("int"),
        "maand": F.substring("_month", 5, 2).try_cast("int"),
        "week": F.lit(None).cast("int"),
    }
    cols["kwartaal"] = F.floor((cols["maand"] - 1) / 3).cast("int") + 1
    for name, _, kind in FIELD_MAP:
        cols[name] = text(name) if kind == _TEXT else integer(name) if kind == _INT else number(name)
    for name in ABSENT_TEXT:
        cols[name] = F.lit(None).cast("string")
    for name in ABSENT_NUMBERS:
        cols[name] = F.lit(None).cast("double")
    typed = normalised.select(*[cols[c].alias(c) for c in HISTORY_COLUMNS if c not in ("gepresteerde_uren", "margeperuur")])
    uren = F.col("verloonde_uren")
    typed = typed.withColumn(
        "gepresteerde_uren", F.coalesce(F.col("up_kost"), F.lit(0.0)) + F.coalesce(F.col("ou_kost"), F.lit(0.0))
    ).withColumn(
        "margeperuur",
        F.when(F.col("marge").isNotNull() & uren.isNotNull() & (uren != 0), F.round(F.col("marge") / uren, 2)),
    )
    return typed.select(*HISTORY_COLUMNS)


def quarantine(recs: DataFrame) -> DataFrame:
    """Records the import skips (too few fields, or no six-digit month): headers, blank and broken lines."""
    return with_fields(recs).where(~F.col("_is_data")).select("bestand", "regelnr", F.col("raw").alias("regel"))
