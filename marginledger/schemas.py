"""Declared schemas of the raw inputs and column contracts of the ledgers.

Nothing is inferred: every scan uses these StructTypes and every stored ledger is checked against its column list.
Column names stay in the source system's language because they are the output contract.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()
DBL = T.DoubleType()
AMOUNT = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "loonregels": _struct(("bron", S), ("contractreferentieid", S), ("datum", D), ("bedrag", AMOUNT), ("code", S)),
    "arbeidstijd": _struct(
        ("contractreferentieid", S), ("datum", D), ("code", S), ("werknemerskengetal", S), ("aantal", AMOUNT)
    ),
    "arbeidstijdtypes": _struct(
        ("code", S), ("werknemerkengetal", S), ("geldigvan", D), ("geldigtot", D), ("eigenschappen", S)
    ),
    "contracten": _struct(
        ("contractreferentieid", S),
        ("persoonreferentieid", S),
        ("werkgeverreferentieid", S),
        ("vestigingseenheidreferentieid", S),
        ("werknemerskengetal", S),
        ("werkgeverscategorie", S),
        ("aanvangsdatum", D),
        ("lastmodified", TS),
    ),
    "personen": _struct(
        ("referentieid", S), ("voornaam", S), ("familienaam", S), ("aanvangsdatum", D), ("lastmodified", TS)
    ),
    "facturen": _struct(
        ("contractreferentieid", S),
        ("persoonreferentieid", S),
        ("klantreferentieid", S),
        ("prestatiedatum", D),
        ("bedrag", AMOUNT),
    ),
    "te_factureren": _struct(
        ("persoonreferentieid", S), ("klantreferentieid", S), ("prestatiedatum", D), ("bedrag", AMOUNT)
    ),
    "klant": _struct(("referentieid", S), ("naam", S)),
    "historiek_regels": _struct(("bestand", S), ("regelnr", L), ("regel", S)),
    "uren_extern": _struct(("jaar", S), ("week", S), ("segment", S), ("uren", S)),
    "sektie_map": _struct(("volgnr", I), ("sektie_origineel", S), ("werknemerskengetal", S), ("omschrijving", S)),
    "klant_beslissingen": _struct(
        ("beslissing_id", L),
        ("historiek_klantref", S),
        ("klantreferentieid", S),
        ("canonieke_naam", S),
        ("soort", S),
        ("beslist_op", TS),
    ),
}

# The eight measures of the daily ledger, in contract order.
DAILY_MEASURES = [
    "loonkost",
    "werkuitkering",
    "bvvrijstellingen",
    "rszwerkgeversbijdragen",
    "rszverminderingen",
    "provisies",
    "omzet",
    "verloonde_uren",
]

# Attributes a daily ledger row takes from the current contract and person versions.
DAILY_ATTRIBUTES = [
    "werkgeverreferentieid",
    "vestigingseenheidreferentieid",
    "werknemerskengetal",
    "werkgeverscategorie",
    "persoonreferentieid",
    "voornaam",
    "familienaam",
]

CALENDAR = ["jaar", "kwartaal", "maand", "week"]

DAILY_KEY = DAILY_ATTRIBUTES + CALENDAR + ["datum"]
DAILY_COLUMNS = DAILY_KEY + DAILY_MEASURES + ["kost", "marge", "margeperuur", "margeprocent"]

# The six cost parts of a ledger row.
COST_PARTS = [
    "loonkost",
    "werkuitkering",
    "bvvrijstellingen",
    "rszwerkgeversbijdragen",
    "rszverminderingen",
    "provisies",
]

# The weekly live ledger: ten key columns and twelve measures (22 columns, the stored contract).
LIVE_KEY = [
    "jaar",
    "kwartaal",
    "maand",
    "week",
    "vestigingseenheidreferentieid",
    "klantreferentieid",
    "klantnaam",
    "persoonreferentieid",
    "familienaam",
    "voornaam",
]
LIVE_MEASURES = COST_PARTS + [
    "omzet_gefactureerd",
    "omzet_te_factureren",
    "kost",
    "verloonde_uren",
    "marge",
    "margeperuur",
]
LIVE_COLUMNS = LIVE_KEY + LIVE_MEASURES

LIVE_SCHEMA = T.StructType(
    [T.StructField(c, I if c in CALENDAR else S, True) for c in LIVE_KEY]
    + [T.StructField(c, DBL, True) for c in LIVE_MEASURES]
)

# The typed history ledger (monthly grain, week always NULL), in contract order.
HISTORY_SCHEMA = _struct(
    ("jaar", I),
    ("kwartaal", I),
    ("maand", I),
    ("week", I),
    ("vestigingseenheidreferentieid", S),
    ("wgnr_omzet", I),
    ("klantreferentieid", S),
    ("klantnaam", S),
    ("persoonreferentieid", S),
    ("familienaam", S),
    ("sektie_origineel", S),
    ("type_origineel", I),
    ("jobstudent_flag", I),
    ("loonkost", DBL),
    ("bruto_loon", DBL),
    ("provisies", DBL),
    ("rszwerkgeversbijdragen", DBL),
    ("rsz_andere", DBL),
    ("bvvrijstellingen", DBL),
    ("kost", DBL),
    ("omzet_gefactureerd", DBL),
    ("marge", DBL),
    ("margeprocent", DBL),
    ("up_kost", DBL),
    ("up_omzet", DBL),
    ("ou_kost", DBL),
    ("ou_omzet", DBL),
    ("verloonde_uren", DBL),
    ("voornaam", S),
    ("werkuitkering", DBL),
    ("rszverminderingen", DBL),
    ("omzet_te_factureren", DBL),
    ("gepresteerde_uren", DBL),
    ("margeperuur", DBL),
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

# The conformed ledger: live columns plus the category, original code, worked hours and origin.
CONFORMED_COLUMNS = LIVE_COLUMNS + ["werknemerskengetal", "sektie_origineel", "gepresteerde_uren", "bron"]

# Export column order: the 22 ledger columns then the origin.
EXPORT_COLUMNS = LIVE_COLUMNS + ["bron"]


def check_columns(df_columns: list[str], expected: list[str], what: str) -> None:
    """Fail unless the column *set* equals the contract; order is fixed by the caller's select."""
    missing = [c for c in expected if c not in df_columns]
    extra = [c for c in df_columns if c not in expected]
    if missing or extra:
        raise ValueError(f"{what}: column contract broken; missing={missing} extra={extra}")
