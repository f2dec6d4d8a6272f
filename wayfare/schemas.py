"""Declared schemas of every input and output, and warehouse table DDL.

Raw inputs are always read with these schemas, never inferred, so a changed
upstream file fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
SCORE = T.DecimalType(8, 5)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw admission records as delivered in the monthly files. Every number is a
# double, as the source format gives it, including ids and codes.
RAW_ARRIVALS = _struct(
    [
        ("cicid", D),
        ("i94yr", D),
        ("i94mon", D),
        ("i94cit", D),
        ("i94res", D),
        ("i94port", S),
        ("arrdate", D),
        ("i94mode", D),
        ("i94addr", S),
        ("depdate", D),
        ("i94bir", D),
        ("i94visa", D),
        ("count", D),
        ("dtadfile", S),
        ("visapost", S),
        ("occup", S),
        ("entdepa", S),
        ("entdepd", S),
        ("entdepu", S),
        ("matflag", S),
        ("biryear", D),
        ("dtaddto", S),
        ("gender", S),
        ("insnum", S),
        ("airline", S),
        ("admnum", D),
        ("fltno", S),
        ("visatype", S),
    ]
)

COUNTRY_CODES = _struct([("id", I), ("country", S)])

SCORE_COLUMNS = [
    "happiness_score",
    "lower_confidence",
    "upper_confidence",
    "economy",
    "family",
    "health",
    "freedom",
    "trust_on_gov",
    "generosity",
    "dystopia",
]

HAPPINESS_REPORT = _struct(
    [("country", S), ("region", S), ("happiness_rank", I)]
    + [(c, SCORE) for c in SCORE_COLUMNS]
)

TRAVEL_MODES = _struct([("id", I), ("mode", S)])
VISA_PURPOSES = _struct([("id", I), ("visa", S)])

# Passengers as carriers report them before arrival, one row per passenger and trip.
PASSENGER_LISTS = _struct(
    [("passenger_id", T.LongType()), ("given_name", S), ("family_name", S), ("birth_date", S), ("gender", S)]
    + [("citizenship", I), ("arrdate", I), ("document_no", S)]
)

# Cleaned arrival fact: ten columns, one row per raw row passing the rules.
FACT = _struct(
    [
        ("id", I),
        ("arrival_date", T.DateType()),
        ("departure_date", T.DateType()),
        ("arrival_country", I),
        ("age", I),
        ("gender", S),
        ("visa_type", I),
        ("mode", I),
        ("airline", S),
        ("duration", I),
    ]
)

HAPPINESS_DIM = _struct(
    [("id", I), ("country", S), ("region", S), ("happiness_score", SCORE), ("economy", SCORE)]
)

# Denormalized, labelled arrivals: the fact joined to its three dimensions.
RESULT = _struct(
    [
        ("id", I),
        ("arrival_date", T.DateType()),
        ("departure_date", T.DateType()),
        ("arrival_country", I),
        ("age", I),
        ("gender", S),
        ("visa", S),
        ("mode", S),
        ("airline", S),
        ("duration", I),
        ("country", S),
        ("region", S),
    ]
)

# One flat search document per labelled arrival.
DOCUMENT = _struct(
    [
        ("id", I),
        ("arrival_date", S),
        ("departure_date", S),
        ("age", I),
        ("gender", S),
        ("visa", S),
        ("mode", S),
        ("airline", S),
        ("duration", I),
        ("country", S),
        ("region", S),
        ("happiness_score", D),
        ("economy", D),
        ("is_more_happy", S),
        ("is_better_economy", S),
        ("day", I),
    ]
)

# Warehouse tables with their declared text lengths. Text longer than the
# declared length is rejected on load rather than truncated.
TABLE_DDL: dict[str, str] = {
    "country": "id INT, country VARCHAR(50)",
    "happiness": (
        "country VARCHAR(30), region VARCHAR(50), happiness_rank INT, "
        + ", ".join(f"{c} DECIMAL(8,5)" for c in SCORE_COLUMNS)
    ),
    "mode_dim": "id INT, mode VARCHAR(20)",
    "visa_dim": "id INT, visa VARCHAR(20)",
    "happiness_dim": (
        "id INT, country VARCHAR(80), region VARCHAR(80), "
        "happiness_score DECIMAL(8,5), economy DECIMAL(8,5)"
    ),
    "immigration_fact": (
        "id INT, arrival_date DATE, departure_date DATE, arrival_country INT, age INT, "
        "gender VARCHAR(1), visa_type INT, mode INT, airline VARCHAR(5), duration INT"
    ),
}

# Character limits of the text columns above, by (table, column).
TEXT_LIMITS: dict[tuple[str, str], int] = {
    ("immigration_fact", "gender"): 1,
    ("immigration_fact", "airline"): 5,
    ("country", "country"): 50,
    ("happiness", "country"): 30,
    ("happiness", "region"): 50,
    ("happiness_dim", "country"): 80,
    ("happiness_dim", "region"): 80,
    ("mode_dim", "mode"): 20,
    ("visa_dim", "visa"): 20,
}

# Column order of each lookup source, bound by position when loading files.
LOOKUP_SOURCES: dict[str, T.StructType] = {
    "country": COUNTRY_CODES,
    "happiness": HAPPINESS_REPORT,
    "mode_dim": TRAVEL_MODES,
    "visa_dim": VISA_PURPOSES,
}

