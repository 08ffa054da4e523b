"""Line-level operators: classify, split and audit raw cruise lines.

Input everywhere is a DataFrame of delivered lines ``(file_name, line_no,
line)``. All operators here are narrow (no shuffle): they run inside the scan
stage, one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.functions.geo import cast_time

BLANK, HEADER, RECORD = "blank", "header", "record"


def line_kind(text: Column, station: str = T.STATION_PATTERN) -> Column:
    return (
        F.when(T.is_blank(text), F.lit(BLANK))
        .when(T.is_header(text, station), F.lit(HEADER))
        .otherwise(F.lit(RECORD))
    )


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (one trailing CR removed) and ``kind`` (blank, header, record).

    The stored ``line`` is kept unchanged for audit output. Lines that have a ``kind`` already,
    from ``with_station_codes``, keep it.
    """
    text = T.strip_carriage_return(F.col("line"))
    if "kind" in lines.columns:
        return lines.select("file_name", "line_no", "line", text.alias("text"), "kind")
    return lines.select("file_name", "line_no", "line", text.alias("text")).withColumn(
        "kind", line_kind(F.col("text"))
    )


def with_station_codes(lines: DataFrame, station: str) -> DataFrame:
    """Lines labelled with a header grammar that accepts other station codes.

    By default only stations A00 to A29 start a cast. ``station`` is a regular expression for one
    code, such as ``A\\d\\d``. Every operator and load takes the result in place of the raw lines.
    """
    kind = line_kind(T.strip_carriage_return(F.col("line")), station)
    return lines.select("file_name", "line_no", "line", kind.alias("kind"))


def with_catalog_stations(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines labelled with a header grammar that also accepts every station_id of the catalog.

    Used like the result of ``with_station_codes``. Codes are compared as text, so they may hold any
    characters but white space, which separates fields. The catalog is a short list of stations.
    """
    text = T.strip_carriage_return(F.col("line"))
    codes = catalog.agg(F.collect_set("station_id")).scalar()
    fields = T.tokens(text)
    known = [T.token(fields, i).rlike(T.ONE_STATION_PATTERN) | F.array_contains(codes, T.token(fields, i)) for i in (1, 2)]
    kind = F.when(line_kind(text, r"\S+") != HEADER, line_kind(text)).when(known[0] & known[1], HEADER).otherwise(RECORD)
    return lines.select("file_name", "line_no", "line", kind.alias("kind"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label every line blank, header or record; one row per input row."""
    return prepare_lines(lines).select("file_name", "line_no", "kind")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Audit every non-blank line against the record validator.

    Three independent searches: a cruise code at the start, a station code
    anywhere, and a point followed by two digits anywhere. Ordinary headers
    usually fail the third. Nothing is removed from any table.
    """
    text = F.col("text")
    has_cruise = text.rlike(T.CRUISE_PREFIX_PATTERN)
    has_station = text.rlike(T.STATION_CODE_PATTERN)
    has_pressure = text.rlike(T.TWO_DECIMAL_PATTERN)
    return (
        prepare_lines(lines)
        .filter(F.col("kind") != BLANK)
        .select(
            "file_name", "line_no",
            has_cruise.alias("has_cruise"),
            has_station.alias("has_station"),
            has_pressure.alias("has_pressure"),
            (has_cruise & has_station & has_pressure).alias("valid"),
        )
    )


def header_values(tokens: Column) -> list[Column]:
    cols = []
    for i, name in enumerate(T.HEADER_FIELDS):
        tok = T.token(tokens, i)
        if name in T.HEADER_INT_FIELDS:
            cols.append(T.parse_int(tok).alias(name))
        elif name in T.HEADER_DOUBLE_FIELDS:
            cols.append(T.parse_double(tok).alias(name))
        else:
            cols.append(tok.alias(name))
    return cols


def split_headers(prepared: DataFrame) -> DataFrame:
    """Header lines split into the fourteen typed fields plus quarantine flags.

    Adds ``fields`` (token count), ``too_many_fields`` and ``bad_number``
    (a present numeric token that is neither a number nor a missing marker).
    """
    tokens = T.tokens_once(F.col("text"))
    return (
        prepared.filter(F.col("kind") == HEADER)
        .select("file_name", "line_no", "line", tokens.alias("_tokens"))
        .select(
            "file_name", "line_no", "line",
            F.size("_tokens").alias("fields"),
            *header_values(F.col("_tokens")),
            (F.size("_tokens") > T.MAX_HEADER_FIELDS).alias("too_many_fields"),
            header_bad_number(F.col("_tokens")).alias("bad_number"),
        )
    )


def header_bad_number(tokens: Column) -> Column:
    """True when a numeric header token is present but neither a number nor a missing marker."""
    bad = F.lit(False)
    for i, name in enumerate(T.HEADER_FIELDS):
        if name in T.HEADER_NUMERIC_FIELDS:
            bad = bad | F.coalesce(T.is_bad_number(T.token(tokens, i)), F.lit(False))
    return bad


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per header line with the fourteen typed fields (no quarantine)."""
    return split_headers(prepare_lines(lines)).select("file_name", "line_no", *T.HEADER_FIELDS)


def split_records(prepared: DataFrame) -> DataFrame:
    """Record lines split into cruise, station and five readings.

    Readings are decimal literals; anything else (NaN, inf, NA, ``*****``,
    text) is NULL, and sentinels such as -999 are kept. Adds ``fields`` and
    ``too_many_fields`` (more than seven tokens).
    """
    tokens = T.tokens_once(F.col("text"))
    cols = []
    for i, name in enumerate(T.RECORD_FIELDS):
        tok = T.token(F.col("_tokens"), i)
        cols.append((tok if i < 2 else T.parse_double(tok)).alias(name))
    return (
        prepared.filter(F.col("kind") == RECORD)
        .select("file_name", "line_no", "line", tokens.alias("_tokens"))
        .select(
            "file_name", "line_no", "line",
            F.size("_tokens").alias("fields"),
            *cols,
            (F.size("_tokens") > T.MAX_RECORD_FIELDS).alias("too_many_fields"),
        )
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """One row per record line with at most seven fields."""
    return (
        split_records(prepare_lines(lines))
        .filter(~F.col("too_many_fields"))
        .select("file_name", "line_no", *T.RECORD_FIELDS)
    )


def shifted_headers(lines: DataFrame) -> DataFrame:
    """Header lines whose hemisphere letters are missing or misplaced."""
    h = split_headers(prepare_lines(lines))
    lat_ok = F.coalesce(F.col("lat_dir").isin("N", "S"), F.lit(False))
    lon_ok = F.coalesce(F.col("lon_dir").isin("E", "W"), F.lit(False))
    return h.filter(~lat_ok | ~lon_ok).select(
        "file_name", "line_no", F.col("fields").cast("int").alias("fields"), "lat_dir", "lon_dir"
    )


def observation_key(cruise: Column, station: Column) -> Column:
    """``cruise_station``; NULL when either part is NULL."""
    return F.concat(cruise, F.lit("_"), station)


def usable_headers(lines: DataFrame) -> DataFrame:
    """Header lines that are not quarantined line by line, keyed by observation_id.

    ``line_time`` is the line's own cast time (NULL for an impossible date).
    """
    h = split_headers(prepare_lines(lines))
    return h.filter(~F.col("too_many_fields") & ~F.col("bad_number")).select(
        "file_name", "line_no", "line",
        observation_key(F.col("cruise"), F.col("station")).alias("observation_id"),
        *T.HEADER_FIELDS,
        cast_time(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.col("minute"))
        .alias("line_time"),
    )


# ----- the same line rules in SQL ------------------------------------------------
# DuckDB dialect over a table ``ctd_lines``, used to cross-check the jobs.
# RE2's \s and \d are ASCII-only, so Unicode white space is spelled out: the
# ASCII spaces, vertical tab, next line and the separator categories.
SQL_SPACE = r"[\s\x0B\x{85}\pZ]"
SQL_NON_SPACE = r"[^\s\x0B\x{85}\pZ]"
SQL_HEADER_PATTERN = (
    T.HEADER_PATTERN.replace("(?U)", "").replace(r"\s", SQL_SPACE).replace(r"\d", r"\p{Nd}")
)


def sql_number(tok: str) -> str:
    """SQL for the decimal value of a token; NULL for non-numbers and non-finite values."""
    value = f"TRY_CAST({tok} AS DOUBLE)"
    return f"CASE WHEN regexp_matches({tok}, '{T.NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def sql_bad_number(tok: str) -> str:
    missing = ", ".join(f"'{m}'" for m in T.MISSING_VALUE_TOKENS)
    return (
        f"coalesce({tok} IS NOT NULL AND NOT regexp_matches({tok}, '{T.MISSING_VALUE_PATTERN}')"
        f" AND {tok} NOT IN ({missing}) AND NOT regexp_matches({tok}, '{T.NUMBER_PATTERN}'), false)"
    )


def classified_lines_sql_cte(source: str = "ctd_lines") -> str:
    """SQL CTE ``classified``: every line of ``source`` with its text and kind."""
    return f"""classified AS (
    SELECT file_name, line_no, line, text,
           CASE WHEN NOT regexp_matches(text, '{SQL_NON_SPACE}') THEN 'blank'
                WHEN regexp_matches(text, '{SQL_HEADER_PATTERN}') THEN 'header'
                ELSE 'record' END AS kind
    FROM (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM {source})
)"""


CLASSIFIED_LINES_SQL_CTE = classified_lines_sql_cte()

RECORDS_SQL_CTE = f"""record_tokens AS (
    SELECT file_name, line_no, line, regexp_extract_all(text, '{SQL_NON_SPACE}+') AS tok
    FROM classified WHERE kind = 'record'
),
records AS (
    SELECT file_name, line_no, line, tok[1] AS cruise, tok[2] AS station,
           {sql_number('tok[3]')} AS pressure,
           {sql_number('tok[4]')} AS temperature,
           {sql_number('tok[5]')} AS salinity,
           {sql_number('tok[6]')} AS potential_temp,
           {sql_number('tok[7]')} AS density
    FROM record_tokens WHERE len(tok) <= {T.MAX_RECORD_FIELDS}
)"""

_HEADER_SQL_TOKENS = ",\n           ".join(
    (sql_number(f"tok[{i + 1}]") if name in T.HEADER_NUMERIC_FIELDS else f"tok[{i + 1}]") + f" AS {name}"
    for i, name in enumerate(T.HEADER_FIELDS)
)
_HEADER_SQL_FIELDS = ", ".join(
    f"CASE WHEN {name} = floor({name}) THEN TRY_CAST({name} AS INTEGER) END AS {name}"
    if name in T.HEADER_INT_FIELDS else name
    for name in T.HEADER_FIELDS
)
_HEADER_SQL_BAD = "\n            OR ".join(
    sql_bad_number(f"tok[{i + 1}]") for i, name in enumerate(T.HEADER_FIELDS) if name in T.HEADER_NUMERIC_FIELDS
)

HEADERS_SQL_CTE = f"""header_tokens AS (
    SELECT file_name, line_no, line, regexp_extract_all(text, '{SQL_NON_SPACE}+') AS tok
    FROM classified WHERE kind = 'header'
),
header_values AS (
    SELECT file_name, line_no, line, CAST(len(tok) AS INTEGER) AS fields,
           {_HEADER_SQL_TOKENS},
           len(tok) > {T.MAX_HEADER_FIELDS} AS too_many_fields,
           ({_HEADER_SQL_BAD}) AS bad_number
    FROM header_tokens
),
headers AS (
    SELECT file_name, line_no, line, fields, {_HEADER_SQL_FIELDS}, too_many_fields, bad_number
    FROM header_values
)"""

# Line kinds: blank, header or record, one row per input row.
CLASSIFY_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE}
SELECT file_name, line_no, kind FROM classified"""

# Record lines of at most seven fields, split into typed readings.
PARSE_RECORDS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{RECORDS_SQL_CTE}
SELECT file_name, line_no, cruise, station, pressure, temperature, salinity, potential_temp, density
FROM records"""

# Header lines split into the fourteen typed fields, quarantine not applied.
PARSE_HEADERS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{HEADERS_SQL_CTE}
SELECT file_name, line_no, {", ".join(T.HEADER_FIELDS)} FROM headers"""

# Header lines whose hemisphere letters are missing or misplaced.
SHIFTED_HEADERS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{HEADERS_SQL_CTE}
SELECT file_name, line_no, fields, lat_dir, lon_dir FROM headers
WHERE NOT coalesce(lat_dir IN ('N', 'S'), false) OR NOT coalesce(lon_dir IN ('E', 'W'), false)"""


def _sql_pattern(pattern: str) -> str:
    return pattern.replace("(?U)", "").replace(r"\d", r"\p{Nd}")


# The record validator's three searches on every non-blank line.
VALIDATE_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE}
SELECT file_name, line_no, has_cruise, has_station, has_pressure,
       has_cruise AND has_station AND has_pressure AS valid
FROM (
    SELECT file_name, line_no,
           regexp_matches(text, '{_sql_pattern(T.CRUISE_PREFIX_PATTERN)}') AS has_cruise,
           regexp_matches(text, '{_sql_pattern(T.STATION_CODE_PATTERN)}') AS has_station,
           regexp_matches(text, '{_sql_pattern(T.TWO_DECIMAL_PATTERN)}') AS has_pressure
    FROM classified WHERE kind <> 'blank'
)"""
