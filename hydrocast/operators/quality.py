"""Data-quality audits of the built tables and their source lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.operators.lines import CLASSIFIED_LINES_SQL_CTE, RECORDS_SQL_CTE, usable_headers
from hydrocast.operators.observations import (
    CAST_MERGE_SQL_CTES, OBSERVATIONS_SQL_CTE, REAL_DATE_SQL, bad_date_observations,
)
from hydrocast.operators.profiles import FACT_COLUMNS, FACT_COLUMNS_SQL, FACT_PROFILES_SQL_CTES

KEY_CONTRACTS = [
    ("dim_stations", "station_id"),
    ("dim_observations", "observation_id"),
    ("fact_profiles", "profile_id"),
]


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Two rows: NULL keys and distinct key values occurring more than once."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_values"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.explode(F.array(
            F.struct(F.lit("null_values").alias("check_kind"), F.col("null_values").alias("violations")),
            F.struct(F.lit("repeated_values").alias("check_kind"), F.col("repeated_values").alias("violations")),
        )).alias("c"),
    ).select("table_name", "key_column", "c.check_kind", "c.violations")


def check_keys(stations: DataFrame, observations: DataFrame, facts: DataFrame) -> DataFrame:
    """Count key violations of the three tables without failing."""
    tables = {"dim_stations": stations, "dim_observations": observations, "fact_profiles": facts}
    out = None
    for name, key in KEY_CONTRACTS:
        part = key_violations(tables[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_profile_ids(facts: DataFrame) -> DataFrame:
    """Profile hashes carried by two or more fact rows."""
    return (
        facts.groupBy("profile_id")
        .agg(
            F.any_value("observation_id").alias("observation_id"),
            F.any_value("pressure").alias("pressure"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_rows") > 1)
    )


def orphan_profiles(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Fact rows whose cast has no dimension row, counted per observation_id."""
    return (
        facts.groupBy("observation_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .join(observations.select("observation_id"), "observation_id", "left_anti")
    )


def clean_headers(lines: DataFrame) -> DataFrame:
    """Header lines that no quarantine rule removes (bad-date casts excluded)."""
    return usable_headers(lines).join(bad_date_observations(lines), "observation_id", "left_anti")


def repeat_casts(lines: DataFrame) -> DataFrame:
    """Casts described by two or more header lines, with their time spread."""
    return (
        clean_headers(lines)
        .groupBy("observation_id")
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.count_distinct("file_name").alias("files"),
            F.min("line_time").alias("first_time"),
            F.max("line_time").alias("last_time"),
        )
        .filter(F.col("headers") >= 2)
    )


CONFLICT_FIELDS = ["_station", "year", "month", "day", "hour", "minute",
                   "lat_deg", "lat_min", "lat_dir", "lon_deg", "lon_min", "lon_dir"]


def conflicting_repeat_headers(lines: DataFrame) -> DataFrame:
    """Casts whose header lines disagree in time, position or second station code."""
    variants = (
        clean_headers(lines)
        .groupBy("observation_id", F.struct(*CONFLICT_FIELDS).alias("variant"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        variants.groupBy("observation_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") > 1)
    )


def non_monotonic_pressure(records: DataFrame) -> DataFrame:
    """Per file and cast, records whose pressure does not exceed the previous one.

    ``records`` are parsed record lines with ``file_name, line_no, line``;
    identical rows are taken once and NULL pressures are skipped.
    """
    rows = (
        records.withColumn("observation_id", F.concat(F.col("cruise"), F.lit("_"), F.col("station")))
        .filter(F.col("observation_id").isNotNull() & F.col("pressure").isNotNull())
        .select("file_name", "observation_id", "line_no", "line", "pressure")
    )
    # Identical rows are neighbours in this order, so they need no search of their own.
    w = Window.partitionBy("file_name", "observation_id").orderBy("line_no", "line")
    row = F.struct("line_no", "line")
    flagged = rows.select(
        "file_name", "observation_id",
        (~row.eqNullSafe(F.lag(row).over(w)) & (F.col("pressure") <= F.lag("pressure").over(w))).alias("is_break"),
    )
    return (
        flagged.groupBy("file_name", "observation_id")
        .agg(F.count_if(F.col("is_break")).alias("breaks"))
        .filter(F.col("breaks") > 0)
    )


def unknown_station_casts(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Casts whose station code is absent from the catalog (or NULL)."""
    return (
        observations.join(catalog.select("station_id"), "station_id", "left_anti")
        .select("observation_id", "station_id", "observed_at")
    )


def missing_readings_by_cruise(facts: DataFrame) -> DataFrame:
    """Fact rows and NULL readings per cruise code (sentinels are not missing)."""
    return facts.groupBy("cruise").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in T.READING_FIELDS],
    )


def deduplicate_profiles(fact_rows: DataFrame) -> DataFrame:
    """One fact row per profile_id: the one from the earliest (file_name, line_no)."""
    cols = FACT_COLUMNS + ["file_name", "line_no"]
    kept = fact_rows.groupBy("profile_id").agg(
        F.min_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("r")
    )
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in cols])


# Plausible bounds of each reading, inclusive: pressure in decibar (surface to
# the deepest trenches), temperature and potential temperature in degrees C
# (sea water freezes near -2 C), salinity in practical salinity units, density
# as sigma-theta (kg/m3 minus 1000). A reading outside them, such as the
# sentinel -999, points at a broken or mis-scaled instrument.
READING_RANGES = {
    "pressure": (0.0, 12000.0),
    "temperature": (-2.5, 40.0),
    "salinity": (0.0, 42.0),
    "potential_temp": (-2.5, 40.0),
    "density": (0.0, 40.0),
}


def reading_range_flags(facts: DataFrame) -> DataFrame:
    """Per cruise: rows, readings outside their plausible range, and rows with any.

    Missing readings are not counted as out of range. One partial aggregate
    over the fact, grouped by the cruise code as written.
    """
    outside = {
        name: F.col(name).isNotNull() & ~F.col(name).between(low, high)
        for name, (low, high) in READING_RANGES.items()
    }
    any_outside = F.lit(False)
    for flag in outside.values():
        any_outside = any_outside | flag
    return facts.groupBy("cruise").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(flag).alias(f"bad_{name}") for name, flag in outside.items()],
        F.count_if(any_outside).alias("flagged_rows"),
    )


_RANGE_SQL = {name: f"({name} IS NOT NULL AND {name} NOT BETWEEN {low} AND {high})"
              for name, (low, high) in READING_RANGES.items()}

# ----- audits in SQL (DuckDB), for cross-checking ----------------------------------
# Rows and missing readings per cruise code of the fact.
MISSING_READINGS_BY_CRUISE_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT cruise, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE pressure IS NULL) AS BIGINT) AS null_pressure,
       CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS null_temperature,
       CAST(count(*) FILTER (WHERE salinity IS NULL) AS BIGINT) AS null_salinity,
       CAST(count(*) FILTER (WHERE potential_temp IS NULL) AS BIGINT) AS null_potential_temp,
       CAST(count(*) FILTER (WHERE density IS NULL) AS BIGINT) AS null_density
FROM facts GROUP BY cruise"""

# Profile hashes on more than one fact row.
DUPLICATE_PROFILE_IDS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT profile_id, any_value(observation_id) AS observation_id, any_value(pressure) AS pressure,
       CAST(count(*) AS BIGINT) AS n_rows
FROM facts GROUP BY profile_id HAVING count(*) > 1"""

# Fact rows whose cast is missing from the cast dimension, per cast key.
ORPHAN_PROFILES_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{CAST_MERGE_SQL_CTES}
SELECT f.observation_id, CAST(count(*) AS BIGINT) AS records
FROM facts f LEFT JOIN observations o ON f.observation_id = o.observation_id
WHERE o.observation_id IS NULL
GROUP BY f.observation_id"""

# Casts whose station code is not in the station catalog.
UNKNOWN_STATION_CASTS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT observation_id, station_id, observed_at FROM observations
WHERE station_id IS NULL OR station_id NOT IN (SELECT station_id FROM station_catalog)"""

# Header lines that no quarantine rule removes, each timed on its own fields.
CLEAN_HEADERS_SQL_CTES = f"""{CAST_MERGE_SQL_CTES},
clean_headers AS (
    SELECT file_name, line_no, line, observation_id, station,
           CASE WHEN {REAL_DATE_SQL}
                THEN make_timestamp(year, month, day, 0, 0, 0) + to_hours(hour) + to_minutes(minute) END
               AS line_time
    FROM header_merge
    WHERE observation_id NOT IN (SELECT observation_id FROM merged WHERE NOT ({REAL_DATE_SQL}))
)"""

# Casts described by two or more usable header lines, with their time spread.
REPEAT_CASTS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{CLEAN_HEADERS_SQL_CTES}
SELECT observation_id, CAST(count(*) AS BIGINT) AS headers, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(line_time) AS first_time, max(line_time) AS last_time
FROM clean_headers GROUP BY observation_id HAVING count(*) >= 2"""

# Per file and cast, record pressures that do not exceed the previous record's.
NON_MONOTONIC_PRESSURE_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{RECORDS_SQL_CTE},
pressures AS (
    SELECT DISTINCT file_name, line_no, line, cruise || '_' || station AS observation_id, pressure FROM records
),
ordered AS (
    SELECT file_name, observation_id, pressure,
           lag(pressure) OVER (PARTITION BY file_name, observation_id ORDER BY line_no) AS previous
    FROM pressures WHERE observation_id IS NOT NULL AND pressure IS NOT NULL
)
SELECT file_name, observation_id, CAST(count(*) AS BIGINT) AS breaks
FROM ordered WHERE pressure <= previous GROUP BY file_name, observation_id"""

# Null and repeated keys of the three tables.
CHECK_KEYS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{CAST_MERGE_SQL_CTES},
keyed AS (
    SELECT 'dim_stations' AS table_name, 'station_id' AS key_column, station_id AS k FROM station_catalog
    UNION ALL SELECT 'dim_observations', 'observation_id', observation_id FROM observations
    UNION ALL SELECT 'fact_profiles', 'profile_id', profile_id FROM facts
),
per_key AS (
    SELECT table_name, key_column, k, count(*) AS n FROM keyed WHERE k IS NOT NULL GROUP BY ALL
),
nulls AS (
    SELECT table_name, key_column, count(*) FILTER (WHERE k IS NULL) AS v FROM keyed GROUP BY ALL
),
repeats AS (
    SELECT table_name, key_column, count(*) FILTER (WHERE n > 1) AS v FROM per_key GROUP BY ALL
)
SELECT table_name, key_column, 'null_values' AS check_kind, CAST(v AS BIGINT) AS violations FROM nulls
UNION ALL
SELECT table_name, key_column, 'repeated_values', CAST(v AS BIGINT) FROM repeats"""

# One fact row per profile hash: the one from the earliest line.
DEDUPLICATE_PROFILES_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT {FACT_COLUMNS_SQL}, file_name, line_no FROM facts
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY file_name, line_no) = 1"""

# Casts whose usable header lines disagree in time, position or second station code.
CONFLICTING_REPEAT_HEADERS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{CAST_MERGE_SQL_CTES}
SELECT observation_id, CAST(count(DISTINCT ({", ".join(CONFLICT_FIELDS)})) AS BIGINT) AS variants
FROM (SELECT cruise || '_' || station AS observation_id, * FROM headers
      WHERE NOT too_many_fields AND NOT bad_number)
WHERE observation_id NOT IN (SELECT observation_id FROM merged WHERE NOT ({REAL_DATE_SQL}))
GROUP BY observation_id HAVING count(DISTINCT ({", ".join(CONFLICT_FIELDS)})) > 1"""

# Readings outside their plausible range per cruise.
READING_RANGE_FLAGS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT cruise, CAST(count(*) AS BIGINT) AS records,
       {", ".join(f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS bad_{name}" for name, cond in _RANGE_SQL.items())},
       CAST(count(*) FILTER (WHERE {" OR ".join(_RANGE_SQL.values())}) AS BIGINT) AS flagged_rows
FROM facts GROUP BY cruise"""
