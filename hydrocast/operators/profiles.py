"""Measurement fact: one row per record line.

Every non-blank line that is not a header is a record, junk included (an
``END`` trailer becomes a row with cruise ``END`` and NULL elsewhere). Nothing
is filtered or deduplicated except records with more than seven fields, which
are quarantined. The whole build is a single narrow stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.operators.lines import (
    CLASSIFIED_LINES_SQL_CTE, RECORDS_SQL_CTE, observation_key, prepare_lines, split_records,
)

FACT_COLUMNS = T.RECORD_FIELDS + ["observation_id", "profile_id"]


def profile_hash(observation_id: Column, pressure: Column) -> Column:
    """Lower-case hex MD5 of ``observation_id_pressure`` with NULL parts written ``None``."""
    return F.md5(F.concat(
        T.text_or_none(observation_id), F.lit("_"), T.text_or_none(T.float_text(pressure))
    ))


def with_fact_keys(records: DataFrame) -> DataFrame:
    obs = observation_key(F.col("cruise"), F.col("station"))
    return records.withColumn("observation_id", obs).withColumn(
        "profile_id", profile_hash(F.col("observation_id"), F.col("pressure"))
    )


def fact_rows(lines: DataFrame) -> DataFrame:
    """Fact rows with their source position ``file_name, line_no`` kept."""
    records = split_records(prepare_lines(lines)).filter(~F.col("too_many_fields"))
    return with_fact_keys(records).select("file_name", "line_no", *FACT_COLUMNS)


def fact_profiles(lines: DataFrame) -> DataFrame:
    """Build the measurement fact from raw lines ``(file_name, line_no, line)``."""
    return fact_rows(lines).select(*FACT_COLUMNS)


# The fact in SQL (DuckDB), for cross-checking: DuckDB writes a double as the
# shortest decimal that reads back exactly, like ``float_text`` here.
FACTS_SQL_CTE = """facts AS (
    SELECT file_name, line_no, cruise, station, pressure, temperature, salinity, potential_temp, density,
           cruise || '_' || station AS observation_id,
           md5(coalesce(cruise || '_' || station, 'None') || '_'
               || coalesce(CAST(pressure AS VARCHAR), 'None')) AS profile_id
    FROM records
)"""

FACT_PROFILES_SQL_CTES = f"""{CLASSIFIED_LINES_SQL_CTE},
{RECORDS_SQL_CTE},
{FACTS_SQL_CTE}"""

FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)

# Measurement fact built from ctd_lines: one row per record line.
FACT_PROFILES_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT {FACT_COLUMNS_SQL} FROM facts"""
