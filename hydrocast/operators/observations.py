"""Cast dimension: one row per observation (cruise and station).

Repeat casts at one station on one cruise collapse to one row. Each header
field takes its first non-null value in line order ``(file_name, line_no)``,
independently per field, so one row can mix header lines. Time and position
are derived after that merge.

Plan: header lines are filtered and split in the scan stage, then one hash
shuffle on ``observation_id`` with a partial (map-side) aggregate, so a cast
with thousands of repeat headers sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.functions.geo import cast_time, decimal_coordinate, is_real_date
from hydrocast.operators.lines import CLASSIFIED_LINES_SQL_CTE, HEADERS_SQL_CTE, usable_headers, with_catalog_stations

# Header fields merged per observation; direction letters are reduced to a
# flag (is it the positive hemisphere?) since only that enters the position.
MERGED_FIELDS = ["year", "month", "day", "hour", "minute", "lat_deg", "lat_min", "lon_deg", "lon_min"]

DIM_OBSERVATION_COLUMNS = ["observation_id", "station_id", "observed_at", "latitude", "longitude"]


def line_position() -> Column:
    """Order key of a line: file name, then line number."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def first_by_position(value: Column, position: Column) -> Column:
    """First non-null value of a column in line order."""
    return F.min_by(value, F.when(value.isNotNull(), position))


def header_field_values(headers: DataFrame, *others: str) -> DataFrame:
    """Per usable header line: merge fields plus hemisphere flags, and ``others`` as they are."""
    north = F.when(F.col("lat_dir").isNotNull(), F.col("lat_dir") == "N")
    east = F.when(F.col("lon_dir").isNotNull(), F.col("lon_dir") == "E")
    return headers.select(
        "observation_id", "file_name", "line_no",
        *MERGED_FIELDS, north.alias("lat_north"), east.alias("lon_east"), *others,
    )


MERGE_COLUMNS = MERGED_FIELDS + ["lat_north", "lon_east"]


def merge_header_fields(values: DataFrame) -> DataFrame:
    """Group header values by observation_id, first non-null value per field."""
    pos = line_position()
    return values.groupBy("observation_id").agg(
        *[first_by_position(F.col(c), pos).alias(c) for c in MERGE_COLUMNS]
    )


def derive_observations(merged: DataFrame, signed: bool = False, others: Sequence[str] = ()) -> DataFrame:
    """Merged fields to the published cast row (time and decimal position).

    Observations whose merged date is impossible are dropped (they are
    quarantined as ``bad_date``). ``others`` names columns to keep. The station
    is all that follows the cruise code, which has no underscore.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return merged.filter(is_real_date(y, m, d)).select(
        "observation_id",
        F.expr("substring(observation_id, locate('_', observation_id) + 1)").alias("station_id"),
        cast_time(y, m, d, F.col("hour"), F.col("minute")).alias("observed_at"),
        decimal_coordinate(F.col("lat_deg"), F.col("lat_min"), F.col("lat_north"), signed).alias("latitude"),
        decimal_coordinate(F.col("lon_deg"), F.col("lon_min"), F.col("lon_east"), signed).alias("longitude"),
        *others,
    )


def merged_observations(lines: DataFrame) -> DataFrame:
    return merge_header_fields(header_field_values(usable_headers(lines)))


def dim_observations(lines: DataFrame, signed: bool = False) -> DataFrame:
    """Build the cast dimension from raw lines ``(file_name, line_no, line)``.

    ``signed=True`` gives southern and western positions a negative sign
    (see ``decimal_coordinate``); the default keeps the established rule.
    """
    return derive_observations(merged_observations(lines), signed)


def catalog_station_casts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The cast dimension with headers at every station of the catalog accepted.

    ``recovered`` marks casts that ``dim_observations`` does not have. Both come from one pass: next to
    the merged fields, the merge keeps the date that the headers of the default grammar alone give.
    """
    headers = usable_headers(with_catalog_stations(lines, catalog))
    by_default = F.col("station").rlike(T.ONE_STATION_PATTERN) & F.col("_station").rlike(T.ONE_STATION_PATTERN)
    values = header_field_values(headers.withColumn("by_default", by_default), "by_default")
    pos = line_position()
    merged = values.groupBy("observation_id").agg(
        *[first_by_position(F.col(c), pos).alias(c) for c in MERGE_COLUMNS],
        *[first_by_position(F.when(F.col("by_default"), F.col(c)), pos).alias(f"default_{c}") for c in ("year", "month", "day")])
    known = is_real_date(F.col("default_year"), F.col("default_month"), F.col("default_day"))
    return derive_observations(merged.withColumn("recovered", ~known), others=["recovered"])


def bad_date_casts(merged: DataFrame) -> DataFrame:
    """observation_id of merged casts whose year, month and day form no real date."""
    return merged.filter(~is_real_date(F.col("year"), F.col("month"), F.col("day"))).select(
        "observation_id"
    )


def bad_date_observations(lines: DataFrame) -> DataFrame:
    """observation_id of casts whose merged year, month and day form no real date."""
    return bad_date_casts(merged_observations(lines))


# ----- the cast dimension in SQL (DuckDB), for cross-checking ---------------------
REAL_DATE_SQL = (
    "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
    " AND try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NOT NULL"
)
_FIRST_SQL = ",\n           ".join(
    f"arg_min({c}, (file_name, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MERGE_COLUMNS
)

CAST_MERGE_SQL_CTES = f"""{HEADERS_SQL_CTE},
header_merge AS (
    SELECT cruise || '_' || station AS observation_id, station, file_name, line_no, line,
           {", ".join(MERGED_FIELDS)},
           CASE WHEN lat_dir IS NOT NULL THEN lat_dir = 'N' END AS lat_north,
           CASE WHEN lon_dir IS NOT NULL THEN lon_dir = 'E' END AS lon_east
    FROM headers WHERE NOT too_many_fields AND NOT bad_number
),
merged AS (
    SELECT observation_id, any_value(station) AS station_id,
           {_FIRST_SQL}
    FROM header_merge GROUP BY observation_id
),
positions AS (
    SELECT *,
           lat_deg + lat_min / 60.0 * CASE WHEN lat_north THEN 1.0 ELSE -1.0 END AS lat,
           lon_deg + lon_min / 60.0 * CASE WHEN lon_east THEN 1.0 ELSE -1.0 END AS lon
    FROM merged WHERE {REAL_DATE_SQL}
),
observations AS (
    SELECT observation_id, station_id,
           make_timestamp(year, month, day, 0, 0, 0) + to_hours(hour) + to_minutes(minute) AS observed_at,
           CASE WHEN isfinite(lat) THEN lat END AS latitude,
           CASE WHEN isfinite(lon) THEN lon END AS longitude
    FROM positions
)"""

OBSERVATIONS_SQL_CTE = f"""{CLASSIFIED_LINES_SQL_CTE},
{CAST_MERGE_SQL_CTES}"""

# Cast dimension built from ctd_lines: one row per cruise and station.
DIM_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT * FROM observations"""
