"""Cruise- and station-level analytics over the cast dimension.

Gaps and tracks use windows partitioned by cruise over the cast dimension,
which holds one row per cruise and station, so a cruise's window is bounded
by the number of stations. Visit chains follow header events per station,
which grow with the data, and are computed over range-partitioned chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions.geo import EARTH_RADIUS_KM, days_between, great_circle_km, hours_between
from hydrocast.operators.casts import interpolate_levels, temperature_levels
from hydrocast.operators.lines import CLASSIFIED_LINES_SQL_CTE
from hydrocast.operators.observations import CAST_MERGE_SQL_CTES, OBSERVATIONS_SQL_CTE
from hydrocast.operators.ordering import ordered_chunks
from hydrocast.operators.profiles import FACT_PROFILES_SQL_CTES
from hydrocast.operators.quality import CLEAN_HEADERS_SQL_CTES
from hydrocast.sources.stations import nominal_positions

VISIT_GAP_HOURS = 12.0
#: The cold current is colder than this at this pressure (decibar).
FRONT_TEMPERATURE = 5.0
FRONT_PRESSURE = 100.0
#: Casts of one cruise code that are further apart belong to different cruises.
FRONT_DAYS = 10.0


def cruise_of(observation_id: Column) -> Column:
    """Cruise code: the observation id up to its first underscore."""
    return F.substring_index(observation_id, "_", 1)


def cruise_summary(observations: DataFrame, facts: DataFrame) -> DataFrame:
    """Per cruise: casts, stations, time span and fact rows of that cruise code."""
    casts = observations.groupBy(cruise_of(F.col("observation_id")).alias("cruise")).agg(
        F.count(F.lit(1)).alias("casts"),
        F.count_distinct("station_id").alias("stations"),
        F.min("observed_at").alias("first_cast"),
        F.max("observed_at").alias("last_cast"),
    )
    records = facts.groupBy("cruise").agg(F.count(F.lit(1)).alias("records"))
    return casts.join(records, "cruise", "left").select(
        "cruise", "casts", "stations", "first_cast", "last_cast",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def _cruise_order():
    return Window.partitionBy("cruise").orderBy("observed_at", "observation_id")


def cast_time_gaps(observations: DataFrame) -> DataFrame:
    """Hours since the previous cast of the same cruise (ties by observation_id)."""
    dated = observations.filter(F.col("observed_at").isNotNull()).select(
        "observation_id", cruise_of(F.col("observation_id")).alias("cruise"), "observed_at"
    )
    w = _cruise_order()
    prev_id = F.lag("observation_id").over(w)
    prev_at = F.lag("observed_at").over(w)
    return dated.select(
        "observation_id", "cruise", prev_id.alias("prev_observation_id"),
        hours_between(prev_at, F.col("observed_at")).alias("gap_hours"),
    )


def cruise_track_length(observations: DataFrame) -> DataFrame:
    """Great-circle distance covered between successive casts of each cruise."""
    usable = observations.filter(
        F.col("observed_at").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "observation_id", cruise_of(F.col("observation_id")).alias("cruise"),
        "observed_at", "latitude", "longitude",
    )
    w = _cruise_order()
    leg = great_circle_km(F.lag("latitude").over(w), F.lag("longitude").over(w),
                          F.col("latitude"), F.col("longitude"))
    return usable.withColumn("leg_km", leg).groupBy("cruise").agg(
        F.count(F.lit(1)).alias("casts_used"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("track_km"),
    )


def position_offset_from_station(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance of each cast from its station's nominal position, in km.

    The station list is a small dimension, which Spark broadcasts by its size.
    """
    nominal = nominal_positions(stations).filter(
        F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull()
    )
    return (
        observations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .join(nominal, "station_id")
        .select(
            "observation_id", "station_id",
            great_circle_km(F.col("latitude"), F.col("longitude"),
                            F.col("station_lat"), F.col("station_lon")).alias("offset_km"),
        )
    )


def front_crossings(observations: DataFrame, facts: DataFrame) -> DataFrame:
    """Where each cruise crossed the edge of the cold current, between two casts next to each other in latitude.

    ``facts`` come without sentinels. The temperature is taken as linear between the two casts, and
    ``cold_side`` tells on which side of the crossing the colder one lies.
    """
    cold = interpolate_levels(temperature_levels(facts), [FRONT_PRESSURE]).drop("std_pressure")
    casts = observations.dropna(subset=["observed_at", "latitude", "longitude"]).join(cold, "observation_id").select(
        cruise_of(F.col("observation_id")).alias("cruise"),
        F.struct("observation_id", "observed_at", "latitude", "longitude", "temperature").alias("north"))
    southward = Window.partitionBy("cruise").orderBy(F.desc("north.latitude"), "north.observation_id")
    pairs = casts.withColumn("south", F.lead("north").over(southward))
    warm = [F.col(f"{side}.temperature") >= FRONT_TEMPERATURE for side in ("north", "south")]
    apart = F.abs(days_between(F.col("north.observed_at"), F.col("south.observed_at")))
    share = (FRONT_TEMPERATURE - F.col("north.temperature")) / (F.col("south.temperature") - F.col("north.temperature"))
    return pairs.where((warm[0] != warm[1]) & (apart <= FRONT_DAYS)).select(
        "cruise", F.col("north.observation_id").alias("north_id"), F.col("south.observation_id").alias("south_id"),
        F.least("north.observed_at", "south.observed_at").alias("observed_at"),
        *[(F.col(f"north.{c}") + share * (F.col(f"south.{c}") - F.col(f"north.{c}"))).alias(c) for c in ("latitude", "longitude")],
        F.when(warm[0], "south").otherwise("north").alias("cold_side"))


def station_visit_groups(events: DataFrame, gap_hours: float = VISIT_GAP_HOURS) -> DataFrame:
    """Chains of cast events at a station no more than ``gap_hours`` apart.

    ``events`` has ``station, observation_id, line_time``. A new visit starts
    at an event more than ``gap_hours`` after the previous one at its
    station; a running count of starts numbers the visits.

    A few stations hold most casts, so the events are not windowed per
    station. They are range-partitioned into chunks of the (station, time)
    order; each chunk numbers its own visit starts, and a table of one row
    per (station, chunk) carries the previous chunk's last time and the
    number of earlier visits across chunk borders.
    """
    ev = events.select(
        F.col("station").alias("station_id"), "observation_id", F.col("line_time").alias("t")
    ).distinct()
    keys = ["station_id", "_chunk"]
    chunked = ordered_chunks(ev, ["station_id"], ["t", "observation_id"])
    w = Window.partitionBy(*keys).orderBy("t", "observation_id")
    gap = hours_between(F.lag("t").over(w), F.col("t"))
    local = chunked.select(
        "*",
        (F.row_number().over(w) == 1).alias("_first"),
        F.when(gap > gap_hours, 1).otherwise(0).alias("_start"),
    ).withColumn(
        "_starts_before", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    by_chunk = Window.partitionBy("station_id").orderBy("_chunk")
    borders = local.groupBy(*keys).agg(
        F.min("t").alias("_first_t"), F.max("t").alias("_last_t"), F.sum("_start").alias("_inner_starts")
    )
    prev_last = F.lag("_last_t").over(by_chunk)
    first_gap = hours_between(prev_last, F.col("_first_t"))
    borders = borders.withColumn(
        "_first_start", F.when(prev_last.isNull() | (first_gap > gap_hours), 1).otherwise(0)
    ).withColumn(
        "_earlier",
        F.coalesce(
            F.sum(F.col("_inner_starts") + F.col("_first_start")).over(
                by_chunk.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, "_first_start", "_earlier")
    numbered = local.join(borders, keys).withColumn(
        "visit", F.col("_earlier") + F.col("_first_start") + F.col("_starts_before")
    )
    return numbered.groupBy("station_id", "visit").agg(
        F.min("t").alias("visit_start"),
        F.max("t").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(cruise_of(F.col("observation_id"))).alias("cruises"),
    ).drop("visit")


# Per cruise: casts, stations, time span and fact rows, in SQL (DuckDB).
CRUISE_SUMMARY_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{CAST_MERGE_SQL_CTES},
cruise_casts AS (
    SELECT split_part(observation_id, '_', 1) AS cruise, CAST(count(*) AS BIGINT) AS casts,
           CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
           min(observed_at) AS first_cast, max(observed_at) AS last_cast
    FROM observations GROUP BY 1
),
cruise_records AS (SELECT cruise, count(*) AS records FROM facts GROUP BY cruise)
SELECT c.cruise, casts, stations, first_cast, last_cast, CAST(coalesce(records, 0) AS BIGINT) AS records
FROM cruise_casts c LEFT JOIN cruise_records r ON c.cruise = r.cruise"""

# Hours since the previous cast of the same cruise, in SQL (DuckDB).
CAST_TIME_GAPS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT observation_id, cruise,
       lag(observation_id) OVER w AS prev_observation_id,
       CAST(date_diff('microsecond', lag(observed_at) OVER w, observed_at) AS DOUBLE) / 3600000000.0::DOUBLE
           AS gap_hours
FROM (SELECT observation_id, split_part(observation_id, '_', 1) AS cruise, observed_at
      FROM observations WHERE observed_at IS NOT NULL)
WINDOW w AS (PARTITION BY cruise ORDER BY observed_at, observation_id)"""

# Distance of each cast from its station's nominal position, in SQL (DuckDB).
POSITION_OFFSET_FROM_STATION_SQL = f"""WITH {OBSERVATIONS_SQL_CTE},
nominal AS (
    SELECT station_id,
           lat_deg + CASE WHEN isfinite(lat_min) THEN lat_min END / 60.0 AS lat2,
           lon_deg + CASE WHEN isfinite(lon_min) THEN lon_min END / 60.0 AS lon2
    FROM station_catalog
),
pairs AS (
    SELECT o.observation_id, o.station_id, radians(o.latitude) AS p1, radians(n.lat2) AS p2,
           radians(n.lat2) - radians(o.latitude) AS dlat, radians(n.lon2) - radians(o.longitude) AS dlon
    FROM observations o JOIN nominal n ON o.station_id = n.station_id
    WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND n.lat2 IS NOT NULL AND n.lon2 IS NOT NULL
)
SELECT observation_id, station_id,
       {2.0 * EARTH_RADIUS_KM} * asin(sqrt(least(greatest(
           pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2), 0.0), 1.0))) AS offset_km
FROM pairs"""

# Chains of header events at a station no more than 12 hours apart, in SQL (DuckDB).
STATION_VISIT_GROUPS_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{CLEAN_HEADERS_SQL_CTES},
events AS (
    SELECT DISTINCT station AS station_id, observation_id, line_time AS t FROM clean_headers
    WHERE line_time IS NOT NULL
),
starts AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL
                     OR CAST(date_diff('microsecond', lag(t) OVER w, t) AS DOUBLE) / 3600000000.0 > {VISIT_GAP_HOURS}
                   THEN 1 ELSE 0 END AS new_visit
    FROM events WINDOW w AS (PARTITION BY station_id ORDER BY t, observation_id)
),
numbered AS (
    SELECT *, sum(new_visit) OVER (PARTITION BY station_id ORDER BY t, observation_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM starts
)
SELECT station_id, min(t) AS visit_start, max(t) AS visit_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT split_part(observation_id, '_', 1)) AS BIGINT) AS cruises
FROM numbered GROUP BY station_id, visit"""

# Great-circle distance covered between successive casts of each cruise, in SQL (DuckDB).
CRUISE_TRACK_LENGTH_SQL = f"""WITH {OBSERVATIONS_SQL_CTE},
legs AS (
    SELECT cruise, radians(lag(latitude) OVER w) AS p1, radians(latitude) AS p2,
           radians(latitude) - radians(lag(latitude) OVER w) AS dlat,
           radians(longitude) - radians(lag(longitude) OVER w) AS dlon
    FROM (SELECT split_part(observation_id, '_', 1) AS cruise, * FROM observations
          WHERE observed_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
    WINDOW w AS (PARTITION BY cruise ORDER BY observed_at, observation_id)
)
SELECT cruise, CAST(count(*) AS BIGINT) AS casts_used,
       coalesce(sum({2.0 * EARTH_RADIUS_KM} * asin(sqrt(least(greatest(
           pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2), 0.0), 1.0)))), 0.0) AS track_km
FROM legs GROUP BY cruise"""
