"""Per-cast profile analytics over the measurement fact.

A single cast (or a reused cast key holding thousands of repeat casts) can be
a large share of all rows, so profile work starts by reducing rows to
*levels*: one row per (observation_id, pressure), built with a map-side
partial aggregate. Everything after that works on levels, whose number per
cast is bounded by the distinct pressures it has, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions.geo import epoch_micros
from hydrocast.operators.observations import CAST_MERGE_SQL_CTES, OBSERVATIONS_SQL_CTE
from hydrocast.operators.profiles import FACT_PROFILES_SQL_CTES

STANDARD_PRESSURES = [10.0, 50.0, 100.0, 200.0, 500.0, 1000.0]
MLD_REFERENCE_PRESSURE = 10.0
MLD_THRESHOLD = 0.2
INVERSION_THRESHOLD = 0.03


def pressure_groups(facts: DataFrame) -> DataFrame:
    """Rows per (observation_id, pressure) with sums and counts of the readings."""
    return facts.groupBy("observation_id", "pressure").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
        F.sum("salinity").alias("s_sum"), F.count("salinity").alias("s_n"),
        F.sum("density").alias("d_sum"), F.count("density").alias("d_n"),
    )


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def cast_summary(facts: DataFrame) -> DataFrame:
    """Per cast: rows, distinct pressures, pressure range and surface temperature.

    Surface temperature is the mean of non-null temperatures at the least
    pressure that has one. NULL observation_id forms one group.
    """
    g = pressure_groups(facts)
    surface_key = F.when(F.col("pressure").isNotNull() & (F.col("t_n") > 0), F.col("pressure"))
    return g.groupBy("observation_id").agg(
        F.sum("rows").alias("records"),
        F.count("pressure").alias("levels"),
        F.min("pressure").alias("min_pressure"),
        F.max("pressure").alias("max_pressure"),
        F.min_by(_mean("t_sum", "t_n"), surface_key).alias("surface_temperature"),
    )


def surface_readings(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Each dated cast's shallowest readings (means at its least pressure)."""
    g = pressure_groups(facts.filter(F.col("pressure").isNotNull()))
    surface = g.groupBy("observation_id").agg(
        F.min("pressure").alias("pressure"),
        F.min_by(_mean("t_sum", "t_n"), F.col("pressure")).alias("temperature"),
        F.min_by(_mean("s_sum", "s_n"), F.col("pressure")).alias("salinity"),
        F.min_by(_mean("d_sum", "d_n"), F.col("pressure")).alias("density"),
    )
    return surface.join(observations.select("observation_id", "observed_at"), "observation_id").select(
        "observation_id", "observed_at", "pressure", "temperature", "salinity", "density"
    )


def temperature_levels(facts: DataFrame) -> DataFrame:
    """One level per (cast, pressure) holding the mean temperature."""
    return (
        facts.filter(
            F.col("observation_id").isNotNull() & F.col("pressure").isNotNull()
            & F.col("temperature").isNotNull()
        )
        .groupBy("observation_id", "pressure")
        .agg(F.avg("temperature").alias("temperature"))
    )


def interpolate_levels(levels: DataFrame, targets: list[float]) -> DataFrame:
    """Linear interpolation of ``temperature`` in pressure at target pressures.

    For each cast and target the nearest level at or above it and at or below
    it are found with one aggregate (levels are fanned out to the few targets,
    not joined cast to cast). Targets outside a cast's range give no row.
    """
    fan = levels.withColumn("std_pressure", F.explode(F.array(*[F.lit(p) for p in targets])))
    p, t, s = F.col("pressure"), F.col("temperature"), F.col("std_pressure")
    above = F.when(p <= s, p)
    below = F.when(p >= s, p)
    bounds = fan.groupBy("observation_id", "std_pressure").agg(
        F.max(above).alias("p_lo"), F.max_by(t, above).alias("t_lo"),
        F.min(below).alias("p_hi"), F.min_by(t, below).alias("t_hi"),
    )
    lo, hi = F.col("p_lo"), F.col("p_hi")
    value = F.when(lo == s, F.col("t_lo")).otherwise(
        F.col("t_lo") + (F.col("t_hi") - F.col("t_lo")) * (s - lo) / (hi - lo)
    )
    return bounds.filter(lo.isNotNull() & hi.isNotNull()).select(
        "observation_id", "std_pressure", value.alias("temperature")
    )


def standard_level_temperatures(facts: DataFrame) -> DataFrame:
    """Each cast's temperature interpolated to 10, 50, 100, 200, 500 and 1000 dbar."""
    return interpolate_levels(temperature_levels(facts), STANDARD_PRESSURES)


def mixed_layer_depth(facts: DataFrame) -> DataFrame:
    """Shallowest level below 10 dbar differing from the 10-dbar temperature by > 0.2."""
    levels = temperature_levels(facts)
    t10 = interpolate_levels(levels, [MLD_REFERENCE_PRESSURE]).select(
        "observation_id", F.col("temperature").alias("t10")
    )
    deeper = (
        levels.filter(F.col("pressure") > MLD_REFERENCE_PRESSURE)
        .join(t10, "observation_id")
        .filter(F.abs(F.col("temperature") - F.col("t10")) > MLD_THRESHOLD)
        .groupBy("observation_id")
        .agg(F.min("pressure").alias("mld_pressure"))
    )
    return t10.join(deeper, "observation_id", "left").select("observation_id", "t10", "mld_pressure")


def density_inversions(facts: DataFrame, threshold: float = INVERSION_THRESHOLD) -> DataFrame:
    """Casts with adjacent levels where the deeper one is lighter by more than ``threshold``."""
    levels = (
        facts.filter(
            F.col("observation_id").isNotNull() & F.col("pressure").isNotNull()
            & F.col("density").isNotNull()
        )
        .groupBy("observation_id", "pressure")
        .agg(F.avg("density").alias("density"))
    )
    w = Window.partitionBy("observation_id").orderBy("pressure")
    flagged = levels.withColumn(
        "inverted", (F.lag("density").over(w) - F.col("density")) > threshold
    )
    return (
        flagged.groupBy("observation_id")
        .agg(F.count(F.lit(1)).alias("levels"), F.count_if(F.col("inverted")).alias("inversions"))
        .filter(F.col("inversions") > 0)
    )


def bottom_reach_fraction(facts: DataFrame, observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Deepest pressure of each cast over its station's charted depth."""
    deepest = facts.filter(F.col("pressure").isNotNull()).groupBy("observation_id").agg(
        F.max("pressure").alias("max_pressure")
    )
    charted = stations.filter(F.col("depth").isNotNull() & (F.col("depth") != 0)).select("station_id", "depth")
    return (
        observations.select("observation_id", "station_id")
        .join(deepest, "observation_id")
        .join(charted, "station_id")
        .select(
            "observation_id", "station_id", "max_pressure", "depth",
            (F.col("max_pressure") / F.col("depth")).alias("reach"),
        )
    )


def deepest_casts_top(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` casts with the greatest pressure (ties by observation_id)."""
    order = [F.col("max_pressure").desc(), F.col("observation_id").asc()]
    top = (
        summary.filter(F.col("observation_id").isNotNull() & F.col("max_pressure").isNotNull())
        .select("observation_id", "max_pressure")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
        "observation_id", "max_pressure",
    )


def warmest_surface_per_year(summary: DataFrame, observations: DataFrame) -> DataFrame:
    """Per year, the cast with the warmest surface temperature (ties: least id)."""
    joined = summary.select("observation_id", "surface_temperature").join(
        observations.select("observation_id", "observed_at"), "observation_id"
    ).filter(F.col("surface_temperature").isNotNull() & F.col("observed_at").isNotNull())
    rank = F.struct((-F.col("surface_temperature")).alias("t"), F.col("observation_id"))
    best = joined.groupBy(F.year("observed_at").cast("int").alias("year")).agg(
        F.min_by(F.struct("observation_id", "surface_temperature"), rank).alias("best")
    )
    return best.select("year", "best.observation_id", "best.surface_temperature")


def latest_cast_per_station(observations: DataFrame) -> DataFrame:
    """Each station's most recent cast (ties: least observation_id)."""
    dated = observations.filter(F.col("observed_at").isNotNull())
    micros = epoch_micros(F.col("observed_at"))
    rank = F.struct((-micros).alias("t"), F.col("observation_id"))
    best = dated.groupBy("station_id").agg(
        F.min_by(F.struct("observation_id", "observed_at", "latitude", "longitude"), rank).alias("c")
    )
    return best.select("station_id", "c.observation_id", "c.observed_at", "c.latitude", "c.longitude")


# Each station's most recent cast (ties to the smallest observation_id), in SQL (DuckDB).
LATEST_CAST_PER_STATION_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT station_id, observation_id, observed_at, latitude, longitude
FROM observations WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, observation_id) = 1"""

CAST_SUMMARY_SQL_CTES = f"""{FACT_PROFILES_SQL_CTES},
surface AS (
    SELECT observation_id, min(pressure) AS surface_pressure FROM facts
    WHERE temperature IS NOT NULL AND pressure IS NOT NULL GROUP BY observation_id
),
summary AS (
    SELECT f.observation_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT f.pressure) AS BIGINT) AS levels,
           min(f.pressure) AS min_pressure, max(f.pressure) AS max_pressure,
           avg(f.temperature) FILTER (WHERE f.pressure = s.surface_pressure) AS surface_temperature
    FROM facts f LEFT JOIN surface s ON f.observation_id IS NOT DISTINCT FROM s.observation_id
    GROUP BY f.observation_id
)"""

# Per cast: rows, distinct pressures, pressure range and mean surface temperature, in SQL (DuckDB).
CAST_SUMMARY_SQL = f"""WITH {CAST_SUMMARY_SQL_CTES}
SELECT * FROM summary"""

# The ten casts that reached the greatest pressure, in SQL (DuckDB).
DEEPEST_CASTS_TOP_SQL = f"""WITH {CAST_SUMMARY_SQL_CTES}
SELECT CAST(row_number() OVER (ORDER BY max_pressure DESC, observation_id) AS INTEGER) AS place,
       observation_id, max_pressure
FROM summary WHERE observation_id IS NOT NULL AND max_pressure IS NOT NULL
ORDER BY place LIMIT 10"""

# Each dated cast's readings at its least pressure (means of the rows there), in SQL (DuckDB).
SURFACE_READINGS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{CAST_MERGE_SQL_CTES},
surface AS (
    SELECT observation_id, min(pressure) AS pressure FROM facts WHERE pressure IS NOT NULL GROUP BY observation_id
)
SELECT s.observation_id, o.observed_at, s.pressure,
       sum(f.temperature) / count(f.temperature) AS temperature,
       sum(f.salinity) / count(f.salinity) AS salinity,
       sum(f.density) / count(f.density) AS density
FROM surface s
JOIN observations o ON s.observation_id = o.observation_id
JOIN facts f ON f.observation_id = s.observation_id AND f.pressure = s.pressure
GROUP BY s.observation_id, o.observed_at, s.pressure"""

# Per year, the cast with the warmest surface temperature (ties: least id), in SQL (DuckDB).
WARMEST_SURFACE_PER_YEAR_SQL = f"""WITH {CAST_SUMMARY_SQL_CTES},
{CAST_MERGE_SQL_CTES}
SELECT CAST(year(o.observed_at) AS INTEGER) AS year, s.observation_id, s.surface_temperature
FROM summary s JOIN observations o ON s.observation_id = o.observation_id
WHERE s.surface_temperature IS NOT NULL AND o.observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year(o.observed_at) ORDER BY s.surface_temperature DESC, s.observation_id) = 1"""

# ----- profile levels in SQL (DuckDB), for cross-checking ---------------------------
TEMPERATURE_LEVELS_SQL_CTE = """temperature_levels AS (
    SELECT observation_id, pressure, avg(temperature) AS temperature FROM facts
    WHERE observation_id IS NOT NULL AND pressure IS NOT NULL AND temperature IS NOT NULL
    GROUP BY observation_id, pressure
)"""


def interpolated_sql_cte(name: str, targets: list[float]) -> str:
    """SQL CTE ``name``: temperature_levels interpolated linearly at the target pressures."""
    values = ", ".join(str(float(p)) for p in targets)
    return f"""{name} AS (
    SELECT b.observation_id, b.std_pressure,
           CASE WHEN b.p_lo = b.std_pressure THEN lo.temperature
                ELSE lo.temperature + (hi.temperature - lo.temperature) * (b.std_pressure - b.p_lo)
                     / (b.p_hi - b.p_lo) END AS temperature
    FROM (
        SELECT observation_id, std_pressure,
               max(pressure) FILTER (WHERE pressure <= std_pressure) AS p_lo,
               min(pressure) FILTER (WHERE pressure >= std_pressure) AS p_hi
        FROM (SELECT observation_id, pressure, unnest(CAST([{values}] AS DOUBLE[])) AS std_pressure
              FROM temperature_levels)
        GROUP BY observation_id, std_pressure
    ) b
    JOIN temperature_levels lo ON lo.observation_id = b.observation_id AND lo.pressure = b.p_lo
    JOIN temperature_levels hi ON hi.observation_id = b.observation_id AND hi.pressure = b.p_hi
)"""


STANDARD_LEVELS_SQL_CTES = f"""{FACT_PROFILES_SQL_CTES},
{TEMPERATURE_LEVELS_SQL_CTE},
{interpolated_sql_cte("standard_levels", STANDARD_PRESSURES)}"""

# Each cast's temperature interpolated to the standard pressures.
STANDARD_LEVEL_TEMPERATURES_SQL = f"""WITH {STANDARD_LEVELS_SQL_CTES}
SELECT observation_id, std_pressure, temperature FROM standard_levels"""

# Shallowest level below 10 dbar more than 0.2 degrees from the 10-dbar temperature.
MIXED_LAYER_DEPTH_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{TEMPERATURE_LEVELS_SQL_CTE},
{interpolated_sql_cte("reference", [MLD_REFERENCE_PRESSURE])}
SELECT r.observation_id, r.temperature AS t10,
       min(l.pressure) FILTER (WHERE l.pressure > {MLD_REFERENCE_PRESSURE}
                               AND abs(l.temperature - r.temperature) > {MLD_THRESHOLD}) AS mld_pressure
FROM reference r JOIN temperature_levels l ON l.observation_id = r.observation_id
GROUP BY r.observation_id, r.temperature"""

# Casts with adjacent density levels where the deeper one is lighter by more than 0.03.
DENSITY_INVERSIONS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
density_levels AS (
    SELECT observation_id, pressure, avg(density) AS density FROM facts
    WHERE observation_id IS NOT NULL AND pressure IS NOT NULL AND density IS NOT NULL
    GROUP BY observation_id, pressure
),
flagged AS (
    SELECT observation_id,
           lag(density) OVER (PARTITION BY observation_id ORDER BY pressure) - density > {INVERSION_THRESHOLD}
               AS inverted
    FROM density_levels
)
SELECT observation_id, CAST(count(*) AS BIGINT) AS levels, CAST(count(*) FILTER (WHERE inverted) AS BIGINT) AS inversions
FROM flagged GROUP BY observation_id HAVING count(*) FILTER (WHERE inverted) > 0"""

# Deepest pressure of each cast over its station's charted depth.
BOTTOM_REACH_FRACTION_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
{CAST_MERGE_SQL_CTES},
deepest AS (
    SELECT observation_id, max(pressure) AS max_pressure FROM facts WHERE pressure IS NOT NULL GROUP BY observation_id
)
SELECT o.observation_id, o.station_id, d.max_pressure, c.depth, d.max_pressure / c.depth AS reach
FROM observations o
JOIN deepest d ON d.observation_id = o.observation_id
JOIN station_catalog c ON c.station_id = o.station_id
WHERE c.depth IS NOT NULL AND c.depth <> 0"""
