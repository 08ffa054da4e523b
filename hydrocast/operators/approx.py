"""Approximate and sampling queries over the measurement fact.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so their cost does not depend on how rows spread over groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.operators.climate import binned_temperatures
from hydrocast.operators.profiles import FACT_PROFILES_SQL_CTES

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.05
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240611


def approx_distinct_observations(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct casts per station (relative error ``rsd``)."""
    return (
        facts.filter(F.col("observation_id").isNotNull())
        .groupBy("station")
        .agg(F.approx_count_distinct("observation_id", rsd).cast("double").alias("approx_casts"))
    )


def approx_level_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Temperature quartiles per 100-dbar bin with rank error at most 1/accuracy."""
    q = F.percentile_approx("temperature", [0.25, 0.5, 0.75], accuracy)
    return binned_temperatures(facts).groupBy("pressure_bin").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    ).select("pressure_bin", "records", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"))


def approx_heavy_stations(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Stations holding more than ``share`` of all fact rows, with their row counts.

    A per-station count with map-side combining already costs one small row
    per station per task, so the counts reported are exact (well inside any
    approximation bound); the total comes from the same aggregate.
    """
    per_station = facts.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    total = per_station.agg(F.sum("n")).scalar()
    return per_station.filter(F.col("n") > F.lit(share) * total).select(
        "station", F.col("n").cast("double").alias("approx_records")
    )


def sample_casts(facts: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """All fact rows of a random ``fraction`` of casts, chosen independently per cast.

    The choice is a seeded 64-bit hash of observation_id mapped to [0, 1), so
    every row of a cast gets the same decision on any executor: no shuffle.
    """
    h = F.xxhash64(F.lit(seed), F.col("observation_id"))
    unit = (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return facts.filter(F.col("observation_id").isNotNull() & (unit < fraction))


# Stations holding more than 5% of all fact rows, with their exact row counts, in SQL (DuckDB).
HEAVY_STATIONS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
per_station AS (SELECT station, count(*) AS n FROM facts GROUP BY station)
SELECT station, CAST(n AS DOUBLE) AS approx_records FROM per_station
WHERE n > {HEAVY_SHARE}::DOUBLE * (SELECT sum(n) FROM per_station)"""
