"""Sea water physics of the measured profiles: density checks and currents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions.geo import great_circle_km, hours_between
from hydrocast.functions.seawater import density, is_valid, with_surface_temperature
from hydrocast.operators.cruises import cruise_of

SENTINEL = -900
REFERENCE_PRESSURE = 1000.0
SHALLOWEST_PRESSURE = 10.0
LONGEST_GAP_HOURS = 48.0
PASCAL_PER_DECIBAR = 1e4
#: Twice the angular speed of the earth, per second.
CORIOLIS = 1.4584e-4


def density_consistency(facts: DataFrame) -> DataFrame:
    """(cruise, compared, out_of_range, mean_difference, max_abs_difference): stored less computed density.

    Shows cruises whose density was computed by another formula or from other readings. Rows without a
    reading, or with a filler such as -999 for one, are left out; rows outside the range of the equation
    of state are counted but not compared.
    """
    readings = ["pressure", "temperature", "salinity", "density"]
    rows = facts.select("cruise", *readings)
    for name in readings:
        rows = rows.where(F.col(name) > SENTINEL)
    valid = is_valid(F.col("salinity"), F.col("temperature"), F.col("pressure"))
    computed = density(F.col("salinity"), F.col("potential")) - 1000
    rows = with_surface_temperature(rows.withColumn("valid", valid), "potential").select(
        "cruise", "valid", F.when(F.col("valid"), F.col("density") - computed).alias("difference"))
    return rows.groupBy("cruise").agg(
        F.count_if("valid").alias("compared"), F.count_if(~F.col("valid")).alias("out_of_range"),
        F.avg("difference").alias("mean_difference"), F.max(F.abs("difference")).alias("max_abs_difference"))


def dynamic_heights(facts: DataFrame, reference: float = REFERENCE_PRESSURE) -> DataFrame:
    """(observation_id, height): how much more room a cast's water takes than standard water, in m2/s2.

    The specific volume anomaly is integrated from the surface to the reference pressure: linear between
    the cast's levels, constant above the first. Only casts with a level at 10 decibar or less and one at
    the reference or below have a height.
    """
    s, t, p = F.col("salinity"), F.col("temperature"), F.col("pressure")
    levels = facts.where(is_valid(s, t, p) & F.col("observation_id").isNotNull()).groupBy("observation_id", "pressure").agg(
        F.avg("temperature").alias("temperature"), F.avg("salinity").alias("salinity"))
    levels = levels.select("observation_id", "pressure", (1 / density(s, t, p) - 1 / density(F.lit(35.0), F.lit(0.0), p)).alias("anomaly"))
    down = Window.partitionBy("observation_id").orderBy("pressure")
    layers = levels.select("*", F.lead("pressure").over(down).alias("next"), F.lead("anomaly").over(down).alias("next_anomaly"))
    bottom = F.least(F.col("next"), F.lit(reference))
    at_bottom = F.col("anomaly") + (F.col("next_anomaly") - F.col("anomaly")) * (bottom - p) / (F.col("next") - p)
    layer = F.when(p < reference, (F.col("anomaly") + at_bottom) / 2 * (bottom - p))
    sums = layers.groupBy("observation_id").agg(
        F.min("pressure").alias("first"), F.max("pressure").alias("last"),
        F.min_by(F.col("anomaly"), p).alias("first_anomaly"), F.sum(layer).alias("below"))
    whole = F.col("first") * F.col("first_anomaly") + F.col("below")
    return sums.where((F.col("first") <= SHALLOWEST_PRESSURE) & (F.col("last") >= reference)).select(
        "observation_id", (whole * PASCAL_PER_DECIBAR).alias("height"))


def geostrophic_velocity(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """(observation_id, next_observation_id, distance_km, velocity) between successive casts of a cruise.

    ``velocity`` is the surface current across the line between them in m/s, relative to the water at
    1000 decibar; in the north it is positive to the left of the way. Casts without a height, time or
    position are passed over, and pairs more than 48 hours apart are left out.
    """
    casts = observations.where("observed_at is not null and latitude is not null and longitude is not null").join(
        dynamic_heights(facts), "observation_id").withColumn("cruise", cruise_of(F.col("observation_id")))
    way = Window.partitionBy("cruise").orderBy("observed_at", "observation_id")
    names = ["observation_id", "observed_at", "latitude", "longitude", "height"]
    pairs = casts.select(*names, *(F.lead(name).over(way).alias(f"next_{name}") for name in names)).where(
        hours_between(F.col("observed_at"), F.col("next_observed_at")) <= LONGEST_GAP_HOURS)
    f = CORIOLIS * F.sin((F.col("latitude") + F.col("next_latitude")) / 2 * math.pi / 180)
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("next_latitude"), F.col("next_longitude"))
    return pairs.withColumns({"f": f, "distance_km": distance}).where("f != 0 and distance_km != 0").select(
        "observation_id", "next_observation_id", "distance_km",
        ((F.col("next_height") - F.col("height")) / (F.col("f") * F.col("distance_km") * 1000)).alias("velocity"))
