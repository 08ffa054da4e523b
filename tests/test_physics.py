"""The equation of state against published values, and profiles against direct integration."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from hydrocast import jobs
from hydrocast.functions import seawater
from hydrocast.operators import physics
from hydrocast.sources import tables


def test_published_check_values(spark):
    # Salinity, temperature, pressure in decibar, and the value printed for them.
    densities = [(0.0, 5.0, 0.0, 999.96675), (0.0, 5.0, 10000.0, 1044.12802), (35.0, 5.0, 0.0, 1027.67547),
                 (35.0, 5.0, 10000.0, 1069.48914), (35.0, 25.0, 10000.0, 1062.53817)]
    rows = spark.createDataFrame(densities, "salinity double, temperature double, pressure double, expected double")
    columns = [F.col(name) for name in ("salinity", "temperature", "pressure")]
    for row in rows.withColumn("density", seawater.density(*columns)).collect():
        assert row.density == pytest.approx(row.expected, abs=6e-6)
    warm = spark.createDataFrame([(40.0, 40.0, 10000.0), (34.5, 3.0, 1000.0)], "salinity double, temperature double, pressure double")
    deep, usual = seawater.with_surface_temperature(warm, "potential").withColumn("rate", seawater.lapse_rate(*columns)).withColumn(
        "sigma", seawater.density(F.col("salinity"), F.col("potential")) - 1000).orderBy("temperature", ascending=False).collect()
    assert deep.potential == pytest.approx(36.89073, abs=6e-6)
    assert deep.rate == pytest.approx(3.255976e-4, abs=1e-10)
    assert usual.sigma == pytest.approx(27.492188, abs=1e-6)


def state_density(s, t, p):
    """Density by the equation of state, in plain Python."""
    def poly(c):
        return sum(x * t**i for i, x in enumerate(c))

    e, b = seawater, p / 10
    surface = poly(e.DENSITY) + poly(e.DENSITY_S) * s + poly(e.DENSITY_S15) * s**1.5 + poly(e.DENSITY_S2) * s**2
    bulk = (poly(e.BULK) + poly(e.BULK_S) * s + poly(e.BULK_S15) * s**1.5
            + b * (poly(e.BULK_P) + poly(e.BULK_PS) * s + poly(e.BULK_PS15) * s**1.5) + b * b * (poly(e.BULK_P2) + poly(e.BULK_P2S) * s))
    return surface / (1 - b / bulk)


def height_of(levels):
    """Fine steps through linearly interpolated anomalies."""
    levels = sorted((p, 1 / state_density(s, t, p) - 1 / state_density(35, 0, p)) for p, t, s in levels)
    if levels[0][0] > 10 or levels[-1][0] < 1000:
        return None
    levels = [(0.0, levels[0][1]), *levels]
    total = 0.0
    for (p1, a1), (p2, a2) in zip(levels, levels[1:], strict=False):
        end = min(p2, 1000.0)
        steps = 50
        for i in range(steps if end > p1 else 0):
            middle = p1 + (end - p1) * (i + 0.5) / steps
            total += (a1 + (a2 - a1) * (middle - p1) / (p2 - p1)) * (end - p1) / steps
    return total * 1e4


def test_currents_equal_direct_integration(spark):
    # Made-up casts: uneven levels, a repeated level, a sentinel, one cast too shallow and one too late.
    casts = {"AB1234_A01": ("2001-05-01 00:00:00", 41.0, 143.0, 8.0), "AB1234_A02": ("2001-05-01 09:00:00", 41.5, 143.2, 6.0),
             "AB1234_A03": ("2001-05-02 09:00:00", 42.0, 143.4, 4.0), "AB1234_A04": ("2001-05-02 19:00:00", 42.0, 143.4, 5.0),
             "AB1234_A05": ("2001-05-09 19:00:00", 43.0, 143.4, 5.0)}
    facts, levels = [], {}
    for name, (*_, warmth) in casts.items():
        depths = [4.0, 17.0, 90.0, 400.0, 950.0, 1130.0][: 5 if name.endswith("A03") else 6]
        levels[name] = [(p, warmth * math.exp(-p / 300) + 2, 33.5 + p / 1000) for p in depths]
        facts += [(name, p, t + d, s) for p, t, s in levels[name] for d in ((-0.5, 0.5) if p == 90 else (0,))]
        facts.append((name, 500.0, -999.0, 34.0))
    facts = spark.createDataFrame(facts, "observation_id string, pressure double, temperature double, salinity double")
    dims = spark.createDataFrame([(k, *v[:3]) for k, v in casts.items()], "observation_id string, t string, latitude double, longitude double")
    dims = dims.withColumn("observed_at", F.col("t").cast("timestamp_ntz"))
    found = {r.observation_id: r for r in physics.geostrophic_velocity(facts, dims).collect()}
    # A03 has no height, and A05 comes more than 48 hours after A04.
    assert {k: r.next_observation_id for k, r in found.items()} == {"AB1234_A01": "AB1234_A02", "AB1234_A02": "AB1234_A04"}
    for name, row in found.items():
        heights = [height_of(levels[x]) for x in (name, row.next_observation_id)]
        latitude = (casts[name][1] + casts[row.next_observation_id][1]) / 2
        f = 1.4584e-4 * math.sin(math.radians(latitude))
        assert row.velocity == pytest.approx((heights[1] - heights[0]) / (f * row.distance_km * 1000), rel=1e-9)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_density_of_cruises(spark, odd):
    facts = brute.build([tuple(r) for r in tables.ctd_lines(spark, odd).collect()])["facts"]
    counts, potential = defaultdict(lambda: [0, 0]), defaultdict(list)
    for r in facts:
        readings = [r[x] for x in ("pressure", "temperature", "salinity", "density")]
        if all(x is not None and x > -900 for x in readings):
            p, t, s, d = readings
            fine = -2 <= t <= 40 and 0 <= s <= 42 and 0 <= p <= 10000
            counts[r["cruise"]][not fine] += 1
            if fine and p == 0:  # at the surface, the temperature is the potential one
                potential[r["cruise"]].append(abs(d - state_density(s, t, 0) + 1000))
    found = {r.cruise: r for r in jobs.density_consistency(spark, odd).collect()}
    assert {k: [r.compared, r.out_of_range] for k, r in found.items()} == dict(counts)
    assert potential
    for cruise, differences in potential.items():
        assert found[cruise].max_abs_difference >= max(differences) - 1e-9
        assert abs(found[cruise].mean_difference) <= found[cruise].max_abs_difference


def test_trends_at_standard_levels(spark, odd):
    built = brute.build([tuple(r) for r in tables.ctd_lines(spark, odd).collect()])
    at = {k: r["observed_at"] for k, r in built["dims"].items()}
    points = defaultdict(list)
    facts = jobs.learn.without_sentinels(jobs.profiles.fact_profiles(tables.ctd_lines(spark, odd)))
    for r in jobs.casts.standard_level_temperatures(facts).collect():
        if at.get(r.observation_id):
            days = (at[r.observation_id] - brute.dt.datetime(1970, 1, 1)).total_seconds() / 86400
            points[built["dims"][r.observation_id]["station_id"], r.std_pressure].append((days / 3652.5, r.temperature))
    expected = {}
    for key, xy in points.items():
        mx, my = (sum(v) / len(xy) for v in zip(*xy, strict=True))
        spread = sum((x - mx) ** 2 for x, _ in xy)
        if len(xy) >= 10 and spread:
            expected[key] = (len(xy), sum((x - mx) * (y - my) for x, y in xy) / spread)
    found = {(r.station_id, r.std_pressure): (r.casts, r.slope_per_decade) for r in jobs.station_level_trend(spark, odd).collect()}
    assert found.keys() == expected.keys() and found
    for key, (n, slope) in found.items():
        assert n == expected[key][0] and slope == pytest.approx(expected[key][1], rel=1e-6, abs=1e-9)
