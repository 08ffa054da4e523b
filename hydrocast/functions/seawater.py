"""The 1980 equation of state of sea water (EOS-80) as column expressions.

Formulas and coefficients are those of UNESCO Technical Papers in Marine Science 44: practical
salinity, temperature in degrees Celsius, pressure in decibar above that of the air, density in
kg/m3. They hold for salinity 0 to 42, temperature -2 to 40 and pressure 0 to 10,000.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of rising powers of temperature. Names end with what each polynomial is multiplied by:
# a power of salinity (S), of salinity less 35 (D) and of pressure (P).
DENSITY = [999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9]
DENSITY_S = [8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9]
DENSITY_S15 = [-5.72466e-3, 1.0227e-4, -1.6546e-6]
DENSITY_S2 = [4.8314e-4]
BULK = [19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5]
BULK_S = [54.6746, -0.603459, 1.09987e-2, -6.1670e-5]
BULK_S15 = [7.944e-2, 1.6483e-2, -5.3009e-4]
BULK_P = [3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7]
BULK_PS = [2.2838e-3, -1.0981e-5, -1.6078e-6]
BULK_PS15 = [1.91075e-4]
BULK_P2 = [8.50935e-5, -6.12293e-6, 5.2787e-8]
BULK_P2S = [-9.9348e-7, 2.0816e-8, 9.1697e-10]
LAPSE = [3.5803e-5, 8.5258e-6, -6.8360e-8, 6.6228e-10]
LAPSE_D = [1.8932e-6, -4.2393e-8]
LAPSE_P = [1.8741e-8, -6.7795e-10, 8.7330e-12, -5.4481e-14]
LAPSE_PD = [-1.1351e-10, 2.7759e-12]
LAPSE_P2 = [-4.6206e-13, 1.8676e-14, -2.1687e-16]


def is_valid(salinity: Column, temperature: Column, pressure: Column) -> Column:
    """True within the ranges for which the equation was made."""
    return salinity.between(0, 42) & temperature.between(-2, 40) & pressure.between(0, 10_000)


def _polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(lambda total, c: total * x + F.lit(c), reversed(coefficients[:-1]), F.lit(coefficients[-1]))


def density(salinity: Column, temperature: Column, pressure: Column | None = None) -> Column:
    """Density in place, or at the surface if no pressure is given."""
    s, t, s15 = salinity, temperature, salinity * F.sqrt(salinity)
    at_surface = (_polynomial(t, DENSITY) + _polynomial(t, DENSITY_S) * s + _polynomial(t, DENSITY_S15) * s15
                  + _polynomial(t, DENSITY_S2) * s * s)
    if pressure is None:
        return at_surface
    bar = pressure / 10.0
    bulk = (_polynomial(t, BULK) + _polynomial(t, BULK_S) * s + _polynomial(t, BULK_S15) * s15
            + (_polynomial(t, BULK_P) + _polynomial(t, BULK_PS) * s + _polynomial(t, BULK_PS15) * s15) * bar
            + (_polynomial(t, BULK_P2) + _polynomial(t, BULK_P2S) * s) * bar * bar)
    return at_surface / (1 - bar / bulk)


def lapse_rate(salinity: Column, temperature: Column, pressure: Column) -> Column:
    """Degrees that water warms per decibar when it sinks without exchanging heat."""
    t, d, p = temperature, salinity - 35, pressure
    return (_polynomial(t, LAPSE) + _polynomial(t, LAPSE_D) * d
            + (_polynomial(t, LAPSE_P) + _polynomial(t, LAPSE_PD) * d + _polynomial(t, LAPSE_P2) * p) * p)


def with_surface_temperature(df: DataFrame, name: str) -> DataFrame:
    """Add the potential temperature at the surface of ``salinity``, ``temperature`` and ``pressure``.

    The lapse rate is integrated in one Runge-Kutta step of fourth order with Gill's constants. Each
    stage is a column of its own, since the next one uses it many times.
    """
    s, p, root = F.col("salinity"), F.col("pressure"), 2 ** 0.5
    df = df.withColumn("_t", F.col("temperature")).withColumn("_q", F.lit(0.0))
    # Share of the pressure at each stage, weight of its warming, and what it leaves for the next ones.
    stages = [(1.0, 0.5, 1.0, 0.0), (0.5, 1 - 1 / root, 2 - root, 3 / root - 2), (0.5, 1 + 1 / root, 2 + root, -3 / root - 2)]
    for share, weight, kept, carried in stages:
        df = df.withColumn("_warming", -p * lapse_rate(s, F.col("_t"), p * share))
        df = df.withColumns({"_t": F.col("_t") + weight * (F.col("_warming") - F.col("_q")),
                             "_q": kept * F.col("_warming") + carried * F.col("_q")})
    last = -p * lapse_rate(s, F.col("_t"), F.lit(0.0))
    return df.withColumn(name, F.col("_t") + (last - 2 * F.col("_q")) / 6).drop("_t", "_q", "_warming")
