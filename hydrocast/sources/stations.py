"""Station dimension, published from the station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.functions.text import finite_or_null

STATION_COLUMNS = ["station_id", "lat_deg", "lat_min", "lon_deg", "lon_min", "depth"]


def dim_stations(catalog: DataFrame) -> DataFrame:
    """Catalog rows unchanged except NaN and infinite minutes become NULL.

    No row is added, removed or deduplicated.
    """
    return catalog.select(
        F.col("station_id").cast("string"),
        F.col("lat_deg").cast("bigint"),
        finite_or_null(F.col("lat_min").cast("double")).alias("lat_min"),
        F.col("lon_deg").cast("bigint"),
        finite_or_null(F.col("lon_min").cast("double")).alias("lon_min"),
        F.col("depth").cast("bigint"),
    )


def nominal_positions(stations: DataFrame) -> DataFrame:
    """Station position in decimal degrees north and east (NULL if any part is)."""
    return stations.select(
        "station_id",
        (F.col("lat_deg") + F.col("lat_min") / 60.0).alias("station_lat"),
        (F.col("lon_deg") + F.col("lon_min") / 60.0).alias("station_lon"),
        "depth",
    )


# The station dimension in SQL (DuckDB), for cross-checking.
DIM_STATIONS_SQL = """SELECT station_id, lat_deg,
       CASE WHEN isfinite(lat_min) THEN lat_min END AS lat_min,
       lon_deg,
       CASE WHEN isfinite(lon_min) THEN lon_min END AS lon_min,
       depth
FROM station_catalog"""
