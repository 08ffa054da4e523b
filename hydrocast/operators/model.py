"""Model queries over the three built tables.

The published model declares dimensions and count measures over
``dim_stations``, ``dim_observations`` and ``fact_profiles``. Each query here
resolves member names to columns and runs as an ordinary DataFrame plan:
filters before aggregation, counts with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.operators.observations import OBSERVATIONS_SQL_CTE
from hydrocast.operators.ordering import with_places
from hydrocast.operators.profiles import FACT_PROFILES_SQL_CTES

STATION_MEMBERS = ["station_id", "lat_deg", "lon_deg", "depth", "lat_min", "lon_min"]
OBSERVATION_MEMBERS = ["observation_id", "latitude", "longitude", "station_id", "observed_at"]
# The fact's ``profile_id`` member is the stored row id, not the MD5 column.
FACT_DIMENSIONS = {"profile_id": "_row_id", "station": "station", "observation_id": "observation_id"}
FACT_MEASURES = ["pressure", "temperature", "salinity", "potential_temp", "density"]

TIME_GRAINS = ["second", "minute", "hour", "day", "week", "month", "quarter", "year"]


def _check_members(requested: Sequence[str], known: Sequence[str], model: str) -> None:
    unknown = [m for m in requested if m not in known]
    if unknown:
        raise ValueError(f"unknown member(s) of {model}: {', '.join(unknown)}")


def _check_stored(table: DataFrame, members: Sequence[str], model: str) -> None:
    """Row ids exist only once a table is stored."""
    missing = [m for m in members if MODELS[model][m] not in table.columns]
    if missing:
        raise ValueError(f"{', '.join(missing)} of {model}: read the stored table, this one has no such column")


def count_stations(stations: DataFrame, dimensions: Sequence[str] = ("lat_deg",)) -> DataFrame:
    """Station count per requested station dimensions (total when none)."""
    _check_members(dimensions, STATION_MEMBERS, "dim_stations")
    return stations.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("stations"))


def count_observations(observations: DataFrame, dimensions: Sequence[str] = ("station_id",)) -> DataFrame:
    """Cast count per requested cast dimensions."""
    _check_members(dimensions, OBSERVATION_MEMBERS, "dim_observations")
    return observations.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("casts"))


def truncate_time(ts: Column, grain: str) -> Column:
    """Start of the grain containing a zone-less timestamp (weeks start Monday).

    Built from calendar fields so no session time zone is involved.
    """
    if grain not in TIME_GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {', '.join(TIME_GRAINS)}")
    zero = F.lit(0)
    y, mo, d = F.year(ts), F.month(ts), F.dayofmonth(ts)
    if grain == "year":
        return F.make_timestamp_ntz(y, F.lit(1), F.lit(1), zero, zero, zero)
    if grain == "quarter":
        return F.make_timestamp_ntz(y, (F.quarter(ts) - 1) * 3 + 1, F.lit(1), zero, zero, zero)
    if grain == "month":
        return F.make_timestamp_ntz(y, mo, F.lit(1), zero, zero, zero)
    if grain == "week":
        return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")
    if grain == "day":
        return F.to_date(ts).cast("timestamp_ntz")
    if grain == "hour":
        return F.make_timestamp_ntz(y, mo, d, F.hour(ts), zero, zero)
    if grain == "minute":
        return F.make_timestamp_ntz(y, mo, d, F.hour(ts), F.minute(ts), zero)
    return F.make_timestamp_ntz(y, mo, d, F.hour(ts), F.minute(ts), F.floor(F.second(ts)))


def observations_by_time(observations: DataFrame, grain: str = "month",
                         start: str | None = None, end: str | None = None) -> DataFrame:
    """Cast count per time bucket, optionally restricted to ``[start, end)``.

    Without a range, casts with NULL time form one row with a NULL bucket.
    """
    df = observations
    ts = F.col("observed_at")
    if start is not None:
        df = df.filter(ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(ts < F.lit(end).cast("timestamp_ntz"))
    return df.groupBy(truncate_time(ts, grain).alias("bucket")).agg(F.count(F.lit(1)).alias("casts"))


def casts_per_station_year(observations: DataFrame) -> DataFrame:
    return observations.groupBy(
        "station_id", F.year("observed_at").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("casts"))


def distinct_dimensions(facts: DataFrame, members: Sequence[str] = ("station", "observation_id")) -> DataFrame:
    """Distinct combinations of fact dimensions, as a dimension-only query returns."""
    _check_members(members, list(FACT_DIMENSIONS), "fact_profiles")
    _check_stored(facts, members, "fact_profiles")
    return facts.select(*[F.col(FACT_DIMENSIONS[m]).alias(m) for m in members]).distinct()


MODELS = {
    "dim_stations": {m: m for m in STATION_MEMBERS},
    "dim_observations": {m: m for m in OBSERVATION_MEMBERS},
    "fact_profiles": FACT_DIMENSIONS | {m: m for m in FACT_MEASURES},
}


def member_rows(table: DataFrame, model: str, members: Sequence[str], where: str | None = None,
                order: Sequence[str] = (), offset: int = 0, limit: int | None = None) -> DataFrame:
    """Chosen members of one model's rows: filtered, then ordered and paged.

    ``where`` is a SQL condition over any of the model's members, such as ``station_id like 'A1%'``
    or ``observed_at >= '2001-01-01'``. ``order`` names members, with a leading ``-`` for descending;
    NULL comes last either way. Unknown members raise ``ValueError``, or Spark's analysis error
    inside ``where``. ``fact_profiles`` needs the stored fact if ``profile_id`` is used.
    """
    known = MODELS[model]
    _check_members([*members, *(m.removeprefix("-") for m in order)], list(known), model)
    rows = table.select(*(F.col(column).alias(m) for m, column in known.items() if column in table.columns))
    if where:
        rows = rows.where(where)
    if order:
        rows = rows.orderBy(*(F.desc_nulls_last(m[1:]) if m[0] == "-" else F.asc_nulls_last(m) for m in order))
    if offset:
        rows = rows.offset(offset)
    if limit is not None:
        rows = rows.limit(limit)
    return rows.select(*members)


#: What counting rows of a model is called; measurement rows are not counted.
COUNTS = {"dim_stations": "stations", "dim_observations": "casts"}
TEXT_TESTS = {"equals": Column.__eq__, "contains": Column.contains, "starts with": Column.startswith}
VALUE_TESTS = {"=": Column.__eq__, "<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__}


def _passes(rows: DataFrame, member: str, test: str, value: object) -> Column:
    """A filter on one member; null passes none."""
    kind = rows.schema[member].dataType.simpleString()
    tests = TEXT_TESTS if kind == "string" else VALUE_TESTS
    if test not in tests:
        raise ValueError(f"{member} can be tested by {', '.join(tests)}, not {test!r}")
    wanted = F.lit(value).cast("timestamp_ntz") if kind.startswith("timestamp") else F.lit(value)
    return tests[test](F.col(member), wanted)


def query_model(table: DataFrame, model: str, members: Sequence[str], count: bool = False,
                filters: Sequence[tuple[str, str, object]] = (), order: Sequence[str] = (),
                offset: int = 0, limit: int | None = None) -> DataFrame:
    """Answer a request for members of one of the three models.

    ``table`` holds the model's rows: ``dim_stations``, ``dim_observations`` or the stored
    ``fact_profiles``. A time member may name a grain, as in ``observed_at.year``. ``filters`` are
    (member, test, value) and act on rows before grouping: text ``equals``, ``contains`` or
    ``starts with`` a value, numbers and times are compared (``=``, ``<``, ``<=``, ``>``, ``>=``).

    Returns one row per distinct combination of the members, null being a value, with the number of
    ``stations`` or ``casts`` if ``count`` is set. Readings of ``fact_profiles`` come row by row instead.
    ``order`` lists members or the count, with a leading ``-`` for descending and null last; the other
    columns decide ties. An ordered result has a column ``place`` that numbers the rows returned.
    An unknown model, member, grain or test raises ``ValueError``.
    """
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; use one of {', '.join(MODELS)}")
    if count and model not in COUNTS:
        raise ValueError(f"rows of {model} are not counted")
    known = MODELS[model]
    grains = dict(m.split(".", 1) for m in members if "." in m)
    names = [m.split(".", 1)[0] for m in members]
    counted = [COUNTS[model]] if count else []
    _check_members([*names, *(f[0] for f in filters)], list(known), model)
    _check_members([m.removeprefix("-") for m in order], names + counted, "the request")
    if len(set(names)) < len(names) or set(grains) - {"observed_at"}:
        raise ValueError("a member can be requested once, and only a time has a grain")

    used = list(dict.fromkeys([*names, *(f[0] for f in filters)]))
    _check_stored(table, used, model)
    rows = table.select(*(F.col(known[m]).alias(m) for m in used))
    for member, test, value in filters:
        rows = rows.where(_passes(rows, member, test, value))
    rows = rows.select(*((truncate_time(F.col(m), grains[m]) if m in grains else F.col(m)).alias(m) for m in names))
    if count:
        rows = rows.groupBy(*names).agg(F.count(F.lit(1)).alias(counted[0]))
    elif not set(names) & set(FACT_MEASURES):
        rows = rows.distinct()
    if not order and not offset and limit is None:
        return rows
    ties = [m for m in names + counted if m not in {o.removeprefix("-") for o in order}]
    columns = [F.desc_nulls_last(m[1:]) if m[0] == "-" else F.asc_nulls_last(m) for m in [*order, *ties]]
    if offset or limit is not None:
        rows = rows.orderBy(*columns).offset(offset)
        rows = rows if limit is None else rows.limit(limit)
    return with_places(rows, columns) if order else rows


def select_dimensions(stored_observations: DataFrame,
                      members: Sequence[str] = ("observation_id", "station_id", "observed_at")) -> DataFrame:
    """Requested members of every stored cast row; unknown members raise ``ValueError``."""
    _check_members(members, OBSERVATION_MEMBERS, "dim_observations")
    return stored_observations.select(*members)


def profile_measurements(stored_facts: DataFrame) -> DataFrame:
    """Every stored fact row's readings with its model row identity (``_row_id``)."""
    return stored_facts.select(
        F.col("_row_id").alias("profile_id"), "station", "observation_id", *FACT_MEASURES
    )


def filter_members(observations: DataFrame, start: str = "2000-01-01 00:00:00",
                   end: str = "2010-01-01 00:00:00", min_latitude: float = 35.0) -> DataFrame:
    """Casts per station with ``start <= observed_at < end`` and ``latitude >= min_latitude``.

    Filters apply to dimension rows before counting; NULL fails a filter.
    """
    ts = F.col("observed_at")
    return (
        observations.filter(
            (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
            & (F.col("latitude") >= F.lit(min_latitude))
        )
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("casts"))
    )


def order_limit_members(stations: DataFrame, offset: int = 2, limit: int = 5) -> DataFrame:
    """A page of stations ordered by depth (deepest first, NULL last), then station_id.

    ``orderBy + offset + limit`` plans as a top-k per partition, so only
    ``offset + limit`` rows per task are kept; numbering runs over the page.
    """
    page = (
        stations.select("station_id", "depth")
        .orderBy(F.col("depth").desc_nulls_last(), F.col("station_id").asc())
        .offset(offset)
        .limit(limit)
    )
    w = Window.orderBy(F.col("depth").desc_nulls_last(), F.col("station_id").asc())
    return page.select(F.row_number().over(w).cast("int").alias("place"), "station_id", "depth")


def count_rollup(observations: DataFrame) -> DataFrame:
    """Casts by (year, station_id) with year subtotals and a grand total."""
    year = F.year("observed_at").cast("int").alias("year")
    rolled = observations.select(year, "station_id").rollup("year", "station_id").agg(
        F.count(F.lit(1)).alias("casts"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("station"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("grouping_level"), "year", "station_id", "casts")


DECADES = [1980, 1990, 2000, 2010, 2020]


def station_year_pivot(observations: DataFrame) -> DataFrame:
    """Casts per station across the decades 1980-2029, one column per decade."""
    year = F.year("observed_at")
    in_range = observations.filter((year >= 1980) & (year <= 2029)).select(
        "station_id", (F.floor(year / 10) * 10).cast("int").alias("decade")
    )
    pivoted = in_range.groupBy("station_id").pivot("decade", DECADES).agg(F.count(F.lit(1)))
    return pivoted.select(
        "station_id",
        *[F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(f"d{d}") for d in DECADES],
    )


# ----- model queries in SQL (DuckDB), for cross-checking ------------------------
# Cast count per station.
COUNT_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT station_id, CAST(count(*) AS BIGINT) AS casts FROM observations GROUP BY station_id"""

# Cast count per station and calendar year of the cast time.
CASTS_PER_STATION_YEAR_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS casts
FROM observations GROUP BY ALL"""

# Station count per whole degree of latitude.
COUNT_STATIONS_SQL = """SELECT lat_deg, CAST(count(*) AS BIGINT) AS stations
FROM station_catalog GROUP BY lat_deg"""

# Cast count per calendar month of the cast time (the default grain).
OBSERVATIONS_BY_TIME_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS bucket, CAST(count(*) AS BIGINT) AS casts
FROM observations GROUP BY ALL"""

# Casts by year and station with year subtotals and a grand total.
COUNT_ROLLUP_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT CASE grouping(year, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'year' ELSE 'total' END
           AS grouping_level,
       year, station_id, CAST(count(*) AS BIGINT) AS casts
FROM (SELECT CAST(year(observed_at) AS INTEGER) AS year, station_id FROM observations)
GROUP BY ROLLUP (year, station_id)"""

# Distinct (station, cast) pairs of the fact.
DISTINCT_DIMENSIONS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT DISTINCT station, observation_id FROM facts"""

# Stations ordered by depth (deepest first, unknown depth last): skip 2, return 5.
ORDER_LIMIT_MEMBERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY depth DESC NULLS LAST, station_id) AS INTEGER) AS place,
       station_id, depth
FROM (SELECT station_id, depth FROM station_catalog ORDER BY depth DESC NULLS LAST, station_id LIMIT 5 OFFSET 2)"""

# Casts per station in 2000-2009 at latitude 35 or more.
FILTER_MEMBERS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT station_id, CAST(count(*) AS BIGINT) AS casts FROM observations
WHERE observed_at >= TIMESTAMP '2000-01-01 00:00:00' AND observed_at < TIMESTAMP '2010-01-01 00:00:00'
  AND latitude >= 35.0
GROUP BY station_id"""

# Casts per station and decade, one column per decade 1980-2020.
STATION_YEAR_PIVOT_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT station_id,
       {", ".join(f"CAST(count(*) FILTER (WHERE decade = {d}) AS BIGINT) AS d{d}" for d in DECADES)}
FROM (SELECT station_id, year(observed_at) // 10 * 10 AS decade FROM observations
      WHERE year(observed_at) BETWEEN {DECADES[0]} AND {DECADES[-1] + 9})
GROUP BY station_id"""

# Stored cast rows with the default members.
SELECT_DIMENSIONS_SQL = f"""WITH {OBSERVATIONS_SQL_CTE}
SELECT observation_id, station_id, observed_at FROM observations"""

# Casts per station and year at the stations A00 to A09 since 1990, most casts first.
CASTS_BY_STATION_AND_YEAR_SQL = f"""WITH {OBSERVATIONS_SQL_CTE},
counted AS (
    SELECT station_id, date_trunc('year', observed_at) AS observed_at, count(*) AS casts
    FROM observations WHERE starts_with(station_id, 'A0') AND observed_at >= TIMESTAMP '1990-01-01' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY casts DESC, observed_at, station_id) AS place,
       station_id, CAST(observed_at AS TIMESTAMP) AS observed_at, casts FROM counted"""
