"""Clean casts out of raw deliveries: repeat casts kept apart, damaged headers repaired, bad readings marked.

A cruise code is used again by later cruises, and one file can hold several casts at one station. The
operators here follow the lines of one file and cast key in their order. That is a window over one
file's lines at most, which Spark reads as a stream and spills if it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.functions.geo import cast_time, decimal_coordinate, is_real_date
from hydrocast.operators.deliveries import superseded_files
from hydrocast.operators.lines import HEADER, RECORD, header_values, line_kind, observation_key, prepare_lines, split_headers
from hydrocast.operators.observations import MERGE_COLUMNS, first_by_position, header_field_values, line_position
from hydrocast.sources.stations import nominal_positions

#: Readings at or below this value stand for missing ones.
SENTINEL = -900.0
#: A pressure this far (decibar) above the next one ends a cast: the instrument went down again.
PRESSURE_DROP = 5.0

GOOD, BAD, MISSING = 1, 4, 9
#: Plausible readings, and how far one may stand out from its neighbours: above 500 decibar and below.
DEEP_PRESSURE = 500.0
READING_LIMITS = {"temperature": (-2.5, 40.0, 6.0, 2.0), "salinity": (0.0, 42.0, 0.9, 0.3)}

#: The header grammar for damaged headers: white space and small letters in front, any station code,
#: and any letter or none as hemisphere. The groups are degrees and minutes of latitude and longitude.
DAMAGED_HEADER_PATTERN = (
    r"(?U)^\s*+[A-Za-z]{2}\d{4}\s++\S++\s++\S++\s++\d{4}\s+[01]?\d\s+[0-3]?\d\s+[0-2]?\d\s+[0-6]?\d"
    r"\s+([01]?[0-8]?\d)\s+([0-6]?\d\.\d+)\s*\p{L}?\s+([01]?[0-8]?\d)\s+([0-6]?\d\.\d+)"
)
#: Degrees between a header's position and its station's, from which on the header is taken to be wrong.
POSITION_TOLERANCE = 1.0
#: Largest difference of degrees that counts as the same position.
SAME_POSITION = 1e-6

_CAST_LINES = ("file_name", "observation_id")


def _cast_lines(prepared: DataFrame, header: Column | None = None) -> DataFrame:
    """Header and record lines with their cast key and readings, identical lines once.

    ``header`` is computed from the text and ``fields`` of header lines, and null for records. Records
    of more than seven fields and those without a cast key are left out.
    """
    is_header = F.col("kind") == HEADER
    fields = F.col("fields")
    cruise = F.when(is_header, F.upper(T.token(fields, 0))).otherwise(T.token(fields, 0))
    readings = [F.when(~is_header, T.parse_double(T.token(fields, i))).alias(name)
                for i, name in enumerate(T.RECORD_FIELDS[:5]) if i > 1]
    rows = prepared.where(F.col("kind").isin(HEADER, RECORD)).select("*", T.tokens_once(F.col("text")).alias("fields"))
    rows = rows.where(is_header | (F.size("fields") <= T.MAX_RECORD_FIELDS)).select(
        "file_name", "line_no", "line", is_header.alias("is_header"),
        observation_key(cruise, T.token(fields, 1)).alias("observation_id"), *readings,
        *([] if header is None else [F.when(is_header, header).alias("header")]))
    # The rows are dealt by cast first, so that removing repeats needs no exchange of its own.
    return rows.where("observation_id is not null").repartition(*_CAST_LINES).distinct()


def _with_cast_numbers(rows: DataFrame) -> DataFrame:
    """Rows with ``cast_no``, the number of the header that they belong to; those without one are left out.

    Records form runs, each going down once. If a file has as many runs as headers, they belong
    together in order, also where all headers stand on top; else a run belongs to the header before it.
    """
    in_line_order = Window.partitionBy(*_CAST_LINES).orderBy("line_no", "line")
    so_far = in_line_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_line_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("pressure", F.when(F.col("pressure") > SENTINEL, F.col("pressure")))
    # A header hides the pressures before it.
    known = F.when(F.col("is_header") | F.col("pressure").isNotNull(), F.struct("pressure"))
    dropped = F.last(known, ignorenulls=True).over(earlier)["pressure"] - F.col("pressure") > PRESSURE_DROP
    starts = ~F.col("is_header") & (F.lag("is_header", 1, True).over(in_line_order) | F.coalesce(dropped, F.lit(False)))
    rows = rows.withColumn("starts", starts).withColumns({
        "headers": F.count_if("is_header").over(so_far), "runs": F.count_if("starts").over(so_far)})
    whole = Window.partitionBy(*_CAST_LINES)
    in_order = ~F.col("is_header") & (F.max("headers").over(whole) == F.max("runs").over(whole))
    return rows.withColumn("cast_no", F.when(in_order, F.col("runs")).otherwise(F.col("headers"))).where(
        "cast_no > 0").drop("starts", "headers", "runs")


def separate_casts(lines: DataFrame) -> DataFrame:
    """One row per header line, with the number of its records and their greatest pressure.

    Time and position come from that line alone; they are null for an impossible date or an unreadable
    number.
    """
    h = dict(zip(T.HEADER_FIELDS, header_values(F.col("fields")), strict=True))
    header = F.struct(
        "line_no", cast_time(*(h[c] for c in ("year", "month", "day", "hour", "minute"))).alias("observed_at"),
        decimal_coordinate(h["lat_deg"], h["lat_min"], h["lat_dir"] == "N").alias("latitude"),
        decimal_coordinate(h["lon_deg"], h["lon_min"], h["lon_dir"] == "E").alias("longitude"))
    rows = _with_cast_numbers(_cast_lines(prepare_lines(lines), header))
    return rows.groupBy(*_CAST_LINES, "cast_no").agg(
        F.max("header").alias("header"), F.count_if(~F.col("is_header")).alias("records"),
        F.max("pressure").alias("max_pressure"),
    ).select("file_name", "header.line_no", "observation_id", "header.observed_at", "header.latitude",
             "header.longitude", "records", "max_pressure")


def _with_flags(rows: DataFrame) -> DataFrame:
    """Rows with temperature_flag and salinity_flag: 1 good, 4 bad, 9 missing."""
    for name, (least, most, shallow, deep) in READING_LIMITS.items():
        value = F.col(name)
        in_range = F.when(value.between(least, most), value)
        rows = rows.withColumn("in_range", in_range)
        order = "over (partition by file_name, observation_id order by line_no, line)"
        before, after = (F.expr(f"{side}(in_range) ignore nulls {order}") for side in ("lag", "lead"))
        rows = rows.withColumns({"before": before, "after": after})
        step = F.abs(F.col("before") - F.col("after")) / 2
        height = F.abs(value - (F.col("before") + F.col("after")) / 2) - step
        spike = height > F.when(F.col("pressure") >= DEEP_PRESSURE, deep).otherwise(shallow)
        flag = F.when(value.isNull(), MISSING).when(F.col("in_range").isNull() | spike, BAD).otherwise(GOOD)
        rows = rows.withColumn(f"{name}_flag", flag).drop("in_range", "before", "after")
    return rows


def flag_bad_readings(lines: DataFrame) -> DataFrame:
    """Every record with a flag for its temperature and salinity: 1 good, 4 bad, 9 missing.

    A reading is bad if it is implausible, or a spike: further from the nearest plausible readings
    before and after it than these are from each other, by more than a limit that is lower in deep water.
    """
    rows = _cast_lines(prepare_lines(lines).where(F.col("kind") == RECORD))
    return _with_flags(rows).select(
        "file_name", "line_no", "observation_id", "pressure", "temperature", "salinity", "temperature_flag", "salinity_flag")


def _with_damaged_headers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prepared lines whose kind is header for damaged headers too, at stations of the catalog or the default grammar."""
    text = T.strip_carriage_return(F.col("line"))
    codes = catalog.agg(F.collect_set("station_id")).scalar()
    fields = T.tokens(text)
    known = [T.token(fields, i).rlike(T.ONE_STATION_PATTERN) | F.array_contains(codes, T.token(fields, i)) for i in (1, 2)]
    kind = F.when(text.rlike(DAMAGED_HEADER_PATTERN), F.when(known[0] & known[1], HEADER).otherwise(RECORD)).otherwise(line_kind(text))
    return lines.select("file_name", "line_no", "line", text.alias("text"), kind.alias("kind"))


def _read_position(text: Column) -> list[Column]:
    """Latitude and longitude of a damaged header, north and east."""
    part = [F.regexp_extract(text, DAMAGED_HEADER_PATTERN, i).try_cast("double") for i in range(1, 5)]
    return [(part[0] + part[1] / 60.0).alias("latitude"), (part[2] + part[3] / 60.0).alias("longitude")]


def _with_known_position(casts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Casts whose position is the station's where their own is unreadable or too far from it."""
    near = F.lit(True)
    for own, known in (("latitude", "station_lat"), ("longitude", "station_lon")):
        near = near & F.coalesce(F.abs(F.col(own) - F.col(known)) <= POSITION_TOLERANCE, F.lit(False))
    wrong = F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull() & ~near
    positions = nominal_positions(catalog).drop("depth")
    return casts.join(positions, "station_id", "left").withColumns({
        "latitude": F.when(wrong, F.col("station_lat")).otherwise(F.col("latitude")),
        "longitude": F.when(wrong, F.col("station_lon")).otherwise(F.col("longitude"))}).drop("station_lat", "station_lon")


def repaired_casts(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The cast dimension with damaged headers read too, each cast from its first header with a real date.

    ``change`` compares it with ``dim_observations``: 'recovered' casts are missing there, 'corrected'
    ones have another time or position, all others are the 'same'. Both come from one pass over the text.
    """
    when = [F.col(c) for c in ("year", "month", "day", "hour", "minute")]
    headers = split_headers(_with_damaged_headers(lines, stations))
    cast = F.struct(F.col("station").alias("station_id"), cast_time(*when).alias("observed_at"), *_read_position(F.col("line")))
    headers = headers.withColumns({
        "observation_id": observation_key(F.upper("cruise"), F.col("station")),
        "cast": F.when(is_real_date(*when[:3]), cast),
        "sound": T.is_header(F.col("line")) & ~F.col("too_many_fields") & ~F.col("bad_number")})
    merged = header_field_values(headers, "line", "cast", "sound").groupBy("observation_id").agg(
        first_by_position(F.col("cast"), F.struct("file_name", "line_no", "line")).alias("cast"),
        *[first_by_position(F.when(F.col("sound"), F.col(c)), line_position()).alias(c) for c in MERGE_COLUMNS])
    casts = _with_known_position(merged.where("cast is not null").select("*", "cast.*"), stations)

    same = cast_time(*when).eqNullSafe(F.col("observed_at"))
    for name, stem, positive in (("latitude", "lat", "lat_north"), ("longitude", "lon", "lon_east")):
        default = decimal_coordinate(F.col(f"{stem}_deg"), F.col(f"{stem}_min"), F.col(positive))
        same = same & F.coalesce(F.abs(default - F.col(name)) <= SAME_POSITION, F.lit(False))
    change = F.when(~is_real_date(*when[:3]), "recovered").when(same, "same").otherwise("corrected")
    return casts.select("observation_id", "station_id", "observed_at", "latitude", "longitude", change.alias("change"))


def analysis_ready_profiles(lines: DataFrame, deliveries: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature and salinity per cast and pressure, from current files, without bad readings.

    Superseded files are left out, damaged headers are read, every header has a cast of its own, and
    readings flagged as bad count as missing. Levels without any reading left are dropped.
    """
    current = lines.join(superseded_files(deliveries), "file_name", "left_anti")
    h = dict(zip(T.HEADER_FIELDS, header_values(F.col("fields")), strict=True))
    when = [h[c] for c in ("year", "month", "day", "hour", "minute")]
    header = F.struct("line_no", T.token(F.col("fields"), 1).alias("station_id"), cast_time(*when).alias("observed_at"),
                      *_read_position(F.col("text")))
    rows = _with_cast_numbers(_with_flags(_cast_lines(_with_damaged_headers(current, stations), header)))
    good = [F.avg(F.when(F.col(f"{name}_flag") == GOOD, F.col(name))).alias(name) for name in READING_LIMITS]
    levels = rows.groupBy(*_CAST_LINES, "cast_no", "pressure").agg(*good, F.max("header").alias("header"))
    # The header is a level of its own, without pressure.
    levels = levels.withColumn("header", F.max("header").over(Window.partitionBy(*_CAST_LINES, "cast_no")))
    levels = levels.where("pressure between 0 and 12000 and coalesce(temperature, salinity) is not null"
                          " and header.observed_at is not null")
    return _with_known_position(levels.select("*", "header.*"), stations).select(
        "file_name", "line_no", "observation_id", "station_id", "observed_at", "latitude", "longitude",
        "pressure", "temperature", "salinity")
