"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a survey folder holding the ``ctd_lines``, ``file_deliveries``
and ``station_catalog`` Parquet tables. Every job reads the whole tables and
returns a lazy DataFrame (jobs that store tables write under the session's
shared checkpoint folder and return what they read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.operators import (
    approx, casts, cleaning, climate, cruises, deliveries, learn, lines, model, observations, physics, profiles,
    quality, quarantine,
)
from hydrocast.operators.ordering import scan_positions
from hydrocast.plans import incremental, load
from hydrocast.session import fresh_folder
from hydrocast.sources import stations, tables
from hydrocast.streaming import jobs as streaming


# ----- shared building blocks ---------------------------------------------
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ctd_lines(spark, data_dir)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.fact_profiles(_lines(spark, data_dir))


def _dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.dim_observations(_lines(spark, data_dir))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.dim_stations(tables.station_catalog(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return casts.cast_summary(_facts(spark, data_dir))


def _std_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return casts.standard_level_temperatures(_facts(spark, data_dir))


# ----- lines, parsing, quarantine -----------------------------------------
def scan_lines(spark, data_dir):
    return scan_positions(_lines(spark, data_dir))


def classify_lines(spark, data_dir):
    return lines.classify_lines(_lines(spark, data_dir))


def validate_lines(spark, data_dir):
    return lines.validate_lines(_lines(spark, data_dir))


def parse_headers(spark, data_dir):
    return lines.parse_headers(_lines(spark, data_dir))


def parse_records(spark, data_dir):
    return lines.parse_records(_lines(spark, data_dir))


def shifted_headers(spark, data_dir):
    return lines.shifted_headers(_lines(spark, data_dir))


def quarantine_bad_lines(spark, data_dir):
    return quarantine.quarantine_bad_lines(_lines(spark, data_dir))


def line_kind_counts(spark, data_dir):
    src = _lines(spark, data_dir)
    kinds = lines.classify_lines(src).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == lines.BLANK).alias("blank"),
        F.count_if(F.col("kind") == lines.HEADER).alias("headers"),
        F.count_if(F.col("kind") == lines.RECORD).alias("records"),
    )
    held = quarantine.quarantine_bad_lines(src).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    return kinds.join(held, "file_name", "left").select(
        "file_name", "lines", "blank", "headers", "records",
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
    )


# Lines per file by kind, and how many of them a load leaves out, in SQL (DuckDB).
LINE_KIND_COUNTS_SQL = f"""WITH {quarantine.QUARANTINED_SQL_CTE},
kinds AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank,
           CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS headers,
           CAST(count(*) FILTER (WHERE kind = 'record') AS BIGINT) AS records
    FROM classified GROUP BY file_name
),
held AS (SELECT file_name, count(*) AS quarantined FROM quarantined GROUP BY file_name)
SELECT k.file_name, lines, blank, headers, records, CAST(coalesce(quarantined, 0) AS BIGINT) AS quarantined
FROM kinds k LEFT JOIN held h ON k.file_name = h.file_name"""


# ----- the three tables ----------------------------------------------------
def dim_observations(spark, data_dir):
    return _dims(spark, data_dir)


def fact_profiles(spark, data_dir):
    return _facts(spark, data_dir)


def dim_stations(spark, data_dir):
    return _stations(spark, data_dir)


# ----- loads and storage ---------------------------------------------------
def load_dataset(spark, data_dir):
    root = fresh_folder(spark, "dataset")
    return load.load_dataset(spark, _lines(spark, data_dir), tables.station_catalog(spark, data_dir), root)


def load_summary(spark, data_dir):
    return load.load_summary(_lines(spark, data_dir), tables.station_catalog(spark, data_dir))


def stamp_row_ids(spark, data_dir):
    return load.stamp_row_ids(_facts(spark, data_dir))


def write_partitioned_facts(spark, data_dir):
    root = fresh_folder(spark, "facts-by-station")
    return load.write_partitioned_facts(spark, _facts(spark, data_dir), root)


def select_dimensions(spark, data_dir):
    stored = load.store_table(spark, _dims(spark, data_dir), "dim_observations", fresh_folder(spark, "dataset"))
    return model.select_dimensions(stored)


def profile_measurements(spark, data_dir):
    stored = load.store_table(spark, _facts(spark, data_dir), "fact_profiles", fresh_folder(spark, "dataset"))
    return model.profile_measurements(stored)


def incremental_load(spark, data_dir):
    root = fresh_folder(spark, "incremental")
    return incremental.incremental_load(
        spark, _lines(spark, data_dir), tables.file_deliveries(spark, data_dir),
        tables.station_catalog(spark, data_dir), root,
    )


def restart_after_stop(spark, data_dir):
    root = fresh_folder(spark, "incremental")
    return incremental.restart_after_stop(
        spark, _lines(spark, data_dir), tables.file_deliveries(spark, data_dir),
        tables.station_catalog(spark, data_dir), root,
    )


# ----- model queries -------------------------------------------------------
def count_stations(spark, data_dir):
    return model.count_stations(_stations(spark, data_dir))


def count_observations(spark, data_dir):
    return model.count_observations(_dims(spark, data_dir))


def observations_by_time(spark, data_dir):
    return model.observations_by_time(_dims(spark, data_dir))


def casts_per_station_year(spark, data_dir):
    return model.casts_per_station_year(_dims(spark, data_dir))


def distinct_dimensions(spark, data_dir):
    return model.distinct_dimensions(_facts(spark, data_dir))


def filter_members(spark, data_dir):
    return model.filter_members(_dims(spark, data_dir))


def order_limit_members(spark, data_dir):
    return model.order_limit_members(_stations(spark, data_dir))


def count_rollup(spark, data_dir):
    return model.count_rollup(_dims(spark, data_dir))


def station_year_pivot(spark, data_dir):
    return model.station_year_pivot(_dims(spark, data_dir))


def casts_by_station_and_year(spark, data_dir):
    """A request to the cast model: the busiest years of the stations A00 to A09 since 1990."""
    return model.query_model(
        _dims(spark, data_dir), "dim_observations", ["station_id", "observed_at.year"], count=True,
        filters=[("station_id", "starts with", "A0"), ("observed_at", ">=", "1990-01-01 00:00:00")],
        order=["-casts", "observed_at", "station_id"])


def catalog_station_casts(spark, data_dir):
    return observations.catalog_station_casts(_lines(spark, data_dir), tables.station_catalog(spark, data_dir))


# ----- quality audits ------------------------------------------------------
def check_keys(spark, data_dir):
    src = _lines(spark, data_dir)
    return quality.check_keys(
        _stations(spark, data_dir), observations.dim_observations(src), profiles.fact_profiles(src)
    )


def duplicate_profile_ids(spark, data_dir):
    return quality.duplicate_profile_ids(_facts(spark, data_dir))


def orphan_profiles(spark, data_dir):
    src = _lines(spark, data_dir)
    return quality.orphan_profiles(profiles.fact_profiles(src), observations.dim_observations(src))


def repeat_casts(spark, data_dir):
    return quality.repeat_casts(_lines(spark, data_dir))


def conflicting_repeat_headers(spark, data_dir):
    return quality.conflicting_repeat_headers(_lines(spark, data_dir))


def non_monotonic_pressure(spark, data_dir):
    src = _lines(spark, data_dir)
    recs = lines.split_records(lines.prepare_lines(src)).filter(~F.col("too_many_fields"))
    return quality.non_monotonic_pressure(recs)


def unknown_station_casts(spark, data_dir):
    return quality.unknown_station_casts(_dims(spark, data_dir), tables.station_catalog(spark, data_dir))


def missing_readings_by_cruise(spark, data_dir):
    return quality.missing_readings_by_cruise(_facts(spark, data_dir))


def reading_range_flags(spark, data_dir):
    return quality.reading_range_flags(_facts(spark, data_dir))


def deduplicate_profiles(spark, data_dir):
    return quality.deduplicate_profiles(profiles.fact_rows(_lines(spark, data_dir)))


# ----- profile analytics ---------------------------------------------------
def cast_summary(spark, data_dir):
    return _summary(spark, data_dir)


def surface_readings(spark, data_dir):
    src = _lines(spark, data_dir)
    return casts.surface_readings(profiles.fact_profiles(src), observations.dim_observations(src))


def standard_level_temperatures(spark, data_dir):
    return _std_levels(spark, data_dir)


def mixed_layer_depth(spark, data_dir):
    return casts.mixed_layer_depth(_facts(spark, data_dir))


def density_inversions(spark, data_dir):
    return casts.density_inversions(_facts(spark, data_dir))


def bottom_reach_fraction(spark, data_dir):
    src = _lines(spark, data_dir)
    return casts.bottom_reach_fraction(
        profiles.fact_profiles(src), observations.dim_observations(src), _stations(spark, data_dir)
    )


def deepest_casts_top(spark, data_dir):
    return casts.deepest_casts_top(_summary(spark, data_dir))


def warmest_surface_per_year(spark, data_dir):
    src = _lines(spark, data_dir)
    return casts.warmest_surface_per_year(
        casts.cast_summary(profiles.fact_profiles(src)), observations.dim_observations(src)
    )


def latest_cast_per_station(spark, data_dir):
    return casts.latest_cast_per_station(_dims(spark, data_dir))


# ----- cruises and stations ------------------------------------------------
def cruise_summary(spark, data_dir):
    src = _lines(spark, data_dir)
    return cruises.cruise_summary(observations.dim_observations(src), profiles.fact_profiles(src))


def cast_time_gaps(spark, data_dir):
    return cruises.cast_time_gaps(_dims(spark, data_dir))


def cruise_track_length(spark, data_dir):
    return cruises.cruise_track_length(_dims(spark, data_dir))


def position_offset_from_station(spark, data_dir):
    return cruises.position_offset_from_station(_dims(spark, data_dir), _stations(spark, data_dir))


def station_visit_groups(spark, data_dir):
    events = quality.clean_headers(_lines(spark, data_dir)).filter(F.col("line_time").isNotNull())
    return cruises.station_visit_groups(events)


# ----- climatology and statistics ------------------------------------------
def station_month_climatology(spark, data_dir):
    src = _lines(spark, data_dir)
    return climate.station_month_climatology(
        casts.standard_level_temperatures(profiles.fact_profiles(src)),
        observations.dim_observations(src),
    )


def temperature_anomalies(spark, data_dir):
    src = _lines(spark, data_dir)
    levels = casts.standard_level_temperatures(profiles.fact_profiles(src))
    dims = observations.dim_observations(src)
    return climate.temperature_anomalies(levels, dims, climate.station_month_climatology(levels, dims))


def gridded_monthly_means(spark, data_dir):
    src = _lines(spark, data_dir)
    return climate.gridded_monthly_means(
        casts.cast_summary(profiles.fact_profiles(src)), observations.dim_observations(src)
    )


def station_surface_trend(spark, data_dir):
    src = _lines(spark, data_dir)
    return climate.station_surface_trend(
        casts.cast_summary(profiles.fact_profiles(src)), observations.dim_observations(src)
    )


def station_level_trend(spark, data_dir):
    levels = casts.standard_level_temperatures(learn.without_sentinels(_facts(spark, data_dir)))
    return climate.station_level_trend(levels, _dims(spark, data_dir))


def surface_seasonal_fit(spark, data_dir):
    src = _lines(spark, data_dir)
    return climate.surface_seasonal_fit(
        casts.cast_summary(profiles.fact_profiles(src)), observations.dim_observations(src)
    )


def t_s_histogram(spark, data_dir):
    return climate.t_s_histogram(_facts(spark, data_dir))


def level_median_temperature(spark, data_dir):
    return climate.level_median_temperature(_facts(spark, data_dir))


def sigma_clipped_level_means(spark, data_dir):
    return climate.sigma_clipped_level_means(_facts(spark, data_dir))


def front_crossings(spark, data_dir):
    return cruises.front_crossings(_dims(spark, data_dir), learn.without_sentinels(_facts(spark, data_dir)))


# ----- clean casts -------------------------------------------------------------
def separate_casts(spark, data_dir):
    return cleaning.separate_casts(_lines(spark, data_dir))


def repaired_casts(spark, data_dir):
    return cleaning.repaired_casts(_lines(spark, data_dir), _stations(spark, data_dir))


def flag_bad_readings(spark, data_dir):
    return cleaning.flag_bad_readings(_lines(spark, data_dir))


def analysis_ready_profiles(spark, data_dir):
    """The clean profiles, stored as a table and read back."""
    clean = cleaning.analysis_ready_profiles(
        _lines(spark, data_dir), tables.file_deliveries(spark, data_dir), _stations(spark, data_dir))
    path = f"{fresh_folder(spark, 'analysis-ready')}/profiles"
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


# ----- sea water physics -----------------------------------------------------
def density_consistency(spark, data_dir):
    return physics.density_consistency(_facts(spark, data_dir))


def geostrophic_velocity(spark, data_dir):
    return physics.geostrophic_velocity(_facts(spark, data_dir), _dims(spark, data_dir))


# ----- approximate and sampling --------------------------------------------
def approx_distinct_observations(spark, data_dir):
    return approx.approx_distinct_observations(_facts(spark, data_dir))


def approx_level_quantiles(spark, data_dir):
    return approx.approx_level_quantiles(_facts(spark, data_dir))


def approx_heavy_stations(spark, data_dir):
    return approx.approx_heavy_stations(_facts(spark, data_dir))


def sample_casts(spark, data_dir):
    return approx.sample_casts(_facts(spark, data_dir))


# ----- deliveries -----------------------------------------------------------
def redelivered_files(spark, data_dir):
    return deliveries.redelivered_files(tables.file_deliveries(spark, data_dir), _lines(spark, data_dir))


def late_deliveries(spark, data_dir):
    return deliveries.late_deliveries(tables.file_deliveries(spark, data_dir), _lines(spark, data_dir))


def sender_delivery_summary(spark, data_dir):
    return deliveries.sender_delivery_summary(tables.file_deliveries(spark, data_dir), _lines(spark, data_dir))


def revision_changes(spark, data_dir):
    return deliveries.revision_changes(_lines(spark, data_dir), tables.file_deliveries(spark, data_dir))


def apply_revisions(spark, data_dir):
    return deliveries.apply_revisions(_lines(spark, data_dir), tables.file_deliveries(spark, data_dir))


# ----- learned models -------------------------------------------------------
def density_regression(spark, data_dir):
    return learn.density_regression(_facts(spark, data_dir))


def impute_missing_density(spark, data_dir):
    return learn.impute_missing_density(_facts(spark, data_dir))


def profile_clusters(spark, data_dir):
    facts = learn.without_sentinels(_facts(spark, data_dir))
    return learn.profile_clusters(casts.standard_level_temperatures(facts))


def profile_anomaly_scores(spark, data_dir):
    src = _lines(spark, data_dir)
    return learn.profile_anomaly_scores(
        casts.standard_level_temperatures(learn.without_sentinels(profiles.fact_profiles(src))),
        observations.dim_observations(src),
    )


# ----- streaming -------------------------------------------------------------
def _stream_folders(spark, purpose):
    base = fresh_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_fact_profiles(spark, data_dir):
    sink, checkpoint = _stream_folders(spark, "stream-facts")
    return streaming.stream_fact_profiles(spark, streaming.lines_stream(spark, data_dir), sink, checkpoint)


def stream_dim_observations(spark, data_dir):
    root, checkpoint = _stream_folders(spark, "stream-casts")
    return streaming.stream_dim_observations(spark, streaming.lines_stream(spark, data_dir), root, checkpoint)


def stream_casts_by_window(spark, data_dir):
    root, checkpoint = _stream_folders(spark, "stream-windows")
    return streaming.stream_casts_by_window(spark, streaming.lines_stream(spark, data_dir), root, checkpoint)


def stream_quarantine_monitor(spark, data_dir):
    root, checkpoint = _stream_folders(spark, "stream-quarantine")
    return streaming.stream_quarantine_monitor(spark, streaming.lines_stream(spark, data_dir), root, checkpoint)


def stream_daily_deliveries(spark, data_dir):
    root, checkpoint = _stream_folders(spark, "stream-daily")
    return streaming.stream_daily_deliveries(spark, streaming.deliveries_stream(spark, data_dir), root, checkpoint)


def stream_dedup_deliveries(spark, data_dir):
    root, checkpoint = _stream_folders(spark, "stream-dedup")
    return streaming.stream_dedup_deliveries(spark, streaming.deliveries_stream(spark, data_dir), root, checkpoint)
