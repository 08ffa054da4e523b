"""Incremental loads: deliveries applied batch by batch in arrival order.

Each batch adds the lines of newly delivered files (a file already loaded is
skipped, and exact duplicate rows are taken once), appends their measurement
rows, and upserts casts: per observation and per header field, the value at
the earliest line position seen so far wins, so a later batch can still
change an earlier cast. After the last batch the stored tables equal a full
build over the de-duplicated lines, whatever the batch split.

State lives in a :class:`TableStore`. Every batch stages its tables in a new
version folder and then commits one record listing all current table parts
and the batch number. A run that stops mid-batch leaves only staged folders
nobody reads. Every run plans its batches over the deliveries whose files are not
loaded yet, so it resumes a stopped load and takes up later deliveries alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.operators.lines import RECORDS_SQL_CTE, classified_lines_sql_cte, usable_headers
from hydrocast.operators.observations import (
    CAST_MERGE_SQL_CTES, MERGE_COLUMNS, derive_observations, header_field_values,
)
from hydrocast.operators.profiles import FACTS_SQL_CTE, fact_profiles
from hydrocast.plans.store import TableStore, WrittenTable, new_version_id
from hydrocast.sources.stations import dim_stations

FACT_PART = "fact_profiles#"
DEFAULT_BATCHES = 4


class LoadInterrupted(RuntimeError):
    """Raised to stop a load mid-batch (after staging, before the commit)."""


def cast_state_rows(headers: DataFrame) -> DataFrame:
    """Header values with the line position each value came from."""
    pos = F.struct(F.col("file_name"), F.col("line_no"))
    values = header_field_values(headers)
    cols = []
    for c in MERGE_COLUMNS:
        cols += [F.col(c), F.when(F.col(c).isNotNull(), pos).alias(f"{c}_pos")]
    return values.select("observation_id", *cols)


def merge_cast_state(rows: DataFrame) -> DataFrame:
    """Per observation and field, the non-null value with the least position."""
    aggs = []
    for c in MERGE_COLUMNS:
        p = F.col(f"{c}_pos")
        aggs += [F.min_by(F.col(c), p).alias(c), F.min(p).alias(f"{c}_pos")]
    return rows.groupBy("observation_id").agg(*aggs)


def published_casts(state: DataFrame) -> DataFrame:
    return derive_observations(state.select("observation_id", *MERGE_COLUMNS))


def arrival_boundaries(deliveries: DataFrame, batches: int) -> list[float]:
    """Arrival-time cut points (epoch seconds) splitting deliveries into batches.

    Approximate quantiles of the arrival time, from sketches of bounded size.
    """
    if batches <= 1:
        return []
    secs = deliveries.select(F.unix_micros(F.col("arrived_at").cast("timestamp")).cast("double").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    cuts = secs.approxQuantile("t", probs, 0.001)
    return sorted(set(cuts))


def batch_index(boundaries: list[float]):
    t = F.unix_micros(F.col("arrived_at").cast("timestamp")).cast("double")
    idx = F.lit(0)
    for b in boundaries:
        idx = idx + F.when(t >= F.lit(b), 1).otherwise(0)
    return idx


def _read_state(spark: SparkSession, latest: dict | None):
    if latest is None:
        return None, None, []
    tables = latest["tables"]
    state = spark.read.parquet(tables["cast_state"]["path"])
    loaded = spark.read.parquet(tables["loaded_files"]["path"])
    parts = sorted((k, v) for k, v in tables.items() if k.startswith(FACT_PART))
    return state, loaded, parts


def incremental_load(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, catalog: DataFrame,
                     root: str, batches: int = DEFAULT_BATCHES, stop_in_batch: int | None = None) -> DataFrame:
    """Run (or resume) the batch load; returns row counts of the stored tables.

    ``stop_in_batch`` interrupts that batch after its tables are staged and
    before its commit, raising :class:`LoadInterrupted`.
    """
    store = TableStore(spark, root)
    store.ensure_commit_log()
    latest = store.latest()
    pending = deliveries
    if latest is not None:
        pending = deliveries.join(_read_state(spark, latest)[1], "file_name", "left_anti")
    boundaries = arrival_boundaries(pending, batches)
    # The first run stores its tables even if nothing was delivered.
    n_batches = 0 if latest is not None and pending.isEmpty() else len(boundaries) + 1
    schedule = pending.groupBy("file_name").agg(F.min(batch_index(boundaries)).alias("batch"))
    # The new lines are written once, by batch, so that each batch reads only its own.
    new_path = f"{store.root}/data/{new_version_id()}/new_lines"
    new_schema = lines.select("*", F.lit(0).alias("batch")).schema
    if n_batches:
        lines.join(schedule, "file_name").select(*new_schema.names).distinct().write.partitionBy("batch").parquet(new_path)

    for b in range(n_batches):
        latest = store.latest()
        state, loaded, parts = _read_state(spark, latest)
        version = new_version_id()
        files = schedule.filter(F.col("batch") == b).select("file_name")
        new_lines = spark.read.schema(new_schema).parquet(new_path).filter(F.col("batch") == b).drop("batch")

        written = []
        facts_part, _ = store.stage(version, f"{FACT_PART}{version}", fact_profiles(new_lines))
        written.append(facts_part)
        new_rows = cast_state_rows(usable_headers(new_lines))
        merged_in = new_rows if state is None else state.unionByName(new_rows)
        state_t, _ = store.stage(version, "cast_state", merge_cast_state(merged_in))
        written.append(state_t)
        staged_state = spark.read.parquet(state_t.path)
        dims_t, _ = store.stage(version, "dim_observations", published_casts(staged_state))
        written.append(dims_t)
        all_loaded = files if loaded is None else loaded.unionByName(files)
        loaded_t, _ = store.stage(version, "loaded_files", all_loaded.distinct())
        written.append(loaded_t)
        if latest is None:
            st, _ = store.stage(version, "dim_stations", dim_stations(catalog))
        else:
            st = WrittenTable("dim_stations", latest["tables"]["dim_stations"]["path"],
                              latest["tables"]["dim_stations"]["rows"])
        written.append(st)
        for name, meta in parts:
            written.append(WrittenTable(name, meta["path"], meta["rows"]))
        if stop_in_batch is not None and b == stop_in_batch:
            raise LoadInterrupted(f"stopped in batch {b} before its commit")
        store.commit(version, written)

    return stored_row_counts(spark, root)


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    latest = TableStore(spark, root).latest()
    paths = [v["path"] for k, v in sorted(latest["tables"].items()) if k.startswith(FACT_PART)]
    return spark.read.parquet(*paths)


def stored_observations(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, root).read("dim_observations")


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the published tables, counted from storage."""
    store = TableStore(spark, root)
    parts = [
        store.read("dim_stations").agg(F.lit("dim_stations").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        store.read("dim_observations").agg(F.lit("dim_observations").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        stored_facts(spark, root).agg(F.lit("fact_profiles").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def restart_after_stop(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, catalog: DataFrame,
                       root: str, batches: int = DEFAULT_BATCHES, stop_in_batch: int = 1) -> DataFrame:
    """Stop a load inside a batch, then run it again from its last commit."""
    try:
        incremental_load(spark, lines, deliveries, catalog, root, batches, stop_in_batch=stop_in_batch)
    except LoadInterrupted:
        pass
    return incremental_load(spark, lines, deliveries, catalog, root, batches)


# Stored row counts after the last batch, in SQL (DuckDB): a full build over the
# delivered files' lines with exact duplicate rows taken once.
INCREMENTAL_LOAD_SQL = f"""WITH loaded_lines AS (
    SELECT DISTINCT file_name, line_no, line FROM ctd_lines
    WHERE file_name IN (SELECT file_name FROM file_deliveries)
),
{classified_lines_sql_cte("loaded_lines")},
{RECORDS_SQL_CTE},
{FACTS_SQL_CTE},
{CAST_MERGE_SQL_CTES}
SELECT 'dim_stations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM station_catalog
UNION ALL SELECT 'dim_observations', CAST(count(*) AS BIGINT) FROM observations
UNION ALL SELECT 'fact_profiles', CAST(count(*) AS BIGINT) FROM facts"""
