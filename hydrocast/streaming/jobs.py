"""Streaming versions of the loads and monitors.

Sources are Parquet tables read with ``readStream`` (new files are picked up
as they land; a backlog is split into micro-batches by files or by size).
Every query runs with a checkpoint folder, so a stopped query restarts where
it left off:

* ``stream_fact_profiles``: stateless line-to-row transform into Spark's
  exactly-once Parquet file sink.
* ``stream_daily_deliveries`` and ``stream_dedup_deliveries``: Spark
  streaming aggregations (state in the checkpointed state store); results
  are folded into a versioned table per micro-batch.
* ``stream_dim_observations``, ``stream_casts_by_window`` and
  ``stream_quarantine_monitor``: per-cast state (first value per field by line
  position) merged per micro-batch with :class:`BatchFolder`, because a line
  arriving late can still change which value a cast keeps or whether its date
  is valid. Readable records take no part in it, so they are left out before
  a micro-batch is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.functions.text import HEADER_FIELDS
from hydrocast.operators.lines import CLASSIFIED_LINES_SQL_CTE, usable_headers
from hydrocast.operators.observations import DIM_OBSERVATION_COLUMNS
from hydrocast.operators.profiles import fact_profiles
from hydrocast.operators.quality import CLEAN_HEADERS_SQL_CTES
from hydrocast.operators.quarantine import headers_and_unreadable_lines, line_quarantine
from hydrocast.plans.incremental import cast_state_rows, merge_cast_state, published_casts
from hydrocast.sources.tables import CTD_LINES, FILE_DELIVERIES, table_path
from hydrocast.streaming.state import BatchFolder, Tables, run_available, union_or

WINDOW_HOURS = 6
#: Every micro-batch rewrites the stored tables, so small files are taken together up to this size.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, read as a stream.

    ``file_glob`` keeps only matching file names (for a folder that holds
    other tables too); the schema is taken from the files present now.
    """
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        stream = stream.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return stream.parquet(folder)


# ----- measurement rows -------------------------------------------------------
def stream_fact_profiles(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append fact rows for every record line of the stream; returns the sink table.

    The Parquet file sink commits each micro-batch in its metadata log, so a
    restart from the checkpoint neither loses nor doubles rows.
    """
    query = (
        fact_profiles(lines).writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


# ----- cast state ---------------------------------------------------------------
def _fold_cast_state(batch: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    rows = cast_state_rows(usable_headers(batch))
    return merge_cast_state(union_or(current.get("cast_state"), rows))


def _valid_casts(state: DataFrame) -> DataFrame:
    return published_casts(state).select("observation_id")


def fold_dim_observations(batch: DataFrame, current: Tables) -> dict:
    return {"cast_state": _fold_cast_state(batch, current),
            "dim_observations": lambda stored: published_casts(stored["cast_state"])}


def stream_dim_observations(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Maintain the cast dimension from a stream of lines; returns the published table."""
    folder = BatchFolder(spark, root, fold_dim_observations, cache_batch=True)
    run_available(headers_and_unreadable_lines(lines), checkpoint, folder)
    return folder.read("dim_observations").select(*DIM_OBSERVATION_COLUMNS)


def six_hour_window(ts) -> F.Column:
    """Start of the 6-hour window ([00:00, 06:00), ...) holding a zone-less time."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts),
        (F.floor(F.hour(ts) / WINDOW_HOURS) * WINDOW_HOURS).cast("int"), F.lit(0), F.lit(0),
    )


def fold_casts_by_window(batch: DataFrame, current: Tables) -> dict:
    timed = usable_headers(batch).filter(F.col("line_time").isNotNull())
    new_counts = timed.groupBy("observation_id", six_hour_window(F.col("line_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("headers")
    )
    counts = union_or(current.get("window_counts"), new_counts).groupBy("observation_id", "window_start").agg(
        F.sum("headers").alias("headers")
    )

    def published(stored: Tables) -> DataFrame:
        valid = stored["window_counts"].join(_valid_casts(stored["cast_state"]), "observation_id", "left_semi")
        return valid.groupBy("window_start").agg(F.sum("headers").cast("bigint").alias("headers"))

    return {"cast_state": _fold_cast_state(batch, current), "window_counts": counts, "casts_by_window": published}


def stream_casts_by_window(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Usable, timed header lines per six-hour window of cast time."""
    folder = BatchFolder(spark, root, fold_casts_by_window, cache_batch=True)
    run_available(headers_and_unreadable_lines(lines), checkpoint, folder)
    return folder.read("casts_by_window")


def fold_quarantine_monitor(batch: DataFrame, current: Tables) -> dict:
    new_line = line_quarantine(batch).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    line_counts = union_or(current.get("line_counts"), new_line).groupBy("file_name").agg(F.sum("n").alias("n"))
    new_cast = usable_headers(batch).groupBy("observation_id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    cast_files = union_or(current.get("cast_files"), new_cast).groupBy("observation_id", "file_name").agg(
        F.sum("n").alias("n")
    )

    def published(stored: Tables) -> DataFrame:
        bad = stored["cast_files"].join(_valid_casts(stored["cast_state"]), "observation_id", "left_anti")
        return stored["line_counts"].unionByName(bad.select("file_name", "n")).groupBy("file_name").agg(
            F.sum("n").cast("bigint").alias("quarantined")
        ).filter(F.col("quarantined") > 0)

    return {"cast_state": _fold_cast_state(batch, current), "line_counts": line_counts, "cast_files": cast_files,
            "quarantine_by_file": published}


def stream_quarantine_monitor(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Quarantined lines per file, kept current as lines stream in."""
    folder = BatchFolder(spark, root, fold_quarantine_monitor, cache_batch=True)
    run_available(headers_and_unreadable_lines(lines), checkpoint, folder)
    return folder.read("quarantine_by_file")


# ----- delivery log -------------------------------------------------------------
def stream_daily_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Arrivals per calendar day; late rows update their day's counts.

    A streaming aggregation without a watermark keeps every day's state, so
    nothing is dropped; each micro-batch emits the complete, current table.
    """
    daily = deliveries.groupBy(F.to_date(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
        F.size(F.collect_set("sender")).cast("bigint").alias("senders"),
    )
    folder = BatchFolder(spark, root, lambda batch, current: {"daily_deliveries": batch})
    run_available(daily, checkpoint, folder, output_mode="complete")
    return folder.read("daily_deliveries")


DELIVERY_COLUMNS = ["delivery_id", "file_name", "cruise", "sender", "arrived_at", "supersedes"]


def _first_delivery(df: DataFrame) -> DataFrame:
    best = df.groupBy("file_name").agg(
        F.min_by(F.struct(*DELIVERY_COLUMNS), F.struct("arrived_at", "delivery_id")).alias("d")
    )
    return best.select(*[F.col(f"d.{c}").alias(c) for c in DELIVERY_COLUMNS])


def stream_dedup_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """One delivery per file: the earliest arrival (ties: smaller delivery_id).

    The streaming aggregation emits only files whose choice changed in a
    micro-batch (update mode); those rows are upserted into the stored table.
    """
    updates = _first_delivery(deliveries)

    def fold(batch, current):
        return {"first_deliveries": _first_delivery(union_or(current.get("first_deliveries"), batch))}

    folder = BatchFolder(spark, root, fold, cache_batch=True)
    run_available(updates, checkpoint, folder, output_mode="update")
    return folder.read("first_deliveries")


# ----- tables of a survey folder read as streams -----------------------------------
def survey_table_stream(spark: SparkSession, data_dir: str, name: str,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """One table of a survey folder as a stream of its Parquet files.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from the survey folder, keeping only
    that file name.
    """
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return stream_table(spark, data_dir, f"{name}.parquet", max_bytes_per_trigger=max_bytes_per_trigger)
    return stream_table(spark, path, max_bytes_per_trigger=max_bytes_per_trigger)


def lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_table_stream(spark, data_dir, CTD_LINES).select("file_name", "line_no", "line")


def deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_table_stream(spark, data_dir, FILE_DELIVERIES)



# Usable, timed header lines per six-hour window of cast time, in SQL (DuckDB):
# the final result of the windowed stream.
HEADERS_BY_WINDOW_SQL = f"""WITH {CLASSIFIED_LINES_SQL_CTE},
{CLEAN_HEADERS_SQL_CTES}
SELECT date_trunc('day', line_time) + to_hours(hour(line_time) // {WINDOW_HOURS} * {WINDOW_HOURS}) AS window_start,
       CAST(count(*) AS BIGINT) AS headers
FROM clean_headers WHERE line_time IS NOT NULL GROUP BY 1"""


__all__ = ["HEADER_FIELDS", "HEADERS_BY_WINDOW_SQL", "deliveries_stream", "lines_stream", "stream_table"]
