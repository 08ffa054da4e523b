"""Full loads: build the three tables, check them, stamp ids and publish.

A load builds ``dim_stations``, ``dim_observations`` and ``fact_profiles``
(plus the ``quarantine`` of left-out lines) from the whole input, stages each
table in a new version folder, checks the key contracts on what was staged,
and only then commits the version. A failed check raises and leaves the
previously published tables untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.functions import text as T
from hydrocast.functions.geo import is_real_date
from hydrocast.operators.lines import BLANK, HEADER, RECORD, header_bad_number, prepare_lines, usable_headers
from hydrocast.operators.observations import (
    bad_date_casts, derive_observations, first_by_position, header_field_values, line_position,
    merged_observations,
)
from hydrocast.operators.profiles import FACT_PROFILES_SQL_CTES, FACTS_SQL_CTE, fact_profiles
from hydrocast.operators.quarantine import (
    QUARANTINED_SQL_CTE, headers_and_unreadable_lines, line_quarantine, quarantine_with_bad_casts,
)
from hydrocast.plans.store import TableStore, WrittenTable, new_version_id
from hydrocast.sources.stations import dim_stations

TABLE_TAGS = {"dim_stations": "s", "dim_observations": "o", "fact_profiles": "f", "quarantine": "q"}
LOAD_TABLES = ["dim_stations", "dim_observations", "fact_profiles", "quarantine"]


class LoadCheckError(RuntimeError):
    """A key contract failed; nothing of the load was published."""


def stamp_rows(df: DataFrame, load_id: str, tag: str) -> DataFrame:
    """Add ``_row_id`` (unique across the dataset) and ``_load_id``.

    The id is the load id, a per-table tag and Spark's partition-prefixed
    monotonically increasing id, so it needs no shuffle or coordination.
    """
    row_id = F.concat_ws("-", F.lit(load_id), F.lit(tag), F.monotonically_increasing_id().cast("string"))
    return df.withColumn("_row_id", row_id).withColumn("_load_id", F.lit(load_id))


def stamp_row_ids(facts: DataFrame, load_id: str | None = None) -> DataFrame:
    """Summary of stamping the fact: rows, distinct row ids, load ids, repeated hashes."""
    stamped = stamp_rows(facts, load_id or new_version_id(), TABLE_TAGS["fact_profiles"])
    per_hash = stamped.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"))
    dup_rows = per_hash.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()
    # A second distinct count would double the rows; least and greatest show whether there is one load id.
    least, greatest = F.min("_load_id"), F.max("_load_id")
    return stamped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_row_id").alias("distinct_row_ids"),
        F.when(least.isNull(), 0).when(least == greatest, 1).otherwise(2).cast("long").alias("distinct_load_ids"),
    ).select("*", dup_rows.cast("bigint").alias("duplicate_profile_rows"))


def build_tables(lines: DataFrame, others: DataFrame, catalog: DataFrame, merged_casts: DataFrame) -> dict[str, DataFrame]:
    """The stored tables, from all lines and from those that are no readable record.

    ``merged_casts`` is the per-cast merge of header fields.
    """
    return {
        "dim_stations": dim_stations(catalog),
        "dim_observations": derive_observations(merged_casts),
        "fact_profiles": fact_profiles(lines),
        "quarantine": quarantine_with_bad_casts(others, bad_date_casts(merged_casts)),
    }


def _repeated(df: DataFrame, key: str) -> Column:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1)).scalar()


def check_staged(spark: SparkSession, staged: dict[str, str], metrics: dict[str, dict]) -> list[str]:
    """Key contracts on staged tables; returns the violations found."""
    problems = []
    if metrics["dim_observations"].get("null_keys", 0):
        problems.append("dim_observations has NULL observation_id")
    if metrics["fact_profiles"].get("null_keys", 0):
        problems.append("fact_profiles has NULL profile_id")
    stations = spark.read.parquet(staged["dim_stations"])
    observations = spark.read.parquet(staged["dim_observations"])
    stations_null = stations.agg(F.count_if(F.col("station_id").isNull())).scalar()
    row = spark.range(1).select(
        stations_null.alias("station_nulls"),
        _repeated(stations, "station_id").alias("station_repeats"),
        _repeated(observations, "observation_id").alias("observation_repeats"),
    ).first()
    if row["station_nulls"]:
        problems.append("dim_stations has NULL station_id")
    if row["station_repeats"]:
        problems.append("dim_stations repeats station_id")
    if row["observation_repeats"]:
        problems.append("dim_observations repeats observation_id")
    return problems


NULL_KEY_METRIC = {
    "dim_stations": "station_id",
    "dim_observations": "observation_id",
    "fact_profiles": "profile_id",
}


def load_dataset(spark: SparkSession, lines: DataFrame, catalog: DataFrame, root: str,
                 load_id: str | None = None, on_error: str = "quarantine") -> DataFrame:
    """Build, check, stamp and publish the dataset; returns rows written per table.

    ``on_error="quarantine"`` (the default) publishes unreadable lines in the
    ``quarantine`` table; ``on_error="fail"`` instead raises
    :class:`LoadCheckError` naming the first few of them, and publishes nothing.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    store = TableStore(spark, root)
    store.ensure_commit_log()
    load_id = load_id or new_version_id()
    written: list[WrittenTable] = []
    metrics: dict[str, dict] = {}
    # The text is read twice: once for the headers and unreadable lines, a small share that casts and
    # quarantine are built from, and once for the records. The cast merge feeds both the cast table and
    # the date quarantine.
    others = headers_and_unreadable_lines(lines)
    others = spark.read.schema(others.schema).parquet(store.stage(load_id, "_other_lines", others)[0].path)
    merge_table, _ = store.stage(load_id, "_cast_merge", merged_observations(others))
    merged_casts = spark.read.parquet(merge_table.path)
    for name, df in build_tables(lines, others, catalog, merged_casts).items():
        extra = []
        if name in NULL_KEY_METRIC:
            extra.append(F.count_if(F.col(NULL_KEY_METRIC[name]).isNull()).alias("null_keys"))
        table, values = store.stage(load_id, name, stamp_rows(df, load_id, TABLE_TAGS[name]), metrics=extra)
        written.append(table)
        metrics[name] = values
    problems = check_staged(spark, {t.name: t.path for t in written}, metrics)
    quarantined = next(t for t in written if t.name == "quarantine")
    if on_error == "fail" and quarantined.rows:
        first = spark.read.parquet(quarantined.path).orderBy("file_name", "line_no").limit(3).collect()
        named = ", ".join(f"{r.file_name}:{r.line_no} ({r.reason})" for r in first)
        problems.append(f"{quarantined.rows} unreadable lines, first {named}")
    if problems:
        raise LoadCheckError("; ".join(problems))
    store.commit(load_id, written)
    return spark.createDataFrame([(t.name, t.rows) for t in written], "table_name string, row_count bigint")


def store_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Store one table of the dataset on its own, stamped as a full load does, and read it back."""
    store, load_id = TableStore(spark, root), new_version_id()
    table, _ = store.stage(load_id, name, stamp_rows(df, load_id, TABLE_TAGS[name]))
    store.commit(load_id, [table])
    return store.read(name)


def read_dataset_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of one table of a dataset."""
    return TableStore(spark, root).read(name)


def load_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """What a load does, as (name, value) rows, without writing anything.

    Two passes over the lines: one aggregate of per-line kinds and
    quarantine flags, and the cast merge, which gives the cast count and the
    header lines of casts with an impossible date.
    """
    prepared = prepare_lines(lines)
    n = F.size("_tokens")
    kind = F.col("kind")
    flagged = prepared.select("kind", T.tokens_once(F.col("text")).alias("_tokens")).select(
        "kind",
        ((kind == HEADER) & ((n > T.MAX_HEADER_FIELDS) | header_bad_number(F.col("_tokens")))).alias("bad_header"),
        ((kind == RECORD) & (n > T.MAX_RECORD_FIELDS)).alias("bad_record"),
    )
    per_line = flagged.groupBy().agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kind == BLANK).alias("blank_lines"),
        F.count_if(kind == HEADER).alias("header_lines"),
        F.count_if(kind == RECORD).alias("record_lines"),
        F.count_if("bad_header").alias("bad_headers"),
        F.count_if("bad_record").alias("bad_records"),
    )
    pos = line_position()
    per_cast = header_field_values(usable_headers(lines)).groupBy("observation_id").agg(
        *[first_by_position(F.col(c), pos).alias(c) for c in ("year", "month", "day")],
        F.count(F.lit(1)).alias("header_lines"),
    )
    real = is_real_date(F.col("year"), F.col("month"), F.col("day"))
    casts = per_cast.agg(F.struct(
        F.count_if(real).alias("casts"),
        F.coalesce(F.sum(F.when(~real, F.col("header_lines"))), F.lit(0)).alias("bad_date_lines"),
    )).scalar()
    stations = dim_stations(catalog).agg(F.count(F.lit(1))).scalar()
    measures = [
        ("lines_read", F.col("lines_read")),
        ("blank_lines", F.col("blank_lines")),
        ("header_lines", F.col("header_lines")),
        ("record_lines", F.col("record_lines")),
        ("quarantined_lines", F.col("bad_headers") + F.col("bad_records") + casts.getField("bad_date_lines")),
        ("rows_dim_stations", stations),
        ("rows_dim_observations", casts.getField("casts")),
        ("rows_fact_profiles", F.col("record_lines") - F.col("bad_records")),
    ]
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), v.cast("bigint").alias("value")) for name, v in measures])
    return per_line.select(F.explode(pairs).alias("m")).select("m.name", "m.value")


def replace_reload(spark: SparkSession, lines: DataFrame, catalog: DataFrame, root: str,
                   first_lines: DataFrame) -> DataFrame:
    """Load ``first_lines``, then reload everything; report the published tables.

    Returns table_name, row_count and the number of distinct ``_load_id``
    values in each published table after the second load.
    """
    load_dataset(spark, first_lines, catalog, root)
    load_dataset(spark, lines, catalog, root)
    store = TableStore(spark, root)
    out = None
    for name in LOAD_TABLES:
        part = store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            # An empty table also belongs to the one load that published it.
            F.greatest(F.count_distinct("_load_id"), F.lit(1).cast("long")).alias("load_ids"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def write_partitioned_facts(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Publish the fact partitioned by station (NULL is its own partition).

    Rows are dealt out by station and balanced: a large station is written by as many tasks as its
    size needs, and small ones share a task. The facts are built only once. Returns rows per
    partition as read back from storage.
    """
    store = TableStore(spark, root)
    version = new_version_id()
    table, _ = store.stage(version, "fact_profiles", facts.hint("rebalance", "station"), partition_by=["station"])
    store.commit(version, [table])
    stored = spark.read.schema(facts.schema).parquet(table.path)
    return stored.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))


# ----- load results in SQL (DuckDB), for cross-checking -------------------------------
LOADED_TABLES_SQL_CTES = f"""{QUARANTINED_SQL_CTE},
{FACTS_SQL_CTE},
table_rows AS (
    SELECT 'dim_stations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM station_catalog
    UNION ALL SELECT 'dim_observations', CAST(count(*) AS BIGINT) FROM observations
    UNION ALL SELECT 'fact_profiles', CAST(count(*) AS BIGINT) FROM facts
    UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM quarantined
)"""

# Rows a full load writes per table.
LOAD_DATASET_SQL = f"""WITH {LOADED_TABLES_SQL_CTES}
SELECT table_name, row_count FROM table_rows"""

# What a load does: lines by kind, quarantined lines and rows per table.
LOAD_SUMMARY_SQL = f"""WITH {LOADED_TABLES_SQL_CTES}
SELECT 'lines_read' AS name, CAST(count(*) AS BIGINT) AS value FROM classified
UNION ALL SELECT 'blank_lines', CAST(count(*) AS BIGINT) FROM classified WHERE kind = 'blank'
UNION ALL SELECT 'header_lines', CAST(count(*) AS BIGINT) FROM classified WHERE kind = 'header'
UNION ALL SELECT 'record_lines', CAST(count(*) AS BIGINT) FROM classified WHERE kind = 'record'
UNION ALL SELECT 'quarantined_lines', row_count FROM table_rows WHERE table_name = 'quarantine'
UNION ALL SELECT 'rows_' || table_name, row_count FROM table_rows WHERE table_name <> 'quarantine'"""

# Stamping the fact: rows, distinct row ids (one per row), one load id, rows with a shared hash.
STAMP_ROW_IDS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES},
per_hash AS (SELECT profile_id, count(*) AS n FROM facts GROUP BY profile_id)
SELECT CAST((SELECT count(*) FROM facts) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM facts) AS BIGINT) AS distinct_row_ids,
       CAST(1 AS BIGINT) AS distinct_load_ids,
       CAST((SELECT coalesce(sum(n), 0) FROM per_hash WHERE n > 1) AS BIGINT) AS duplicate_profile_rows"""

# Fact rows per station partition of the stored fact.
WRITE_PARTITIONED_FACTS_SQL = f"""WITH {FACT_PROFILES_SQL_CTES}
SELECT station, CAST(count(*) AS BIGINT) AS n_rows FROM facts GROUP BY station"""


__all__ = [
    "LoadCheckError", "load_dataset", "load_summary", "replace_reload", "stamp_row_ids",
    "write_partitioned_facts", "read_dataset_table", "line_quarantine",
]
