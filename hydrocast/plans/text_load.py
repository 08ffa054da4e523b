"""Loads that start from delivered text files and take up new ones on each run.

After every run the stored tables equal one full load of all files taken up so far. A later file
can change an earlier cast, since each header field is the first one in line order: it can supply a
field, and so turn an impossible date into a real one or back. So the headers of all files are kept,
and with them

* the casts are merged anew from one row per known cast and the new headers, and
* the headers of casts with an impossible date are quarantined anew.

Measurement rows and lines that are unreadable by themselves depend on nothing else and are only
added. The register of loaded files is committed together with the tables, so a run that fails or
stops leaves its files to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.operators.lines import prepare_lines, usable_headers
from hydrocast.operators.observations import MERGE_COLUMNS, bad_date_casts
from hydrocast.operators.profiles import fact_profiles
from hydrocast.operators.quarantine import QUARANTINE_COLUMNS, line_quarantine
from hydrocast.plans.incremental import cast_state_rows, merge_cast_state, published_casts
from hydrocast.plans.load import LOAD_TABLES, NULL_KEY_METRIC, TABLE_TAGS, LoadCheckError, check_staged, stamp_rows
from hydrocast.plans.store import TableStore, WrittenTable, new_version_id
from hydrocast.sources.stations import dim_stations
from hydrocast.sources.text_files import list_text_files, read_text_files


def load_text_files(spark: SparkSession, folder: str, catalog: DataFrame, root: str) -> DataFrame:
    """Take up the files below ``folder`` that no earlier run took; (table_name, row_count) of the dataset.

    Files have to be complete when they appear in the folder, and are not read again. A run without new
    files changes nothing. A null or repeated key fails the run, which then publishes nothing. A dataset
    stored by a full load of other lines cannot be continued from files.

    The names of the new files, which Spark's scan also holds there, pass through the driver.
    """
    store = TableStore(spark, root)
    store.ensure_commit_log()
    before = store.latest()
    files = list_text_files(spark, folder)
    if before:
        files = files.join(store.read("loaded_files", record=before), "file_name", "left_anti")
    names = [row.file_name for row in files.collect()]
    if names or not before:
        _add_files(store, folder, names, catalog, before)
    rows = dict.fromkeys(LOAD_TABLES, 0)
    for name, table in store.latest()["tables"].items():
        if name.split("#")[0] in rows:
            rows[name.split("#")[0]] += table["rows"]
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")


def _add_files(store: TableStore, folder: str, names: list[str], catalog: DataFrame, before: dict | None) -> None:
    spark, load_id = store.spark, new_version_id()
    written: list[WrittenTable] = []
    metrics: dict[str, dict] = {}

    def stage(name: str, df: DataFrame, part: str = "", tag: str = "") -> DataFrame:
        """Write a table, or a part of one, to be committed."""
        extra = []
        if name in LOAD_TABLES:
            df = stamp_rows(df, load_id, tag or TABLE_TAGS[name])
        if name in NULL_KEY_METRIC:
            extra.append(F.count_if(F.col(NULL_KEY_METRIC[name]).isNull()).alias("null_keys"))
        table, metrics[name] = store.stage(load_id, f"{name}#{part}" if part else name, df, metrics=extra)
        written.append(table)
        return spark.read.schema(df.schema).parquet(table.path)

    # The text is split into lines and classified once; the tables are built from the stored lines.
    lines = prepare_lines(read_text_files(spark, folder, names)).drop("text")
    lines = spark.read.schema(lines.schema).parquet(store.stage(load_id, "new_lines", lines)[0].path)
    headers = stage("headers", usable_headers(lines), part=load_id)
    casts, all_headers = cast_state_rows(headers), headers
    if before:
        casts = casts.unionByName(store.read("cast_state", record=before))
        all_headers = headers.unionByName(store.read("headers", record=before))
    casts = stage("cast_state", merge_cast_state(casts))
    undated = all_headers.join(bad_date_casts(casts.select("observation_id", *MERGE_COLUMNS)), "observation_id", "left_semi")

    stage("dim_stations", dim_stations(catalog))
    stage("dim_observations", published_casts(casts))
    stage("fact_profiles", fact_profiles(lines), part=load_id)
    stage("quarantine", line_quarantine(lines), part=load_id)
    stage("quarantine", undated.withColumn("reason", F.lit("bad_date")).select(QUARANTINE_COLUMNS), part="bad_date", tag="d")
    stage("loaded_files", spark.createDataFrame([(name,) for name in names], "file_name string"), part=load_id)

    problems = check_staged(spark, {t.name: t.path for t in written}, metrics)
    if problems:
        raise LoadCheckError("; ".join(problems))
    new = {table.name for table in written}
    kept = before["tables"].items() if before else []
    store.commit(load_id, written + [WrittenTable(name, t["path"], t["rows"]) for name, t in kept if name not in new])
