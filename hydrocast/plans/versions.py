"""The history of a stored dataset: list its loads and go back to one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.plans.load import LOAD_TABLES
from hydrocast.plans.store import TableStore, WrittenTable, new_version_id

#: Mark of a commit that made an earlier version current again.
RESTORED = "restored"


def _loads(store: TableStore) -> DataFrame:
    """Commit records of loads, numbered from 1 for the oldest; going back is no load."""
    loads = store.commits().where(F.col("version").isNotNull() & ~F.map_contains_key("extra", F.lit(RESTORED)))
    # One small record per load, so that a single task can number them.
    return loads.withColumn("number", F.row_number().over(Window.orderBy("version")).cast("long"))


def dataset_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, table_name, load_id, row_count): what each committed load left in each table.

    Loads that failed their checks or were cut off have committed nothing and are not listed.
    """
    tables = _loads(TableStore(spark, root)).select("number", "version", F.explode("tables").alias("name", "table"))
    return tables.withColumn("table_name", F.substring_index("name", "#", 1)).where(F.col("table_name").isin(LOAD_TABLES)).groupBy(
        F.col("number").alias("version"), "table_name", F.col("version").alias("load_id")).agg(
        F.sum("table.rows").alias("row_count"))


def read_dataset(spark: SparkSession, root: str, record: dict | None = None) -> dict[str, DataFrame]:
    """All tables of the current version, or of a commit record, never of two versions."""
    store = TableStore(spark, root)
    record = record or store.latest()
    return {name: store.read(name, record=record) for name in LOAD_TABLES}


def rollback_dataset(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Make an earlier load current again; (table_name, rows_before, rows_after).

    ``version`` is a number of ``dataset_versions``; an unknown one raises ``ValueError`` and changes
    nothing. One commit switches all tables together. Every version stays stored, so the one left behind
    can be restored in the same way. Later loads go on from the restored version.
    """
    store = TableStore(spark, root)
    wanted = _loads(store).where(F.col("number") == version).first()
    if wanted is None:
        raise ValueError(f"the dataset under {root} has no version {version}")
    wanted, before = wanted.asDict(recursive=True), store.latest()
    tables = [WrittenTable(name, t["path"], t["rows"]) for name, t in wanted["tables"].items()]
    store.commit(new_version_id(), tables, wanted["extra"] | {RESTORED: wanted["version"]})

    def rows(record: dict | None, name: str) -> DataFrame:
        return store.read(name, record=record).agg(F.count(F.lit(1)))

    counts = [(F.lit(name), rows(before, name).scalar(), rows(None, name).scalar()) for name in LOAD_TABLES]
    table = F.inline(F.array(*[F.struct(name.alias("table_name"), old.alias("rows_before"), new.alias("rows_after"))
                               for name, old, new in counts]))
    return spark.range(1).select(table)
