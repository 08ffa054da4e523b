"""Versioned table store: publish several tables together with one commit.

Layout under a root folder (any Hadoop-compatible path)::

    root/data/<version>/<table>/      Parquet files of one table version
    root/commits/<version>/           one small JSON file: the commit record

A version becomes visible only when its commit record is written, after all
of its tables are fully written and checked. Readers take the latest commit,
so a failed or interrupted write leaves the previous version in place and
exposes nothing partial. Nothing is deleted or overwritten: every write goes
to a new folder. Going back to an earlier version is a commit too, of a record
that names the earlier folders.

A table can grow in parts, named ``<table>#<part>``: each load adds one, and a
reader sees them as one table.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    """Sortable, unique id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class WrittenTable:
    name: str
    path: str
    rows: int


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----- writing -------------------------------------------------------
    def stage(self, version: str, name: str, df: DataFrame, partition_by: list[str] | None = None,
              metrics: list | None = None) -> tuple[WrittenTable, dict]:
        """Write one table of a version (not yet visible); returns its row count
        and any extra metrics observed during the same pass."""
        obs = Observation(f"{name}-{uuid.uuid4().hex[:6]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + list(metrics or [])
        observed = df.observe(obs, *exprs)
        path = f"{self.root}/data/{version}/{name}"
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        values = obs.get
        return WrittenTable(name, path, int(values.get("rows", 0))), values

    def commit(self, version: str, tables: list[WrittenTable], extra: dict | None = None) -> None:
        """Publish a staged version: one single-file JSON commit record."""
        record = {
            "version": version,
            "committed_ns": time.time_ns(),
            "tables": {t.name: {"path": t.path, "rows": t.rows} for t in tables},
            "extra": extra or {},
        }
        payload = json.dumps(record)
        self.spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{self.root}/commits/{version}")

    def ensure_commit_log(self) -> None:
        """Create the (empty) commit folder of a new store; a no-op when it exists.

        Jobs that will write call this first, so reading the commit log never
        hits a missing path.
        """
        empty = self.spark.createDataFrame([], "value string")
        empty.write.mode("ignore").text(f"{self.root}/commits/{'0' * 20}-log")

    # ----- reading -------------------------------------------------------
    def commits(self, version: str = "") -> DataFrame:
        """All commit records, or that of one version, one row each.

        Any error of the read is raised, also for a store that does not exist:
        taking it for an empty store would let the next commit drop all data.
        """
        path = f"{self.root}/commits/{version}"
        schema = "version string, committed_ns long, tables map<string, struct<path: string, rows: long>>, extra map<string, string>"
        raw = self.spark.read.option("recursiveFileLookup", "true").text(path)
        return raw.select(F.from_json("value", schema).alias("c")).select("c.*")

    def latest(self) -> dict | None:
        """The latest commit record (small metadata), or None.

        Version ids sort by time, so the files' names tell which commit is the newest, and only
        that one is opened. As in ``commits``, errors are raised.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/commits")
        newest = files.agg(F.max(F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))).first()[0]
        row = self.commits(newest).first() if newest else None
        return row.asDict(recursive=True) if row else None

    def read(self, name: str, schema=None, record: dict | None = None) -> DataFrame:
        """One table with all its parts, as of the latest commit or of the given record."""
        record = record or self.latest()
        paths = [t["path"] for key, t in sorted(record["tables"].items()) if key.split("#")[0] == name] if record else []
        if not paths:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
