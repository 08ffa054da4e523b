"""Exactly-once folding of micro-batches into versioned tables.

Structured Streaming's ``foreachBatch`` delivers each micro-batch at least
once. :class:`BatchFolder` turns that into exactly-once table updates: each
batch is folded into the current tables of a :class:`TableStore`, the new
versions are staged, and one commit record stores them together with the
batch id. A batch replayed after a restart finds its id already committed
and is skipped; a batch cut off before its commit left nothing visible.

Batch ids count from 0 in every checkpoint, so the commit also names the
stream. A stream with a new checkpoint would read its source anew; it is
refused on tables that another one has filled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hydrocast.plans.store import TableStore, new_version_id

Tables = dict[str, DataFrame]
Fold = Callable[[DataFrame, Tables], dict[str, DataFrame | Callable[[Tables], DataFrame]]]


class BatchFolder:
    """``foreachBatch`` target folding each micro-batch into stored tables.

    ``fold(batch, current)`` gets the micro-batch and the current tables (an
    empty dict before the first commit) and returns the full new tables. A
    table made from others of them can be given as a function, which gets those
    before it as they were stored, so that they are computed only once.
    With ``cache_batch`` the micro-batch is cached while its tables are
    written (when it feeds several of them) and released afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, fold: Fold, cache_batch: bool = False):
        self.store = TableStore(spark, root)
        self.store.ensure_commit_log()
        self.spark = spark
        self.fold = fold
        self.cache_batch = cache_batch
        self.stream_id = ""

    def current(self) -> tuple[int, dict[str, DataFrame]]:
        latest = self.store.latest()
        if latest is None:
            return -1, {}
        tables = {name: self.spark.read.parquet(meta["path"]) for name, meta in latest["tables"].items()}
        owner = latest["extra"].get("stream_id", self.stream_id)
        if owner != self.stream_id:
            raise ValueError(f"{self.store.root} holds the tables of another stream; use its checkpoint, or another folder")
        return int(latest["extra"]["batch_id"]), tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done, tables = self.current()
        if batch_id <= done:
            return
        if self.cache_batch:
            batch = batch.persist()
        try:
            new_tables = self.fold(batch, tables)
            version = new_version_id()
            written, stored = [], {}
            for name, table in new_tables.items():
                df = table if isinstance(table, DataFrame) else table(stored)
                written.append(self.store.stage(version, name, df)[0])
                stored[name] = self.spark.read.schema(df.schema).parquet(written[-1].path)
        finally:
            if self.cache_batch:
                batch.unpersist()
        self.store.commit(version, written, {"batch_id": str(batch_id), "stream_id": self.stream_id})

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)


def run_available(stream: DataFrame, checkpoint: str, folder: BatchFolder,
                  output_mode: str = "append") -> None:
    """Process everything the source has now, folding each micro-batch."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        if not folder.stream_id:
            folder.stream_id = folder.spark.read.text(f"{checkpoint}/metadata").first()[0]
        folder(batch, batch_id)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def union_or(current: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if current is None else current.unionByName(new)
