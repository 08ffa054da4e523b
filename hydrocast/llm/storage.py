"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrocast.session import fresh_folder


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are written and no longer in use.

    It does so once the driver's garbage collector has found their plans, which by itself may take half
    an hour; until then a loop over stored tables would keep the shuffles of all its turns on disk.
    """
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Intermediate tables of a loop, whose every turn takes the place of the one before.

    Only the tables of one turn are on disk at a time. Whatever is needed later has to be ``stored``.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = fresh_folder(spark, purpose)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        _free_shuffles(df.sparkSession)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and every later
    reader sees the same rows.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    _free_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)
