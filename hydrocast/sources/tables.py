"""Readers for the input tables of a CTD survey load.

A survey folder holds three Parquet tables:

* ``ctd_lines`` ``(file_name, line_no, line)``: every physical line of the
  delivered cruise files.
* ``file_deliveries``: one row per arrival of a file.
* ``station_catalog``: the nominal station list.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CTD_LINES = "ctd_lines"
FILE_DELIVERIES = "file_deliveries"
STATION_CATALOG = "station_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ctd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CTD_LINES).select("file_name", "line_no", "line")


def file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILE_DELIVERIES)


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_CATALOG)
