"""Raw cruise text files as a lines table ``(file_name, line_no, line)``.

Spark's text source splits large files into blocks read by different tasks
and keeps no line numbers. Lines are numbered without moving any line: each
row gets Spark's monotonically increasing id (rows of one block are
contiguous within one task), every block reports its row count and first id
(one small row per block), the counts are summed over the earlier blocks of
the same file, and that offset is joined back.

``read_text_files`` ends lines wherever Unicode has a line end, as printed listings and old
instruments need. ``read_text_lines`` ends them at line feeds alone, so a CRLF file keeps its
carriage returns, which the line operators then drop, exactly as for a stored lines table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrocast.functions.text import strip_carriage_return

# Line ends other than the line feed: carriage return, vertical tab, form feed, file, group and
# record separator, next line, line and paragraph separator.
OTHER_LINE_ENDS = r"[\r\x0B\f\x1C-\x1E\x85\u2028\u2029]"

_STORE = r"^[A-Za-z][\w+.-]*:(//[^/]*)?"


def _name_below(base: str) -> Column:
    """The file's path below the absolute folder ``base``, with escaped characters restored."""
    escaped = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    path = F.regexp_replace(F.url_decode(escaped), _STORE, "")
    return F.substring(path, len(re.sub(_STORE, "", base).rstrip("/")) + 2, 2**31 - 1)


def read_text_lines(spark: SparkSession, paths: Sequence[str] | str, base: str | None = None) -> DataFrame:
    """Lines of text files with 1-based line numbers per file.

    Files are named by their full address, or by their path below the delivery folder ``base`` if it is
    given, which is how the delivery log names them. All ``paths`` then have to lie in that folder.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "\n").text(list(paths)).select(
        (F.col("_metadata.file_path") if base is None else _name_below(base)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        "file_name", "block_start", "_offset", "_first"
    )
    return raw.join(offsets, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def list_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name) of the files below a folder that hold any text, without opening them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(_name_below(folder).alias("file_name"))


def read_text_files(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """(file_name, line_no, line) of all UTF-8 text files below a folder, or of those named.

    A file is named by its path below the folder. A line ends at a line feed, at a carriage return with
    or without a line feed, or at one of ``OTHER_LINE_ENDS``. A line end that closes the file starts no
    further line; an empty file has none. A byte order mark at the start of a file is dropped.

    Files are read in blocks that end at line feeds, so a file without any is read by one task. Whether
    a file ends in a line feed shows in its size: that of its text plus one byte for every line feed.
    """
    folder = folder.rstrip("/")
    if names is None:
        paths = [folder]
    else:
        paths = [f"{folder}/" + re.sub(r"([\\*?{}\[\]])", r"\\\1", name) for name in names]
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    value = F.col("value")
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        _name_below(folder).alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"), F.octet_length(value).alias("size"), value.endswith("\r").alias("has_cr"),
        F.posexplode(F.split(strip_carriage_return(value), OTHER_LINE_ENDS, -1)).alias("part", "line"))
    # The empty text after a line end that is the last character before a line feed or the end of the file.
    rows = raw.select(
        "file_name", "block_start", "file_size", "line", F.monotonically_increasing_id().alias("_id"),
        F.when(F.col("part") == 0, F.col("size") + 1).otherwise(0).alias("size"),
        ((F.col("part") > 0) & (F.col("line") == "") & ~F.col("has_cr")).alias("after_end"))
    blocks = rows.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"), F.sum("size").alias("_size"), F.min("file_size").alias("file_size"))
    of_file = Window.partitionBy("file_name")
    earlier = of_file.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    byte_order_mark = 3
    offsets = blocks.select(
        "file_name", "block_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
        F.sum("_n").over(of_file).alias("_lines"),
        (F.col("file_size") - F.sum("_size").over(of_file)).isin(-1, byte_order_mark - 1).alias("_open_end"))
    line_no = F.col("_offset") + F.col("_id")
    closes_file = F.col("after_end") & F.col("_open_end") & (line_no == F.col("_lines"))
    return rows.join(offsets, ["file_name", "block_start"]).where(~closes_file).select("file_name", line_no.alias("line_no"), "line")
