"""Global order keys without funnelling rows through one task.

A range-partitioned sort spreads even a single huge file over many tasks
(range bounds are sampled over the sort key, not hashed per file). After the
sort, Spark's monotonically increasing id is increasing in sort order: its
upper bits are the partition index and its lower bits the row index inside
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.functions.text import strip_carriage_return
from hydrocast.session import shared_root


def scan_positions(lines: DataFrame) -> DataFrame:
    """Lines in file order with a global position.

    ``pos`` is a distinct bigint that increases with (file_name, line_no);
    repeated rows at one position get distinct, adjacent values. ``line`` has
    one trailing carriage return removed and is otherwise unchanged.
    """
    text = strip_carriage_return(F.col("line"))
    return (
        lines.select("file_name", "line_no", text.alias("line"))
        .orderBy("file_name", "line_no")
        .withColumn("pos", F.monotonically_increasing_id())
    )


def ordered_chunks(df: DataFrame, keys: list[str], order: list[str], parts: int | None = None) -> DataFrame:
    """Cut the rows, sorted by ``keys`` then ``order``, into contiguous chunks.

    A range-partitioned exchange spreads every key group over as many tasks as
    its size needs, so a hot key (one station holding a third of all rows)
    is split across chunks instead of landing in one task. ``_chunk`` is the
    range partition index: chunks follow each other in sort order, and a key
    group spans consecutive chunks. The chunks are checkpointed, because another
    run of the exchange may draw other bounds, and every reader has to see the same.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in keys + order]).withColumn(
        "_chunk", F.spark_partition_id()
    ).checkpoint()


def with_places(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``place``: 1, 2, ... in the given order, without gaps.

    Each chunk of the range-sorted rows is numbered by itself, after the rows of earlier chunks.
    """
    shared_root(df.sparkSession)
    chunks = df.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    sizes = chunks.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_size"))
    # One row per chunk.
    earlier = F.sum("_size").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_chunk", F.coalesce(earlier, F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_chunk").orderBy(*order))
    return chunks.join(starts, "_chunk").select(place.alias("place"), *df.columns)
